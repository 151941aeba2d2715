"""Raw text files read from disk with their line numbers, in one piece and in many."""

from __future__ import annotations

import pytest

from blotter.plans import jobs
from blotter.sources.tables import INCIDENT_LINES, read_table
from blotter.sources.text_files import import_text_files, numbered_lines

# Made-up content: blank, repeated, quoted and non-ASCII lines with all three kinds of line end.
FILES = {"b.csv": "head\n\n\na,\"b, c\"\r\nÄ ö\rlast", "a.csv": "head\n" + "x,y\n" * 5_000, "c.csv": ""}


@pytest.mark.parametrize("block", ["128m", "997"])
def test_lines_are_numbered_across_blocks(spark, tmp_path, block):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", "100")
        found = numbered_lines(spark, str(tmp_path)).select("file_name", "line_no", "line").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    expected = [("b.csv", i, line) for i, line in enumerate(["head", "", "", "a,\"b, c\"", "Ä ö", "last"], 1)]
    expected += [("a.csv", i, "x,y" if i > 1 else "head") for i in range(1, 5_002)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_imported_exports_feed_the_jobs(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, INCIDENT_LINES).orderBy("file_name", "line_no").collect()
    raw = tmp_path / "raw"
    raw.mkdir()
    for row in lines:
        with open(raw / row["file_name"], "a", encoding="utf-8", newline="") as out:
            out.write(row["line"] + "\n")
    import_text_files(spark, str(tmp_path / "tables"), incidents=str(raw))
    same = lambda folder: set(map(tuple, jobs.count_by_date(spark, folder).collect()))
    assert same(str(tmp_path / "tables")) == same(small_dir)
