"""Turn raw incident export lines into tables.

The raw input is one row per physical line of the monthly export files:
``line_id, file_name, line_no, received_at, line``. Line 1 of every file is
its header. Two readers exist, as the analysis jobs have always had:

* the typed ingest, which splits at every comma (quotes ignored), keeps the
  lines of exactly 18 pieces with a latitude, and casts 12 fields; and
* the CSV scan, which honours quotes and keeps every well-formed line as
  17 string columns named by the header.

Both are single narrow projections over the scan: no shuffle, no per-row
Python, and every line is judged on its own, so the same code serves batch
and streaming reads.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import (
    EXPORT_DATETIME_FORMAT,
    is_decimal_text,
    is_integer_text,
    piece,
    to_double,
    to_int,
)

# Number of comma-separated pieces of a data line, when the quoted Location
# field "(lat, long)" is split at its inner comma too.
TYPED_PIECES = 18

# Rejection reasons of the typed ingest.
REASON_PIECES = "pieces"
REASON_NO_LATITUDE = "no_latitude"
REASON_UNPARSABLE = "unparsable"

TYPED_COLUMNS = [
    "line_id", "id", "offense_code", "offense_code_group", "offense_description",
    "district", "year", "month", "day", "hour", "day_of_week", "street",
    "latitude", "longitude", "occurred_on",
]


def _with_pieces(lines: DataFrame) -> DataFrame:
    """Adds the split pieces ``_p`` and the parsed date-time ``_ts``.

    Both happen once per line inside a one-element ``inline``. Filters
    on the typed columns cannot be pushed beneath a generator, so they stay
    after it and read the pieces instead of splitting the line again for
    every field they test. The plain split after stripping trailing commas
    differs from dropping trailing empty pieces only for the empty line and
    lines of commas alone, which have too few pieces either way.
    """
    pieces = F.split(F.regexp_replace(F.col("line"), ",+$", ""), ",")
    occurred = F.try_to_timestamp(piece(pieces, 7), F.lit(EXPORT_DATETIME_FORMAT))
    parsed = F.struct(pieces.alias("_p"), occurred.alias("_ts"))
    return lines.select("*", F.inline(F.array(parsed)))


def _p(i: int) -> Column:
    return piece(F.col("_p"), i)


def _reason() -> Column:
    """Why the typed ingest rejects a line, or null when it accepts it."""
    parsable = (
        is_integer_text(_p(1)) & is_integer_text(_p(9)) & is_integer_text(_p(11))
        & is_decimal_text(_p(14)) & is_decimal_text(_p(15)) & F.col("_ts").isNotNull()
    )
    return (
        F.when(F.size("_p") != TYPED_PIECES, F.lit(REASON_PIECES))
        .when(_p(14) == F.lit(""), F.lit(REASON_NO_LATITUDE))
        .when(~parsable, F.lit(REASON_UNPARSABLE))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its typed columns and its rejection reason.

    Header lines (line 1 of each file) are left out. ``reason`` is null for
    an accepted line; the typed columns are only meaningful then.
    """
    occurred = F.col("_ts")
    return (
        _with_pieces(lines.where(F.col("line_no") != F.lit(1)))
        .select(
            "line_id", "file_name", "line_no", "received_at", "line",
            _reason().alias("reason"),
            _p(0).alias("id"),
            to_int(_p(1)).alias("offense_code"),
            _p(2).alias("offense_code_group"),
            _p(3).alias("offense_description"),
            F.when(_p(4) != F.lit(""), _p(4)).alias("district"),
            to_int(_p(8)).alias("year"),
            to_int(_p(9)).alias("month"),
            F.dayofmonth(occurred).alias("day"),
            to_int(_p(11)).alias("hour"),
            _p(10).alias("day_of_week"),
            _p(13).alias("street"),
            to_double(_p(14)).alias("latitude"),
            to_double(_p(15)).alias("longitude"),
            F.to_date(occurred).alias("occurred_on"),
        )
    )


def typed_incidents(lines: DataFrame, extra_columns: list[str] | None = None) -> DataFrame:
    """The typed incidents table: one row per accepted data line.

    ``extra_columns`` adds raw-line columns such as ``received_at``.
    """
    return (
        classify_lines(lines)
        .where(F.col("reason").isNull())
        .select(*TYPED_COLUMNS, *(extra_columns or []))
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Every data line the typed ingest rejects, with the reason."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "file_name", "line_no", "line", "reason")
    )


# A quote-aware CSV field: a quoted field with doubled quotes inside, or an
# unquoted field without commas or quotes. Possessive quantifiers keep the
# matching linear in the line length.
_CSV_FIELD = '"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_CSV_FIELDS = f",({_CSV_FIELD})"


def csv_fields(line: Column) -> Column:
    """The quote-aware fields of a CSV line, null when a quote is left open.

    Quoted fields lose their quotes and have doubled quotes made single. A
    line is well formed exactly when its raw fields, joined by commas again,
    give back the whole line; a stray or open quote makes the field matcher
    skip characters, so the rejoined text differs.
    """
    prefixed = F.concat(F.lit(","), line)
    raw = F.regexp_extract_all(prefixed, F.lit(_CSV_FIELDS), 1)
    cleaned = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - F.lit(2)), '""', '"'),
        ).otherwise(f),
    )
    return F.when(F.array_join(raw, ",") == line, cleaned)


def file_headers(lines: DataFrame) -> dict[str, str]:
    """The header line of every export file, the commonest header first.

    One short row per file reaches the driver, which lists the files anyway.
    """
    rows = lines.where(F.col("line_no") == F.lit(1)).select("file_name", "line").distinct().collect()
    if not rows:
        raise ValueError("no header line found")
    uses = Counter(r["line"] for r in rows)
    return {r["file_name"]: r["line"] for r in sorted(rows, key=lambda r: (-uses[r["line"]], r["line"], r["file_name"]))}


def _with_header(lines: DataFrame, headers: dict[str, str]) -> tuple[DataFrame, list[str]]:
    """``lines`` with ``_header``, the number of their file's header, and the distinct headers.

    Files without a first line are read by the commonest header, number 0.
    Only files that use another one take part in the join.
    """
    texts = list(dict.fromkeys(headers.values()))
    others = [(name, texts.index(text)) for name, text in headers.items() if text != texts[0]]
    if not others:
        return lines.withColumn("_header", F.lit(0)), texts
    numbers = lines.sparkSession.createDataFrame(others, "file_name string, _number int")
    joined = lines.join(numbers, "file_name", "left")
    return joined.withColumn("_header", F.coalesce("_number", F.lit(0))).drop("_number"), texts


def _by_header(values: list[Column]) -> Column:
    """The value that belongs to the line's header."""
    chosen = values[0]
    for number, value in enumerate(values[1:], start=1):
        chosen = F.when(F.col("_header") == F.lit(number), value).otherwise(chosen)
    return chosen


def _csv_accepts(texts: list[str]) -> Column:
    """Whether a line with its ``_fields`` is a data row of the CSV reading."""
    header, width = _by_header([F.lit(t) for t in texts]), _by_header([F.lit(len(t.split(","))) for t in texts])
    return (
        (F.col("line_no") != F.lit(1)) & (F.col("line") != F.lit("")) & (F.col("line") != header)
        & F.coalesce(F.size("_fields") == width, F.lit(False))
    )


def csv_scan(lines: DataFrame, headers: dict[str, str] | None = None) -> DataFrame:
    """Headed, quote-aware CSV reading of the export lines, as string columns.

    Every file is read by its own header; a column that a file lacks is null
    there. Empty lines and copies of the header are skipped; lines that leave
    a quote open or do not give as many fields as their header are dropped as
    malformed. Empty fields become null; nothing is trimmed. The fields are
    extracted once per line inside a one-element ``explode``, so filters and
    projections read them instead of extracting them again.
    """
    lines, texts = _with_header(lines, headers if headers is not None else file_headers(lines))
    split = [text.split(",") for text in texts]
    missing = F.lit(None).cast("string")
    columns = [
        _by_header([F.nullif(piece(F.col("_fields"), names.index(name)), F.lit("")) if name in names else missing
                    for names in split]).alias(name)
        for name in dict.fromkeys(name for names in split for name in names)
    ]
    parsed = lines.select("*", F.explode(F.array(csv_fields(F.col("line")))).alias("_fields"))
    return parsed.where(_csv_accepts(texts)).select("line_id", *columns)


def ingest_path_difference(lines: DataFrame, headers: dict[str, str] | None = None) -> DataFrame:
    """Lines accepted by exactly one of the two readers.

    ``side`` is 'csv_only' for lines only the CSV scan accepts and
    'split_only' for lines only the typed ingest accepts. Both readers judge
    each line on its own, so this is one pass over the lines.
    """
    lines, texts = _with_header(lines, headers if headers is not None else file_headers(lines))
    parsed = _with_pieces(lines.select("*", F.explode(F.array(csv_fields(F.col("line")))).alias("_fields")))
    in_typed = (F.col("line_no") != F.lit(1)) & _reason().isNull()
    return (
        parsed.select("line_id", _csv_accepts(texts).alias("in_csv"), in_typed.alias("in_typed"))
        .where(F.col("in_csv") != F.col("in_typed"))
        .select(
            "line_id",
            F.when(F.col("in_csv"), F.lit("csv_only")).otherwise(F.lit("split_only")).alias("side"),
        )
    )


# Export file names end in the export month: ``<feed>_YYYY_MM.csv``.
_EXPORT_MONTH = r"_([0-9]{4})_([0-9]{2})\.csv$"


def export_lateness(lines: DataFrame) -> DataFrame:
    """Per export file: data lines, accepted and rejected lines, and lateness.

    ``export_month`` is the first day of the month in the file name. A late
    line is an accepted line that occurred before that month; ``max_lag_months``
    is the largest number of whole months between an accepted line's month
    and the export month. One grouped aggregate, combined map-side.
    """
    year = F.regexp_extract(F.col("file_name"), _EXPORT_MONTH, 1)
    month = F.regexp_extract(F.col("file_name"), _EXPORT_MONTH, 2)
    export_month = F.when(year != F.lit(""), F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))
    classified = classify_lines(lines).withColumn("export_month", export_month)
    accepted = F.col("reason").isNull()
    lag = F.months_between(F.col("export_month"), F.trunc("occurred_on", "month")).cast("int")
    return classified.groupBy("file_name", "export_month").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(accepted, 1)).alias("accepted"),
        F.count(F.when(~accepted, 1)).alias("rejected"),
        F.count(F.when(accepted & (F.col("occurred_on") < F.col("export_month")), 1)).alias("late"),
        F.max(F.when(accepted, lag)).alias("max_lag_months"),
    )
