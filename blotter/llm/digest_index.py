"""Exact deduplication against a digest index that outlives the run.

The index is a table of text digests, bucketed and sorted by digest. A load of
new documents is first reduced to one row per digest, then a sort-merge
anti-join finds the digests the index lacks, and only those are appended. The
index side of the join is read in place, without a shuffle.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import cut, new_run_folder
from blotter.sources.sinks import write_parquet


def open_index(spark: SparkSession, folder: str | None = None, buckets: int | None = None) -> str:
    """Name of a session table over the digest index in ``folder``, created if new.

    Without a folder the index starts empty in a new run folder. The number of
    buckets is stored beside a new index and read from there ever after;
    asking for another one is an error. It starts out as ``buckets``, or else
    as the session's number of shuffle partitions.
    """
    folder = (folder or os.path.join(new_run_folder(spark, "digest_index"), "index")).rstrip("/")
    layout = f"{folder}-layout"
    try:
        stored = spark.read.schema("buckets int").parquet(layout).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    if stored is None:
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        write_parquet(spark.range(1).select(F.lit(buckets).cast("int").alias("buckets")), layout)
    elif buckets not in (None, stored["buckets"]):
        raise ValueError(f"the index in {folder} has {stored['buckets']} buckets, not {buckets}")
    else:
        buckets = stored["buckets"]
    name = f"digest_index_{hashlib.sha256(folder.encode()).hexdigest()[:32]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, load STRING) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'")
    return name


def _append_new(groups: DataFrame, index: str, load: str) -> None:
    spark = groups.sparkSession
    buckets = int(spark.sql(f"DESCRIBE TABLE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])
    fresh = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    (fresh.select("digest", F.col("last.doc_id").alias("keep_id"), F.lit(load).alias("load"))
     .repartition(buckets, "digest").sortWithinPartitions("digest").write.insertInto(index))


def deduplicate(docs: DataFrame, index: str, load: str | None = None) -> DataFrame:
    """Decide for every document whether it stays, and add the new texts to ``index``.

    Texts are equal if their characters are the same; a null text counts as
    empty. Of equal texts in this load the row with the largest doc_id stays,
    unless an earlier load already brought the text: then none does. ``load``
    names this load, so that repeating it after a failure recognises the texts
    it has already added as its own; without a name every call is a new load.

    Returns ``doc_id, keep_id`` (the document that stays, perhaps of an
    earlier load), ``group_size`` (equal rows in this load), ``kept`` and
    ``text_sha256``, one row per input row. Of rows that repeat a doc_id and
    its text exactly one stays; null doc_ids rank lowest. Other columns play
    no part.
    """
    spark, load = docs.sparkSession, load or uuid.uuid4().hex
    digests = cut(docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"),
                                       F.monotonically_increasing_id().alias("row")).alias("doc"),
                              F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")))
    groups = cut(digests.groupBy("digest").agg(F.max("doc").alias("last"), F.count("*").alias("group_size")))
    _append_new(groups, index, load)
    known = spark.table(index).withColumnRenamed("load", "first_load")
    settled = cut(groups.join(known, "digest").select(
        "digest", "group_size", "keep_id", F.when(F.col("first_load") == load, F.col("last.row")).alias("keep_row")))
    return digests.join(settled, "digest").select(
        F.col("doc.doc_id").alias("doc_id"), "keep_id", "group_size",
        F.coalesce(F.col("doc.row") == F.col("keep_row"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def first_copies(docs: DataFrame, index: str, load: str | None = None) -> DataFrame:
    """The rows of ``docs`` that :func:`deduplicate` keeps, with all their columns, whatever their names.

    Of rows that repeat a doc_id and its text, any one is returned.
    """
    kept = deduplicate(docs, index, load).where("kept").select(
        F.struct(F.col("doc_id"), F.unhex("text_sha256").alias("digest")).alias("key"))
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"),
                   F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    repeat = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    found = rows.join(kept, "key", "left_semi").withColumn("repeat", repeat).where("repeat = 1")
    return found.select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
