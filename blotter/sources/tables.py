"""Read the raw tables of a data folder.

A data folder holds one Parquet table per raw input, named
``<table>.parquet``. Reading goes through ``spark.read.parquet`` so column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INCIDENT_LINES = "incident_lines"
EXTRACT_LINES = "extract_lines"
OFFENSE_CODES = "offense_codes"
WORD_VECTORS = "word_vectors"
SEARCH_REQUESTS = "search_requests"
CLUSTER_SEEDS = "cluster_seeds"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of the data folder ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` over enough partitions to keep the session busy.

    A large Parquet file written as one row group is read by a single task;
    parsing its text there would leave the rest of the cluster idle. Such a
    scan is spread by a round-robin shuffle. A scan that keeps at least half of
    the session busy is returned unchanged: the shuffle would cost more.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw-lines table, spread for parsing (see :func:`spread`)."""
    return spread(read_table(spark, folder, name))
