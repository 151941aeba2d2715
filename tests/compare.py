"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ("incident_lines", "extract_lines", "offense_codes", "word_vectors", "search_requests", "cluster_seeds")


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (datetime.date, datetime.datetime)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def differences(spark_df, data_dir: str, sql: str, digits: int = 6):
    """(rows only Spark has, rows only DuckDB has), each at most 5 shown."""
    a = normalise(spark_rows(spark_df), digits)
    b = normalise(duckdb_rows(data_dir, sql), digits)
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return only_a, only_b
