"""Typo-tolerant search over extract rows.

A row's score against a phrase is, for each word of the phrase, the
smallest edit distance to any word of the field, summed over the phrase.
Category, street and date scores add up; rows scoring 5 or more never
match, and a wrong date costs 1000. A search returns the ten best rows by
(score, row_id).

Scores use Spark's built-in ``levenshtein`` inside higher-order array
functions, so no Python runs per row. A single search scores each distinct
category and street once, broadcasts those small tables to the rows and ends
in a per-task top-k (``TakeOrderedAndProject``). A batch of
searches scores each distinct category and street once per distinct phrase,
matches requests once per distinct pair of the two, and keeps ten rows per
request with a window that Spark limits inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import date_parts_match, slash_date_parts
from blotter.functions.text import split_dropping_trailing
from blotter.session import new_run_folder
from blotter.sources.sinks import write_parquet

# Scores at or above this never match.
SCORE_CUTOFF = 5
# Cost of a query word when the field has no words at all.
NO_WORDS_COST = 10000
# Cost of a date that does not match the request.
DATE_MISMATCH_COST = 1000
TOP_ROWS = 10
# Blocks into which distinct field values, and the phrases they are scored against, are dealt.
BLOCKS = 16


def split_words(text: str | None) -> list[str]:
    """Words of a query string, cut at single spaces like the field split.

    Trailing empty pieces are dropped; an all-space string has no words and
    the empty string one empty word.
    """
    if text is None:
        return []
    if text == "":
        return [""]
    stripped = text.rstrip(" ")
    return stripped.split(" ") if stripped else []


def _word_cost(word: Column, field_words: Column) -> Column:
    return F.coalesce(
        F.array_min(F.transform(field_words, lambda w: F.levenshtein(word, w))),
        F.lit(NO_WORDS_COST),
    )


def phrase_score(field: Column, phrase: str | None) -> Column:
    """Score of ``field`` against a fixed phrase; an empty phrase scores 0."""
    if phrase is None or phrase == "":
        return F.lit(0)
    words = split_words(phrase)
    if not words:
        return F.lit(0)
    field_words = split_dropping_trailing(field, " ")
    total = _word_cost(F.lit(words[0]), field_words)
    for word in words[1:]:
        total = total + _word_cost(F.lit(word), field_words)
    return total.cast("int")


def phrase_score_column(field: Column, phrase_words: Column) -> Column:
    """Score of ``field`` against per-row phrase words (an array column)."""
    field_words = split_dropping_trailing(field, " ")
    return F.aggregate(
        phrase_words, F.lit(0), lambda acc, word: acc + _word_cost(word, field_words)
    ).cast("int")


@dataclass(frozen=True)
class SearchRequest:
    """One search: category words, street words and date parts (0 = any)."""

    ty: str | None = None
    street: str | None = None
    year: int = 0
    month: int = 0
    day: int = 0


def _written(table: DataFrame) -> DataFrame:
    """``table`` from files, so Spark knows its size and picks the join with the rows by it."""
    return table.sparkSession.read.parquet(write_parquet(table, new_run_folder(table.sparkSession, "search_scores")))


def score_rows(rows: DataFrame, request: SearchRequest) -> DataFrame:
    """Extract rows with their score against ``request``, below the cut-off only.

    The date test runs first, so rows on other dates are dropped before any
    edit distance is computed. A score depends only on the field's value, so
    category and street are scored once per distinct value: each row costs
    hash lookups instead of its own edit distances.
    """
    dated = rows.where(date_parts_match(
        F.col("occurred_on_date"), F.lit(request.year or 0), F.lit(request.month or 0),
        F.lit(request.day or 0),
    ))
    wanted = [(c, p) for c, p in (("offense_code_group", request.ty), ("street", request.street))
              if p is not None and p != "" and split_words(p)]
    found, score = dated, F.lit(0)
    for column, phrase in wanted:
        values = dated.select(F.col(column).alias(f"_{column}")).distinct()
        table = values.withColumn(f"_{column}_score", phrase_score(F.col(f"_{column}"), phrase))
        table = _written(table.where(F.col(f"_{column}_score") < F.lit(SCORE_CUTOFF)))
        found = found.join(table, F.col(column) == F.col(f"_{column}"))
        score = score + F.col(f"_{column}_score")
    scored = found.withColumn("score", score.cast("int")).where(F.col("score") < F.lit(SCORE_CUTOFF))
    return scored.select(*rows.columns, "score")


def search(rows: DataFrame, request: SearchRequest, top: int = TOP_ROWS) -> DataFrame:
    """The ``top`` best rows for ``request``, ranked from 1 by (score, row_id)."""
    best = score_rows(rows, request).orderBy("score", "row_id").limit(top)
    return best.select(
        F.row_number().over(Window.orderBy("score", "row_id")).cast("int").alias("rank"),
        *rows.columns, "score",
    )


def fuzzy_scores(rows: DataFrame, phrase: str, column: str = "offense_code_group") -> DataFrame:
    """Every row's score of ``column`` against ``phrase``, scored once per distinct value."""
    values = rows.select(F.col(column).alias("_value")).distinct()
    table = _written(values.withColumn("score", phrase_score(F.col("_value"), phrase)))
    return rows.join(table, F.col(column).eqNullSafe(F.col("_value")), "left").select("row_id", "score")


def date_filtered(rows: DataFrame, year: int = 0, month: int = 0, day: int = 0) -> DataFrame:
    """Rows whose date matches every nonzero part; rows without a full date drop."""
    m, d, y = slash_date_parts(F.col("occurred_on_date"))
    complete = m.isNotNull() & d.isNotNull() & y.isNotNull()
    return rows.where(
        complete & date_parts_match(F.col("occurred_on_date"), F.lit(year), F.lit(month), F.lit(day))
    )


# ---------------------------------------------------------------- batches


def _phrase_words(phrase: Column) -> Column:
    """Words of a request's phrase; a missing or empty phrase has none and so scores 0."""
    return F.when(phrase.isNull() | (phrase == F.lit("")), F.array().cast("array<string>")).otherwise(
        split_dropping_trailing(phrase, " "))


def _matching_requests(rows: DataFrame, column: str, requests: DataFrame, phrase: str) -> DataFrame:
    """``(column, request_id, score)``: the requests that each distinct value suits, below the cut-off.

    Every distinct value meets every distinct phrase once. Both are dealt into
    blocks, and each pair of blocks is one task's work, so neither side has to
    fit into one.
    """
    every = F.sequence(F.lit(0), F.lit(BLOCKS - 1))
    of = lambda key: F.pmod(F.hash(key), F.lit(BLOCKS))
    values = rows.select(column).where(F.col(column).isNotNull()).distinct().select(
        column, of(column).alias("value_block"), F.explode(every).alias("phrase_block"))
    asked = requests.groupBy(_phrase_words(F.col(phrase)).alias("words")).agg(F.collect_list("request_id").alias("requests"))
    scored = values.join(asked.select("*", of("words").alias("phrase_block"), F.explode(every).alias("value_block")),
                         ["value_block", "phrase_block"]).select(
        column, "requests", phrase_score_column(F.col(column), F.col("words")).alias("score"))
    return _written(scored.where(F.col("score") < F.lit(SCORE_CUTOFF)).select(
        column, F.explode("requests").alias("request_id"), "score"))


def search_batch(rows: DataFrame, requests: DataFrame, top: int = TOP_ROWS,
                 columns: Sequence[str] = ("row_id", "offense_code_group", "occurred_on_date", "street")
                 ) -> DataFrame:
    """The ``top`` best rows of every request, ranked per request, in one plan.

    ``requests`` has ``request_id, year, month, day, street, ty``. Rows with
    the same category, street and date score alike, so only the first ``top``
    of them can be among a request's best. Requests are matched once per
    distinct pair of category and street, and only those rows look them up.
    """
    alike = Window.partitionBy("offense_code_group", "street", "occurred_on_date").orderBy("row_id")
    first = _written(rows.select(*columns, F.row_number().over(alike).alias("_place")).where(
        F.col("_place") <= F.lit(top)).drop("_place"))
    groups = _matching_requests(first, "offense_code_group", requests, "ty").withColumnRenamed("score", "group_score")
    streets = _matching_requests(first, "street", requests, "street")
    dates = requests.select("request_id", *(F.coalesce(F.col(part), F.lit(0)).alias(f"_{part}") for part in ("year", "month", "day")))
    suited = first.select("offense_code_group", "street").distinct().join(groups, "offense_code_group").join(
        streets, ["street", "request_id"]).withColumn("score", (F.col("score") + F.col("group_score")).cast("int")).where(
        F.col("score") < F.lit(SCORE_CUTOFF)).drop("group_score").join(dates, "request_id")
    on_date = date_parts_match(F.col("occurred_on_date"), F.col("_year"), F.col("_month"), F.col("_day"))
    candidates = first.join(suited, ["offense_code_group", "street"]).where(on_date)
    per_request = Window.partitionBy("request_id").orderBy("score", "row_id")
    ranked = candidates.withColumn("rank", F.row_number().over(per_request).cast("int"))
    return ranked.where(F.col("rank") <= F.lit(top)).select("request_id", "rank", *columns, "score")
