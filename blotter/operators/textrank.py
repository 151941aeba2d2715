"""Rank words by TextRank: a word matters if it stands next to words that matter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import new_run_folder
from blotter.sources.sinks import write_parquet

DAMPING = 0.85
#: Largest error of a score, as a share of the score.
TOLERANCE = 5e-4


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), " "), lambda w: w != "")


def word_links(rows: DataFrame, fields: tuple[str, ...] = ("offense_code_group", "street")) -> DataFrame:
    """``(u, v, weight)``: how often two different words stand side by side in a row, in both directions.

    The fields of a row are read one after the other. Rows that repeat are
    counted first and taken apart once.
    """
    texts = rows.groupBy(*fields).agg(F.count(F.lit(1)).alias("times"))
    words = texts.select("times", F.flatten(F.array(*[_words(F.coalesce(f, F.lit(""))) for f in fields])).alias("words"))
    following = F.slice("words", 2, F.size("words"))
    pairs = words.select("times", F.inline(F.transform(following, lambda w, i: F.struct(
        F.get("words", i).alias("u"), w.alias("v"))))).where("u <> v")
    both = pairs.unionByName(pairs.select("times", F.col("v").alias("u"), F.col("u").alias("v")))
    return both.groupBy("u", "v").agg(F.sum("times").alias("weight"))


def rank_words(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``(word, links, score)`` for every word of the undirected ``links(u, v, weight)``.

    Scores solve ``score(v) = 1 - damping + damping * sum(score(u) * weight(u, v) / strength(u))``,
    where a word's strength is the sum of its weights. Each round is one join
    and one aggregation. Chebyshev steps take far fewer rounds than plain
    iteration; they stop once no score can be off by more than ``tolerance``
    of itself, which follows from how far the equations are from holding.
    """
    spark = links.sparkSession
    folder = new_run_folder(spark, "textrank")

    def written(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_parquet(df, f"{folder}/{name}"))

    links = written(links, "links")
    words = written(links.groupBy("u").agg(F.count(F.lit(1)).alias("links"), F.sum("weight").alias("strength")), "words")
    state = words.select(F.col("u").alias("word"), "links", "strength", F.lit(1.0).alias("score"), F.lit(1.0).alias("before"))
    step, turn = 1.0, 0
    while True:
        sent = links.join(state.select(F.col("word").alias("u"), (F.col("score") / F.col("strength")).alias("share")), "u")
        heard = sent.groupBy(F.col("v").alias("word")).agg(F.sum(F.col("share") * F.col("weight")).alias("heard"))
        due = F.lit(1 - damping) + F.lit(damping) * F.col("heard")
        state = written(state.join(heard, "word").select(
            "word", "links", "strength", (F.lit(step) * (due - F.col("before")) + F.col("before")).alias("score"),
            F.col("score").alias("before"), (F.abs(due - F.col("score")) / F.col("strength")).alias("gap")), f"round-{turn}")
        worst = state.agg(F.max("gap").alias("gap"), F.max(F.col("strength") / F.col("before")).alias("spread")).first()
        if worst["gap"] is None or worst["gap"] * worst["spread"] <= tolerance * (1 - damping):
            return state.select("word", "links", F.col("before").alias("score"))
        step = 1 / (1 - damping ** 2 / 2) if turn == 0 else 1 / (1 - damping ** 2 * step / 4)
        turn += 1
