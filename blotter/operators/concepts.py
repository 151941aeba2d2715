"""Filter text by closeness to a concept word in word-vector space.

A text's distance to the concept is the smallest Euclidean distance between
the anchor word's vector and the vector of any of its words; unknown words
are ignored. Lines whose category text lies strictly closer than a threshold
are kept.

Category texts repeat heavily, so distances are computed once per distinct
text, written as a table and joined back to the lines; Spark then knows its size
and picks the join by it. Only the anchors' own vectors (one row each) are read
on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import split_dropping_trailing
from blotter.session import new_run_folder
from blotter.sources.sinks import write_parquet

DEFAULT_ANCHOR = "violence"
DEFAULT_ANCHORS = ("violence", "theft", "fraud", "traffic")
DEFAULT_THRESHOLD = 6.1


def category_text(line: Column) -> Column:
    """Piece 1 of a comma split (quotes ignored), null with fewer than two pieces."""
    pieces = split_dropping_trailing(line, ",")
    return F.when(F.size(pieces) >= F.lit(2), F.get(pieces, F.lit(1)))


def text_words(text: Column) -> Column:
    """Lower-cased words of ``text`` cut at single spaces."""
    return F.transform(split_dropping_trailing(text, " "), lambda w: F.lower(w))


def concept_vocabulary(vectors: DataFrame, lines: DataFrame, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Vectors of the words used in the lines' category text, plus the anchor."""
    used = (
        lines.select(F.explode(text_words(category_text(F.col("line")))).alias("word"))
        .distinct()
    )
    in_text = vectors.join(used, "word", "left_semi").where(F.col("word") != F.lit(anchor))
    return in_text.unionByName(vectors.where(F.col("word") == F.lit(anchor))).select("word", "vector")


def anchor_vector(vectors: DataFrame, anchor: str = DEFAULT_ANCHOR) -> list[float]:
    """The anchor's vector; an error when the anchor has none."""
    found = vectors.where(F.col("word") == F.lit(anchor)).select("vector").limit(2).collect()
    if not found:
        raise ValueError(f"anchor word {anchor!r} has no vector")
    return [float(x) for x in found[0]["vector"]]


def euclidean_to(vector: Column, target: list[float]) -> Column:
    """Euclidean distance between an array column and a fixed vector."""
    fixed = F.array(*[F.lit(float(x)) for x in target])
    squares = F.zip_with(vector, fixed, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))


def word_anchor_distance(vocabulary: DataFrame, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Distance of every vocabulary word to the anchor word."""
    target = anchor_vector(vocabulary, anchor)
    return vocabulary.select("word", euclidean_to(F.col("vector"), target).alias("distance"))


def _text_distances(lines: DataFrame, distances: DataFrame, *keys: str) -> DataFrame:
    """Smallest known-word distance per distinct category text, and per ``keys`` of ``distances``."""
    texts = lines.select(category_text(F.col("line")).alias("text")).where(F.col("text").isNotNull()).distinct()
    words = texts.select("text", F.explode(F.array_distinct(text_words(F.col("text")))).alias("word"))
    return words.join(distances, "word").groupBy("text", *keys).agg(F.min("distance").alias("min_distance"))


def line_concept_distance(lines: DataFrame, distances: DataFrame) -> DataFrame:
    """``lines`` with ``min_distance``, null when no word of the text is known.

    The per-text distances are written once as a table (one row per distinct
    category text), so Spark knows its size and broadcasts it where that pays.
    """
    spark = lines.sparkSession
    folder = write_parquet(_text_distances(lines, distances), new_run_folder(spark, "text_distances"))
    per_text = spark.read.parquet(folder)
    keyed = lines.withColumn("text", category_text(F.col("line")))
    return keyed.join(per_text, "text", "left").drop("text")


def concept_filter(lines: DataFrame, distances: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Lines whose category text lies strictly within ``threshold`` of the anchor."""
    scored = line_concept_distance(lines, distances)
    return scored.where(F.col("min_distance") < F.lit(float(threshold))).select("line_id", "line")


def concept_tags(lines: DataFrame, vectors: DataFrame, anchors: Sequence[str] = DEFAULT_ANCHORS,
                 threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``(line_id, anchor, distance)`` for every line and each anchor strictly within ``threshold`` of it.

    All anchors are measured in one pass over the distinct category texts.
    """
    spark = lines.sparkSession
    measured = F.array(*[
        F.struct(F.lit(a).alias("anchor"), euclidean_to(F.col("vector"), anchor_vector(vectors, a)).alias("distance"))
        for a in dict.fromkeys(anchors)])
    near = vectors.select("word", F.inline(measured)).where(F.col("distance") < F.lit(float(threshold)))
    folder = write_parquet(_text_distances(lines, near, "anchor"), new_run_folder(spark, "text_tags"))
    texts = lines.select("line_id", category_text(F.col("line")).alias("text"))
    return texts.join(spark.read.parquet(folder), "text").select("line_id", "anchor", F.col("min_distance").alias("distance"))


def near_words(distances: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Words strictly within ``threshold`` of the anchor."""
    return distances.where(F.col("distance") < F.lit(float(threshold))).select("word")


def lines_near(lines: DataFrame, near: DataFrame) -> DataFrame:
    """Lines with at least one category word in the table ``near(word)``.

    A line's result never depends on other lines, so this serves single
    batches of a stream as well as whole tables.
    """
    words = F.explode(F.array_distinct(text_words(category_text(F.col("line"))))).alias("word")
    found = lines.select("line_id", words).join(near, "word", "left_semi").select("line_id").distinct()
    return lines.join(found, "line_id", "left_semi")
