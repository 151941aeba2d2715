"""Read a word-vector text file: a word and its numbers per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import DECIMAL_PATTERN, split_dropping_trailing
from blotter.operators.dedup import keep_last

# Dimensions of the word vectors.
VECTOR_DIMENSIONS = 50


def word_vectors(lines: DataFrame, dimensions: int = VECTOR_DIMENSIONS) -> DataFrame:
    """``(word, vector array<double>, line_no)`` from ``(line_no, line)``.

    Lines are split at single spaces with trailing empty pieces dropped;
    lines that are not a word followed by exactly ``dimensions`` decimal
    numbers are skipped. A word listed twice keeps its last line. Words are
    compared exactly, so capitalised variants stay separate words.
    """
    pieces = split_dropping_trailing(F.col("line"), " ")
    numbers = F.slice(pieces, 2, dimensions)
    well_formed = (F.size(pieces) == F.lit(dimensions + 1)) & F.forall(
        numbers, lambda x: x.rlike(DECIMAL_PATTERN)
    )
    parsed = lines.where(well_formed).select(
        F.get(pieces, F.lit(0)).alias("word"),
        F.transform(numbers, lambda x: x.cast("double")).alias("vector"),
        "line_no",
    )
    return keep_last(parsed, ["word"], ["line_no"])
