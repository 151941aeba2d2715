"""Find known words close to given ones, by way of an index of letter pairs, and suggest them.

An edit changes at most two of a word's letter pairs, its start and end
included. Words within a few edits of each other therefore share most of
their pairs, so only words that meet in the index often enough are compared.
Words without a pair in common can still be close if both are short; those are
compared directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import cut

#: Words must be nearer than this.
FAR = 5


def words_in(text: Column) -> Column:
    """The lower-case words of a text cut at single spaces; null has none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), " "), lambda w: w != "")


def _words_of(fields: dict[str, str]) -> Column:
    """All words of the columns that ``fields`` names, each with its field and its place there."""
    def of(field: str) -> Column:
        return F.transform(words_in(F.col(fields[field])), lambda w, i: F.struct(
            F.lit(field).alias("field"), (i + 1).cast("int").alias("position"), w.alias("word")))

    return F.concat(*map(of, fields))


def known_words(rows: DataFrame, fields: dict[str, str]) -> DataFrame:
    """``(field, known, n)``: how often each word occurs in the columns that ``fields`` names."""
    words = F.explode(_words_of(fields)).alias("w")
    return rows.select(words).groupBy("w.field", F.col("w.word").alias("known")).agg(F.count("*").alias("n"))


def letter_pairs(words: DataFrame, word: str) -> DataFrame:
    """``words`` with a row per distinct pair of neighbouring letters in ``word``, and how often it comes there."""
    padded = F.concat(F.lit("\u0002"), F.col(word), F.lit("\u0003"))
    pairs = F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda i: F.substr(padded, i, F.lit(2)))
    return words.select("*", F.explode(pairs).alias("letters")).groupBy(*words.columns, "letters").agg(
        F.count("*").alias(f"in_{word}"))


def near_words(words: DataFrame, known: DataFrame, far: int = FAR) -> DataFrame:
    """``(field, word, known, distance)`` for all pairs of a field that are nearer than ``far`` edits.

    ``words(field, word)`` and ``known(field, known)`` hold each word once.
    """
    most = far - 1
    # Two words of fewer letters may be near and share no pair.
    short = 2 * most - 1
    longer = F.greatest(F.length("word"), F.length("known"))
    similar_length = F.abs(F.length("word") - F.length("known")) <= most
    index, asked = letter_pairs(known.select("field", "known"), "known"), letter_pairs(words.select("field", "word"), "word")
    # A word of n letters has n + 1 pairs, and each edit spoils two at most.
    meeting = asked.join(index, ["field", "letters"]).where(similar_length & (longer > short)).groupBy(
        "field", "word", "known").agg(F.sum(F.least("in_word", "in_known")).alias("shared")).where(
        F.col("shared") >= longer + 1 - 2 * most)
    both_short = words.where(F.length("word") <= short).join(known.where(F.length("known") <= short), "field").where(similar_length)
    pairs = meeting.select("field", "word", "known").unionByName(both_short.select("field", "word", "known"))
    return pairs.withColumn("distance", F.levenshtein("word", "known", most)).where("distance >= 0")


def suggest(requests: DataFrame, rows: DataFrame, fields: dict[str, str]) -> DataFrame:
    """A row per request word that its field does not know, with the word that was probably meant.

    ``fields`` maps each text column of ``requests`` to the column of ``rows``
    that holds its known words. Returns ``request_id, field, position, word,
    suggestion, distance``; the last two are null where nothing is near.
    """
    known = cut(known_words(rows, fields))
    words = _words_of({field: field for field in fields})
    asked = requests.select("request_id", F.explode(words).alias("w")).select("request_id", "w.*")
    unknown = cut(asked.join(known.withColumnRenamed("known", "word"), ["field", "word"], "left_anti"))
    near = near_words(unknown.select("field", "word").distinct(), known.select("field", "known")).join(known, ["field", "known"])
    # Ties go to the commoner word, then to the first in code point order.
    best = near.groupBy("field", "word").agg(F.min(F.struct("distance", -F.col("n"), "known")).alias("best"))
    return unknown.join(best, ["field", "word"], "left").select(
        "request_id", "field", "position", "word", F.col("best.known").alias("suggestion"),
        F.col("best.distance").cast("int").alias("distance"))
