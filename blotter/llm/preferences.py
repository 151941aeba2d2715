"""Format pairs of conversations, one preferred to the other, for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a turn looks like: header, text, end.
HEADER, END = ("<|", "|>\n"), "<|end|>\n"
TRAINED_ROLE = "assistant"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(HEADER[0]), F.coalesce(turn["role"], F.lit("")), F.lit(HEADER[1]))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END))


def _completion(turns: Column) -> Column:
    """Pieces of text with a mask: ``learn`` is true for what the trained role says."""
    pieces = F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("learn")),
        F.struct(_body(t).alias("text"), F.coalesce(t["role"] == TRAINED_ROLE, F.lit(False)).alias("learn"))))
    return F.flatten(pieces)


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per pair: ``pair_id, prompt, prompt_turns, chosen, rejected``.

    Both inputs hold turns ``(pair_id, turn, role, text)``. The turns on which
    the two conversations agree from the start are rendered once, as the
    prompt. What follows on each side becomes a completion: an array of
    ``(text, learn)`` whose texts, joined, are the rest of the conversation.

    Turns are ordered by number, then role and text; a repeated row counts
    once. A null role or text is rendered as empty. A pair with only one side
    has no prompt and an empty completion on the other; equal sides are all
    prompt. Rows with a null pair_id belong to no pair and are left out.
    Other columns play no part.
    """
    turns = chosen.select("pair_id", "turn", "role", "text", F.lit(True).alias("good")).unionByName(
        rejected.select("pair_id", "turn", "role", "text", F.lit(False).alias("good"))).where("pair_id is not null")
    row = F.struct("turn", "role", "text")
    pairs = turns.groupBy("pair_id").agg(F.sort_array(F.collect_set(F.when(F.col("good"), row))).alias("chosen"),
                                         F.sort_array(F.collect_set(F.when(~F.col("good"), row))).alias("rejected"))
    agrees = F.zip_with("chosen", "rejected", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])
                        & a.isNotNull() & b.isNotNull())
    parting = F.array_position(agrees, F.lit(False)).cast("int")
    pairs = pairs.withColumn("prompt_turns", F.when(parting > 0, parting - 1).otherwise(F.size("chosen")))
    prompt = F.transform(F.slice("chosen", 1, F.col("prompt_turns")), lambda t: F.concat(_header(t), _body(t)))
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.size(side))  # from the turn where they part
    return pairs.select("pair_id", F.concat_ws("", prompt).alias("prompt"), "prompt_turns",
                        _completion(rest("chosen")).alias("chosen"), _completion(rest("rejected")).alias("rejected"))
