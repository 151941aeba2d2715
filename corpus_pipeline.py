"""From raw documents to token ids: a corpus for language-model training in five stages.

Each stage takes what the one before kept and returns a DataFrame. ``run``
writes every stage's result as Parquet and reads it again, so a lost executor
never costs more than the work of one stage. A new run starts from the
documents. Every stage but the last returns the input's columns, whatever
their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import codeswitch, digest_index, mixing, simhash
from blotter.llm.queries import encode_and_check
from blotter.session import new_run_folder
from blotter.sources.tables import read_table

#: A text with a smaller share of words in any one language has no usable language.
MIN_LANGUAGE_SHARE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those in which no language prevails."""
    others = [c for c in docs.columns if c != "text"]
    packed = docs.select("text", F.struct(*others).alias("others"))
    found = codeswitch.identify_languages(packed, docs.where(~codeswitch.held_out(F.col("doc_id"))))
    known = (F.col("lang_pred") != codeswitch.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SHARE)
    return found.where(known).select(*(
        F.col(c) if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return digest_index.first_copies(docs, digest_index.open_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weight; those taken more than once are repeated."""
    return mixing.take(docs, weights=(5, 2, 1), max_repeats=3)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text by its piece ids."""
    return encode_and_check(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = new_run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        written = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
