"""The text operators over a folder of tables, each as ``query(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (alignment, codeswitch, digest_index, grid_codes, mixing, pieces, pitman_yor, prefix_forest,
                         repeated_spans, simhash)
from blotter.session import cut
from blotter.sources.tables import read_table

#: A merge-based vocabulary with byte fallback, in the folder of tokenizer files.
PIECE_MODEL = "piece_bpe_32k.model"
#: A byte-level vocabulary.
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return prefix_forest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    return encode_and_check(read_table(spark, folder, "documents").select("doc_id", "text"))


def encode_and_check(docs: DataFrame) -> DataFrame:
    """``docs`` with ``pieces``, ``exact`` and ``n_pieces`` in place of the text."""
    encoded = pieces.encode(docs, tokenizer_file(PIECE_MODEL)).drop("text", "n_pieces")
    return encoded.withColumn("n_pieces", F.coalesce(F.size("pieces"), F.lit(0)))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, by SimHash."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix in which sources weigh 5, 2, 1, repeating."""
    mixed = mixing.mix(read_table(spark, folder, "documents"), weights=(5, 2, 1), max_repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of the three quarters not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held = codeswitch.held_out(F.col("doc_id"))
    found = codeswitch.identify_languages(docs.select("doc_id", "text"), docs.where(~held))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay when equal texts are kept once, loaded into a fresh digest index."""
    return digest_index.deduplicate(read_table(spark, folder, "documents"), digest_index.open_index(spark))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    docs = read_table(spark, folder, "documents")
    return repeated_spans.remove_repeats(docs, window=20).select("doc_id", "n_words", "n_removed", "kept_sha256")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four bytes for every vector, what it loses, and what the vectors of its label lose together."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = grid_codes.compress(vectors)
    coded = cut(coded)
    per_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    code = F.lower(F.concat_ws("", F.transform("codes", lambda entry: F.lpad(F.hex(entry), 2, "0"))))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error",
        F.lit(grid_codes.codebooks_digest(codebooks)).alias("codebooks_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level tokens of every document line up with its pieces."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return alignment.align(docs, tokenizer_file(BYTE_LEVEL_TOKENIZER), tokenizer_file(PIECE_MODEL)).drop("text")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a language model that has not seen every seventh."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return pitman_yor.score(docs, ~held_out).withColumn("held_out", ~F.col("learned")).drop("learned")
