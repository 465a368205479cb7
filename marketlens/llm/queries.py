"""The corpus operators over a folder of tables, with production parameters.

Each function reads `documents`, `labels`, `benchmark`, `pages` or `embeddings` from a
folder, runs one operator over the whole table and returns one row per document,
piece, page or search hit.  Vocabulary files are looked up in the folder that
TOKENIZER_DIR names unless another one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    exact_copies, fingerprints, line_templates, neighbours, ngram_join, packing, passage_quality, pieces, target_resampling,
    token_alignment, token_frames, toxicity, url_filters,
)
from marketlens.llm.labelled import is_held_out
from marketlens.llm.staging import staged
from marketlens.session import scratch_path

WORD_END, BYTE_END = 2, 0


def vocabulary(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token id files of all documents, read back: each document's place, length and checksum."""
    out = scratch_path(spark, "tokens")
    token_frames.write_tokens(table(spark, folder, "documents"), out, vocabulary("word_bpe_49k.json"), WORD_END)
    return token_frames.token_index(spark, out)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), BYTE_END,
                                  batch_bytes=8_000_000, words=600_000)
    return packing.pack(staged(pieces, "pieces"))


def run_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy's and the next document's."""
    return fingerprints.compare_with_next(table(spark, folder, "documents"))


def judged(scored: DataFrame, score: str, threshold: float) -> DataFrame:
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col(score).alias("score"),
                         (F.col(score) >= threshold).cast("int").alias("predicted"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled ones outside the held-out fifth."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    return judged(toxicity.score(docs.select("doc_id", "text"), model), "toxicity", 0.5)


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model of the labelled ones outside the held-out fifth."""
    docs = table(spark, folder, "documents")
    model = passage_quality.fit(docs, table(spark, folder, "labels"))
    return judged(passage_quality.score(docs.select("doc_id", "text"), model), "quality", 0.3)


PAGE_RULES = [
    url_filters.Rule("allow", "org"), url_filters.Rule("block", "example.org", "/es/"),
    url_filters.Rule("block", "example.org", "/en/1"), url_filters.Rule("allow", "com", "/fr/"),
    url_filters.Rule("block", "com", "/de/"),
]


def run_url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Every page allowed or blocked, by rule or by its host's place in the link graph."""
    return url_filters.judge_pages(table(spark, folder, "pages"), PAGE_RULES)


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(table(spark, folder, "documents").select("doc_id", "text"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"))


def run_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def run_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again: ids, their checksum and the decoded text's."""
    model = vocabulary("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(table(spark, folder, "documents"), model)
    return pieces.decode_pieces(encoded, model).select(
        "doc_id", "n_ids", "ids_crc32", F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of every document line up, and how usual its links are."""
    return token_alignment.compare_tokenizers(
        table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the exact copy that stays."""
    return exact_copies.mark_copies(table(spark, folder, "documents"))


def run_target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark's words, and its rank if it is among the tenth drawn."""
    return target_resampling.draw_scores(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
