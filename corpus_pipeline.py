"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before has written, so a lost executor costs a
re-read at most.  Every run writes folders of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import line_templates, ngram_join, packing, passage_quality, toxicity
from marketlens.llm.columns import set_aside
from marketlens.llm.queries import BYTE_END, table, vocabulary
from marketlens.llm.staging import staged


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    model = passage_quality.fit(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    docs, restored = set_aside(docs, "text")
    return passage_quality.score(docs, model).where("quality >= 0.3").select(*restored)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = toxicity.fit(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    docs, restored = set_aside(docs, "text")
    return toxicity.score(docs, model).where("toxicity < 0.5").select(*restored)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    return line_templates.drop_recurring_lines(docs).drop("dropped_lines")


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id."""
    return ngram_join.drop_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token pieces with their places in the training sequences."""
    return packing.pack(staged(packing.token_pieces(docs, vocabulary("byte_bpe_50k.json"), BYTE_END), "pieces"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", keep_first_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
