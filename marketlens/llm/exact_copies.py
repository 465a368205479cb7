"""Exact duplicates by an exchange of compressed fingerprints instead of texts.

Each partition sends its texts' short hashes, sorted and Golomb-coded, to the
owners of the hash ranges.  An owner answers every partition with a bitmap: which
of its hashes occur more than once.  Only texts with such a hash, the suspects,
are shuffled, and their bytes decide.  A text that has no copy never leaves its
partition.

Texts are equal when they are identical after lower-casing A-Z; a NULL text is
equal to an empty one.  Of equal texts the row with the largest doc_id stays, a
NULL doc_id counting as the smallest; of rows that share that doc_id too, one
stays.  An empty table gives an empty result.  `docs` needs doc_id and text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.llm.encoding import text_batches
from marketlens.llm.repeats import find_repeats
from marketlens.llm.skew import join_counted
from marketlens.llm.staging import staged
from marketlens.llm.words import text_bytes

NO_KEY = -(2**63)


def normal_texts(texts: pa.Array) -> list[memoryview]:
    """The UTF-8 bytes of each text with A-Z in lower case."""
    raw, bounds = text_bytes(texts)
    data = memoryview(raw.tobytes().lower())
    return [data[i:j] for i, j in zip(bounds.tolist(), bounds[1:].tolist())]


def text_hashes(texts: list[memoryview]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts))


def _marked(docs: DataFrame, whole_rows: bool) -> DataFrame:
    """Every row with a number, its text's digest, and the text's bytes if it is a suspect; `whole_rows` adds all columns."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in text_batches(batches):
            yield text_hashes(normal_texts(batch.column("text")))

    repeats = find_repeats(docs.select("text"), hashes, docs.count())

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, single = TaskContext.get().partitionId(), 0, None
        for batch in text_batches(batches):
            single = repeats.single(part) if single is None else single
            texts = normal_texts(batch.column("text"))
            alone = repeats.alone(single, text_hashes(texts))
            columns = {
                "doc_id": batch.column("doc_id"), "number": (part << 40) + place + np.arange(len(texts)),
                "text_sha256": [hashlib.sha256(x).hexdigest() for x in texts],
                "suspect": pa.array([None if a else bytes(x) for a, x in zip(alone, texts)], pa.binary())}
            if whole_rows:
                columns["whole"] = batch.column("whole")
            place += len(texts)
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *[F.struct("*").alias("whole")] * whole_rows)
    schema = StructType.fromDDL("doc_id long, number long, text_sha256 string, suspect binary")
    if whole_rows:
        schema.add(rows.schema["whole"])
    return staged(rows.mapInArrow(mark, schema), "marked")


def _decided(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    marked = _marked(docs, whole_rows)
    groups = staged(
        marked.where("suspect IS NOT NULL").groupBy("suspect")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"),
             F.max_by("number", F.coalesce("doc_id", F.lit(NO_KEY))).alias("keeper"))
        .select(F.sha2("suspect", 256).alias("text_sha256"), "keep_id", "group_size", "keeper"), "groups")
    suspects = marked.where("suspect IS NOT NULL").drop("suspect")
    alone = marked.where("suspect IS NULL").drop("suspect").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long"), "keeper": F.col("number")})
    copied = join_counted(suspects, groups, "text_sha256", "group_size", marked.count())
    return alone.unionByName(copied).withColumn("kept", F.col("number") == F.col("keeper"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, keep_id, group_size, kept and the lower-cased text's SHA-256.

    Columns other than doc_id and text are neither read nor returned.
    """
    return _decided(docs.select("doc_id", "text")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that stay, with all their columns as they were."""
    return _decided(docs, whole_rows=True).where("kept").select("whole.*")
