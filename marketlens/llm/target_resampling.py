"""Draws the documents whose words look most like those of a target collection.

Every run of consecutive words is hashed into a bucket.  A bucket's gain is the
log of how much more common it is in the target than in the documents, and a
document's weight is the mean gain of its runs.  Adding Gumbel noise and taking
the highest scores draws without replacement, in proportion to the weights'
exponentials.

A batch of texts is joined with a separator that no word holds, so that one
regular expression finds the words of all of them; runs that reach over the
border of two texts are masked before they are counted.  Words are runs of
digits, letters a-z (A-Z counts as a-z) and all characters beyond ASCII.

A NULL or empty text has no words: weight 0, never drawn.  Rows with the same
doc_id share the noise and are drawn each by itself; a NULL doc_id counts as an
empty one in the noise and comes first among equal scores.  An empty table gives
an empty result, an empty target gives weights against no counts.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.llm.encoding import text_batches
from marketlens.llm.staging import staged
from marketlens.llm.words import text_bytes

# In UTF-8, every byte of a character beyond ASCII is 0x80 or more, and no text holds 0xFF.
WORD = re.compile(rb"[0-9a-z\x80-\xf7]+|\xff")
SEPARATOR = 0xFF


@dataclass(frozen=True)
class Draw:
    """Settings of a draw."""

    longest_run: int = 1      # runs of 1 to so many words are features
    buckets: int = 10_000
    percent: int = 10         # of the documents with enough words
    least_words: int = 20
    seed: int = 2024


def found_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, each with a space after it, and the place of each word's text."""
    raw, bounds = text_bytes(texts)
    found = pa.array(WORD.findall(np.insert(raw, bounds[1:], SEPARATOR).tobytes().lower()), pa.large_binary())
    nothing, space, border = (pa.scalar(x, pa.large_binary()) for x in (b"", b" ", bytes([SEPARATOR])))
    is_end = pc.equal(found, border)
    ends = np.flatnonzero(is_end.to_numpy(zero_copy_only=False))
    words = pc.binary_join_element_wise(found.filter(pc.invert(is_end)), nothing, space)
    return words, np.searchsorted(ends - np.arange(len(ends)), np.arange(len(words)), "right")


def run_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The owner (place of its text) and bucket of every run of words, and each text's number of words."""
    words, owner = found_words(texts)
    _, offsets, data = words.buffers()
    starts = np.frombuffer(offsets, np.int64)[:len(words) + 1]
    owners, found = [], []
    for length in range(1, longest + 1):
        for first in range(min(length, max(0, len(words) - length + 1))):
            # Runs of one length that begin a whole number of runs apart don't overlap and make one array.
            last = np.arange(first + length - 1, len(words), length)
            edges = np.append(starts[first], starts[last + 1])
            runs = pa.Array.from_buffers(pa.large_binary(), len(last), [None, pa.py_buffer(edges), data])
            coded = runs.dictionary_encode()
            codes = np.array([zlib.crc32(x[:-1]) % buckets for x in coded.dictionary.to_pylist()], np.int64)
            inside = owner[last - length + 1] == owner[last]
            owners.append(owner[last][inside])
            found.append(codes[coded.indices.to_numpy()][inside])
    none = np.empty(0, np.int64)
    return np.concatenate([none, *owners]), np.concatenate([none, *found]), np.bincount(owner, minlength=len(texts))


def bucket_counts(docs: DataFrame, draw: Draw) -> np.ndarray:
    """How many runs of all texts fall into each bucket; only one row a bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(draw.buckets, np.int64)
        for batch in text_batches(batches):
            _, found, _ = run_buckets(batch.column("text"), draw.longest_run, draw.buckets)
            total += np.bincount(found, minlength=draw.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "runs": total[used]})

    rows = docs.select("text").mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs")).collect()
    counts = np.zeros(draw.buckets, np.int64)
    for bucket, runs in rows:
        counts[bucket] = runs
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of the two shares, each count raised by one, rounded down."""
    s, t, whole_s, whole_t = source + 1.0, target + 1.0, float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log(a * whole_s / (b * whole_t))) for a, b in zip(t, s)], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """1000 times a Gumbel variate that follows from the key, rounded down."""
    text = f"{seed}:{'' if doc_id is None else doc_id}"
    share = (int(hashlib.sha256(text.encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
    return math.floor(-1000 * math.log(-math.log(share)))


def _scored(docs: DataFrame, gains: np.ndarray, draw: Draw, whole_rows: bool) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            owner, found, words = run_buckets(batch.column("text"), draw.longest_run, draw.buckets)
            runs = np.bincount(owner, minlength=batch.num_rows)
            before = np.concatenate([[0], np.cumsum(gains[found[np.argsort(owner, kind="stable")]])])
            ends = np.cumsum(runs)
            weight = (before[ends] - before[ends - runs]) // np.maximum(runs, 1)
            keys = batch.column("doc_id")
            columns = {"doc_id": keys, "n_features": runs, "weight": weight,
                       "score": weight + np.array([noise(x, draw.seed) for x in keys.to_pylist()], np.int64),
                       "eligible": words >= draw.least_words}
            if whole_rows:
                columns["whole"] = batch.column("whole")
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *[F.struct("*").alias("whole")] * whole_rows)
    schema = StructType.fromDDL("doc_id long, n_features long, weight long, score long, eligible boolean")
    if whole_rows:
        schema.add(rows.schema["whole"])
    return rows.mapInArrow(score, schema)


def _ranked(docs: DataFrame, target: DataFrame, draw: Draw, whole_rows: bool = False) -> DataFrame:
    """Scores with each drawn row's rank.

    The rows are sorted by range over all partitions; a row's rank is its place
    in its partition after the rows of the partitions before.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            numbers = pa.array(np.arange(place + 1, place + batch.num_rows + 1))
            place += batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(batch.num_rows, part)), numbers], names)

    gains = bucket_gains(bucket_counts(docs, draw), bucket_counts(target, draw))
    scored = staged(_scored(docs, gains, draw, whole_rows), "scores")
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id")]
    schema = StructType([*scored.schema.fields]).add("part", "long").add("place", "long")
    names = schema.names
    placed = staged(scored.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(number, schema), "ranks")
    sizes = sorted(placed.groupBy("part").agg(F.count("*"), F.count_if("eligible")).collect())  # one row a partition
    before = np.cumsum([0, *(n for _, n, _ in sizes)]).tolist()
    drawn = sum(n for _, _, n in sizes) * draw.percent // 100
    starts = docs.sparkSession.createDataFrame([(p, b) for (p, _, _), b in zip(sizes, before)], "part long, before long")
    rank = F.col("before") + F.col("place")
    return placed.join(F.broadcast(starts), "part").withColumn("rank", F.when(F.col("eligible") & (rank <= drawn), rank))


def draw_scores(docs: DataFrame, target: DataFrame, draw: Draw = Draw()) -> DataFrame:
    """Per row of `docs`: doc_id, n_features, weight, score and rank, which is NULL for rows that aren't drawn.

    Columns other than doc_id and text are neither read nor returned.
    """
    return _ranked(docs.select("doc_id", "text"), target, draw).select("doc_id", "n_features", "weight", "score", "rank")


def draw_documents(docs: DataFrame, target: DataFrame, draw: Draw = Draw()) -> DataFrame:
    """The drawn rows of `docs` with all their columns as they were."""
    return _ranked(docs, target, draw, whole_rows=True).where("rank IS NOT NULL").select("whole.*")
