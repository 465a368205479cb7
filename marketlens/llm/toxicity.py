"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and their beginnings, so that inflected and compound forms of a
word share terms.  The machine adds a weight for each term in a text and, for
each pair of terms, the product of their factors: a pair can count more, or
less, than its two terms do by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlens.llm.encoding import free_encoders, text_batches
from marketlens.llm.labelled import training_sample
from marketlens.llm.words import Words, mix, split_words, steps

# Bounds of the fit: labelled documents read, hash slots, and slots that get a weight.
SAMPLE_ROWS = 20_000
SLOTS = 1 << 20
TERMS = 1024
# A term must occur in so many documents of the sample.
LEAST_DOCUMENTS = 5
FACTORS = 4
PREFIXES = (4, 5, 6)
BATCH_BYTES = 2_000_000

_SALTS = steps(len(PREFIXES))


@dataclass
class FactorizationMachine:
    slots: np.ndarray    # hash slots of the terms, ascending
    bias: float
    weights: np.ndarray  # one a term
    factors: np.ndarray  # FACTORS a term

    def score(self, owner: np.ndarray, term: np.ndarray, count: int) -> np.ndarray:
        """Probability of each of `count` texts; term[i] is a distinct term of text owner[i]."""
        total = np.full(count, self.bias)
        total += np.bincount(owner, self.weights[term], count)
        for factor in self.factors.T:
            value = factor[term]
            total += (np.bincount(owner, value, count) ** 2 - np.bincount(owner, value * value, count)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def letters_only(words: Words) -> np.ndarray:
    """Each word's first byte that isn't ASCII punctuation, so that quotes and brackets don't hide its beginning."""
    raw, starts = words.raw, words.starts.copy()
    for _ in range(3):
        byte = raw[starts]
        punctuation = (byte < 128) & ~((byte >= 48) & (byte < 58)) & ~((byte | 32) >= 97) & (byte > 32)
        following = np.minimum(starts + 1, len(raw) - 1)
        starts = np.where(punctuation & (raw[following] > 32), following, starts)
    return starts


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash slot of every distinct pair of text and term."""
    words = split_words(texts)
    if not len(words.starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    hashes = [words.hashes]
    starts = letters_only(words)
    lower = np.where((words.raw >= 65) & (words.raw < 91), words.raw | 32, words.raw)
    padded = np.concatenate([lower, np.full(max(PREFIXES), 32, np.uint8)]).astype(np.uint64)
    beginning, alive = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for place in range(max(PREFIXES)):
        byte = padded[starts + place]
        alive &= byte > 32
        beginning = (beginning << np.uint64(8)) | np.where(alive, byte, 0)
        if place + 1 in PREFIXES:
            hashes.append(mix(beginning + _SALTS[PREFIXES.index(place + 1)]))
    slot = np.concatenate(hashes) & np.uint64(SLOTS - 1)
    pair = np.unique(np.tile(owner, len(hashes)).astype(np.uint64) * np.uint64(SLOTS) + slot)
    return np.divmod(pair.astype(np.int64), SLOTS)


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = SAMPLE_ROWS,
        rounds: int = 600, decay: float = 2e-5) -> FactorizationMachine:
    """Learn from at most `sample_rows` labelled documents outside the held-out fifth.

    Spark counts each slot's labelled documents; the TERMS slots that tell the
    classes apart best enter the machine, which is then fitted on this bounded
    sample.  Without labelled rows every text scores one half.
    """
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoders()
        for batch in text_batches(batches, BATCH_BYTES):
            owner, slot = terms(batch.column("text"))
            marks = batch.column("label").to_numpy(zero_copy_only=False)
            both = np.bincount(slot, minlength=SLOTS)
            marked = np.bincount(slot, marks[owner], SLOTS).astype(np.int64) if len(slot) else both
            seen = np.flatnonzero(both)
            yield pa.RecordBatch.from_pydict({"slot": seen, "documents": both[seen], "marked": marked[seen]})

    sample = training_sample(docs, labels, label, sample_rows)
    size = sample.agg(F.count(F.lit(1)), F.sum("label")).first()
    count, positive = size[0], size[1] or 0.0
    if not count or positive in (0, count):
        sure = 0.0 if not count else (8.0 if positive else -8.0)
        return FactorizationMachine(np.empty(0, np.int64), sure, np.empty(0), np.empty((0, FACTORS)))
    rate = positive / count
    here = F.col("documents")
    # Squared deviation from the expected number of marked documents, in standard deviations.
    strength = F.pow(F.col("marked") - here * rate, F.lit(2)) / (here * rate * (1 - rate))
    best = (sample.mapInArrow(slots, "slot long, documents long, marked long").groupBy("slot")
            .agg(F.sum("documents").alias("documents"), F.sum("marked").alias("marked"))
            .where(here >= LEAST_DOCUMENTS).orderBy(F.desc(strength), "slot").limit(TERMS))
    chosen = np.sort(np.array([r.slot for r in best.select("slot").collect()], np.int64))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BATCH_BYTES):
            owner, term = _known_terms(batch.column("text"), chosen)
            lists = np.split(term, np.searchsorted(owner, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"),
                                              pa.array(lists, pa.list_(pa.int64()))], ["doc_id", "label", "terms"])

    rows = sample.mapInArrow(known, "doc_id long, label double, terms array<long>").toPandas().sort_values("doc_id")
    return _train(chosen, rows, rounds, decay)


def _known_terms(texts: pa.Array, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    owner, slot = terms(texts)
    if not len(chosen):
        return owner[:0], slot[:0]
    place = np.minimum(np.searchsorted(chosen, slot), len(chosen) - 1)
    known = chosen[place] == slot
    return owner[known], place[known]


def _train(chosen: np.ndarray, rows: pd.DataFrame, rounds: int, decay: float) -> FactorizationMachine:
    """Adam on the mean logistic loss over all rows, with squared weights as penalty."""
    lengths = rows["terms"].map(len).to_numpy()
    x = np.zeros((len(rows), len(chosen)), np.float32)
    if lengths.sum():
        x[np.repeat(np.arange(len(rows)), lengths), np.concatenate(rows["terms"].to_numpy()).astype(np.int64)] = 1
    y = rows["label"].to_numpy(np.float32)
    rng = np.random.default_rng(7)
    values = [np.zeros(1, np.float32), np.zeros(len(chosen), np.float32),
              rng.normal(0, 0.01, (len(chosen), FACTORS)).astype(np.float32)]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    batch = 2048
    for turn in range(1, rounds + 1):
        at = rng.integers(0, len(y), min(batch, len(y)))
        part, (bias, weights, factors) = x[at], values
        sums = part @ factors
        total = bias + part @ weights + (sums ** 2 - part @ factors ** 2).sum(axis=1) / 2
        error = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - y[at]) / len(at)
        slopes = [error.sum(keepdims=True), part.T @ error + decay * weights,
                  part.T @ (error[:, None] * sums) - (part.T @ error)[:, None] * factors + decay * factors]
        for i, slope in enumerate(slopes):
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.999 * squares[i] + 0.001 * slope ** 2
            step = means[i] / (1 - 0.9 ** turn) / (np.sqrt(squares[i] / (1 - 0.999 ** turn)) + 1e-8)
            values[i] = values[i] - np.float32(0.05) * step
    return FactorizationMachine(chosen, float(values[0][0]), values[1].astype(float), values[2].astype(float))


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """All columns of `docs` with `toxicity`, the probability that the text is toxic.

    A NULL or empty text has no terms and gets the score of the bias alone.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoders()
        for batch in text_batches(batches, BATCH_BYTES):
            owner, term = _known_terms(batch.column("text"), model.slots)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.score(owner, term, batch.num_rows))], schema=batch.schema.append(
                    pa.field("toxicity", pa.float64())))

    docs = docs.drop("toxicity")
    return docs.mapInArrow(rate, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))
