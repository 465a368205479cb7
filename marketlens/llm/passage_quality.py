"""Text quality by multiple-instance learning with gated attention.

A text is a bag of passages of 50 words.  Each passage is described by the
shares of its kinds of characters, by its word lengths and by how much of it
the text has said before.  Only texts have labels: the model learns from them
how much attention each passage deserves, and scores the weighted mean of the
encoded passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlens.llm.encoding import free_encoders, text_batches
from marketlens.llm.labelled import training_sample
from marketlens.llm.words import mix, split_words

PASSAGE_WORDS = 50
HIDDEN = 16
# Bound of the fit: labelled documents read.
SAMPLE_ROWS = 8_000
BATCH_BYTES = 2_000_000

# Kinds of bytes: each ASCII punctuation mark by itself, digits, upper and lower case,
# blanks, line breaks, other controls, and characters beyond ASCII.
_PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]
_KIND = np.zeros(256, np.int64)
_KIND[_PUNCTUATION] = np.arange(1, len(_PUNCTUATION) + 1)
_DIGIT, _UPPER, _LOWER, _BLANK, _LINE, _WIDE = range(len(_PUNCTUATION) + 1, len(_PUNCTUATION) + 7)
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[32], _KIND[10], _KIND[128:] = \
    _DIGIT, _UPPER, _LOWER, _BLANK, _LINE, _WIDE
KINDS = _WIDE + 1
FEATURES = KINDS + 5


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of features a passage, and the number of each text's first passage (and of all).

    A text without words is one passage of zeros.
    """
    words = split_words(texts)
    counts = np.diff(words.first)
    bags = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(bags)])
    rows = np.zeros((first[-1], FEATURES))
    if not len(words.starts):
        return rows, first
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(owner)) - words.first[owner]
    passage = first[owner] + place // PASSAGE_WORDS
    sizes = np.bincount(passage, minlength=len(rows))
    # Bytes before the first word belong to the first passage.
    of_byte = np.repeat(np.concatenate([passage[:1], passage]), np.diff(words.starts, prepend=0, append=len(words.raw)))
    kinds = np.bincount(of_byte * KINDS + _KIND[words.raw], minlength=len(rows) * KINDS).reshape(-1, KINDS)
    length = np.maximum(kinds.sum(axis=1), 1)
    rows[:, :KINDS] = np.sqrt(kinds / length[:, None])
    full = np.maximum(sizes, 1)
    rows[:, KINDS] = np.log1p(length / full)
    rows[:, KINDS + 1] = sizes / PASSAGE_WORDS
    rows[:, KINDS + 2] = np.log1p(counts)[np.searchsorted(first, np.arange(len(rows)), "right") - 1]
    # Words, and sequences of three words, that the text has had before.
    triple = words.hashes.copy()
    triple[2:] = mix(words.hashes[2:] + mix(words.hashes[1:-1] + mix(words.hashes[:-2])))
    salt = mix(owner.astype(np.uint64) + np.uint64(1))
    for column, hashes in ((KINDS + 3, words.hashes), (KINDS + 4, triple)):
        keys = hashes ^ salt
        order = np.argsort(keys, kind="stable")
        again = np.zeros(len(keys))
        again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        rows[:, column] = np.bincount(passage, again, len(rows)) / full
    return rows, first


@dataclass
class AttentionModel:
    """Scaling of the features, the passage encoder, both halves of the gate, its weights and the final layer."""
    center: np.ndarray
    scale: np.ndarray
    encode: np.ndarray
    gate_tanh: np.ndarray
    gate_sigmoid: np.ndarray
    attend: np.ndarray
    final: np.ndarray
    bias: float

    def score(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability that each text is good; a text's passages lie between two entries of `first`."""
        return _sigmoid(_forward(self.__dict__, _scaled(rows, self.center, self.scale), first)["total"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _scaled(rows: np.ndarray, center: np.ndarray, scale: np.ndarray) -> np.ndarray:
    x = np.clip((rows - center) / scale, -8, 8)
    return np.concatenate([x, np.ones((len(x), 1))], axis=1)


def _forward(p: dict, x: np.ndarray, first: np.ndarray) -> dict:
    hidden, left, right = np.tanh(x @ p["encode"]), np.tanh(x @ p["gate_tanh"]), _sigmoid(x @ p["gate_sigmoid"])
    raw = np.clip((left * right) @ p["attend"], -30, 30)
    bags = np.diff(first)
    power = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first[:-1]), bags))
    share = power / np.repeat(np.add.reduceat(power, first[:-1]), bags)
    pooled = np.add.reduceat(share[:, None] * hidden, first[:-1])
    return {"hidden": hidden, "left": left, "right": right, "share": share, "pooled": pooled,
            "total": pooled @ p["final"] + p["bias"]}


def _slopes(p: dict, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict:
    """Gradients of the mean logistic loss."""
    f, bags = _forward(p, x, first), np.diff(first)
    error = (_sigmoid(f["total"]) - y) / len(y)
    pooled = np.repeat(error[:, None] * p["final"], bags, axis=0)
    hidden = f["share"][:, None] * pooled
    pull = (pooled * f["hidden"]).sum(axis=1)
    raw = f["share"] * (pull - np.repeat(np.add.reduceat(f["share"] * pull, first[:-1]), bags))
    gate = raw[:, None] * p["attend"]
    return {"encode": x.T @ (hidden * (1 - f["hidden"] ** 2)),
            "gate_tanh": x.T @ (gate * f["right"] * (1 - f["left"] ** 2)),
            "gate_sigmoid": x.T @ (gate * f["left"] * f["right"] * (1 - f["right"])),
            "attend": (f["left"] * f["right"]).T @ raw, "final": f["pooled"].T @ error, "bias": error.sum()}


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS,
        turns: int = 1500, decay: float = 1e-5) -> AttentionModel:
    """Learn from at most `sample_rows` labelled documents outside the held-out fifth.

    The executors describe the passages of whole texts; the fit runs on this
    bounded sample.  Without labelled rows every text scores one half.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoders()
        for batch in text_batches(batches, BATCH_BYTES):
            rows, first = passages(batch.column("text"))
            bags = [rows[i:j].astype(np.float32).tobytes() for i, j in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"),
                                              pa.array(bags, pa.binary())], ["doc_id", "label", "passages"])

    sample = training_sample(docs, labels, label, sample_rows)
    found = sample.mapInArrow(describe, "doc_id long, label double, passages binary").toPandas().sort_values("doc_id")
    rng = np.random.default_rng(11)
    sizes = {"encode": (FEATURES + 1, HIDDEN), "gate_tanh": (FEATURES + 1, HIDDEN),
             "gate_sigmoid": (FEATURES + 1, HIDDEN), "attend": (HIDDEN,), "final": (HIDDEN,)}
    p = {name: rng.normal(0, 0.1, size) for name, size in sizes.items()} | {"bias": np.float64(0)}
    if not len(found):
        return AttentionModel(np.zeros(FEATURES), np.ones(FEATURES), **(p | {"final": np.zeros(HIDDEN)}))
    bags = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in found["passages"]]
    y, every = found["label"].to_numpy(), np.concatenate(bags)
    center, scale = every.mean(axis=0).astype(float), every.std(axis=0).astype(float) + 0.01
    means, squares = {k: 0.0 for k in p}, {k: 0.0 for k in p}
    for turn in range(1, turns + 1):
        at = rng.integers(0, len(y), 64)
        x = _scaled(np.concatenate([bags[i] for i in at]), center, scale)
        slopes = _slopes(p, x, np.concatenate([[0], np.cumsum([len(bags[i]) for i in at])]), y[at])
        for k, slope in slopes.items():
            slope = slope + decay * p[k]
            means[k] = 0.9 * means[k] + 0.1 * slope
            squares[k] = 0.999 * squares[k] + 0.001 * slope ** 2
            p[k] = p[k] - 0.01 * means[k] / (1 - 0.9 ** turn) / (np.sqrt(squares[k] / (1 - 0.999 ** turn)) + 1e-8)
    return AttentionModel(center, scale, **p)


def score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """All columns of `docs` with `quality`, the probability that the text is good.

    A NULL or empty text is judged as one passage without characters.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoders()
        for batch in text_batches(batches, BATCH_BYTES):
            rows = model.score(*passages(batch.column("text"))) if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows)],
                                             schema=batch.schema.append(pa.field("quality", pa.float64())))

    docs = docs.drop("quality")
    return docs.mapInArrow(rate, StructType([*docs.schema.fields, StructField("quality", DoubleType())]))
