"""Text fingerprints from locally consistent parsing.

A text is cut into short phrases at places that depend on a few neighbouring
symbols only: deterministic coin tossing gives each symbol a small label that
differs from its neighbour's, and a phrase begins at every label larger than
both neighbours.  Phrases get names from their contents, and the names are
parsed in the same way, level by level.  Equal substrings therefore share all
phrases but those near their ends, wherever they stand.  The fingerprint keeps
the smallest phrase name of each of 64 classes, so that the share of equal
entries estimates the share of phrases in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.encoding import text_batches
from marketlens.llm.staging import staged
from marketlens.llm.words import mix, run_hashes, steps

CLASSES = 64
LEVELS = 6
# Phrases of the first levels span a few letters and recur in unrelated texts.
FIRST_LEVEL = 3
BATCH_BYTES = 2_000_000

COMPARED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, " \
           "near_edited double, near_next double"

_SALTS = steps(LEVELS + 1)
_LEFT, _HERE = np.divmod(np.arange(1 << 14), 1 << 7)
_DIFFER = _LEFT ^ _HERE
_LOWEST = np.bitwise_count(((_DIFFER & -_DIFFER) - 1).astype(np.uint32)).astype(np.int64)
# The next label of a symbol labelled b after one labelled a stands at 128 a + b.
_RELABEL = np.where(_DIFFER == 0, 0, 2 * _LOWEST + (_HERE >> np.minimum(_LOWEST, 7) & 1)).astype(np.uint8)


def phrase_starts(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Places where phrases begin; `first` marks the first symbol of each text."""
    left = np.empty_like(names)
    left[1:] = names[:-1]
    left[first] = ~names[first]
    differ = names ^ left
    low = differ & (~differ + np.uint64(1))
    label = (2 * np.bitwise_count(low - np.uint64(1)) + ((names & low) != 0)).astype(np.uint8)
    for _ in range(3):  # 128 labels become 14, then 8, then 6
        before = np.empty_like(label)
        before[1:] = label[:-1]
        before[first] = label[first] ^ 1
        label = _RELABEL[before.astype(np.uint16) * 128 + label]
    peak = np.zeros(len(label), bool)
    peak[1:-1] = (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:])
    peak[first] = True
    return np.flatnonzero(peak)


def sketches(texts: list[str]) -> np.ndarray:
    """One row of 64 16-bit entries a text; 0 stands for a class without phrases (all of them if the text is empty)."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    rows = np.full((len(texts), CLASSES), np.iinfo(np.uint64).max, np.uint64)
    if lengths.sum():
        symbols = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
        names, owner = mix(symbols.astype(np.uint64) + _SALTS[0]), np.repeat(np.arange(len(texts)), lengths)
        flat = rows.reshape(-1)
        for level in range(1, LEVELS + 1):
            # Equal neighbours become one symbol, so that labels of neighbours always differ.
            start = np.ones(len(names), bool)
            start[1:] = (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])
            at = np.flatnonzero(start)
            repeats = np.diff(at, append=len(names)).astype(np.uint64)
            names, owner = np.where(repeats > 1, mix(names[at] + repeats), names[at]), owner[at]
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            begins = phrase_starts(names, first)
            names, owner = run_hashes(names + _SALTS[level], begins), owner[begins]
            if level >= FIRST_LEVEL:
                np.minimum.at(flat, owner * CLASSES + (names >> np.uint64(58)).astype(np.int64), names << np.uint64(6))
    empty = rows == np.iinfo(np.uint64).max
    return np.where(empty, 0, (rows % np.uint64(65521) + np.uint64(1))).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal entries among the classes that either sketch fills; two empty ones are alike."""
    filled = ((a > 0) | (b > 0)).sum(axis=-1)
    return np.where(filled == 0, 1.0, ((a == b) & (a > 0)).sum(axis=-1) / np.maximum(filled, 1))


def _hex(rows: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in rows.astype(">u2")]


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every text; NULL counts as empty, repeated rows repeat."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BATCH_BYTES):
            rows = sketches([x or "" for x in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_hex(rows))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, fingerprint string")


def _compared(doc_ids: list, texts: list[str], following: list[str], own: np.ndarray, after: np.ndarray) -> dict:
    edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, following)]
    changed = sketches(edited)
    return {"doc_id": pa.array(doc_ids, pa.int64()), "n_chars": pa.array(map(len, texts), pa.int64()),
            "edited_sha256": [hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in edited],
            "fingerprint": _hex(own), "edited_fingerprint": _hex(changed), "near_edited": likeness(own, changed),
            "near_next": likeness(own, after)}


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Each text's fingerprint beside that of an edited copy and that of the next text.

    The next text is that of the next smaller doc_id, and the largest one after
    the smallest; a NULL doc_id comes last and rows with equal doc_id go by
    their text's hash.  The edited copy has its second half (rounded down) replaced by the
    beginning of the next text.  The text is shuffled once, by range of doc_id;
    only the first and last text of each range are kept aside to be paired with
    those of its neighbours.  A single row is its own next.
    """
    schema = f"{COMPARED}, part int, place string, text string"

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), None

        def aside(doc_id, text: str, place: str) -> pa.RecordBatch:
            row = {"doc_id": doc_id, "part": part, "place": place, "text": text}
            return pa.RecordBatch.from_pylist([row], schema=shape)

        for batch in text_batches(batches, BATCH_BYTES):
            ids, texts = batch.column("doc_id").to_pylist(), [x or "" for x in batch.column("text").to_pylist()]
            if held is None:
                yield aside(None, texts[0], "head")
            else:
                ids, texts = [held[0], *ids], [held[1], *texts]
            held = ids[-1], texts[-1]
            if len(ids) > 1:
                rows = sketches(texts)
                found = _compared(ids[:-1], texts[:-1], texts[1:], rows[:-1], rows[1:])
                for name in ("part", "place", "text"):
                    found[name] = pa.nulls(len(ids) - 1, shape.field(name).type)
                yield pa.RecordBatch.from_pydict(found, schema=shape)
        if held is not None:
            yield aside(*held, "tail")

    def join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, following = (batch.column(c).to_pylist() for c in ("doc_id", "text", "following"))
            yield pa.RecordBatch.from_pydict(_compared(ids, texts, following, sketches(texts), sketches(following)))

    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64()}
    shape = pa.schema([(name, types[kind]) for name, kind in (x.split() for x in schema.split(", "))])
    # The driver samples the keys of a range split, so they hold the text's hash and not the text.
    order = F.desc("doc_id"), F.xxhash64("text")
    ordered = docs.select(F.col("doc_id").cast("long"), "text") \
        .repartitionByRange(*order).sortWithinPartitions(*order, "text")
    rows = staged(ordered.mapInArrow(walk, schema), "fingerprints")
    ends = rows.where("place = 'head'")
    # One row a range: which range comes next, and the first one after the last.
    turn = Window.orderBy("part")
    parts = ends.select("part", F.lead("part").over(turn).alias("next"), F.first("part").over(turn).alias("start")) \
        .select("part", F.coalesce("next", "start").alias("next"))
    heads = ends.select(F.col("part").alias("next"), F.col("text").alias("following"))
    tails = rows.where("place = 'tail'").select("doc_id", "text", "part").join(parts, "part").join(heads, "next")
    return rows.where("place IS NULL").select(*(x.split()[0] for x in COMPARED.split(", "))).unionByName(
        tails.select("doc_id", "text", "following").mapInArrow(join_ends, COMPARED))
