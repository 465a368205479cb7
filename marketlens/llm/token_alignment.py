"""Alignment of two tokenizers' ids over the same texts.

Both tokenizers encode each whole text.  Where both end a token and both go on
with one that begins with a space, the text is cut into windows: short pairs of
id tuples that recur all over a corpus.  Each distinct window is aligned once and
remembered.  Within a window, every place where both end a token closes a group,
and two tokens are linked if they share a byte.

The first tokenizer is byte-level (a file of the tokenizers library) and reads a
space and the text; the second is a SentencePiece model, which puts that space
there itself.  Special tokens' strings are plain text.  A text that is NULL or
empty, or whose tokens' bytes don't make up the space and the text (the model
reads "▁" as a space), counts as having no tokens.  Rows with the same doc_id are
aligned each by itself; an empty table gives an empty result.  Columns other than
doc_id and text are neither read nor returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.encoding import WordEncoder, text_batches
from marketlens.llm.pieces import piece_encoder
from marketlens.llm.skew import join_counted
from marketlens.llm.staging import staged
from marketlens.llm.words import text_bytes

# Aligned windows kept between batches, and the links in them; beyond either the store starts anew.
WINDOWS, WINDOW_LINKS = 200_000, 4_000_000
BATCH_BYTES = 2_000_000
# Distinct id pairs that may be broadcast (about 40 MB); a larger table is joined by shuffle.
BROADCAST_PAIRS = 1_000_000
# Stands between the two sides of a window.
MARK = 0xFFFFFFFF
# What follows an id: another of its side, the other side, another group, or the next window.
AFTER = ",|;\n"
ALIGNED = ("number long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, "
           "pairs array<long>, times array<long>")


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, are written as U+0100 onwards.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def flat(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class Vocabulary:
    """The bytes behind each id."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(x) for x in tokens], np.int64)
        self.places = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.spaced = np.array([x.startswith(b" ") for x in tokens])

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.bytes[flat(self.places[ids], self.sizes[ids])]


class Aligner:
    """Aligns batches of texts, remembering each distinct window."""

    def __init__(self, byte_level: str, piece_model: str):
        self.first, self.second = WordEncoder(byte_level), piece_encoder(piece_model)
        self.first.tokenizer.encode_special_tokens = True
        self.first.special = []
        characters = byte_characters()
        names = self.first.tokenizer.get_vocab(with_added_tokens=False)
        tokens = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            tokens[i] = bytes(characters[c] for c in name if c in characters)
        self.a = Vocabulary(tokens)
        pieces = np.split(self.second.bytes, self.second.places[1:])
        self.b = Vocabulary([x.tobytes() for x in pieces])
        self.written = [f"{i}{x}" for i in range(max(len(self.a.sizes), len(self.b.sizes))) for x in AFTER]
        self._clear()

    def _clear(self) -> None:
        self.index: dict[bytes, int] = {}
        self.texts: list[str] = []
        # Links of all windows in a row; a window's first, their number, and its number of groups.
        self.links = self.starts = self.sizes = self.groups = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Ids and their number per text by both tokenizers; none for texts that either doesn't spell out."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts,
                            pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string())))
        raw, bounds = text_bytes(spaced)
        wrong, found = np.zeros(len(texts), bool), []
        for vocabulary, (ids, counts) in ((self.a, self.first.encode(spaced)), (self.b, self.second.encode(texts))):
            ends = np.concatenate([[0], np.cumsum(counts)])
            spelled = np.concatenate([[0], np.cumsum(vocabulary.sizes[ids])])[ends]
            same = np.diff(spelled) == np.diff(bounds)
            made, wanted = vocabulary.spell(ids), raw
            if not same.all():
                made = made[flat(spelled[:-1][same], np.diff(spelled)[same])]
                wanted = raw[flat(bounds[:-1][same], np.diff(bounds)[same])]
            owner = np.repeat(np.flatnonzero(same), np.diff(bounds)[same])
            wrong |= ~same
            wrong[owner[made != wanted]] = True
            found.append((ids, counts))
        result = []
        for ids, counts in found:
            result += [ids[np.repeat(~wrong, counts)], np.where(wrong, 0, counts)]
        return tuple(result)

    def windows(self, a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Each window's ids as bytes (the first's, a mark, the second's), and the number of windows per text."""
        end_a, end_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        last_a, last_b = np.cumsum(n_a)[n_a > 0] - 1, np.cumsum(n_b)[n_b > 0] - 1
        leads_a, leads_b = np.append(self.a.spaced[a][1:], True), np.append(self.b.spaced[b][1:], True)
        leads_a[last_a], leads_b[last_b] = True, True
        _, at_a, at_b = np.intersect1d(end_a[leads_a], end_b[leads_b], assume_unique=True, return_indices=True)
        cut_a, cut_b = np.flatnonzero(leads_a)[at_a] + 1, np.flatnonzero(leads_b)[at_b] + 1
        size_a, size_b = np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0)
        bounds = np.concatenate([[0], np.cumsum(size_a + size_b + 1)])
        ids = np.full(bounds[-1], MARK, np.uint32)
        ids[flat(bounds[:-1], size_a)] = a
        ids[flat(bounds[:-1] + size_a + 1, size_b)] = b
        keys = pa.Array.from_buffers(pa.large_binary(), len(size_a), [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids)])
        return keys, np.diff(np.searchsorted(cut_a, np.concatenate([[0], np.cumsum(n_a)]), "right"))

    def align(self, windows: list[bytes]) -> None:
        """Store each window's groups as `a1,a2|b1;a3|b2`, and its links as numbers that stand for id pairs.

        Both sides of a window have the same bytes, so all windows are aligned at once, one after the other.
        """
        ids = np.frombuffer(b"".join(windows), np.uint32).astype(np.int64)
        ends = np.cumsum([len(x) // 4 for x in windows])
        window = np.repeat(np.arange(len(windows)), np.diff(ends, prepend=0))
        border = np.flatnonzero(ids == MARK)
        first, second = np.arange(len(ids)) < border[window], np.arange(len(ids)) > border[window]
        a, b, owner = ids[first], ids[second], window[first]
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        # A token is linked with all from the first that ends after its start to the first that ends at or after its end.
        low = np.searchsorted(ends_b, ends_a - self.a.sizes[a], "right")
        counts = np.searchsorted(ends_b, ends_a, "left") - low + 1
        links = np.repeat(a, counts) * len(self.b.sizes) + b[flat(low, counts)]
        sizes = np.bincount(owner, counts, len(windows)).astype(np.int64)
        _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        # Each group's ids of the first side, then those of the second, with what follows each id.
        after_a, after_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        after_a[last_a], after_b[last_b] = 1, np.where(np.diff(owner[last_a], append=-1) == 0, 2, 3)
        place_a = np.arange(len(a)) + np.append(0, last_b + 1)[np.searchsorted(last_a, np.arange(len(a)))]
        place_b = np.arange(len(b)) + (last_a + 1)[np.searchsorted(last_b, np.arange(len(b)))]
        codes = np.empty(len(a) + len(b), np.int64)
        codes[place_a], codes[place_b] = a * len(AFTER) + after_a, b * len(AFTER) + after_b
        self.texts += "".join(map(self.written.__getitem__, codes.tolist())).split(AFTER[3])[:-1]
        self.starts = np.append(self.starts, len(self.links) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.groups = np.append(self.groups, np.bincount(owner[last_a], minlength=len(windows)))
        self.links = np.append(self.links, links)

    def entries(self, keys: pa.Array) -> np.ndarray:
        """Places of the windows in the store; new ones are aligned first."""
        if len(self.index) > WINDOWS or len(self.links) > WINDOW_LINKS:
            self._clear()
        coded = keys.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [x for x in distinct if x not in self.index]
        if new:
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            self.align(new)
        return np.fromiter(map(self.index.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]

    def aligned(self, texts: pa.Array, whole_groups: bool) -> dict[str, object]:
        """The columns of a batch of texts: sizes, groups and distinct links with how often each occurs."""
        a, n_a, b, n_b = self.encode(texts)
        keys, windows = self.windows(a, n_a, b, n_b) if len(a) else (None, np.zeros(len(texts), np.int64))
        entry = self.entries(keys) if len(a) else np.empty(0, np.int64)
        sizes = self.sizes[entry]
        owner = np.repeat(np.arange(len(texts)), windows)
        links = self.links[flat(self.starts[entry], sizes)]
        span = len(self.a.sizes) * len(self.b.sizes)
        distinct, times = np.unique(np.repeat(owner, sizes) * span + links, return_counts=True)
        bounds = pa.array(np.searchsorted(distinct, np.arange(len(texts) + 1) * span), pa.int32())
        ends = np.cumsum(windows)
        spelled = [";".join(map(self.texts.__getitem__, entry[i:j].tolist())) for i, j in zip(ends - windows, ends)]
        return {
            "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(owner, self.groups[entry], len(texts)).astype(np.int64),
            "n_links": np.bincount(owner, sizes, len(texts)).astype(np.int64),
            "groups_sha256": [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in spelled],
            "groups": pa.array(spelled if whole_groups else [None] * len(texts), pa.string()),
            "pairs": pa.ListArray.from_arrays(bounds, pa.array(distinct % span)),
            "times": pa.ListArray.from_arrays(bounds, pa.array(times))}


@cache
def aligner(byte_level: str, piece_model: str) -> Aligner:
    """The process's aligner of two vocabulary files, loaded once per Python worker."""
    return Aligner(byte_level, piece_model)


def align_tokens(docs: DataFrame, byte_level: str, piece_model: str, whole_groups: bool = False) -> DataFrame:
    """Every text's alignment: token numbers, groups, and distinct links with the times each occurs.

    `whole_groups` adds the groups themselves, as `a1,a2|b1;a3|b2,b3` with the
    two tokenizers' ids in order.  A link is the number a * (pieces of the model) + b.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, place = aligner(byte_level, piece_model), TaskContext.get().partitionId() << 40
        for batch in text_batches(batches, BATCH_BYTES):
            columns = pair.aligned(batch.column("text"), whole_groups)
            yield pa.RecordBatch.from_pydict(
                {"number": place + np.arange(batch.num_rows), "doc_id": batch.column("doc_id")} | columns)
            place += batch.num_rows

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, ALIGNED)


def link_counts(aligned: DataFrame, pieces: int) -> DataFrame:
    """Per linked id pair of a corpus: pair, a, b, times it is linked, rows that link it, and whether no a is linked with b more often."""
    links = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = staged(links.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("times"), F.count("*").alias("rows"))
                    .withColumns({"a": F.floor(F.col("pair") / pieces), "b": F.col("pair") % pieces}), "links")
    most = counts.groupBy("b").agg(F.max("times").alias("most"))  # at most one row a piece of the model
    return counts.join(F.broadcast(most), "b").withColumn("best", F.col("times") == F.col("most")).drop("most")


def compare_tokenizers(docs: DataFrame, byte_level: str, piece_model: str, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Per text, the size of its alignment and how usual its links are in the whole corpus.

    n_best counts the links whose pair is the most frequent one of its second id
    (ties included), count_sum adds up the corpus-wide counts of all links.
    """
    aligned = staged(align_tokens(docs, byte_level, piece_model), "aligned")
    counts = staged(link_counts(aligned, piece_encoder(piece_model).model.get_piece_size()), "counts")
    links = aligned.select("number", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "number", F.col("link.pairs").alias("pair"), F.col("link.times").alias("own"))
    size = counts.agg(F.count("*").alias("pairs"), F.sum("rows").alias("rows")).first()
    known = counts.select("pair", "times", "rows", "best")
    joined = links.join(F.broadcast(known), "pair") if size["pairs"] <= broadcast_pairs else \
        join_counted(links, known, "pair", "rows", size["rows"])
    sums = joined.groupBy("number").agg(
        F.sum(F.when(F.col("best"), F.col("own")).otherwise(0)).alias("n_best"), F.sum(F.col("own") * F.col("times")).alias("count_sum"))
    return aligned.join(sums, "number", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
