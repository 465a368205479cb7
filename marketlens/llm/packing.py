"""Packing of token sequences into fixed-length training sequences, certified by lower bounds.

Pieces are packed best-fit decreasing, partition by partition.  Dual feasible
functions give a number of sequences that no packing can go below.  While the
whole uses more than its bound, the loosely filled sequences of all partitions
give up their pieces, which are mixed anew and packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.llm.encoding import encoder, return_memory, text_batches
from marketlens.llm.staging import staged

CAPACITY = 2048
PARTITION_PIECES = 10_000
# A sequence is loose if more than this share of it is empty.
LOOSE = 1 / 256

# Text bytes encoded at a time.
BATCH_BYTES = 2_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY,
                 batch_bytes: int = BATCH_BYTES, words: int | None = None) -> DataFrame:
    """Each document's ids with the end id, cut where longer than `capacity`: the first piece takes the remainder.

    `docs` needs doc_id and text.  A NULL text counts as empty and gives one
    piece with the end id.  Repeated rows give repeated pieces.  Larger batches and
    more `words` kept between them take more memory and less time.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        coder = encoder(tokenizer, words)
        for batch in text_batches(batches, batch_bytes):
            ids, counts = coder.encode(batch.column("text"))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            counts = counts + 1
            begins = np.cumsum(counts) - counts
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = counts - (pieces - 1) * capacity
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[row], capacity)
            at = begins[row] + start
            sums = [zlib.crc32(ids[i:j]) for i, j in zip(at, at + length)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                 pa.array(length), pa.array(sums, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def lower_bound(counts: np.ndarray) -> int:
    """Sequences that any packing needs; `counts[n]` pieces have length n, the last entry is the capacity.

    Each dual feasible function maps lengths so that no full sequence exceeds
    one unit; the mapped total, rounded up, is therefore a bound.
    """
    capacity = len(counts) - 1
    size = np.arange(capacity + 1)
    best = -(-int(counts @ size) // capacity)
    # Pieces below a cut count nothing and those that leave less than the cut beside them count as full.
    many, total = np.cumsum(counts), np.cumsum(counts * size)
    cut = np.arange(1, capacity // 2 + 1)
    middle = total[capacity - cut] - total[cut - 1]
    best = max(best, int(np.max(many[-1] - many[capacity - cut] - (-middle // capacity), initial=0)))
    # Lengths rounded down to k-ths of the capacity, unless they are such a share exactly.
    for k in range(1, 33):
        share = (k + 1) * size
        mapped = np.where(share % capacity == 0, size * k, share // capacity * capacity)
        best = max(best, -(-int(counts @ mapped) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: each piece's sequence and offset there, and the number of sequences."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of `rooms`: a sequence with room r is open
    order = np.argsort(-lengths, kind="stable")
    for i, n in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            own = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, own, used = capacity, used, used + 1
        sequence[i], offset[i] = own, capacity - room
        if room > n:
            open_by_room[room - n].append(own)
            rooms |= 1 << (room - n)
    return sequence, offset, used


def pack(pieces: DataFrame, capacity: int = CAPACITY, partition_pieces: int = PARTITION_PIECES,
         rounds: int = 4) -> DataFrame:
    """Give every piece a sequence_id and an offset there; other columns stay.

    `pieces` needs doc_id, piece and length (1 to `capacity`).  Each packing task
    holds about `partition_pieces` rows.  An empty table gives an empty result.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = pieces.select(*names)
    schema = StructType(pieces.schema.fields + [StructField(c, LongType()) for c in ("sequence_id", "offset", "_room")])

    def deal(rows: DataFrame, count: int, turn: int) -> DataFrame:
        groups = max(1, -(-count // partition_pieces))
        salt = F.xxhash64(F.lit(turn), "doc_id", "piece", F.monotonically_increasing_id())
        return rows.withColumn("_group", F.pmod(salt, F.lit(groups)).cast("int"))

    def packed(rows: DataFrame, turn: int) -> DataFrame:
        def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            own, offset, used = best_fit(group["length"].to_numpy(), capacity)
            filled = np.bincount(own, group["length"], minlength=used).astype(np.int64)
            return group[names].assign(sequence_id=((turn << 24) + int(key[0]) << 32) + own, offset=offset,
                                       _room=capacity - filled[own])

        return staged(rows.groupBy("_group").applyInPandas(place, schema), "packing")

    def sizes(rows: DataFrame) -> np.ndarray:
        """Pieces by length: at most `capacity` numbers, whatever the input."""
        counts = np.zeros(capacity + 1, np.int64)
        for length, count in rows.groupBy("length").count().collect():
            counts[length] = count
        return counts

    def sequences(rows: DataFrame) -> int:
        return rows.where("offset = 0").count()

    total = sizes(pieces)
    bound = lower_bound(total)
    current = packed(deal(pieces, int(total.sum()), 0), 0)
    used = sequences(current)
    for turn in range(1, rounds + 1):
        if used <= bound:
            break
        # From the second exchange on, some full sequences join: their small pieces fill what large ones leave.
        joins = F.lit(False) if turn == 1 else F.pmod(F.xxhash64("sequence_id"), F.lit(8)) == turn
        mixed = current.where((F.col("_room") > capacity * LOOSE) | joins)
        before = sequences(mixed)
        again = packed(deal(mixed, mixed.count(), turn), turn)
        after = sequences(again)
        if after < before:
            rest = current.where((F.col("_room") <= capacity * LOOSE) & ~joins)
            current, used = staged(rest.select(again.columns).unionByName(again), "packing"), used - before + after
    return current.drop("_room")
