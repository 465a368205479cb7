"""Which hashes occur more than once in a table, found without shuffling them whole.

Each partition sends its hashes, shortened, sorted and Golomb-coded, to the
owners of the hash ranges.  An owner answers every partition with a bitmap: which
of its hashes occur again, there or elsewhere.  A second pass over the same table
then knows which of its rows have no counterpart.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from marketlens.llm.token_frames import open_files
from marketlens.session import scratch_path

# Hash bits beyond log2(hashes): one hash in 2^10 that occurs once is taken for a repeated one by chance.
SPARE_BITS = 10
# Hashes that one owner decodes at a time.
OWNER_HASHES = 1 << 23

MESSAGES = "part int, owner int, count int, shift int, codes binary, repeated binary"
REPLIES = "part int, owner int, seen binary"


def golomb_encode(values: np.ndarray, shift: int) -> bytes:
    """Ascending distinct integers from 0 as gaps: quotients by 2^shift in unary code, then the remainders."""
    gaps = np.diff(values, prepend=-1) - 1
    stops = np.cumsum((gaps >> shift) + 1)
    unary = np.zeros(int(stops[-1]) if len(stops) else 0, np.uint8)
    unary[stops - 1] = 1
    rest = (gaps[:, None] >> np.arange(shift)) & 1
    return np.packbits(np.concatenate([unary, rest.astype(np.uint8).ravel()])).tobytes()


def golomb_decode(codes: bytes, count: int, shift: int) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(codes, np.uint8))
    stops = np.flatnonzero(bits[:len(bits) - count * shift])[:count]
    start = stops[-1] + 1 if count else 0
    rest = bits[start:start + count * shift].reshape(count, shift).astype(np.int64) @ (1 << np.arange(shift, dtype=np.int64))
    gaps = (np.diff(stops, prepend=-1) - 1 << shift) + rest
    return np.cumsum(gaps + 1) - 1


@dataclass(frozen=True)
class Repeats:
    """The answers to a table's partitions, in the cluster's shared folder."""

    root: str
    bits: int
    owner_bits: int

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes.astype(np.uint64) >> np.uint64(64 - self.bits)).astype(np.int64)

    def single(self, part: int) -> np.ndarray:
        """The partition's short hashes that occur once in the whole table, ascending, with a last one that none equals."""
        files, path = open_files(self.root)
        sent, got = (f"{path}/{name}/part={part}" for name in ("messages", "replies"))
        once = [np.array([np.iinfo(np.int64).max])]
        if all(x.type != pa.fs.FileType.NotFound for x in files.get_file_info([sent, got])):
            seen = {r["owner"]: r["seen"] for r in pq.read_table(got, filesystem=files, partitioning=None).to_pylist()}
            for row in pq.read_table(sent, filesystem=files, partitioning=None).to_pylist():
                values = golomb_decode(row["codes"], row["count"], row["shift"]) + (row["owner"] << self.bits - self.owner_bits)
                once.append(values[np.unpackbits(np.frombuffer(seen[row["owner"]], np.uint8), count=row["count"]) == 0])
        return np.sort(np.concatenate(once))

    def alone(self, single: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash occurs once.

        One that was in another partition when the hashes were sent isn't among
        `single`, so it counts as repeated, which is always safe.
        """
        short = self.shorten(hashes)
        return single[np.searchsorted(single, short)] == short


def find_repeats(table: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], total: int) -> Repeats:
    """Exchange the 64-bit hashes that `hashes` makes of each partition's batches; `total` is about their number."""
    spark = table.sparkSession
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // OWNER_HASHES)
    owner_bits = math.ceil(math.log2(owners + 1))
    found = Repeats(scratch_path(spark, "repeats"), max(total.bit_length() + SPARE_BITS, owner_bits), owner_bits)
    inner = found.bits - owner_bits

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = [found.shorten(x) for x in hashes(batches)]
        if not sum(map(len, short)):
            return
        values, counts = np.unique(np.concatenate(short), return_counts=True)
        owners = values >> inner
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        rows = []
        for start, end in zip(starts, [*starts[1:], len(values)]):
            shift = max(0, inner - int(end - start).bit_length())
            rows.append((owners[start], end - start, shift, golomb_encode(values[start:end] - (owners[start] << inner), shift),
                         np.packbits(counts[start:end] > 1).tobytes()))
        owner, count, shift, codes, repeated = zip(*rows)
        part = np.full(len(rows), TaskContext.get().partitionId(), np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), *(pa.array(np.array(x, np.int32)) for x in (owner, count, shift)), pa.array(codes), pa.array(repeated)],
            ["part", "owner", "count", "shift", "codes", "repeated"])

    def answer(group: pa.Table) -> pa.Table:
        rows = group.select(["count", "shift", "codes", "repeated"]).to_pylist()
        sent = np.concatenate([golomb_decode(r["codes"], r["count"], r["shift"]) for r in rows])
        values, counts = np.unique(sent, return_counts=True)
        shared = np.append(values[counts > 1], np.iinfo(np.int64).max)
        again = shared[np.searchsorted(shared, sent)] == sent
        seen, place = [], 0
        for row in rows:
            repeated = np.unpackbits(np.frombuffer(row["repeated"], np.uint8), count=row["count"])
            seen.append(np.packbits(repeated | again[place:place + row["count"]]).tobytes())
            place += row["count"]
        return pa.table([group["part"], group["owner"], pa.array(seen)], ["part", "owner", "seen"])

    table.mapInArrow(send, MESSAGES).write.partitionBy("part").parquet(f"{found.root}/messages")
    messages = spark.read.schema(MESSAGES).parquet(f"{found.root}/messages")
    messages.groupBy("owner").applyInArrow(answer, REPLIES).repartition("part").write.partitionBy("part").parquet(f"{found.root}/replies")
    return found
