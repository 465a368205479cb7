"""Token id files made of independent zstandard frames with a trailing seek table.

Layout of a file: one frame per document with its token ids (little-endian
unsigned integers of 2 or 4 bytes), one frame with the documents' keys (64-bit
integers), then the seek table of the public "zstd seekable" format: a
skippable frame that lists each frame's compressed size, plain size and
checksum (the low half of XXH64 of the plain bytes).  Any zstandard tool can
decompress a file, and a reader that wants some documents decompresses only
their frames.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.encoding import encoder, text_batches

SEEK_FRAME, SEEK_MAGIC = 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
NO_KEY = -(2**63)

MANIFEST = "part int, path string, width int, documents long, tokens long"
INDEX = "doc_id long, start long, n_tokens long, ids_crc32 long"


class FrameWriter:
    """Appends frames to an open binary stream and ends it with the seek table."""

    def __init__(self, stream, level: int = 1):
        self.stream, self.entries = stream, []
        self.packer = zstandard.ZstdCompressor(level=level)

    def add(self, plain: bytes) -> None:
        packed = self.packer.compress(plain)
        self.stream.write(packed)
        self.entries.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def close(self) -> None:
        table = np.array(self.entries, "<u4").tobytes() + struct.pack("<IBI", len(self.entries), CHECKSUMS, SEEK_MAGIC)
        self.stream.write(struct.pack("<II", SEEK_FRAME, len(table)) + table)
        self.stream.close()


class FrameReader:
    """Reads single frames of a file by their number, checking each checksum."""

    def __init__(self, stream):
        self.stream, self.unpacker = stream, zstandard.ZstdDecompressor()
        size = stream.size()
        count, flags, magic = struct.unpack("<IBI", stream.read_at(9, size - 9))
        if magic != SEEK_MAGIC or not flags & CHECKSUMS:
            raise ValueError("the file doesn't end with a seek table that has checksums")
        table = np.frombuffer(stream.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.packed, self.plain, self.sums = table.T
        self.offsets = np.cumsum(self.packed) - self.packed

    def __len__(self) -> int:
        return len(self.packed)

    def frame(self, number: int) -> bytes:
        data = self.stream.read_at(int(self.packed[number]), int(self.offsets[number]))
        plain = self.unpacker.decompress(data, max_output_size=int(self.plain[number])) if self.plain[number] else b""
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.sums[number]:
            raise ValueError(f"checksum of frame {number} doesn't match")
        return plain

    def keys(self) -> np.ndarray:
        return np.frombuffer(self.frame(len(self) - 1), "<i8")


def open_files(folder: str):
    """The file system and the path of a folder named by a path or an address."""
    return pyarrow.fs.FileSystem.from_uri(folder) if ":" in folder else (pyarrow.fs.LocalFileSystem(), os.path.abspath(folder))


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every text and write the ids below `folder` in ascending doc_id order; returns the manifest.

    `docs` needs doc_id and text.  A NULL text counts as empty, so the document
    holds the end id only; a NULL doc_id comes first; rows with the same doc_id
    are all written.  An empty table gives an empty manifest.  The text is
    shuffled once, by range of doc_id, and each task writes one file as it
    reads.  Names are unique to each attempt and the manifest lists finished
    ones only, so a lost executor leaves at worst an unlisted file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_files(folder)
        words, writer, keys, tokens = encoder(tokenizer), None, [], 0
        width = 2 if words.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        part = TaskContext.get().partitionId()
        path = f"{root}/{part:06d}-{uuid.uuid4().hex[:12]}.tok"
        for batch in text_batches(batches):
            if writer is None:
                files.create_dir(root, recursive=True)
                writer = FrameWriter(files.open_output_stream(path))
            ids, counts = words.encode(batch.column("text"))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype(f"<u{width}")
            ends += np.arange(1, len(ends) + 1)
            for start, end in zip(ends - counts - 1, ends):
                writer.add(ids[start:end].tobytes())
            tokens += len(ids)
            keys.append(batch.column("doc_id").fill_null(NO_KEY).to_numpy(zero_copy_only=False))
        if writer is not None:
            keys = np.concatenate(keys)
            writer.add(keys.astype("<i8").tobytes())
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "path": [path], "width": pa.array([width], pa.int32()),
                 "documents": [len(keys)], "tokens": [tokens]})

    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, from the files: doc_id, ids of all documents before it, its ids and their CRC-32.

    Every frame is decompressed and checked.  The running start needs one sum
    over the files, not the documents.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = open_files(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(row["path"]) as stream:
                    frames = FrameReader(stream)
                    counts = frames.plain[:-1] // row["width"]
                    sums = [zlib.crc32(np.frombuffer(frames.frame(i), f"<u{row['width']}").astype("<u4"))
                            for i in range(len(counts))]
                    keys = frames.keys()
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": pa.array(keys, mask=keys == NO_KEY), "start": row["start"] + np.cumsum(counts) - counts,
                     "n_tokens": counts, "ids_crc32": pa.array(sums, pa.int64())})

    manifest = read_manifest(spark, folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = manifest.select("path", "width", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return starts.repartition(max(1, manifest.count()), "path").mapInArrow(read, INDEX)


def read_documents(spark: SparkSession, folder: str, doc_ids: list[int]) -> DataFrame:
    """The token ids of the named documents; no other document's frame is read or decompressed."""
    wanted = np.array(sorted(doc_ids), np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = open_files(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(row["path"]) as stream:
                    frames = FrameReader(stream)
                    keys = frames.keys()
                    found = np.flatnonzero(np.isin(keys, wanted))
                    ids = [np.frombuffer(frames.frame(i), f"<u{row['width']}").astype(np.int64) for i in found]
                yield pa.RecordBatch.from_pydict({"doc_id": keys[found], "ids": pa.array(ids, pa.list_(pa.int64()))})

    return read_manifest(spark, folder).repartition("path").mapInArrow(read, "doc_id long, ids array<long>")
