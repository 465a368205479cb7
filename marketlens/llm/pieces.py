"""SentencePiece encoding and decoding of whole texts, in chunks that meet without overlap.

The pieces of a byte-pair model are made by merges in order of rank, and no
piece of the supported models holds a space after another character.  A merge
therefore never crosses a space that follows a word: cut there, chunks are
encoded independently and their ids only need to be joined.  Each distinct chunk
is encoded once per store.  Decoding looks up the bytes of each id; as in the
library, a "▁" in a text comes back as a space.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.encoding import WordEncoder, text_batches

SPACE = "▁"
ENCODED = "doc_id long, n_ids long, ids_crc32 long, ids array<int>"

_ENCODERS: dict[str, "PieceEncoder"] = {}


def piece_encoder(path: str) -> "PieceEncoder":
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


class PieceEncoder(WordEncoder):
    """Encodes and decodes arrays of texts with a SentencePiece model file."""

    special = [SPACE]  # the model reads this character as a space, so texts that hold it are encoded whole
    lower = False

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError("pieces of this model cross spaces, so its texts can't be cut there")
        plain = [b"" if self.model.is_control(i) else bytes([int(name[3:5], 16)]) if self.model.is_byte(i)
                 else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        self.sizes = np.array([len(x) for x in plain])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(plain), np.uint8)
        self.space_id = self.model.piece_to_id(SPACE)
        self._clear()

    def _cuts(self, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        cuts = np.zeros(len(raw) + 1, bool)
        cuts[1:-1] = (raw[1:] == 32) & (raw[:-1] != 32)
        cuts[bounds] = True
        return np.flatnonzero(cuts)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        # The model puts one space before a text itself, but none before an empty one.
        found = self.model.encode([x[1:] for x in texts], num_threads=1) if texts else []
        return [ids if text != " " else [self.space_id] for text, ids in zip(texts, found)]

    def _encode_joined(self, words: list[str]) -> None:
        return None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        lead = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ").cast(pa.large_string())
        return super().encode(pc.binary_join_element_wise(lead, texts, pa.scalar("", pa.large_string())))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts of flat ids; `counts` says how many belong to each."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        at = np.repeat(self.places[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        raw = self.bytes[at]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        keep = np.ones(len(raw), bool)
        keep[bounds[:-1][np.diff(bounds) > 0]] = False  # the space that the model puts first
        shift = np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)])
        return pa.Array.from_buffers(pa.large_string(), len(counts), [None, pa.py_buffer(bounds - shift), pa.py_buffer(raw[keep])])


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, n_ids, their CRC-32 (as 32-bit integers) and ids of every text; NULL counts as empty."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_encoder(model)
        for batch in text_batches(batches):
            ids, counts = pieces.encode(batch.column("text"))
            ids, ends = ids.astype("<i4"), np.cumsum(counts)
            sums = [zlib.crc32(ids[i:j]) for i, j in zip(ends - counts, ends)]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), pa.array(sums, pa.int64()), lists],
                                             ["doc_id", "n_ids", "ids_crc32", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ENCODED)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """The columns of `encoded` other than ids, and the text that the ids stand for, with its number of characters."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_encoder(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = part.column("ids")
                counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
                texts = pieces.decode(ids.flatten().to_numpy(), counts)
                yield pa.RecordBatch.from_arrays([part.column(c) for c in names] + [texts.cast(pa.string())], [*names, "text"])

    names = [c for c in encoded.columns if c not in ("ids", "text")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in encoded.select(*names).schema.fields)
    return encoded.select(*names, "ids").mapInArrow(decode, f"{schema}, text string")
