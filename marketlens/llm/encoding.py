"""Whole-corpus tokenising with the tokenizers library, one encode per distinct word.

Running text repeats its words.  A batch of texts is cut, with NumPy over its
UTF-8 bytes, at places where the tokenizer always starts a new word.  Arrow
finds the distinct words, the tokenizer encodes those not met before, and NumPy
lays the ids out again in text order.  The result equals encoding each text by
itself, including for texts that hold a special token's string, which are
passed to the tokenizer whole.
"""

from __future__ import annotations

import ctypes
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words kept between batches; beyond it the store starts anew, which costs time only.
LEXICON_WORDS = 200_000
# Text bytes encoded at a time (a longer text is a batch of its own).
BATCH_BYTES = 4_000_000
# Arrays from this size on get memory pages of their own, which go back to the system when they are freed.
OWN_PAGES_BYTES = 1 << 20
_OWN_PAGES = -3  # M_MMAP_THRESHOLD in malloc.h

_SPACE, _BREAK, _LETTER, _OTHER, _WIDE = range(5)
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 28, 29, 30, 31]] = _BREAK
_CLASS[32] = _SPACE
_CLASS[65:91] = _CLASS[97:123] = _LETTER
_CLASS[128:] = _WIDE

_ENCODERS: dict[str, "WordEncoder"] = {}


def encoder(path: str, words: int | None = None) -> "WordEncoder":
    """The process's encoder of a tokenizer file, loaded once per Python worker; it keeps up to `words` words."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    _ENCODERS[path].limit = words or LEXICON_WORDS
    return _ENCODERS[path]


def free_encoders() -> None:
    """Drop the encoders that earlier tasks left in this Python worker, for tasks that need the memory themselves."""
    _ENCODERS.clear()
    return_memory()


def return_memory() -> None:
    """Give freed memory back to the system, now and from here on as soon as a large array is freed.

    Python workers outlive their tasks.  By default, the GNU C library keeps what
    they freed, which an executor's memory limit counts as used.
    """
    library = ctypes.CDLL(None)
    if hasattr(library, "mallopt") and hasattr(library, "malloc_trim"):
        library.mallopt(_OWN_PAGES, OWN_PAGES_BYTES)
        library.malloc_trim(0)


class WordEncoder:
    """Encodes arrays of texts to flat token ids."""

    limit = LEXICON_WORDS

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        line = self._ids(["\n"])[0]
        self.line_id = line[0] if len(line) == 1 else None
        vocab = self.tokenizer.get_vocab(with_added_tokens=False)
        self.lower = self.line_id is None
        self.ends_word = np.zeros(max(vocab.values()) + 2, bool)
        if self.line_id is None:
            self.ends_word[[i for t, i in vocab.items() if t.endswith("</w>")]] = True
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.flat = np.empty(1 << 16, np.uint32)
        self.used = 0
        self.starts = np.empty(1 << 14, np.int64)
        self.counts = np.empty(1 << 14, np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cuts(self, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return word_cuts(raw, bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each; NULL counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if whole.any():
            return self._encode_mixed(texts, whole)
        return self._encode_words(texts)

    def _encode_mixed(self, texts: pa.Array, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        plain, counts = self._encode_words(texts.filter(pa.array(~whole)))
        parts = np.split(plain, np.cumsum(counts)[:-1]) if len(counts) else []
        alone = self._ids(texts.filter(pa.array(whole)).to_pylist())
        rest, own = iter(parts), iter(np.array(x, np.uint32) for x in alone)
        each = [next(own) if w else next(rest) for w in whole]
        return np.concatenate(each), np.array([len(x) for x in each], np.int64)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if not len(texts) or bounds[-1] == bounds[0]:
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        if self.lower:
            raw = np.where((raw >= 65) & (raw < 91), raw | 32, raw)  # this tokenizer ignores case
        cuts = self._cuts(raw, bounds)
        words = pa.Array.from_buffers(pa.string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)),
                                                                   pa.py_buffer(np.ascontiguousarray(raw))])
        coded = words.dictionary_encode()
        entry = self._entries(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        sizes = self.counts[entry]
        ends = np.cumsum(sizes)
        ids = self.flat[np.repeat(self.starts[entry] - ends + sizes, sizes) + np.arange(ends[-1])]
        before = np.concatenate([[0], ends])[np.searchsorted(cuts, bounds)]
        return ids, np.diff(before)

    def _entries(self, words: list[str]) -> np.ndarray:
        """Places of the words in the store; new ones are encoded first."""
        if len(self.index) > self.limit:
            self._clear()
        new = [w for w in words if w not in self.index]
        if new:
            alpha = [w for w in new if w.strip(" ").isalpha() and not w.endswith(" ")]
            groups = self._encode_joined(alpha)
            if groups is None:
                alpha, groups = [], (np.empty(0, np.uint32), np.empty(0, np.int64))
            self._store(alpha, *groups)
            rest = [w for w in new if w not in self.index]
            ids = self._ids(rest)
            self._store(rest, np.array([i for x in ids for i in x], np.uint32), np.array([len(x) for x in ids], np.int64))
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Plain words as lines of one text, which costs half as much; None if the lines can't be told apart."""
        if not words:
            return None
        ids = np.array(self._ids(["\n".join(words)])[0], np.uint32)
        if self.line_id is None:
            last = np.flatnonzero(self.ends_word[ids]) + 1
            counts = np.diff(last, prepend=0)
        else:
            line = np.flatnonzero(ids == self.line_id)
            counts = np.diff(line, prepend=-1, append=len(ids)) - 1
            ids = np.delete(ids, line)
        return (ids, counts) if len(counts) == len(words) else None

    def _store(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        first, total = len(self.index), len(self.index) + len(words)
        while self.used + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.empty_like(self.flat)])
        while total > len(self.starts):
            self.starts = np.concatenate([self.starts, np.empty_like(self.starts)])
            self.counts = np.concatenate([self.counts, np.empty_like(self.counts)])
        self.flat[self.used:self.used + len(ids)] = ids
        self.starts[first:total] = self.used + np.cumsum(counts) - counts
        self.counts[first:total] = counts
        self.used += len(ids)
        self.index.update(zip(words, range(first, total)))


def word_cuts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte offsets at which both supported kinds of tokenizer always start a new word.

    A cut stands before white space that follows a visible character, after a
    single line break between visible ASCII characters, and between an ASCII letter and
    ASCII punctuation or a digit.  Anywhere else there is none: a longer piece
    is always right, and only less often repeated.
    """
    kind = _CLASS[raw]
    last, here = kind[:-1], kind[1:]
    visible = (last == _LETTER) | (last == _OTHER)
    wide = np.flatnonzero((last == _WIDE) & (here <= _BREAK))
    # Of characters beyond ASCII, those led by these bytes are never white space.
    two, three = raw[np.maximum(wide - 1, 0)], raw[np.maximum(wide - 2, 0)]
    seen = ((two >= 0xC3) & (two < 0xE0)) | ((two < 0xC0) & (three >= 0xE4) & (three < 0xF0))
    cut = visible & (here <= _BREAK)
    cut[wide[seen]] = True
    cut[1:] |= visible[:-1] & (last[1:] == _BREAK) & ((here[1:] == _LETTER) | (here[1:] == _OTHER))
    cut |= (last == _LETTER) & (here == _OTHER)
    cuts = np.zeros(len(raw) + 1, bool)
    cuts[1:-1] = cut
    cuts[bounds] = True
    return np.flatnonzero(cuts)


def text_batches(batches, size: int = BATCH_BYTES):
    """Split Arrow record batches so that each holds up to `size` bytes of its `text` column, or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(lengths)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)
