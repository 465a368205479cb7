"""Tokenizer alignment against a token-by-token walk over the libraries' own ids."""

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.llm.token_alignment import align_tokens, compare_tokenizers

from .odd_texts import TEXTS, documents


@pytest.fixture(scope="module")
def vocabularies(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json"), os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def walked(rows, byte_level, piece_model):
    """Per row its ids' numbers, group texts and links, with each token's bytes taken from the decoders."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    first, second = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=piece_model)
    first.encode_special_tokens = True
    marks, byte_of = ByteLevel(add_prefix_space=False), {}
    for c in [*range(0x800), *range(0x800, 0xD800, 0x400), *range(0xE000, 0x110000, 0x1000)]:  # every byte that UTF-8 uses
        byte_of |= zip("".join(x for x, _ in marks.pre_tokenize_str(chr(c))), chr(c).encode())

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    for _, text in rows:
        found = first.encode(f" {text}", add_special_tokens=False) if text else None
        a = [(i, bytes(byte_of[c] for c in x)) for i, x in zip(found.ids, found.tokens)] if text else []
        b = [(i, piece(i)) for i in second.encode(text or "")]
        if not text or any(b"".join(x for _, x in side) != f" {text}".encode() for side in (a, b)):
            yield [], [], [], []
            continue
        groups, links, i, j, ends, own = [], [], 0, 0, [len(a[0][1]), len(b[0][1])], ([a[0][0]], [b[0][0]])
        while True:
            links.append((a[i][0], b[j][0]))
            step_a, step_b = ends[0] <= ends[1], ends[1] <= ends[0]
            if step_a and step_b:
                groups.append("|".join(",".join(map(str, x)) for x in own))
                own = [], []
            i, j = i + step_a, j + step_b
            if i == len(a):
                break
            if step_a:
                own[0].append(a[i][0])
                ends[0] += len(a[i][1])
            if step_b:
                own[1].append(b[j][0])
                ends[1] += len(b[j][1])
        yield a, b, groups, links


def test_alignment_equals_a_walk(spark, vocabularies):
    docs = documents(spark).repartition(3)
    rows = [tuple(r) for r in docs.collect()]
    found = list(walked(rows, *vocabularies))
    counts = Counter(link for *_, links in found for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    want = [(doc_id, len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
            for (doc_id, _), (a, b, groups, links) in zip(rows, found)]
    for broadcast_pairs in (1000, 0):
        got = compare_tokenizers(docs, *vocabularies, broadcast_pairs=broadcast_pairs)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert sum(not r[1] for r in want) == 3  # no text twice, and the one with a mark that the model reads as a space
    whole = align_tokens(docs, *vocabularies, whole_groups=True).select("groups").collect()
    assert sorted(r.groups for r in whole) == sorted(";".join(groups) for _, _, groups, _ in found)


def test_extra_columns_and_empty_tables(spark, vocabularies):
    docs = documents(spark, TEXTS[2:6]).withColumns({"number": F.lit("x"), "pairs": F.lit("y"), "n_a": F.lit(None)})
    assert compare_tokenizers(docs, *vocabularies).count() == docs.count()
    assert compare_tokenizers(documents(spark, []), *vocabularies).count() == 0
