"""Corpus operators against brute-force versions, exact round trips and known cases on small made-up rows."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import (
    fingerprints, line_templates, neighbours, ngram_join, packing, passage_quality, pieces, token_frames, toxicity,
    url_filters,
)
from marketlens.session import scratch_path

DOCS = "doc_id long, text string, extra string"
# Made-up texts with odd white space, marks and repeats.
ODD = ["", None, " ", "a  b\n\n c ", "it's I'LL", "x <|endoftext|>  y", "é　ß 日本語\t🙂", "word " * 3000, "same text", "same text"]


def words(seed: int, count: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "e") for i, t in enumerate(ODD)], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, nothing, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    folder = scratch_path(spark, "tokens")
    token_frames.write_tokens(docs, folder, path, 2)
    plain, start, want = Tokenizer.from_file(path), 0, []
    for i, text in enumerate(ODD):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((i * 3, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(map(tuple, token_frames.token_index(spark, folder).collect())) == want
    one = token_frames.read_documents(spark, folder, [12]).collect()
    assert [r.doc_id for r in one] == [12] and one[0].ids == plain.encode(ODD[4], add_special_tokens=False).ids + [2]
    empty = scratch_path(spark, "tokens")
    token_frames.write_tokens(nothing, empty, path, 2)
    assert token_frames.token_index(spark, empty).count() == 0


def test_packing_fills_sequences_without_gaps(docs, nothing, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    cut = packing.token_pieces(docs, path, 0, capacity=64)
    smaller = packing.token_pieces(docs, path, 0, capacity=64, batch_bytes=200, words=3)
    assert smaller.exceptAll(cut).isEmpty() and smaller.count() == cut.count()
    rows = packing.pack(cut, capacity=64, partition_pieces=20).toPandas().sort_values(["sequence_id", "offset"])
    assert len(rows) == cut.count() and rows.groupby("sequence_id").length.sum().max() <= 64
    assert (rows.offset == rows.groupby("sequence_id").length.cumsum() - rows.length).all()
    bound = packing.lower_bound(np.bincount(rows.length, minlength=65))
    assert bound <= rows.sequence_id.nunique() <= bound + 1
    assert packing.pack(packing.token_pieces(nothing, path, 0)).count() == 0


def test_lower_bound_counts_large_pieces():
    assert packing.lower_bound(np.bincount([6, 6, 6], minlength=11)) == 3
    assert packing.lower_bound(np.bincount([5, 5, 5], minlength=11)) == 2


def test_fingerprints_follow_the_shared_part(docs, nothing):
    a, b = " ".join(words(1, 600)), " ".join(words(2, 600))
    same, shifted, other = fingerprints.sketches([a, b[:700] + a, b])
    assert fingerprints.likeness(same, same) == 1
    assert fingerprints.likeness(same, shifted) > 0.6 and fingerprints.likeness(same, other) < 0.1
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    assert len(rows) == len(ODD) and rows[24].fingerprint == rows[27].fingerprint and rows[27].near_next == 1
    assert fingerprints.compare_with_next(nothing).count() == 0


def test_near_duplicates_match_all_pairs(spark, nothing):
    rng = np.random.default_rng(3)
    texts = [*ODD]
    for group in range(12):
        base = words(group, int(rng.integers(5, 120)))
        for _ in range(6):
            copy = list(base)
            for at in rng.integers(0, len(copy), int(rng.integers(0, 4))):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    label = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if v == high else v for v in label]
    got = ngram_join.near_duplicates(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS))
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(label))
    assert ngram_join.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("text", ["two words", "now three words", "one"])
def test_near_duplicates_of_a_table_with_few_words(spark, text):
    few = spark.createDataFrame([(1, text, ""), (2, None, ""), (3, text, "")], DOCS).coalesce(1)
    got = {tuple(r) for r in ngram_join.near_duplicates(few).collect()}
    assert got == {(1, 1, 1), (2, 0, 2), (3, 1, 1)}
    grams, first = ngram_join.shingles(pa.array([text]))
    assert len(grams) == 1 and first.tolist() == [0, 1]


def test_only_near_duplicates_replace_each_other(spark):
    text = [" ".join(words(1400 + i, 40)) for i in range(6)]
    rows = [(None, text[0]), (None, text[1]), (None, text[1]), (7, text[2]), (7, text[3]), (7, text[3]), (5, text[4] + " end"),
            (9, text[4]), (None, text[4]), (None, None), (None, None), (3, ""), (8, text[5])]
    docs = spark.createDataFrame([(i, t, "e") for i, t in rows], DOCS)
    got = corpus_pipeline.keep_first_copies(spark, docs, "")
    want = [(None, text[0]), (None, text[1]), (7, text[2]), (7, text[3]), (5, text[4] + " end"), (None, None), (None, None),
            (3, ""), (8, text[5])]
    assert got.columns == docs.columns and sorted(map(str, want)) == sorted(str((r.doc_id, r.text)) for r in got.collect())


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_good, corpus_pipeline.drop_toxic, corpus_pipeline.keep_first_copies])
def test_pipeline_stages_return_clashing_columns_unchanged(spark, tmp_path, stage):
    names = ["quality", "toxicity", "key", "copy", "wordless", "node", "a.b"]
    rows = [(i, " ".join(words(i, 40)), *range(7)) for i in range(60)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    got = stage(spark, docs, str(tmp_path))
    assert got.columns == docs.columns and sorted(map(tuple, got.collect())) == rows


def test_outlines_never_overstate_a_difference():
    rng = np.random.default_rng(5)
    for size, other, shared in ((1, 1, 0), (40, 50, 40), (900, 700, 650), (5000, 30, 10), (3000, 3000, 3000)):
        grams = rng.integers(0, 1 << 63, size + other - shared, dtype=np.uint64)
        sets = np.concatenate([grams[:size], grams[size - shared:]])
        one, two = ngram_join.details(sets, np.array([0, size, size + other]))
        found = ngram_join.least_difference(one, two)
        assert found == ngram_join.least_difference(two, one)
        assert found <= size + other - 2 * shared
        if max(size, other) < 2 * min(size, other):  # a far smaller set has too few bits to tell more
            assert found >= 0.2 * (size + other - 2 * shared)


def test_neighbours_find_the_nearest(spark):
    x = np.random.default_rng(4).normal(size=(600, 8)).astype(np.float32)
    x[5] = x[6] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_vectors(table, F.col("vec_id") % 50 == 0).toPandas()
    found = 0
    for i in range(0, 600, 50):
        d = np.sqrt(((x.astype(float) - x[i].astype(float)) ** 2).sum(axis=1))
        d[i] = np.inf
        found += len(set(np.argsort(d)[:10]) & set(got[got.query_id == i].vec_id))
    assert len(got) == 120 and found >= 0.95 * 120


def test_pieces_equal_the_model_and_come_back(docs, tokenizer_dir):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    encoded = pieces.encode_pieces(docs, path)
    want = SentencePieceProcessor(model_file=path).encode([t or "" for t in ODD])
    assert [r.ids for r in encoded.orderBy("doc_id").collect()] == want
    assert [r.text for r in pieces.decode_pieces(encoded, path).orderBy("doc_id").collect()] == [t or "" for t in ODD]


def test_url_rules_and_trust(spark):
    link = '<a href="https://{}/x">'.format
    rows = [(1, "http://A.org/p?q", link("b.net")), (2, "https://b.net/x", ""), (3, "http://bad.com/de/1", ""),
            (4, "https://c.net/x#y", link("bad.com")), (5, None, None), (6, "no address", "")]
    rules = [url_filters.Rule("allow", "org"), url_filters.Rule("block", "com", "/de/")]
    got = {r.page_id: r for r in url_filters.judge_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert [got[i].verdict for i in range(1, 7)] == ["allow", "allow", "block", "block", "allow", "allow"]
    assert (got[1].host, got[1].path, got[1].rule, got[5].host, got[4].path) == ("a.org", "/p", "org/", "", "/x")


def test_recurring_lines_go_and_copies_stay(spark, nothing):
    passage = " ".join(words(99, 60))
    rows = [(i, "\n".join([" ".join(words(i, 12)), passage + f" {i}", " ".join(words(50 + i, 9))]), "")
            for i in range(8)]
    copy = "\n".join(" ".join(words(200 + k, 20)) for k in range(4))
    rows += [(100 + i, copy, "") for i in range(6)] + [(200, None, ""), (201, "", "")]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[i].dropped_lines == 1 and passage[:80] not in got[i].text for i in range(8))
    assert all(got[100 + i].text == copy for i in range(6)) and got[200].text is None and got[201].text == ""
    assert line_templates.drop_recurring_lines(nothing).count() == 0


@pytest.mark.parametrize("height", [2, 3])
def test_recurring_blocks_go_line_by_line(spark, height):
    block = [" ".join(words(300 + k, 4 + 5 * k)) for k in range(height)]
    own = {i: [" ".join(words(400 + i, 30)), " ".join(words(500 + i, 20))] for i in range(8)}
    rows = [(i, "\n".join([first, *block, last]), "") for i, (first, last) in own.items()]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[i].text == "\n".join(own[i]) and got[i].dropped_lines == height for i in own)


def test_copies_do_not_shield_a_recurring_line(spark):
    line = " ".join(words(600, 10))
    rows = [(i, "\n".join([" ".join(words(700 + i, 30)), line, " ".join(words(800 + i, 20))]), "") for i in range(12)]
    copied = [" ".join(words(900 + k, 40)) for k in range(3)]
    rows += [(100 + i, "\n".join([copied[0], line, *copied[1:], f"copy {i % 7}"]), "") for i in range(600)]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert not any(line in r.text for r in got.values())
    assert all(text in got[100 + i].text for i in range(600) for text in copied)


def test_short_lines_and_rows_of_numbers_stay(spark):
    notice = "This invented notice of the test stands under every page of the site"
    rows = [(i, "\n".join([" ".join(words(1500 + i, 30)), "Yes.", f"{i}.5 {i * 7} 12", notice, "Thank you."]), "") for i in range(5)]
    got = spark.createDataFrame(rows, DOCS).withColumns({"row": F.lit(1), "lines": F.lit("x"), "_row": F.lit("y"), "a.b": F.lit(2)})
    got = line_templates.drop_recurring_lines(got)
    assert got.columns == ["doc_id", "text", "extra", "row", "lines", "_row", "a.b", "dropped_lines"]
    for r in got.collect():
        assert r.text == rows[r.doc_id][1].replace(f"{notice}\n", "") and (r.row, r.lines, r["a.b"], r.dropped_lines) == (1, "x", 2, 1)


def test_a_line_is_found_behind_many_near_copies(spark):
    """The first documents compared may all be near copies; the others decide then."""
    near = " ".join(words(1601, 200))
    sketches = line_templates.sketches(pa.array([f"{near} end{i}" for i in range(40)] + [" ".join(words(1700 + i, 60)) for i in range(2)]))
    held = spark.createDataFrame([(1, i, 12, float(i), 1) for i in range(42)], "template long, row long, plain int, turn double, copies int")
    texts = spark.createDataFrame([(i, x.astype(np.uint16).tobytes()) for i, x in enumerate(sketches)], "row long, sketch binary")
    one = spark.createDataFrame([(1,)], "template long")
    assert not line_templates.recurs(sketches[:16].astype(np.uint16))
    assert line_templates._settled(one, held, texts, 3).count() == 1
    assert line_templates._settled(one, held.where("row < 41"), texts, 3).count() == 0


def test_lines_repeated_within_one_document_stay(spark):
    refrain, footer = " ".join(words(1000, 6)), " ".join(words(1001, 9))
    song = "\n".join(f"{' '.join(words(1100 + i, 12))}\n{refrain}" for i in range(30))
    rows = [(1, song, ""), (2, "\n".join([" ".join(words(1200, 300)), *[footer] * 40]), "")]
    rows += [(3 + i, " ".join(words(1300 + i, 30)) + "\n" + footer, "") for i in range(5)]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[1].text == song and got[1].dropped_lines == 0
    assert got[2].dropped_lines == 40 and all(got[3 + i].dropped_lines == 1 for i in range(5))


@pytest.mark.parametrize("model, column, bad", [(toxicity, "toxicity", "nasty brute"), (passage_quality, "quality", "!!! ### $$$")])
def test_models_hold_on_unseen_documents(spark, nothing, model, column, bad):
    label = column == "toxicity"
    rows = [(i, " ".join(words(i, 40) + ([bad] * 6 if i % 3 == 0 else [])), "") for i in range(400)]
    rows += [(1000, None, ""), (1001, "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int((i % 3 == 0) == label)) for i in range(300)], "doc_id long, mark int")
    fitted = model.fit(docs, labels, "mark")
    scores = {r.doc_id: r[column] for r in model.score(docs, fitted).collect()}
    right = [(scores[i] > 0.5) == ((i % 3 == 0) == label) for i in range(300, 400)]
    assert np.mean(right) >= 0.97 and 0 <= scores[1000] == scores[1001] <= 1
    assert model.score(nothing, model.fit(nothing, labels, "mark")).count() == 0
