"""Exact duplicates against a grouping in plain Python."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import exact_copies, repeats

from .odd_texts import documents

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def digest(text):
    return hashlib.sha256((text or "").encode().translate(LOWER)).hexdigest()


def grouped(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[digest(text)].append(doc_id)
    want = []
    for key, ids in groups.items():
        order = sorted(ids, key=lambda i: (i is not None, i or 0))
        want += [(i, order[-1], len(ids), place == len(ids) - 1, key) for place, i in enumerate(order)]
    return sorted(want, key=str)


@pytest.mark.parametrize("count, shift", [(0, 3), (1, 0), (1, 20), (5000, 0), (5000, 7), (70, 30)])
def test_golomb_codes_come_back(count, shift):
    values = np.unique(np.random.default_rng(count).integers(0, max(1, count) << shift, count))
    codes = repeats.golomb_encode(values, shift)
    assert repeats.golomb_decode(codes, len(values), shift).tolist() == values.tolist()
    assert len(codes) <= len(values) * (shift + 3) / 8 + 1


def test_copies_equal_a_grouping(spark):
    docs = documents(spark).repartition(5)
    rows = [tuple(r) for r in docs.collect()]
    assert sorted(map(tuple, exact_copies.mark_copies(docs).collect()), key=str) == grouped(rows)


def test_a_text_with_a_third_of_all_rows(spark):
    rows = [(i, "The hot text" if i % 3 else f"text {i % 500}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(12)
    assert sorted(map(tuple, exact_copies.mark_copies(docs).collect()), key=str) == grouped(rows)


def test_kept_rows_come_back_whole(spark):
    docs = documents(spark).withColumns({"kept": F.lit("k"), "number": F.lit(7), "a.b c": F.array(F.lit(1.5)), "whole": F.lit(None).cast("date")})
    kept = exact_copies.drop_copies(docs)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    got = kept.collect()
    assert len(got) == len({digest(r.text) for r in docs.collect()}) == len({digest(r.text) for r in got})
    assert {(r.kept, r.number, r["a.b c"][0], r.whole) for r in got} == {("k", 7, 1.5, None)}


def test_an_empty_table(spark):
    nothing = documents(spark, [])
    assert exact_copies.mark_copies(nothing).count() == 0
    assert exact_copies.drop_copies(nothing).count() == 0


def test_hashes_of_an_unknown_partition_count_as_repeated(tmp_path):
    answers = repeats.Repeats(str(tmp_path), 20, 4)
    assert not answers.alone(answers.single(3), np.arange(5, dtype=np.uint64) << np.uint64(44)).any()
