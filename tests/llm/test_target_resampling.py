"""Importance resampling against a version in plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.llm.target_resampling import Draw, draw_documents, draw_scores

from .odd_texts import TEXTS, documents

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
TARGET = ["what did the cats do on the mat", "how many more came", None, ""]


def brute(rows, target, draw):
    def runs(text):
        words = WORD.findall((text or "").translate(LOWER))
        features = [" ".join(words[i:i + n]) for n in range(1, draw.longest_run + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(x.encode()) % draw.buckets for x in features]

    found = [(doc_id, *runs(text)) for doc_id, text in rows]
    source, wanted = (Counter(b for x in lists for b in x) for lists in ([x for *_, x in found], [runs(t)[1] for t in target]))
    s, t = source.total() + draw.buckets, wanted.total() + draw.buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in range(draw.buckets)]
    scored = []
    for doc_id, words, own in found:
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        key = "" if doc_id is None else doc_id
        h = int(hashlib.sha256(f"{draw.seed}:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((words >= draw.least_words, doc_id, len(own), weight, score))
    order = sorted(scored, key=lambda r: (not r[0], -r[4], r[1] is not None, r[1] or 0))
    drawn = sum(r[0] for r in scored) * draw.percent // 100
    return sorted([(*r[1:], place + 1 if place < drawn else None) for place, r in enumerate(order)], key=str)


@pytest.mark.parametrize("draw", [Draw(), Draw(longest_run=3, buckets=500, percent=40, least_words=2, seed=5)])
def test_scores_and_ranks_equal_the_plain_version(spark, draw):
    texts = TEXTS + [" ".join(f"w{i * k % 17}" for k in range(i % 40)) for i in range(150)]
    docs = documents(spark, texts).repartition(4)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = sorted(map(tuple, draw_scores(docs, target, draw).collect()), key=str)
    assert got == brute([tuple(r) for r in docs.collect()], TARGET, draw)


def test_drawn_rows_come_back_whole(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.repeat(F.lit("cat "), 30), "id").alias("text"),
                                   F.lit(1).alias("rank"), F.lit("x").alias("part"), F.lit("y").alias("before"))
    target = spark.createDataFrame([("cat",)], "text string")
    drawn, ranks = draw_documents(docs, target), draw_scores(docs, target).where("rank IS NOT NULL")
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in ranks.collect()} and drawn.count() == 40


def test_a_target_like_some_documents_draws_those(spark):
    rows = [(i, ("alpha beta gamma " if i % 10 else "delta kappa omega ") * 10) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    drawn = draw_documents(docs, spark.createDataFrame([("omega delta kappa " * 50,)], "text string")).collect()
    assert len(drawn) == 100 and sum(r.doc_id % 10 == 0 for r in drawn) > 60


def test_empty_tables(spark):
    nothing = documents(spark, [])
    assert draw_scores(nothing, nothing).count() == 0
    assert draw_documents(nothing, nothing).count() == 0
    assert draw_scores(documents(spark), nothing).count() == len(TEXTS) + 2
