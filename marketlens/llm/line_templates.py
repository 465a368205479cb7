"""Removal of boilerplate lines that recur across documents, by a tree of line templates.

As in log parsing, a line is parsed down a tree of fixed depth: by its number
of words, then by its leading words.  Words with digits count as variable.  A
leaf holds templates that leave one quarter of the remaining words variable, so
lines that differ within one such stretch share a template.

A template recurs if several documents that are unlike each other hold it,
however many lines around it recur too.  Copies of a whole document repeat all
its lines as well, but are alike; they are left to document-level deduplication.
For each template a few of its documents are compared, by minima of their
n-gram hashes; where those don't settle it, all are.

A short line is also written by people who never read each other.  A line of w
plain words (those without digits) therefore recurs only if `least_documents`
different texts hold it, three times as many for each word that it has less than
four, and in any case one text in 3^w of the corpus.  Rows of numbers always stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.encoding import free_encoders, text_batches
from marketlens.llm.ngram_join import BROADCAST_KEYS, shingles
from marketlens.llm.staging import staged
from marketlens.llm.words import mix, split_words, steps

LEADING = 3
STRETCHES = 4
# Shorter lines must agree in all their words.
LEAST_WORDS = 8
# A recurring template stands in so many documents that are unlike each other.
LEAST_DOCUMENTS = 3
# Lines with fewer plain words must stand in more documents, by this factor a word.
SURE_WORDS, RARER = 4, 3
# Documents of a template that are compared first.
COMPARED = 16
# Near copies share 80 % of their n-grams; the estimate from a sketch can be lower by chance.
ALIKE = 0.7
SKETCH_BITS = 6
# Minima by which copies of a text are counted.
LABELS = 4
BATCH_BYTES = 4_000_000

_SALTS = steps(STRETCHES + 2)
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True

LINES = "row long, line int, template long, plain int"


def line_templates(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Text number, line number, template hashes (one row of 4 a line) and plain words of every line with words."""
    words = split_words(texts)
    if not len(words.starts):
        none = np.empty(0, np.int64)
        return none, none, np.empty((0, STRETCHES), np.uint64), none
    breaks = np.concatenate([[0], np.cumsum(words.raw == 10)])
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    line = breaks[words.starts]
    starts = np.flatnonzero((np.diff(line, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    counts = np.diff(starts, append=len(line))
    digits = np.add.reduceat(_DIGIT[words.raw], words.starts) > 0
    hashes = np.where(digits, _SALTS[0], words.hashes)
    place = np.arange(len(hashes)) - np.repeat(starts, counts)
    spread = np.repeat(counts, counts)
    salted = mix(hashes + place.astype(np.uint64) * _SALTS[1])
    leading = np.add.reduceat(np.where(place < LEADING, salted, 0), starts)
    leaf = mix(leading + counts.astype(np.uint64))
    stretch = np.where(place < LEADING, -1, (place - LEADING) * STRETCHES // np.maximum(spread - LEADING, 1))
    whole = np.add.reduceat(salted, starts)
    templates = np.empty((len(starts), STRETCHES), np.uint64)
    for k in range(STRETCHES):
        rest = whole - np.add.reduceat(np.where(stretch == k, salted, 0), starts)
        templates[:, k] = mix(leaf ^ mix(np.where(counts < LEAST_WORDS, whole, rest + _SALTS[k + 2])))
    return owner[starts], line[starts] - breaks[words.bounds[owner[starts]]], templates, np.add.reduceat(~digits, starts, dtype=np.int64)


def sketches(texts: pa.Array) -> np.ndarray:
    """One row a text: the least n-gram hash in each of 64 equal ranges of hashes, 0 where there is none."""
    grams, first = shingles(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    place = (owner << SKETCH_BITS) + (grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
    least = np.flatnonzero(np.diff(place, prepend=-1))
    found = np.zeros(len(texts) << SKETCH_BITS, np.uint64)
    found[place[least]] = grams[least]
    return found.reshape(len(texts), -1)


def unlike(held: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether each sketch (one a row) is unlike `other`, one sketch or one a row."""
    either = (held != 0) | (other != 0)
    return ((held == other) & either).sum(axis=1) < ALIKE * either.sum(axis=1)


def recurs(held: np.ndarray, least: int = LEAST_DOCUMENTS) -> bool:
    """Whether so many of the sketches (one a row) are unlike each other."""
    for _ in range(least - 1):
        if not len(held):
            return False
        held = held[unlike(held, held[0])]
    return len(held) > 0


def _texts(docs: DataFrame) -> DataFrame:
    """row, its sketch, its copies, and turn, by which documents are chosen for comparison: the lowest first.

    A document with many copies gets a late turn, so that a group of copies is
    chosen about as often as one other document, however large it is.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoders()
        for batch in text_batches(batches, BATCH_BYTES):
            found = sketches(batch.column("text"))
            # An empty range becomes the highest number, which is -1 as a long.
            labels = (found - np.uint64(1)).reshape(len(found), LABELS, -1).min(axis=2).view(np.int64)
            # The low bits tell hashes of one range apart.
            yield pa.RecordBatch.from_pydict(
                {"row": batch.column("row"), "sketch": pa.array([x.tobytes() for x in found.astype(np.uint16)], pa.binary()),
                 "labels": pa.array(list(labels), pa.list_(pa.int64()))})

    texts = staged(docs.select(_row().alias("row"), "text").mapInArrow(describe, "row long, sketch binary, labels array<long>")
                   .dropDuplicates(["row"]), "sketches")
    labels = texts.select("row", F.explode("labels").alias("label")).where("label <> -1")
    shared = staged(labels.groupBy("label").agg(F.count("*").alias("copies")).where("copies > 1"), "shared-labels")
    if shared.count() <= BROADCAST_KEYS:
        shared = F.broadcast(shared)
    copies = labels.join(shared, "label").groupBy("row").agg(F.max("copies").alias("copies"))
    # The least of n exponential variables, each n times as long, is as long as one.
    chance = (F.pmod(F.xxhash64("row"), F.lit(1 << 40)) + 1) / F.lit(float(1 << 40))
    return texts.join(copies, "row", "left").withColumn("copies", F.coalesce("copies", F.lit(1))).select(
        "row", "sketch", "copies", (-F.log(chance) * F.col("copies")).alias("turn"))


def _needed(least: int, total: int):
    """The different texts that must hold a line with `plain` plain words, in a corpus of `total` rows."""
    fewer = F.greatest(F.lit(0), SURE_WORDS - F.col("plain"))
    return F.greatest(F.lit(least) * F.pow(F.lit(float(RARER)), fewer), F.lit(total) / F.pow(F.lit(float(RARER)), F.col("plain")))


def _recurring(candidates: DataFrame, texts: DataFrame, least: int, total: int) -> DataFrame:
    """The templates of `candidates` that enough documents unlike each other hold."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [recurs(np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1), least) for x in batch.column("held").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("template"), pa.array(found, pa.bool_())], ["template", "found"])

    # A line that one document repeats counts once, and so do the copies of a text.
    holders = staged(candidates.groupBy("template", "row").agg(F.min("plain").alias("plain"))
                     .join(texts.select("row", "turn", "copies"), "row"), "holders")
    often = holders.groupBy("template").agg(
        F.min("plain").alias("plain"), F.sum(1 / F.col("copies")).alias("different"), F.count("*").alias("holders"))
    # Texts that share a long passage look like copies here. The comparison below tells them apart, and where it is
    # all that a line needs, copies count too.
    needed = _needed(least, total)
    enough = F.when(needed > least, F.ceil("different") >= needed).otherwise(F.col("holders") >= least)
    often = staged(often.where(enough).select("template", "holders"), "often")
    order = Window.partitionBy("template").orderBy("turn", "row")
    chosen = holders.join(often, "template", "left_semi") \
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= max(COMPARED, least))
    held = chosen.select("template", "row").join(texts.select("row", "sketch"), "row") \
        .groupBy("template").agg(F.collect_list("sketch").alias("held"))
    compared = staged(held.mapInArrow(compare, "template long, found boolean"), "compared")
    open_ones = compared.where("NOT found").join(often.where(F.col("holders") > max(COMPARED, least)), "template").select("template")
    return compared.where("found").select("template").unionByName(_settled(open_ones, holders, texts, least))


def _settled(templates: DataFrame, holders: DataFrame, texts: DataFrame, least: int) -> DataFrame:
    """Those of `templates` that recur, judged by all documents that hold them.

    Each turn takes one document of a template and leaves only those unlike it.
    """
    def leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1)
                          for c in ("sketch", "other"))
            yield batch.select(["template", "turn", "sketch"]).filter(pa.array(unlike(own, other)))

    left = holders.join(templates, "template", "left_semi").select("template", "row", "turn") \
        .join(texts.select("row", "sketch"), "row").drop("row")
    for _ in range(least - 1):
        first = left.groupBy("template").agg(F.min_by("sketch", "turn").alias("other"))
        left = staged(left.join(first, "template").mapInArrow(leave, "template long, turn double, sketch binary"), "unlike")
    return left.select("template").distinct()


def recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """row (a hash of doc_id and text) and the numbers, from 0, of its lines that follow a recurring template."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BATCH_BYTES):
            owner, line, templates, plain = line_templates(batch.column("text"))
            row = batch.column("row").to_numpy()[owner]
            # All four templates of a short line are the same.
            for k in range(STRETCHES):
                own = plain > 0 if k == 0 else (templates[:, k] != templates[:, 0]) & (plain > 0)
                yield pa.RecordBatch.from_pydict(
                    {"row": row[own], "line": pa.array(line[own], pa.int32()), "template": templates[own, k].view(np.int64),
                     "plain": pa.array(plain[own], pa.int32())})

    total = docs.count()
    lines = staged(docs.select(_row().alias("row"), "text").mapInArrow(parse, LINES), "lines")
    often = lines.groupBy("template").agg(F.count("*").alias("places"), F.min("plain").alias("plain")) \
        .where(F.col("places") >= _needed(least_documents, total)).select("template")
    candidates = staged(lines.join(often, "template", "left_semi"), "repeated-lines")
    recurring = staged(_recurring(candidates, _texts(docs), least_documents, total), "recurring-templates")
    return (candidates.join(recurring, "template", "left_semi")
            .groupBy("row").agg(F.sort_array(F.collect_set("line")).alias("lines")))


def _row():
    return F.xxhash64("doc_id", "text")


def drop_recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """`docs` without the lines that recur across documents, and `dropped_lines`, their number.

    `docs` needs doc_id and text; other columns stay, whatever their names,
    except that n_chars, where there is one, follows the text, and a column
    `dropped_lines` is replaced.  A text keeps its other lines, blank ones
    included; NULL stays NULL.
    """
    names = [c for c in docs.columns if c != "dropped_lines"]
    drops = recurring_lines(docs.select("doc_id", "text"), least_documents)
    whole = docs.select(_row().alias("row"), F.struct(*(F.col(f"`{c}`") for c in names)).alias("whole"))
    text = F.col("whole.text")
    kept = F.array_join(F.filter(F.split(text, "\n", -1), lambda x, i: ~F.array_contains("lines", i)), "\n")
    changed = {"text": F.when(F.col("lines").isNull(), text).otherwise(kept)}
    if "n_chars" in names:
        changed["n_chars"] = F.when(F.col("lines").isNull(), F.col("whole.n_chars")).otherwise(
            F.char_length(kept).cast(docs.schema["n_chars"].dataType))
    return whole.join(drops, "row", "left").select(
        *(changed.get(c, F.col("whole").getField(c)).alias(c) for c in names),
        F.coalesce(F.size("lines"), F.lit(0)).alias("dropped_lines"))
