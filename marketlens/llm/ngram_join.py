"""Exact Jaccard self-join of documents on word n-grams, by vertical partitioning.

The global order of n-grams (by hash) is cut into fragments, and with it each
document's set.  Two sets that are alike enough differ in fewer n-grams than
there are fragments, so at least one fragment is equal in both: documents meet
by equal fragments only, which unrelated texts hardly ever share, however common
a passage is.  The overlap of documents that met is then counted fragment by
fragment and summed per pair.

Documents with equal sets are one node.  Nodes that many fragments bring
together are compared with a few pivots first; only nodes that are still apart
afterwards are compared pairwise, so groups of copies don't cost all their
pairs and no link between two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.columns import set_aside
from marketlens.llm.components import components
from marketlens.llm.encoding import free_encoders, text_batches
from marketlens.llm.repeats import find_repeats
from marketlens.llm.staging import staged
from marketlens.llm.words import mix, powers, run_hashes, split_words, steps

WORDS = 5
# Sets are alike from 100 * shared >= PERCENT * union on.
PERCENT = 80
# N-grams whose hash slot occurs in this share of all documents are common. At most a few hundred thousand
# slots can be, whatever the input, because a document has so many n-grams only.
COMMON_SHARE = 1 / 500
SLOTS = 1 << 22
# Fragments beyond those that can differ, by turn; they outweigh fragments that are empty in both sets.
# The first turns leave common n-grams out.
SPARE = (0.25, 1.5, 0.25)
RARE_TURNS = 2
PIVOTS = 2
# Parts of the order in which overlaps are counted.
COUNTED_PARTS = 4
# Rows of a two-column key table that may be broadcast (about 32 MB); a larger one is joined by shuffle.
BROADCAST_KEYS = 1_000_000
# An outline has one bit for each of 512 classes of n-grams: whether the set has an odd number of them.
# Every bit that differs between two outlines stands for an n-gram that differs between the sets.
OUTLINE_BITS = 512
OUTLINE = [f"outline{i}" for i in range(OUTLINE_BITS // 64)]
BATCH_BYTES = 2_000_000

_SALTS = steps(64)


def shingles(texts: pa.Array, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct n-gram hashes of each text, one text after the other, and each text's first place.

    A text with fewer words counts as one n-gram; one without words has none.
    """
    words = split_words(texts)
    counts = np.diff(words.first)
    if not len(words.hashes):
        return np.empty(0, np.uint64), np.zeros(len(counts) + 1, np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    grams = np.zeros(len(owner), np.uint64)
    for k in range(min(size, len(owner))):
        grams[:len(owner) - k] += words.hashes[k:] * powers(size)[k]
    grams = mix(grams)
    place = np.arange(len(owner)) - words.first[owner]
    keep = place <= counts[owner] - size
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = run_hashes(words.hashes, words.first[:-1][counts > 0])
        at = words.first[short]
        grams[at], keep[at] = mix(whole[np.searchsorted(np.flatnonzero(counts > 0), short)] + _SALTS[0]), True
    grams, owner = grams[keep], owner[keep]
    bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
    for start, end in zip(bounds, bounds[1:]):
        grams[start:end].sort()
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def set_keys(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit key a set; sets without n-grams have key 0."""
    keys = np.zeros(len(first) - 1, np.uint64)
    full = np.diff(first) > 0
    if full.any():
        keys[full] = run_hashes(grams, first[:-1][full])
    return keys


def size_classes(largest: int, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """First size of each class of set sizes, and how many n-grams can differ in a pair whose larger set is in it."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, starts[-1] * 3 // 2 + 1))
    return np.array(starts[:-1]), 2 * (np.array(starts[1:]) - 1) * (100 - percent) // (100 + percent)


def fragment_keys(grams: np.ndarray, first: np.ndarray, common: np.ndarray | None = None,
                  percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Set number and key of every fragment by which sets can meet.

    A set takes part in its own size class and in that of the largest set that
    it can be alike to.  `common` (ascending hash slots) is left out at first:
    the rest of two alike sets can't differ in more n-grams than the whole.  If
    too many fragments of a set are empty, equal ones may all be, so it is also
    cut in another way, and so on until few are.  Another set with the same
    trouble does the same, and any other one fits.
    """
    sizes = np.diff(first)
    if not len(grams):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    rare = np.ones(len(grams), bool)
    if common is not None and len(common):
        slots = (grams & np.uint64(SLOTS - 1)).astype(np.int64)
        rare = common[np.minimum(np.searchsorted(common, slots), len(common) - 1)] != slots
    starts, differ = size_classes(int(sizes.max()) * 100 // percent + 1, percent)
    own = np.searchsorted(starts, sizes, "right") - 1
    upper = np.searchsorted(starts, sizes * 100 // percent, "right") - 1
    owners, keys = [], []
    for kind, taking in ((own, sizes > 0), (upper, (sizes > 0) & (upper != own))):
        # In classes where nothing can differ, alike sets are equal and so one node already.
        sets = np.flatnonzero(taking & (differ[np.maximum(kind, 0)] > 0))
        turn = 0
        while len(sets):
            count = sizes[sets]
            at = np.repeat(first[sets] - np.cumsum(count) + count, count) + np.arange(count.sum())
            owner = np.repeat(np.arange(len(sets)), count)
            if turn < RARE_TURNS:
                owner, at = owner[rare[at]], at[rare[at]]
            salt = _SALTS[turn % 64]
            values = mix(grams[at] + salt + np.full(1, turn, np.uint64))
            group = kind[sets]
            parts = np.ceil((differ[group] + 1) * (1 + SPARE[min(turn, len(SPARE) - 1)])).astype(np.int64)
            part = (((values >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
            base = np.cumsum(parts) - parts
            # The sum of its mixed n-grams stands for a fragment, so their order doesn't matter.
            place = base[owner] + part
            order = np.argsort(place, kind="stable")
            begins = np.flatnonzero(np.diff(place[order], prepend=-1))
            filled = np.zeros(len(sets), np.int64)
            if len(begins):
                whose, which = owner[order][begins], part[order][begins].astype(np.uint64)
                label = mix((which << np.uint64(16)) + group[whose].astype(np.uint64) + salt)
                owners.append(sets[whose])
                keys.append(mix(np.add.reduceat(mix(values)[order], begins) ^ label))
                filled = np.bincount(whose, minlength=len(sets))
            sets = sets[filled <= differ[group]]
            turn += 1
    if not owners:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(owners), np.concatenate(keys)


def common_slots(docs: DataFrame) -> np.ndarray:
    """Hash slots of n-grams that at least COMMON_SHARE of all documents hold, ascending.

    Each task counts its documents and reports slots that half the share of them
    hold, so little is shuffled.  Whichever slots are found, the join finds the
    same links; they only spare it meetings of unlike documents.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents = np.zeros(SLOTS, np.int32), 0
        for batch in text_batches(batches, BATCH_BYTES):
            grams, _ = shingles(batch.column("text"))
            np.add.at(held, (grams & np.uint64(SLOTS - 1)).astype(np.int64), 1)
            documents += batch.num_rows
        often = np.flatnonzero(held >= max(2, documents * COMMON_SHARE / 2))
        yield pa.RecordBatch.from_pydict({"slot": np.append(often, -1), "documents": np.append(held[often], documents).astype(np.int64)})

    sums = staged(docs.mapInArrow(count, "slot long, documents long").groupBy("slot")
                  .agg(F.sum("documents").alias("documents")), "slots")
    total = sums.where("slot = -1").first()
    if total is None:
        return np.empty(0, np.int64)
    least = max(20, total.documents * COMMON_SHARE)
    found = sums.where((F.col("slot") >= 0) & (F.col("documents") >= least)).select("slot").toPandas()
    return np.sort(found["slot"].to_numpy(np.int64))


def outlines(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of 64-bit integers a set, with the bits of its outline."""
    count = len(first) - 1
    owner = np.repeat(np.arange(count), np.diff(first))
    kind = ((grams >> np.uint64(24)) % np.uint64(OUTLINE_BITS)).astype(np.int64)
    odd = np.bincount(owner * OUTLINE_BITS + kind, minlength=count * OUTLINE_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(count, -1)


def details(grams: np.ndarray, first: np.ndarray) -> list[bytes]:
    """An outline of each set with at least two bits an n-gram.

    Its length is a power of two, so a longer one folds to the length of a shorter one.
    """
    classes = grams >> np.uint64(24)
    found = []
    for start, end in zip(first, first[1:]):
        bits = max(64, 1 << int(2 * (end - start)).bit_length())
        odd = np.bincount((classes[start:end] & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        found.append(np.packbits(odd.astype(np.uint8)).tobytes())
    return found


def least_difference(one: bytes, other: bytes) -> int:
    """N-grams in which two sets differ at least, by their detailed outlines."""
    short, long = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0) ^ short).sum())


def _sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, node, the key of the document's set (NULL if it has none), and the set's outlines."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoders()
        for batch in text_batches(batches, BATCH_BYTES):
            grams, first = shingles(batch.column("text"))
            sizes = np.diff(first)
            nodes = pa.array(set_keys(grams, first).view(np.int64), mask=sizes == 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), nodes, *map(pa.array, outlines(grams, first).T.copy()),
                 pa.array(details(grams, first), pa.binary())], ["doc_id", "n_shingles", "node", *OUTLINE, "detail"])

    names = ", ".join(f"{name} long" for name in ["doc_id", "n_shingles", "node", *OUTLINE])
    return staged(docs.mapInArrow(describe, f"{names}, detail binary"), "sets")


def _meetings(docs: DataFrame, grams: int) -> DataFrame:
    """(meeting, node, size): nodes that share a fragment; the same company is listed about once.

    Only fragments that occur more than once are shuffled; `grams` is the number
    of n-grams of all sets.
    """
    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        seen = np.empty(0, np.uint64)  # nodes of this task: copies add nothing
        for batch in text_batches(batches, BATCH_BYTES):
            grams, first = shingles(batch.column("text"))
            nodes = set_keys(grams, first)
            owner, keys = fragment_keys(grams, first, common)
            fresh = np.zeros(len(nodes), bool)
            fresh[np.unique(nodes, return_index=True)[1]] = True
            fresh &= ~np.isin(nodes, seen)
            seen = np.concatenate([seen, nodes[fresh]])
            owner, keys = owner[fresh[owner]], keys[fresh[owner]]
            yield keys, nodes[owner], np.diff(first)[owner]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single = repeats.single(TaskContext.get().partitionId())
        for keys, nodes, sizes in fragments(batches):
            again = ~repeats.alone(single, keys)
            yield pa.RecordBatch.from_pydict({"fragment": keys[again].view(np.int64), "node": nodes[again].view(np.int64),
                                              "size": pa.array(sizes[again], pa.int32())})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(list(batches) or [pa.RecordBatch.from_pydict(
            {"fragment": pa.array([], pa.int64()), "node": pa.array([], pa.int64()), "size": pa.array([], pa.int32())})])
        keys, nodes, sizes = (held.column(c).to_numpy() for c in ("fragment", "node", "size"))
        order = np.lexsort((nodes, keys))
        keys, nodes, sizes = keys[order], nodes[order], sizes[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        keys, nodes, sizes = keys[new], nodes[new], sizes[new]
        begins = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else np.empty(0, np.int64)
        counts = np.diff(begins, append=len(keys))
        many = np.repeat(counts > 1, counts)
        nodes, sizes, counts = nodes[many], sizes[many], counts[counts > 1]
        if len(counts):
            begins = np.cumsum(counts) - counts
            company = run_hashes(nodes.view(np.uint64), begins)
            once = np.zeros(len(company), bool)
            once[np.unique(company, return_index=True)[1]] = True
            keep = np.repeat(once, counts)
            yield pa.RecordBatch.from_pydict({"meeting": np.repeat(company, counts)[keep].view(np.int64),
                                              "node": nodes[keep], "size": sizes[keep]})

    common = common_slots(docs)
    repeats = find_repeats(docs, lambda batches: (keys for keys, *_ in fragments(batches)), grams)
    shared = docs.mapInArrow(cut, "fragment long, node long, size int").repartition("fragment")
    return shared.mapInArrow(meet, "meeting long, node long, size int").distinct()


def _parts(docs: DataFrame, chosen: DataFrame, pairs: DataFrame) -> DataFrame:
    """(node, part, grams): the n-grams of every node of `pairs`, in parts of the global order."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BATCH_BYTES):
            grams, first = shingles(batch.column("text"))
            part = grams >> np.uint64(64 - COUNTED_PARTS.bit_length() + 1)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
            begins = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(part, prepend=part[:1]) != 0))
            ends = np.append(begins[1:], len(grams))
            yield pa.RecordBatch.from_pydict(
                {"node": set_keys(grams, first)[owner[begins]].view(np.int64), "part": pa.array(part[begins], pa.int32()),
                 "grams": pa.array([grams[i:j].tobytes() for i, j in zip(begins, ends)], pa.binary())})

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = staged(chosen.join(nodes, "node", "left_semi").select("doc_id").distinct(), "wanted")
    if wanted.count() <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, docs.doc_id.eqNullSafe(wanted.doc_id), "left_semi")
    # A repeated doc_id can bring the same set again.
    return staged(texts.mapInArrow(split, "node long, part int, grams binary").dropDuplicates(["node", "part"]), "parts")


def _alike(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """The pairs (a, b, total) whose overlap, summed over all parts, reaches the threshold."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left").to_pylist(), batch.column("right").to_pylist()
            shared = [len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                      for x, y in zip(left, right)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), batch.column("total"),
                                              pa.array(shared, pa.int64())], ["a", "b", "total", "shared"])

    left = parts.select(F.col("node").alias("a"), "part", F.col("grams").alias("left"))
    right = parts.select(F.col("node").alias("b"), "part", F.col("grams").alias("right"))
    both = pairs.join(left, "a").join(right, ["b", "part"]).select("a", "b", "total", "left", "right")
    sums = both.mapInArrow(count, "a long, b long, total long, shared long") \
        .groupBy("a", "b", "total").agg(F.sum("shared").alias("shared"))
    return sums.where(F.lit(100) * F.col("shared") >= F.lit(PERCENT) * (F.col("total") - F.col("shared")))


def _candidates(meetings: DataFrame, labels: DataFrame | None, turn: int) -> DataFrame:
    """Pairs of nodes that met and aren't in one component yet: with the turn's pivot, or all in the last turn."""
    rows = meetings.withColumn("label", F.col("node"))
    if labels is not None:
        rows = meetings.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        split = rows.groupBy("meeting").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
        rows = rows.join(split, "meeting", "left_semi")
    other = rows.select("meeting", F.struct("node", "size", "label", *OUTLINE).alias("other"))
    if turn < PIVOTS:
        other = other.groupBy("meeting").agg(F.min_by("other", F.xxhash64("other.node", F.lit(turn))).alias("other"))
    differ = sum((F.bit_count(F.col(x).bitwiseXOR(F.col(f"other.{x}"))) for x in OUTLINE), F.lit(0))
    near = (F.lit(100) * F.least("size", "other.size") >= F.lit(PERCENT) * F.greatest("size", "other.size")) & \
        (F.lit(100 + PERCENT) * differ <= F.lit(100 - PERCENT) * (F.col("size") + F.col("other.size")))
    apart = F.col("label") != F.col("other.label") if turn < PIVOTS else F.col("label") < F.col("other.label")
    return rows.join(other, "meeting").where(apart & near).select(
        F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b"),
        (F.col("size") + F.col("other.size")).cast("long").alias("total")).distinct()


def _near(pairs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The pairs whose detailed outlines allow that they are alike."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = [least_difference(x, y) for x, y in zip(*(batch.column(c).to_pylist() for c in ("left", "right")))]
            total = batch.column("total").to_numpy()
            near = (100 + PERCENT) * np.array(differ, np.int64) <= (100 - PERCENT) * total
            yield batch.select(["a", "b", "total"]).filter(pa.array(near))

    left = chosen.select(F.col("node").alias("a"), F.col("detail").alias("left"))
    right = chosen.select(F.col("node").alias("b"), F.col("detail").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "total", "left", "right") \
        .mapInArrow(compare, "a long, b long, total long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    `docs` needs doc_id and text.  A text without words, or NULL, links with
    nothing and is its own component.  Rows with a NULL doc_id link others but
    never name a component, unless it has no other row (then it is NULL).
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = _sets(docs)
    shapes = sets.where("node IS NOT NULL").select("node", *OUTLINE).dropDuplicates(["node"])
    grams = sets.agg(F.sum("n_shingles")).first()[0] or 0
    meetings = staged(_meetings(docs, grams).join(shapes, "node"), "meetings")
    # One document stands for each node.
    chosen = staged(sets.join(meetings.select("node").distinct(), "node", "left_semi")
                    .groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.any_value("detail").alias("detail")), "chosen")
    labels = links = tested = None
    for turn in range(PIVOTS + 1):
        pairs = _candidates(meetings, labels, turn)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = staged(_near(pairs, chosen), "pairs")
        if pairs.isEmpty():
            if turn < PIVOTS:
                continue
            break
        found = staged(_alike(pairs, _parts(docs, chosen, pairs)).select("a", "b"), "links")
        tested = pairs.select("a", "b") if tested is None else tested.unionByName(pairs.select("a", "b"))
        links = found if links is None else links.unionByName(found)
        labels = components(links)
    nodes = sets.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("least"))
    label = F.col("node")
    if labels is not None:
        nodes, label = nodes.join(labels, "node", "left"), F.coalesce("label", "node")
    nodes = nodes.select("node", "least", label.alias("label"))
    lowest = nodes.groupBy("label").agg(F.min("least").alias("component_id"))
    named = nodes.join(lowest, "label").select("node", "component_id")
    return sets.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of `docs` for each group of near duplicates, the one with the smallest doc_id, with all its columns.

    Rows are told apart by doc_id and text, so a missing or repeated doc_id
    doesn't make unlike texts replace each other.  Texts without words all stay.
    """
    keyed, restored = set_aside(docs, "doc_id", "text")
    keyed = keyed.withColumn("key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("key"), "component_id", (F.col("n_shingles") == 0).alias("wordless")).distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key", "wordless")
    first = groups.join(keyed.select("key", "doc_id").distinct(), "key") \
        .groupBy("component_id").agg(F.min(order).alias("first")).select("first.key", "first.wordless")
    copy = F.when(F.col("wordless"), F.monotonically_increasing_id()).otherwise(0)
    return keyed.join(first, "key").withColumn("copy", copy).dropDuplicates(["key", "copy"]).select(*restored)
