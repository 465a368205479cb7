"""Approximate nearest neighbours by a neighbour graph over the whole table.

NN-descent: blocks of vectors on the same side of random planes give a first
graph, and each turn joins the neighbours of every vector with each other, since
neighbours of neighbours are likely neighbours.  A query starts at its own place
in the graph and greedily expands the nearest vectors found so far.  Distances
are Euclidean, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.staging import staged

DEGREE = 24
FIRST_BLOCKS = 6
BLOCK_ROWS = 400
TURNS = 3
# Of each query's nearest vectors found, so many are expanded; hops until the search ends.
BEAM = 300
HOPS = 5
# Vectors compared at once around one vector; more are compared block by block.
AROUND = 96

EDGES = "node long, near long, distance double"


def is_vector(v: Column) -> Column:
    """Not NULL or empty, all components finite numbers, not all zero."""
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.isNotNull() & F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, dtype=np.float32) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0), dtype)


def _table(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    held = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(held).combine_chunks() if held else None


def _nearest(nodes: np.ndarray, near: np.ndarray, distance: np.ndarray, count: int) -> pa.RecordBatch:
    """The `count` nearest distinct neighbours of each node."""
    order = np.lexsort((near, distance, nodes))
    nodes, near, distance = nodes[order], near[order], distance[order]
    new = np.ones(len(nodes), bool)  # a repeated edge has the same distance
    new[1:] = (nodes[1:] != nodes[:-1]) | (near[1:] != near[:-1])
    nodes, near, distance = nodes[new], near[new], distance[new]
    begins = np.flatnonzero(np.diff(nodes, prepend=nodes[:1] - 1))
    rank = np.arange(len(nodes)) - np.repeat(begins, np.diff(begins, append=len(nodes)))
    keep = rank < count
    return pa.RecordBatch.from_pydict({"node": nodes[keep], "near": near[keep], "distance": distance[keep]})


def _block_edges(ids: np.ndarray, x: np.ndarray, reach: np.ndarray | None, count: int) -> tuple[np.ndarray, ...]:
    """Each row's nearest others in a block, if nearer than its `reach`."""
    squares = np.einsum("ij,ij->i", x, x)
    d = np.maximum(squares[:, None] + squares - 2 * (x @ x.T), 0)
    np.fill_diagonal(d, np.inf)
    count = min(count, len(ids) - 1)
    best = np.argpartition(d, count - 1, axis=1)[:, :count]
    value = np.sqrt(np.take_along_axis(d, best, 1))
    good = value < (np.inf if reach is None else reach[:, None])
    return np.repeat(ids, good.sum(axis=1)), ids[best[good]], value[good].astype(float)


def _merge(edges: DataFrame, degree: int) -> DataFrame:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _table(batches)
        if held is not None:
            yield _nearest(*(held.column(c).to_numpy() for c in ("node", "near", "distance")), degree)

    return staged(edges.repartition("node").mapInArrow(merge, EDGES), "graph")


def _first_graph(vectors: DataFrame, rows: int, size: int, degree: int) -> DataFrame:
    bits = max(0, math.ceil(math.log2(max(1, rows / BLOCK_ROWS))))
    rng = np.random.default_rng(5)
    planes = [rng.normal(size=(size, bits)).astype(np.float32) for _ in range(FIRST_BLOCKS)]

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("v"))
            for turn, plane in enumerate(planes):
                side = (x @ plane > 0) @ (1 << np.arange(bits)) if bits else np.zeros(len(x), np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(side.astype(np.int64) * FIRST_BLOCKS + turn),
                                                  batch.column("v")], ["node", "side", "v"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _table(batches)
        if held is None:
            return
        ids, side, x = held.column("node").to_numpy(), held.column("side").to_numpy(), _matrix(held.column("v").chunk(0))
        order = np.lexsort((x[:, 0], side))
        cuts = np.flatnonzero(np.diff(side[order])) + 1
        found = []
        for group in np.split(order, cuts):
            for part in np.array_split(group, -(-len(group) // (2 * BLOCK_ROWS))):
                if len(part) > 1:
                    found.append(_block_edges(ids[part], x[part], None, degree))
        if found:
            yield _nearest(*(np.concatenate(c) for c in zip(*found)), degree)

    # A crowded side is dealt to several tasks; each compares blocks of bounded size.
    dealt = vectors.select("node", "v").mapInArrow(sides, "node long, side long, v array<float>")
    spread = dealt.repartition("side", F.pmod(F.xxhash64("node"), F.lit(4)))
    return _merge(spread.mapInArrow(compare, EDGES), degree)


def _descend(vectors: DataFrame, graph: DataFrame, degree: int) -> DataFrame:
    """One turn: the neighbours of each vector, in both directions, are compared with each other."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _table(batches)
        if held is None:
            return
        centre, ids, reach = (held.column(c).to_numpy() for c in ("centre", "node", "reach"))
        x = _matrix(held.column("v").chunk(0))
        order = np.argsort(centre, kind="stable")
        found = []
        for group in np.split(order, np.flatnonzero(np.diff(centre[order])) + 1):
            for part in np.array_split(group, -(-len(group) // AROUND)):
                if len(part) > 1:
                    found.append(_block_edges(ids[part], x[part], reach[part], 6))
        if found:
            yield _nearest(*(np.concatenate(c) for c in zip(*found)), degree)

    reach = graph.groupBy("node").agg(F.max("distance").alias("reach"))
    known = staged(vectors.join(reach, "node").select("node", "v", "reach"), "reach")
    around = graph.select(F.col("node").alias("centre"), F.col("near").alias("node")).unionByName(
        graph.select(F.col("near").alias("centre"), "node")).distinct()
    better = around.join(known, "node").repartition("centre").mapInArrow(compare, EDGES)
    return _merge(graph.unionByName(better), degree)


def neighbour_graph(vectors: DataFrame, degree: int = DEGREE, turns: int = TURNS) -> DataFrame:
    """Edges (node, near, distance) to about the `degree` nearest others of every vector (node long, v array<float>)."""
    shape = vectors.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    graph = _first_graph(vectors, shape[0], shape[1] or 1, degree)
    for _ in range(turns):
        graph = _descend(vectors, graph, degree)
    return graph


def _measured(pairs: DataFrame, queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """(query, node, distance) of pairs, exactly, on the original components."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gap = _matrix(batch.column("q"), float) - _matrix(batch.column("v"), float)
            yield pa.RecordBatch.from_arrays(
                [batch.column("query"), batch.column("node"), pa.array(np.sqrt((gap * gap).sum(axis=1)))],
                ["query", "node", "distance"])

    both = pairs.join(vectors, "node").join(queries.select("query", F.col("v").alias("q")), "query")
    return both.select("query", "node", "q", "v").mapInArrow(measure, "query long, node long, distance double")


def search(queries: DataFrame, vectors: DataFrame, graph: DataFrame, beam: int = BEAM, hops: int = HOPS) -> DataFrame:
    """All vectors (query, node, distance) that each query's greedy search has visited.

    `queries` (query long, v array<float>) are vectors of the graph, named by
    their node.
    """
    links = staged(graph.select("node", "near").unionByName(
        graph.select(F.col("near").alias("node"), F.col("node").alias("near"))).distinct(), "links")
    nearest = Window.partitionBy("query").orderBy("distance", "node")
    seen = queries.select("query", F.col("query").alias("node"), F.lit(0.0).alias("distance"), F.lit(False).alias("expanded"))
    for _ in range(hops):
        first = seen.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= beam)
        frontier = first.where("NOT expanded").select("query", "node")
        reached = frontier.join(links, "node").select("query", F.col("near").alias("node")).distinct() \
            .join(seen.select("query", "node"), ["query", "node"], "left_anti")
        found = _measured(reached, queries, vectors).withColumn("expanded", F.lit(False))
        marks = frontier.withColumn("now", F.lit(True))
        kept = seen.join(marks, ["query", "node"], "left").select(
            "query", "node", "distance", (F.col("expanded") | F.coalesce("now", F.lit(False))).alias("expanded"))
        seen = staged(kept.unionByName(found), "seen")
    return seen.drop("expanded")


def nearest_vectors(table: DataFrame, is_query: Column, count: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score: the nearest other rows found for each row that `is_query` marks.

    `table` needs vec_id and embedding.  Rows without a usable vector (see
    is_vector), or with another length than most, take no part.  Equal vectors
    are one node of the graph; for a hit, all its rows that can be among the
    nearest are listed, by vec_id.
    """
    rows = table.where(F.col("vec_id").isNotNull() & is_vector(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: x.cast("float")).alias("v"))
    usual = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = staged(rows.where(F.size("v") == (usual.size if usual else 0)).withColumn("key", F.xxhash64("v")), "vectors")
    # Ties go to smaller ids, so no more than the first rows of equal vectors can be listed, and the query's own.
    first = rows.withColumn("place", F.row_number().over(Window.partitionBy("key", "v").orderBy("vec_id"))) \
        .where(F.col("place") <= count + 1)
    nodes = staged(first.groupBy("key", "v").agg(F.array_sort(F.collect_list("vec_id")).alias("copies"))
                   .withColumn("node", F.col("copies")[0]), "nodes")
    vectors = nodes.select("node", "v")
    asked = staged(rows.where(is_query).join(nodes.select("key", "v", "node"), ["key", "v"]).select("vec_id", "node", "v"), "asked")
    queries = asked.select(F.col("node").alias("query"), "v").dropDuplicates(["query"])
    visited = search(queries, vectors, neighbour_graph(vectors))
    best = visited.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("distance", "node"))) \
        .where(F.col("rank") <= count + 1)
    hits = best.join(nodes.select("node", F.explode("copies").alias("vec_id")), "node").select("query", "vec_id", "distance")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (asked.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")).join(hits, "query")
            .where("query_id <> vec_id").select("query_id", "vec_id", F.col("distance").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
