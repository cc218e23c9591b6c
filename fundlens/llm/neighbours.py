"""Nearest neighbours by inner product, through a hierarchical k-means tree.

The tree is fitted on a bounded sample and then indexes every vector.  A query walks it best bin first: a priority
queue always opens the branch whose centre is closest.  How many leaves a query visits is calibrated on
the sample against brute force; it goes on while they hold too few vectors for a full result.  One extra coordinate makes all vectors equally long, so that the closest vector is
the one with the largest inner product.

The sampled vectors of the leaves that a query visits show how near its last neighbour is at least, so the leaves
return only rows that can be in its result.

A leaf that holds many vectors is dealt over several cells, so a vector repeated a million times costs no single task more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.common import Scratch, read_table

BRANCHES = 12
# Vectors and queries that meet in one task at most, on average.
CELL_VECTORS = 20_000
CELL_QUERIES = 4_000


class Tree:
    """Centres of a hierarchical k-means clustering; the leaves are numbered."""

    def __init__(self, points: np.ndarray, leaf_size: int, seed: int = 3):
        self.rng = np.random.default_rng(seed)
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []  # a node's number, or -1 - leaf
        self.leaves = 0
        self.root = self._grow(points, leaf_size)

    def _grow(self, points: np.ndarray, leaf_size: int) -> int:
        distinct = np.unique(points, axis=0)
        if len(points) <= leaf_size or len(distinct) <= 1:
            self.leaves += 1
            return -self.leaves
        centres = distinct[self.rng.permutation(len(distinct))[:BRANCHES]]
        for _ in range(8):
            nearest = closest(points, centres)
            centres = np.stack([points[nearest == k].mean(0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
        nearest = closest(points, centres)
        used = np.unique(nearest)
        if len(used) == 1:
            self.leaves += 1
            return -self.leaves
        node = len(self.centres)
        self.centres.append(centres[used])
        self.children.append([])
        self.children[node] = [self._grow(points[nearest == k], leaf_size) for k in used]
        return node

    def assign(self, points: np.ndarray) -> np.ndarray:
        """Leaf of each point, always taking the closest branch."""
        leaf, todo = np.zeros(len(points), np.int64), [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                leaf[rows] = -1 - node
            elif len(rows):
                nearest = closest(points[rows], self.centres[node])
                todo += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return leaf

    def visit(self, query: np.ndarray, least: int, sizes: dict[int, int] | None = None, enough: int = 0) -> list[int]:
        """The first ``least`` leaves, best bin first, and more until they hold ``enough`` vectors by their ``sizes``."""
        queue, found, held = [(0.0, self.root)], [], 0
        while queue and (len(found) < least or held < enough):
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(-1 - node)
                held += sizes.get(-1 - node, 0) if sizes else 0
                continue
            for distance, child in zip(((self.centres[node] - query) ** 2).sum(1).tolist(), self.children[node]):
                heapq.heappush(queue, (distance, child))
        return found


def closest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a coordinate added that makes each as long as the longest."""
    rest = np.maximum(longest ** 2 - (vectors ** 2).sum(1, keepdims=True), 0)
    return np.concatenate([vectors, np.sqrt(rest)], 1)


def top_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and inner products of its ``count`` nearest rows, ties to smaller ids.

    Matrix products pick the rows; the products returned are added up in one fixed order, so equal vectors tie.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    for at in range(0, len(queries), 256):
        rough = queries[at:at + 256] @ vectors.T
        rough[query_ids[at:at + 256, None] == ids] = -np.inf
        k = min(count, len(ids)) - 1
        bound = -np.partition(-rough, k, 1)[:, k]
        for i, (row, least) in enumerate(zip(rough, bound)):
            near = np.flatnonzero((row >= least - 1e-9 * max(1.0, abs(least))) & (row > -np.inf)) if least > -np.inf else np.flatnonzero(row > -np.inf)
            exact = (vectors[near] * queries[at + i]).sum(1)
            best = np.lexsort((ids[near], -exact))[:count]
            yield int(query_ids[at + i]), ids[near][best], exact[best]


def least_products(queries: np.ndarray, query_ids: np.ndarray, leaves: list[list[int]], sample: np.ndarray,
                   sample_ids: np.ndarray, sample_leaves: np.ndarray, count: int) -> np.ndarray:
    """For each query a product that at least ``count`` rows of its ``leaves`` reach.

    The sampled rows of these leaves tell it; with too few of them it is minus infinity, and nothing is left out.
    """
    least = np.full(len(queries), -np.inf)
    if len(sample) < count:
        return least
    for at in range(0, len(queries), 256):
        rough = queries[at:at + 256] @ sample.T
        for row, visited in zip(rough, leaves[at:at + 256]):
            row[~np.isin(sample_leaves, visited)] = -np.inf
        rough[query_ids[at:at + 256, None] == sample_ids] = -np.inf
        least[at:at + 256] = -np.partition(-rough, count - 1, 1)[:, count - 1]
    return np.where(np.isfinite(least), least - 1e-9 * np.maximum(1.0, np.abs(least)), -np.inf)


def calibrated_visits(tree: Tree, points: np.ndarray, longest: float, count: int, recall: float) -> int:
    """Fewest leaves per query that reach the recall on the sample, with brute force as the measure."""
    leaf = tree.assign(lifted(points, longest))
    chosen = np.linspace(0, len(points) - 1, min(300, len(points))).astype(np.int64)
    needed = []
    for query, near, _ in top_products(points[chosen], chosen, points, np.arange(len(points)), count):
        rank = {x: i + 1 for i, x in enumerate(tree.visit(np.append(points[query], 0.0), tree.leaves))}
        needed += [rank[x] for x in leaf[near].tolist()]
    return int(np.quantile(needed, recall, method="higher")) if needed else tree.leaves


def nearest_neighbours(vectors: DataFrame, is_query, count: int = 20, recall: float = 0.97, sample_size: int = 20_000,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` nearest rows of every query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``is_query`` is a condition on the id column.  Vectors that are null, zero, or hold a null or non-finite
    number take no part, nor do null ids; an id that occurs in several rows counts once, with the smallest of its vectors.
    All vectors must have the same length.  At most ``sample_size`` vectors, on average, reach the driver.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "neighbours")
    v = F.col("vector")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = (vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
                   .filter(F.col("vec_id").isNotNull() & v.isNotNull()).filter(sound).groupBy("vec_id").agg(F.min("vector").alias("vector")))
    rows = scratch.store(rows, "vectors")
    size, longest = rows.agg(F.count("*"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()
    result = "query_id bigint, vec_id bigint, score double"
    if not size:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    in_sample = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < min(1.0, sample_size / size) * (1 << 20)
    drawn = rows.filter(in_sample).orderBy("vec_id").toPandas()
    if not len(drawn):
        in_sample = F.col("vec_id") == rows.agg(F.min("vec_id")).first()[0]
        drawn = rows.filter(in_sample).toPandas()
    sample, sample_ids = np.stack(drawn["vector"]), drawn["vec_id"].to_numpy()
    tree = Tree(lifted(sample, longest), max(20, len(sample) // 200))
    visits = calibrated_visits(tree, sample, longest, count, recall)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.assign(lifted(np.stack(batch.column(1).to_numpy(zero_copy_only=False)), longest)) if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int64())], ["vec_id", "vector", "leaf"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            asking = np.stack(batch.column(1).to_numpy(zero_copy_only=False))
            leaves = [tree.visit(np.append(q, 0.0), visits, sizes, count + 1) for q in asking]  # a query may meet itself
            least = least_products(asking, batch.column(0).to_numpy(), leaves, sample, sample_ids, sample_leaves, count)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.float64()), pa.array(leaves, pa.list_(pa.int64()))],
                                             ["vec_id", "vector", "least", "leaves"])

    indexed = scratch.store(rows.mapInArrow(index, "vec_id bigint, vector array<double>, leaf bigint"), "index")
    sample_leaves = indexed.filter(in_sample).orderBy("vec_id").select("leaf").toPandas()["leaf"].to_numpy()
    sizes = {r["leaf"]: r["count"] for r in indexed.groupBy("leaf").count().collect()}  # one row per leaf
    asked = rows.filter(is_query(F.col("vec_id")))
    blocks = 1 + asked.count() * visits // (tree.leaves * CELL_QUERIES)
    cells = F.create_map(*[F.lit(x) for k in range(tree.leaves) for x in (k, 1 + sizes.get(k, 0) // CELL_VECTORS)])
    stored = (indexed.withColumn("cell", F.pmod(F.xxhash64("vec_id"), cells[F.col("leaf")]))
                     .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    queries = (asked.mapInArrow(walk, "vec_id bigint, vector array<double>, least double, leaves array<bigint>")
                    .select("vec_id", "vector", "least", F.explode("leaves").alias("leaf"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
                    .withColumn("cell", F.explode(F.sequence(F.lit(0).cast("bigint"), cells[F.col("leaf")].cast("bigint") - 1))))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            q, v = (np.stack(t["vector"].to_numpy()) for t in (left, right))
            near = top_products(q, left["vec_id"].to_numpy(), v, right["vec_id"].to_numpy(), count)
            found = [(i, ids[s >= least], s[s >= least]) for (i, ids, s), least in zip(near, left["least"].to_numpy())]
        join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else [], kind)
        return pa.table({"query_id": join([np.full(len(i), q) for q, i, _ in found], pa.int64()),
                         "vec_id": join([i for _, i, _ in found], pa.int64()), "score": join([s for _, _, s in found], pa.float64())})

    keys = ["leaf", "cell", "block"]
    near = queries.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(meet, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all the others."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), lambda vec_id: vec_id % 20 == 0)
