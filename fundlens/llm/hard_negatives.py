"""Hard negatives: rows of another label that score close to an anchor's nearest rows of its own label.

Anchors meet all rows, block by block, so every task compares a bounded number of both.  Inside a task, summaries of
vector segments decide which rows need exact scores.  Of each segment the mean and the deviation are kept (here the
length of what remains when the mean is taken away).  The product of two segments then lies within the product of their
deviations of the product of their means.  Segments are halved level by level, and rows that no anchor can use drop out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.common import Scratch
from fundlens.llm.vectors import equally_long, is_sound, matrix

# Rows and anchors that meet in one task, on average.
BLOCK_ROWS = 20_000
BLOCK_ANCHORS = 16_000
# Anchors compared at once, and segments per vector at each level.
STEP = 128
LEVELS = (2, 8, 32)
# Larger numbers could lead to scores beyond 64 bits.
LARGEST = float(1 << 20)


class Summaries:
    """Means and deviations of vector segments at each level; means are scaled by the root of the segment's length."""

    def __init__(self, vectors: np.ndarray):
        self.levels = []
        for parts in LEVELS:
            wide = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % parts))).reshape(len(vectors), parts, -1).astype(np.float64)
            mean = wide.mean(2)
            self.levels.append((mean * np.sqrt(wide.shape[2]), np.sqrt(((wide - mean[..., None]) ** 2).sum(2))))

    def bounds(self, other: Summaries, level: int, mine: slice, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest possible score of each pair, with room for rounding."""
        (mean, deviation), (mean2, deviation2) = self.levels[level], other.levels[level]
        middle = mean[mine] @ mean2[others].T
        spread = deviation[mine] @ deviation2[others].T
        spread += 1e-9 * (np.abs(middle) + spread) + 1e-3
        return middle - spread, middle + spread


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; floating-point matrices give them exactly while no sum can reach 2**53."""
    longest = lambda x: np.sqrt((x.astype(np.float64) ** 2).sum(1).max(initial=0))
    if longest(a) * longest(b) < 2 ** 52:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def scored(anchors: np.ndarray, rows: np.ndarray, useful: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the rows that may be useful to it, as positions, and their exact scores.

    ``useful(anchor positions, row positions, least, largest)`` tells from a block of bounds which pairs may matter.
    """
    a, b = Summaries(anchors), Summaries(rows)
    for at in range(0, len(anchors), STEP):
        some, left = slice(at, min(at + STEP, len(anchors))), np.arange(len(rows))
        for level in range(len(LEVELS)):
            wanted = useful(some, left, *a.bounds(b, level, some, left))
            needed = wanted.any(0)
            left, wanted = left[needed], wanted[:, needed]
        exact = exact_products(anchors[some], rows[left])
        for i, (mask, scores) in enumerate(zip(wanted, exact)):
            yield at + i, left[mask], scores[mask]


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, ties to smaller ids."""
    if len(scores) > 8 * count:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
        return near[np.lexsort((ids[near], -scores[near]))[:count]]
    return np.lexsort((ids, -scores))[:count]


def met(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], visit: Callable, schema: str) -> DataFrame:
    """Bring every block of anchors together with every block of rows; ``visit`` yields result rows for each pair of blocks."""
    deal = lambda df, n, name: df.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
    every = lambda df, n, name: df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    # Anchors are rows too; new column references tell them apart.
    left = every(deal(anchors.toDF(*anchors.columns), blocks[0], "anchor_block"), blocks[1], "row_block")
    right = every(deal(rows, blocks[1], "row_block"), blocks[0], "anchor_block")
    names = [part.split()[0] for part in schema.split(",")]

    def meet(a: pa.Table, b: pa.Table) -> pa.Table:
        found = list(visit(a, b)) if len(a) and len(b) else []
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * len(names)
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})

    keys = ["anchor_block", "row_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, schema)


def mine_negatives(vectors: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives of each anchor and each of its nearest rows of the same label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition on the id.  Vectors are
    compared as whole numbers, ``floor(scale * x)``, and a score is the inner product with the anchor.  An anchor's positives
    are its ``positives`` highest other rows of the same label.  For each of them the ``negatives`` highest rows of other labels are
    returned whose score lies between ``low`` and ``high`` per cent of the positive's.  Ties go to smaller ids.
    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id or label, or a vector that is null, empty or holds a null, non-finite or very large number
    (over 2**20) take no part.  Shorter vectors count as filled up with zeros.  An id that occurs several times counts once,
    with its smallest label and vector.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "hard-negatives")
    v = F.col("embedding").cast("array<double>")
    rows = (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), v.alias("vector"))
                   .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_sound(F.col("vector")))
                   .filter(F.forall("vector", lambda x: F.abs(x) <= LARGEST))
                   .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
                   .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale))))
    rows = scratch.store(rows, "rows")
    size, asked, longest = rows.agg(F.count("*"), F.count_if(is_anchor(F.col("vec_id"))), F.max(F.size("vector"))).first()
    blocks = (1 + (asked or 0) // BLOCK_ANCHORS, 1 + size // BLOCK_ROWS)
    rows = equally_long(rows, "vector", longest or 0)
    anchors = rows.filter(is_anchor(F.col("vec_id")))

    def nearest_alike(a: pa.Table, b: pa.Table) -> Iterator[tuple]:
        anchor_ids, labels, ids, row_labels = (t[c].to_numpy() for t in (a, b) for c in ("vec_id", "label"))

        def useful(some: slice, left: np.ndarray, least: np.ndarray, largest: np.ndarray) -> np.ndarray:
            alike = (labels[some, None] == row_labels[left]) & (anchor_ids[some, None] != ids[left])
            if len(left) > positives:  # at least this score is reached often enough
                reached = np.where(alike, least, -np.inf)
                alike &= largest >= np.partition(reached, len(left) - positives, 1)[:, [len(left) - positives]]
            return alike

        for i, near, scores in scored(matrix(a["vector"]), matrix(b["vector"]), useful):
            top = best(ids[near], scores, positives)
            yield np.full(len(top), anchor_ids[i]), ids[near[top]], scores[top]

    order = lambda key, column, name: F.row_number().over(Window.partitionBy(*key).orderBy(F.desc(column), name))
    pairs = met(anchors, rows, blocks, nearest_alike, "anchor_id bigint, positive_id bigint, positive_score bigint")
    pairs = scratch.store(pairs.withColumn("place", order(["anchor_id"], "positive_score", "positive_id")).filter(F.col("place") <= positives), "positives")
    wanted = (pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("p"))
                   .select("vec_id", F.col("p.positive_id").alias("positive_ids"), F.col("p.positive_score").alias("positive_scores")))

    def between(a: pa.Table, b: pa.Table) -> Iterator[tuple]:
        labels, ids, row_labels = a["label"].to_numpy(), b["vec_id"].to_numpy(), b["label"].to_numpy()
        anchor_ids, positive_ids, wanted_scores = (a[c].to_pylist() for c in ("vec_id", "positive_ids", "positive_scores"))
        # Only positive scores leave room between the two shares, or a score of 0.
        lowest = np.array([min((low * s / 100 for s in p if s >= 0), default=np.inf) for p in wanted_scores])
        highest = np.array([max((high * s / 100 for s in p if s >= 0), default=-np.inf) for p in wanted_scores])

        def useful(some: slice, left: np.ndarray, least: np.ndarray, largest: np.ndarray) -> np.ndarray:
            return (labels[some, None] != row_labels[left]) & (largest >= lowest[some, None]) & (least <= highest[some, None])

        for i, near, scores in scored(matrix(a["vector"]), matrix(b["vector"]), useful):
            for positive_id, score in zip(positive_ids[i], wanted_scores[i]):
                inside = np.flatnonzero((low * score <= 100 * scores) & (100 * scores <= high * score))
                top = inside[best(ids[near[inside]], scores[inside], negatives)]
                yield (np.full(len(top), anchor_ids[i]), np.full(len(top), positive_id), ids[near[top]],
                       np.full(len(top), score), scores[top])

    found = met(anchors.join(wanted, "vec_id"), rows, blocks, between,
                "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint")
    return (found.withColumn("rank", order(["anchor_id", "positive_id"], "negative_score", "negative_id")).filter(F.col("rank") <= negatives)
                 .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
