"""Near duplicates among vectors, found by walking a flat graph.

Equal vectors are one node of the graph.  Nodes are dealt over clusters that overlap: each goes to the ``overlap`` nearest.  Inside a
cluster, every node is linked with diverse near nodes (robust pruning: a candidate is dropped if a node already linked
is much closer to it) and with a few far ones.  The lists that a node gets in its clusters are joined.

A search starts at medoids and walks to the nodes nearest to a vector, keeping the best ``width`` on the way.  From
those similar enough it spreads along the graph as long as it finds more.  Every pair is verified on the original vectors.
An audit compares the links of a sample of nodes with brute force; while too many are missing, the search is widened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import Scratch, join_groups, read_table
from fundlens.llm.components import connected_components
from fundlens.llm.vectors import equally_long, is_sound, matrix

# Nodes of a cluster on average, and the most that share one task; a larger cluster is dealt over several cells.
CLUSTER_NODES = 2_000
CELL_NODES = 6_000
# Links of a node: candidates examined, far candidates among them, links kept, and how much closer a pruning link must be.
CANDIDATES, FAR, DEGREE, CLOSER = 48, 12, 20, 1.2
MEDOIDS = 24
# Queries that walk at once.
STEP = 256


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def cluster_centres(points: np.ndarray, count: int, apart: float, rng: np.random.Generator) -> np.ndarray:
    """Spherical k-means from starting points that are less similar than ``apart``, so that a crowd gets one centre."""
    chosen = np.zeros((count, points.shape[1]))
    found = 0
    for i in rng.permutation(len(points)):
        if found < count and (found == 0 or (chosen[:found] @ points[i]).max() < apart):
            chosen[found] = points[i]
            found += 1
    centres = chosen[:found]
    for _ in range(4):
        nearest = np.concatenate([(points[i:i + 2048] @ centres.T).argmax(1) for i in range(0, len(points), 2048)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, sums, centres)
        centres = unit(centres)
    return centres


def pruned_links(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """For each point up to ``2 * DEGREE`` others to walk to, as positions; -1 fills the rest."""
    count = len(points)
    near, far = min(CANDIDATES - FAR, count - 1), min(FAR, count - 1)
    links = np.full((count, 2 * DEGREE), -1, np.int32)
    if count < 2:
        return links
    for at in range(0, count, STEP):
        some = np.arange(at, min(at + STEP, count))
        similar = points[some] @ points.T
        similar[np.arange(len(some)), some] = -2
        pool = np.concatenate([np.argpartition(-similar, near - 1, 1)[:, :near], rng.integers(0, count, (len(some), far))], 1)
        closeness = np.take_along_axis(similar, pool, 1)
        order = np.argsort(-closeness, 1, kind="stable")
        pool, distance = np.take_along_axis(pool, order, 1), 1 - np.take_along_axis(closeness, order, 1)
        between = 1 - points[pool] @ points[pool].transpose(0, 2, 1)
        open_, kept = distance < 2.5, np.zeros(len(some), int)  # a point is no link of itself
        for j in range(pool.shape[1]):
            rows = np.flatnonzero(open_[:, j] & (kept < DEGREE))
            links[some[rows], kept[rows]] = pool[rows, j]
            kept[rows] += 1
            # The distances are squared, so the factor is too.
            open_[rows] &= CLOSER ** 2 * between[rows, j] > distance[rows]
    start, position = np.nonzero(links[:, :DEGREE] >= 0)
    end = links[start, position]
    shuffled = rng.permutation(len(end))
    start, end = start[shuffled], end[shuffled]
    order = np.argsort(end, kind="stable")
    start, end = start[order], end[order]
    place = np.arange(len(end)) - np.searchsorted(end, end)
    fits = place < DEGREE
    links[end[fits], DEGREE + place[fits]] = start[fits]
    return links


class Graph:
    """The nodes of one cell and their links."""

    def __init__(self, vectors: np.ndarray, links: np.ndarray):
        self.vectors, self.links = vectors, links
        self.points = unit(vectors).astype(np.float32)
        means = cluster_centres(self.points, MEDOIDS, 2.0, np.random.default_rng(1))
        self.medoids = np.unique((self.points @ means.T.astype(np.float32)).argmax(0))

    def nearest(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Greedy search from the medoids: the ``width`` best nodes found for each query, -1 where there are fewer."""
        asked, every = unit(queries).astype(np.float32), np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.points)), bool)
        seen[:, self.medoids] = True
        best = np.tile(self.medoids, (len(queries), 1))
        score, fresh = asked @ self.points[self.medoids].T, np.ones(best.shape, bool)
        while fresh.any():
            pick = np.where(fresh, score, -np.inf).argmax(1)[:, None]
            active = np.take_along_axis(fresh, pick, 1)
            np.put_along_axis(fresh, pick, False, 1)
            reached = np.where(active, self.links[np.take_along_axis(best, pick, 1)[:, 0]], -1)
            new = (reached >= 0) & ~seen[every, reached]
            seen[np.broadcast_to(every, reached.shape)[new], reached[new]] = True
            found = np.where(new, np.einsum("qd,qwd->qw", asked, self.points[reached]), -np.inf)
            best, score, fresh = (np.concatenate(c, 1) for c in ((best, reached), (score, found), (fresh, new)))
            if best.shape[1] > width:
                keep = np.argpartition(-score, width - 1, 1)[:, :width]
                best, score, fresh = (np.take_along_axis(c, keep, 1) for c in (best, score, fresh))
        return np.where(score > -np.inf, best, -1)

    def within(self, queries: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and node with a cosine of ``least`` or more, spreading from the nearest nodes along the graph."""
        count = len(self.points)
        start = self.nearest(queries, width)
        query, place = np.nonzero(start >= 0)
        new = query * count + start[query, place]
        seen, found = np.zeros(len(queries) * count, bool), []
        while len(new):
            mark = np.zeros(len(seen), bool)
            mark[new] = True
            mark &= ~seen
            seen |= mark
            new = np.flatnonzero(mark)
            parts = [new[i:i + 100_000] for i in range(0, len(new), 100_000)]
            parts = [p[cosines(queries[p // count], self.vectors[p % count]) >= least] for p in parts]
            similar = np.concatenate(parts) if parts else new
            found.append(similar)
            reached = self.links[similar % count]
            new = (similar[:, None] // count * count + reached)[reached >= 0]
        pairs = np.concatenate(found) if found else np.zeros(0, np.int64)
        return pairs // count, pairs % count


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining each ``a`` with its ``b``: of connected positions, the smallest."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low < high
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def linked_nodes(nodes: DataFrame, size: int, least: float, width: int, overlap: int, sample: np.ndarray, scratch: Scratch, run: str) -> DataFrame:
    """``node``, ``links`` (vectors it is linked with) and ``root`` (a smaller linked node), partly found, from each cell."""
    rng = np.random.default_rng(5)
    points = unit(sample)
    centres = cluster_centres(points, max(1, min(size * overlap // CLUSTER_NODES, len(points) // 8)), least, rng)
    overlap = min(overlap, len(centres))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                similar = unit(matrix(batch.column("vector"))) @ centres.T
                near = np.sort(np.argpartition(-similar, overlap - 1, 1)[:, :overlap], 1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.tolist(), pa.list_(pa.int32()))], [*batch.schema.names, "clusters"])

    dealt = nodes.mapInArrow(assign, "node bigint, vector array<double>, copies bigint, clusters array<int>")
    dealt = scratch.store(dealt, f"{run}-clusters")
    sizes = {r["c"]: r["count"] for r in dealt.select(F.explode("clusters").alias("c")).groupBy("c").count().collect()}  # one row per cluster
    cells = F.create_map(*[F.lit(x) for c in range(len(centres)) for x in (c, 1 + sizes.get(c, 0) // CELL_NODES)])
    places = (dealt.withColumn("cluster", F.explode("clusters")).withColumn("cells", cells[F.col("cluster")])
                   .withColumn("cell", F.pmod(F.xxhash64("node"), F.col("cells")).cast("int")))

    def link(table: pa.Table) -> pa.Table:
        ids = table["node"].to_numpy()
        links = pruned_links(unit(matrix(table["vector"])), np.random.default_rng(len(ids)))
        return pa.table({"node": ids, "near": pa.array([ids[row[row >= 0]].tolist() for row in links], pa.list_(pa.int64()))})

    lists = places.select("cluster", "cell", "node", "vector").groupBy("cluster", "cell").applyInArrow(link, "node bigint, near array<bigint>")
    lists = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))  # at most 2 * DEGREE from each cluster
    every = F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
    columns = ["cluster", "cell", "block", "node", "vector", "copies", "clusters", "near"]
    members = places.join(lists, "node").withColumn("block", every).select(*columns)
    asking = places.withColumn("block", F.col("cell")).withColumn("cell", every).withColumn("near", F.lit(None).cast("array<bigint>")).select(*columns)

    def search(table: pa.Table) -> pa.Table:
        is_member = pa.compute.is_valid(table["near"])
        inside, asked = table.filter(is_member).sort_by("node"), table.filter(pa.compute.invert(is_member))
        ids, query_ids = inside["node"].to_numpy(), asked["node"].to_numpy()
        if not len(ids) or not len(query_ids):
            return pa.table({c: pa.array([], pa.int64()) for c in ("node", "links", "root")})
        near = inside["near"].combine_chunks()
        row, value = np.repeat(np.arange(len(ids)), near.value_lengths().to_numpy()), near.flatten().to_numpy()
        place = np.searchsorted(ids, value).clip(max=len(ids) - 1)
        here = ids[place] == value  # a list also names nodes of other clusters
        row, place = row[here], place[here]
        column = np.arange(len(row)) - np.searchsorted(row, row)
        links = np.full((len(ids), column.max(initial=0) + 1), -1, np.int64)
        links[row, column] = place
        graph, copies = Graph(matrix(inside["vector"]), links), inside["copies"].to_numpy()
        cluster, clusters, query_clusters = table["cluster"][0].as_py(), matrix(inside["clusters"]), matrix(asked["clusters"])
        vectors, known = matrix(asked["vector"]), np.union1d(ids, query_ids)
        labels, count = np.arange(len(known)), np.zeros(len(known), np.int64)
        of_query, of_node = np.searchsorted(known, query_ids), np.searchsorted(known, ids)
        for at in range(0, len(vectors), STEP):
            query, node = graph.within(vectors[at:at + STEP], least, width)
            query += at
            other = query_ids[query] != ids[node]
            query, node = query[other], node[other]
            # A pair that shares several clusters counts in the first of them.
            for i in range(0, len(query), 100_000):
                q, n = query[i:i + 100_000], node[i:i + 100_000]
                earlier = (query_clusters[q][:, :, None] == clusters[n][:, None, :]) & (query_clusters[q][:, :, None] < cluster)
                first = ~earlier.any((1, 2))
                np.add.at(count, of_query[q[first]], copies[n[first]])
            labels = join_labels(labels, of_query[query], of_node[node])
        told = np.flatnonzero((count > 0) | (labels < np.arange(len(known))))
        return pa.table({"node": known[told], "links": count[told], "root": known[labels[told]]})

    found = members.unionByName(asking).groupBy("cluster", "cell", "block").applyInArrow(search, "node bigint, links bigint, root bigint")
    return scratch.store(found, f"{run}-links")


def linked_by_brute_force(nodes: DataFrame, queries: np.ndarray, least: float) -> np.ndarray:
    """How many vectors each query is linked with, itself included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries), np.int64)
        for batch in batches:
            if len(batch):
                total += (unit(queries) @ unit(matrix(batch.column("vector"))).T >= least) @ batch.column("copies").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(range(len(queries)), pa.int32()), pa.array(total)], ["query", "total"])

    totals = nodes.mapInArrow(count, "query int, total bigint").groupBy("query").sum("total").collect()  # one row per query
    return np.array([t for _, t in sorted(map(tuple, totals))])


def similar_vectors(vectors: DataFrame, least: float = 0.95, recall: float = 0.97, sample_size: int = 20_000, audited: int = 1_000) -> DataFrame:
    """Groups of vectors linked by a cosine of ``least`` or more: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``vectors`` has ``vec_id`` and ``embedding``.  ``component_id`` is the smallest id that can be reached by links, and
    the row with that id is kept.  Vectors that are null, empty, zero or hold a null or non-finite number are linked with
    nothing.  Shorter vectors count as filled up with zeros.  Rows without an id are left out; an id that occurs several times
    counts once, with its smallest sound vector.  Other columns are ignored.

    ``recall`` is the share of links that the audit of ``audited`` nodes demands; at most ``sample_size`` vectors, on average,
    reach the driver.
    """
    scratch = Scratch(vectors.sparkSession, "similar-vectors")
    v = F.col("embedding").cast("array<double>")
    sound = is_sound(v) & F.exists(v, lambda x: x != 0)
    rows = (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.when(sound, v).alias("vector")).filter("vec_id is not null")
                   .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    rows = scratch.store(rows, "rows")
    longest = rows.agg(F.max(F.size("vector"))).first()[0]
    lonely = rows.filter("vector is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    if (longest or 0) < 1:
        return lonely.withColumn("kept", F.lit(True))
    rows = equally_long(rows.filter("vector is not null"), "vector", longest)
    nodes = scratch.store(rows.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).select("node", "vector", "copies"), "nodes")
    size = nodes.count()
    drawn = nodes.filter(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < max(1.0, min(1.0, sample_size / size) * (1 << 20))).orderBy(F.xxhash64("node")).toPandas()
    if not len(drawn):
        drawn = nodes.orderBy("node").limit(1).toPandas()
    sample = np.stack(drawn["vector"])
    wanted = linked_by_brute_force(nodes, sample[:audited], least) - drawn["copies"].to_numpy()[:audited]
    width, overlap = 16, 2
    while True:
        found = linked_nodes(nodes, size, least, width, overlap, sample, scratch, f"width-{width}")
        ids = drawn["node"].head(audited).tolist()
        got = dict(map(tuple, found.filter(F.col("node").isin(ids)).groupBy("node").sum("links").collect()))  # audited nodes only
        if sum(min(got.get(i, 0), w) for i, w in zip(ids, wanted.tolist())) >= recall * wanted.sum() or width >= CELL_NODES:
            break
        scratch.drop(f"width-{width}-links")
        width, overlap = width * 4, overlap + 1
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), scratch, "components")
    totals = (nodes.select("node", "vector", "copies").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                   .join(roots, "node", "left"))
    totals = scratch.store(totals.select("vector", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                         F.coalesce("root", "node").alias("component_id")), "totals")
    grouped = join_groups(rows, totals, ["vector"], "copies").select("vec_id", "n_links", "component_id")
    return grouped.unionByName(lonely).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near duplicates among all embeddings."""
    return similar_vectors(read_table(spark, base_dir, "embeddings"))
