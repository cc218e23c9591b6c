"""Join documents whose sets of word shingles have a high Jaccard similarity.

Documents that may be similar are brought together in tiles: min-hash keys connect them to families, and a
family too large for one tile is cut into bands of set size, which similar sets can't be far apart in, and further into
pairs of chunks.  Within a tile every set has a hashed bitmap.  Bits that one bitmap has and the other lacks
bound the overlap from above; only pairs that pass are compared exactly, as sorted arrays.  Pairs that are
connected already are not compared at all, so a tile returns no more links than it has sets.

With 40 keys of 4 min-hashes a pair at the threshold itself is overlooked with a probability under 1 in a million, and
more similar ones practically never.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import Scratch, read_table, text_blocks
from fundlens.llm.components import connected_components
from fundlens.llm.shingles import HASHED_BYTES, mixed, shingle_sets

KEYS, HASHES_PER_KEY = 40, 4
FACTORS = np.random.default_rng(5).integers(1, 1 << 63, KEYS * HASHES_PER_KEY, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Most sets of a family that share one tile without being cut.
TILE = 2000
BITMAP_BYTES = 256


def set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def sketch_keys(sets: list[np.ndarray]) -> np.ndarray:
    """Min-hash keys of non-empty sets: one row each."""
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1]
    values = values ^ (values >> np.uint64(32))
    keys = np.empty((len(sets), KEYS), np.uint64)
    for k in range(KEYS):
        key = np.full(len(sets), np.uint64(k))
        for factor in FACTORS[k * HASHES_PER_KEY:(k + 1) * HASHES_PER_KEY]:
            key = mixed(key + np.minimum.reduceat(values * factor, starts))
        keys[:, k] = key
    return keys.view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (null for an empty set) and min-hash ``keys`` of every text."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, most_bytes=HASHED_BYTES):
            sets = shingle_sets(block.column(1).to_pylist())
            full = [s for s in sets if len(s)]
            rows = iter(sketch_keys(full) if full else [])
            yield pa.RecordBatch.from_arrays([
                block.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([next(rows) if len(s) else None for s in sets], pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "keys"])

    return docs.mapInArrow(sketch, "doc_id bigint, n_shingles bigint, set_id bigint, keys array<bigint>")


def links_within(ids: np.ndarray, sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a tile; at most one fewer than there are sets."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    bitmaps = np.zeros((len(sets), BITMAP_BYTES * 8), bool)
    for row, s in zip(bitmaps, sets):
        row[(s >> np.uint64(40)) % np.uint64(BITMAP_BYTES * 8)] = True
    bitmaps = np.packbits(bitmaps, 1).view(np.uint64)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets)):
        last = np.searchsorted(sizes, sizes[i] / similarity + 1e-9, "right")
        others = i + 1 + np.flatnonzero(group[i + 1:last] != group[i])
        if not len(others):
            continue
        # Of set i at most this many shingles can be in the other set, and the other way round.
        mine = sizes[i] - np.bitwise_count(bitmaps[i] & ~bitmaps[others]).sum(1, dtype=np.int64)
        theirs = sizes[others] - np.bitwise_count(bitmaps[others] & ~bitmaps[i]).sum(1, dtype=np.int64)
        most = np.minimum(mine, theirs)
        for j in others[most >= similarity * (sizes[i] + sizes[others] - most) - 1e-9]:
            if group[j] == group[i]:
                continue
            at = np.searchsorted(sets[j], sets[i])
            common = int((sets[j][np.minimum(at, sizes[j] - 1)] == sets[i]).sum())
            if common >= similarity * (sizes[i] + sizes[j] - common) - 1e-9:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def similar_documents(docs: DataFrame, similarity: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it is linked with.

    A text's set holds its distinct 5-word shingles, with A to Z in lower case; a shorter text is one shingle.  Two texts are
    linked when the intersection of their sets has at least ``similarity`` times the size of the union, and
    links carry on.  Texts without words, and null ones, are linked with nothing.  Repeated rows share a component.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    sketched = scratch.store(sketches(texts), "sketches")
    # Equal sets count as one node; its keys are the same in every copy.
    keyed = sketched.filter("set_id is not null").select("set_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).filter("hub <> last")
    candidates = keyed.join(shared.select("key", "hub"), "key").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    families = scratch.store(connected_components(candidates, scratch, "families"), "families")

    members = (sketched.join(families.withColumnRenamed("node", "set_id"), "set_id")
                       .groupBy("set_id", "root", "n_shingles").agg(F.min("doc_id").alias("doc_id")))
    sizes = families.groupBy("root").agg((1 + F.count("*") / TILE).cast("int").alias("chunks"))
    members = members.join(sizes, "root").select("doc_id", F.col("set_id").alias("wanted"), "root", "n_shingles", "chunks")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, most_bytes=HASHED_BYTES):
            sets = shingle_sets(block.column(1).to_pylist())
            same = np.array([len(s) > 0 and set_id(s) == w for s, w in zip(sets, block.column(2).to_pylist())], bool)
            yield pa.RecordBatch.from_arrays([*block.columns[2:], pa.array([s.tobytes() for s in sets], pa.binary())],
                                             ["set_id", "root", "n_shingles", "chunks", "shingles"]).filter(pa.array(same))

    fetched = (texts.join(members, "doc_id").select("doc_id", "text", "wanted", "root", "n_shingles", "chunks")
                    .mapInArrow(fetch, "set_id bigint, root bigint, n_shingles bigint, chunks int, shingles binary"))
    # A cut family: sets go to the tile of their band and of the next one, and there to every pair with their chunk.
    band = F.floor(F.log("n_shingles") / F.lit(-np.log(similarity)))
    chunk = F.pmod(F.xxhash64("set_id"), F.col("chunks")).cast("int")
    tiles = (fetched.withColumn("band", F.explode(F.when(F.col("chunks") == 1, F.array(F.lit(0).cast("bigint"))).otherwise(F.array(band, band + 1))))
                    .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).withColumn("chunk", chunk)
                    .select("root", "band", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "set_id", "shingles"))

    def compare(tile: pa.Table) -> pa.Table:
        rows = dict(zip(tile["set_id"].to_pylist(), tile["shingles"].to_pylist()))
        links = links_within(np.array(list(rows)), [np.frombuffer(s, np.uint64) for s in rows.values()], similarity)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    links = scratch.store(tiles.groupBy("root", "band", "low", "high").applyInArrow(compare, "a bigint, b bigint"), "links")
    linked = connected_components(links, scratch, "links").withColumnRenamed("node", "set_id")
    rows = sketched.select("doc_id", "n_shingles", "set_id").join(linked, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    first = rows.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("first"))
    return rows.join(first, "root", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each group of linked texts keeps its smallest id; rows without an id stay."""
    first = similar_documents(docs).filter("doc_id = component_id or doc_id is null").select(F.col("doc_id").alias("first_id")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    return similar_documents(read_table(spark, base_dir, "documents"))
