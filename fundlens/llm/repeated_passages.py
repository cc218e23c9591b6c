"""Remove passages that occur more than once in a corpus, byte by byte.

A byte goes if some string of ``length`` bytes that covers it also starts anywhere else.  Three steps find these strings:

1. Each text is cut into stretches whose strings share their smallest 128-byte fingerprint.  Equal strings have equal smallest
   fingerprints, so only stretches whose fingerprint occurs elsewhere can hold repeats, which rules out nearly all of an ordinary text.
2. The remaining stretches meet by fingerprint.  Equal ones are counted before the shuffle and travel once.
3. A suffix array over them puts equal strings next to each other; the common prefixes of neighbours tell which are long enough.

A fingerprint with very many different stretches is not gathered in one task: there each string is counted by its hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.common import Scratch, read_table, shuffle_partitions, text_blocks
from fundlens.llm.shingles import RunningHash, mixed
from fundlens.llm.suffixes import common_prefixes, suffix_order

# Shorter ones make longer and fewer stretches to shuffle, but let more of them meet that hold no repeat.
FINGERPRINT = 128
# Different stretches of one fingerprint that a suffix array takes at most.
MOST_GATHERED = 3000
# Most strings of a stretch; only texts that repeat themselves at once have longer ones.
MOST_STRINGS = 2048


def sliding(values: np.ndarray, width: int, reduce: np.ufunc) -> np.ndarray:
    """``reduce`` over every stretch of ``width`` values."""
    n = len(values) - width + 1
    padded = np.pad(values, (0, -len(values) % width), mode="edge").reshape(-1, width)
    ahead = reduce.accumulate(padded, 1).ravel()
    behind = reduce.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    return reduce(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the starts of all strings of ``length`` bytes into stretches: first start, end and smallest fingerprint of each.

    If a fingerprint occurs again within its stretch, that is cut in two or more, so that its strings meet like any others.
    """
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    prints = RunningHash(np.frombuffer(text, np.uint8)).sliding(FINGERPRINT)
    least = sliding(prints, length - FINGERPRINT + 1, np.minimum)
    firsts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    prints.sort()
    again = prints[1:][prints[1:] == prints[:-1]]
    if len(again):
        counts = np.diff(firsts, append=len(least))
        most = np.where(np.isin(least[firsts], again), np.minimum((counts + 1) // 2, MOST_STRINGS), counts)
        parts = -(-counts // most)
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        firsts = np.repeat(firsts, parts) + part * np.repeat(most, parts)
    return firsts, np.append(firsts[1:], len(least)), least[firsts].view(np.int64)


def repeated_runs(contexts: list[bytes], several: np.ndarray, length: int) -> pa.ListArray:
    """Where in each context strings begin that begin at another place too, as runs of neighbouring starts.

    ``several`` marks contexts that occur again.
    """
    data, sizes = b"".join(contexts), np.array([len(c) for c in contexts])
    begins = np.cumsum(sizes) - sizes
    ends = begins + np.maximum(sizes - length + 1, 0)
    wanted = np.cumsum(np.bincount(begins, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1))[:-1] > 0
    order = suffix_order(data, length, wanted)
    order = order[wanted[order]]
    group = np.cumsum(np.concatenate([[0], common_prefixes(data, order, length) < length]))  # equal strings are neighbours
    owner = np.searchsorted(begins, order, "right") - 1
    hit = np.bincount(group, 1 + several[owner])[group] > 1
    place = np.sort(order[hit])
    gaps = np.flatnonzero(np.diff(place) > 1) + 1  # starts of two contexts are never neighbours
    first, last = (place[np.append(0, gaps)], place[np.append(gaps - 1, -1)]) if len(place) else (place, place)
    owner = np.searchsorted(begins, first, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array(first - begins[owner]), pa.array(last - begins[owner])], ["first", "last"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(contexts) + 1)), pa.int32()), runs)


def without_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every text: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (the bytes that stay)
    and ``sha256`` of the whole text.

    Strings are judged on the texts as given, overlaps included, and never run across two texts.  A null text counts as
    empty.  Repeated rows repeat each other's text.  ``kept`` is null where the whole text stays.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "passages")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    texts = texts.select("doc_id", "text", F.xxhash64("text").alias("key"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = [stretches(t, length) for t in block.column(1).to_pylist()]
            lists = [pa.array([f[k] for f in found], pa.list_(pa.int64())) for k in range(3)]
            yield pa.RecordBatch.from_arrays([block.column(0), block.column(2), block.column(3), pa.compute.binary_length(block.column(1)).cast(pa.int64()), *lists],
                                             ["doc_id", "key", "sha256", "n_bytes", "start", "stop", "print"])

    found = scratch.store(texts.withColumn("sha256", F.sha2("text", 256)).mapInArrow(
        find, "doc_id bigint, key bigint, sha256 string, n_bytes bigint, start array<bigint>, stop array<bigint>, print array<bigint>"), "stretches")
    rows = scratch.store(found.select("doc_id", "key", "sha256", "n_bytes"), "rows")
    spots = found.select("key", "doc_id", F.explode(F.arrays_zip("start", "stop", "print")).alias("spot")).select("key", "doc_id", "spot.*")
    # Copies of one text share their key, so they count as one here; whole copies are dealt with at the end.
    ends = [f(c).over(Window.partitionBy("print")) for c in ("key", "start") for f in (F.min, F.max)]
    shared = spots.withColumn("shared", (ends[0] != ends[1]) | (ends[2] != ends[3])).filter("shared")
    hits = (shared.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.collect_set(F.struct("start", "stop", "print")).alias("hits"), F.count("*").alias("n"))
                  .select(F.col("key").alias("hit_key"), "first_id", "hits", (F.col("n") == F.size("hits")).alias("alone")))
    matched = texts.filter(F.octet_length("text") >= length).join(hits, (F.col("key") == F.col("hit_key")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    matched = scratch.store(matched.select("key", "text", "hits", "alone"), "matched")
    scratch.drop("stretches")

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, 1, 1 << 19):
            out = []
            for key, text, hits in zip(*(block.column(c).to_pylist() for c in range(3))):
                for h in hits:
                    context = text[h["start"]:h["stop"] + length - 1]
                    out.append((key, h["start"], h["print"], int.from_bytes(hashlib.blake2b(context, digest_size=8).digest(), "little", signed=True), context))
            if out:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["key", "start", "print", "context_id", "context"])

    contexts = scratch.store(matched.select("key", "text", "hits").mapInArrow(surround, "key bigint, start bigint, print bigint, context_id bigint, context binary"), "contexts")
    distinct = contexts.groupBy("print", "context_id").agg((F.count("*") > 1).alias("several"), F.first("context").alias("context"))
    distinct = scratch.store(distinct, "distinct")
    places = scratch.store(contexts.select("key", "start", "print", "context_id"), "places")
    scratch.drop("contexts")
    # Few enough to broadcast: each has more than MOST_GATHERED rows of its own.
    crowded = F.broadcast(distinct.groupBy("print").count().filter(F.col("count") > MOST_GATHERED).select("print"))
    buckets = max(shuffle_partitions(spark), distinct.count() // 1000)

    def search(group: pa.Table) -> pa.Table:
        runs = repeated_runs(group["context"].to_pylist(), group["several"].to_numpy().astype(np.int64), length)
        return pa.table({"print": group["print"], "context_id": group["context_id"], "runs": runs})

    result = "print bigint, context_id bigint, runs array<struct<first: bigint, last: bigint>>"
    gathered = (distinct.join(crowded, "print", "left_anti").withColumn("bucket", F.pmod(F.xxhash64("print"), F.lit(buckets)))
                        .groupBy("bucket").applyInArrow(search, result))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, ident, several, context in zip(*(batch.column(c).to_pylist() for c in ("print", "context_id", "several", "context"))):
                hashes = RunningHash(np.frombuffer(context, np.uint8)).sliding(length).view(np.int64)
                yield pa.RecordBatch.from_pydict({"print": np.full(len(hashes), name), "context_id": np.full(len(hashes), ident), "start": np.arange(len(hashes)),
                                                  "string": hashes, "times": np.full(len(hashes), 1 + several)})

    single = scratch.store(distinct.join(crowded, "print", "left_semi").mapInArrow(
        strings, "print bigint, context_id bigint, start bigint, string bigint, times bigint"), "strings")
    several = single.groupBy("string").agg(F.sum("times").alias("times")).filter("times > 1").select("string")
    start = F.struct(F.col("start").alias("first"), F.col("start").alias("last"))
    counted = single.join(several, "string").groupBy("print", "context_id").agg(F.collect_set(start).alias("runs"))
    repeated = scratch.store(gathered.union(counted).filter("size(runs) > 0"), "repeated")
    scratch.drop("distinct")
    scratch.drop("strings")
    runs = F.transform("runs", lambda r: F.struct((F.col("start") + r["first"]).alias("first"), (F.col("start") + r["last"]).alias("last")))
    repeats = places.join(repeated, ["print", "context_id"]).groupBy("key").agg(F.flatten(F.collect_list(runs)).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            out = []
            for key, text, runs in zip(*(block.column(c).to_pylist() for c in range(3))):
                first, last = (np.array([r[c] for r in runs]) for c in ("first", "last"))
                edges = np.bincount(first, minlength=len(text) + 1) - np.bincount(last + length, minlength=len(text) + 1)
                gone = np.cumsum(edges[:-1]) > 0
                out.append((key, int(gone.sum()), int(np.diff(gone.astype(np.int8), prepend=0).clip(0).sum()), np.frombuffer(text, np.uint8)[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                             ["key", "n_removed", "n_spans", "kept"])

    copies = rows.groupBy("key").agg(F.count("*").alias("copies"))
    trimmed = (matched.filter("alone").select("key", "text").join(repeats, "key")
                      .mapInArrow(cut, "key bigint, n_removed bigint, n_spans bigint, kept binary"))
    outcome = copies.join(trimmed, "key", "left").filter("copies > 1 or n_removed > 0")
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    return (rows.select("doc_id", "key", "sha256", "n_bytes").join(outcome, "key", "left")
                .select("doc_id", "n_bytes", F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                        F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("bigint").alias("n_spans"),
                        F.when(whole, F.lit(b"")).otherwise(F.col("kept")).alias("kept"), "sha256"))


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is left without passages of 400 bytes that occur more than once."""
    left = without_repeats(read_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.coalesce(F.sha2("kept", 256), "sha256").alias("kept_sha256"))
