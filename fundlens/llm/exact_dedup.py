"""Exact duplicates, found with counting quotient filters.

Texts count as equal when they are identical after deleting white space.  Each partition builds a
filter of its 64-bit fingerprints: the leading bits (quotient) name a slot, which keeps the other
bits (remainders) sorted, with a count each.  Slots of several filters merge without loss, because
sorted remainders only have to be put together and their counts added.  Only texts whose fingerprint
counts more than once go on to the comparison of all their bytes, which a SHA-256 digest stands for.

A partition sends each fingerprint once, however often it occurs there, so a text that makes up a
third of the corpus costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import WHITE_SPACE, Scratch, read_table, shuffle_partitions

# Fingerprints that one filter slot holds on average, at most.
SLOT_SIZE = 1 << 18


def without_white_space(text: Column) -> Column:
    out = F.coalesce(text, F.lit(""))
    for ch in WHITE_SPACE:
        out = F.replace(out, F.lit(ch), F.lit(""))
    return out


def repeated_fingerprints(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """The values of a bigint column that occur more than once, by merging per-partition filters."""
    shift = np.uint64(64 - quotient_bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
        if not parts:
            return
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        slots = (values >> shift).astype(np.int64) if quotient_bits else np.zeros(len(values), np.int64)
        starts = np.flatnonzero(np.diff(slots, prepend=-1))
        for a, b in zip(starts, [*starts[1:], len(values)]):
            yield pa.RecordBatch.from_pydict({
                "quotient": pa.array([slots[a]], pa.int64()),
                "remainders": pa.array([values[a:b].tobytes()], pa.binary()),
                "counts": pa.array([counts[a:b].astype(np.uint32).tobytes()], pa.binary())})

    def merge(slot: pa.Table) -> pa.Table:
        values = np.frombuffer(b"".join(slot["remainders"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(slot["counts"].to_pylist()), np.uint32).astype(np.int64)
        order = np.argsort(values, kind="stable")
        values, counts = values[order], counts[order]
        starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        totals = np.add.reduceat(counts, starts)
        return pa.table({"fingerprint": values[starts][totals > 1].view(np.int64)})

    filters = fingerprints.mapInArrow(build, "quotient bigint, remainders binary, counts binary")
    return filters.groupBy("quotient").applyInArrow(merge, "fingerprint bigint")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with the group of equal texts it belongs to.

    Returns ``doc_id``, ``keep_id`` (of the row that stays: most code points, then smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white space.  A null text counts as
    empty; a null id sorts after all others; of wholly repeated rows exactly one is kept.  Other
    columns of ``docs`` play no part.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "exact-dedup")
    bare = docs.select(F.col(id_col).alias("doc_id"), F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
                       without_white_space(F.col(text_col)).alias("bare"))
    base = scratch.store(bare.select("doc_id", "n_chars", F.xxhash64("bare").alias("fingerprint"),
                                     F.sha2("bare", 256).alias("text_sha256"),
                                     F.monotonically_increasing_id().alias("row")), "digests")
    slots = max(base.count() // SLOT_SIZE, shuffle_partitions(spark))
    repeated = repeated_fingerprints(base.select("fingerprint"), int(slots).bit_length())
    rank = F.struct("n_chars", F.col("doc_id").isNotNull(), (-F.col("doc_id")).alias("low_id"), (-F.col("row")).alias("low_row"))
    groups = (base.join(repeated, "fingerprint", "left_semi")
                  .groupBy("text_sha256").agg(F.max(rank).alias("top"), F.count("*").alias("copies"))
                  .filter("copies > 1")
                  .select("text_sha256", "copies", (-F.col("top.low_id")).alias("top_id"), (-F.col("top.low_row")).alias("top_row")))
    alone = F.col("copies").isNull()
    return (base.join(groups, "text_sha256", "left")
                .select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("top_id")).alias("keep_id"),
                        F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
                        (alone | (F.col("row") == F.col("top_row"))).alias("kept"), "text_sha256"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each group of equal texts keeps one row."""
    owner = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("owner")
    width = F.char_length(F.coalesce("text", F.lit("")))
    kept = exact_duplicates(docs).filter("kept").select(owner, F.col("text_sha256").alias("digest"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(owner, F.sha2(without_white_space(F.col("text")), 256).alias("digest"), width.alias("width"), row)
    # Repeated rows, and rows that share an id and a text but for white space, all match: the longest is the one kept.
    stays = rows.join(kept, ["owner", "digest"], "left_semi").groupBy("owner", "digest").agg(F.max_by("row", "width").alias("row"))
    return stays.select("row.*")


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the document that stays for it."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))
