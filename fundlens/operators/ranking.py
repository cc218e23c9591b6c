"""Order statistics inside groups that may be too large for one task.

Ranking funds within a strategy, or taking quantiles of one week's returns
across every fund, needs each row's position inside its group.  A window
``partitionBy(group).orderBy(value)`` would gather a whole group into one
task; a hot group (one strategy holding a third of all funds) then becomes
the straggler or does not fit.  These helpers get positions from a
range-partitioned global sort instead: sampling splits a hot group across
many partitions, each partition numbers its sorted rows, and a prefix sum
over the per-partition counts (about one row per partition plus one per
group) turns local numbers into positions in the group.  The numbered rows are
stored once, so that counts and results read the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import stored_copy


def group_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Add ``_pos`` (0-based position in the group's sort order) and ``_n`` (group size).

    ``order`` lists the sort expressions after the group keys.  Rows that tie
    on every sort expression get distinct, arbitrary consecutive positions.
    """
    sort_cols = [F.col(k) for k in keys] + list(order)
    local = (df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_idx", F.monotonically_increasing_id()
                           - F.shiftleft(F.col("_part").cast("long"), 33)))
    local = stored_copy(local, "positions")
    counts = local.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_c"), F.min("_idx").alias("_first_idx"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
                     .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
                     .drop("_c"))
    offsets = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in ["_part", *keys]], "_off", "_first_idx", "_n")
    cond = [local["_part"] == offsets["_o__part"]] + [local[k].eqNullSafe(offsets[f"_o_{k}"]) for k in keys]
    joined = local.join(offsets, cond, "inner")
    pos = F.col("_off") + F.col("_idx") - F.col("_first_idx")
    return joined.select(*df.columns, pos.alias("_pos"), "_n")


def rank_within(df: DataFrame, keys: Sequence[str], value: str, descending: bool = True,
                out: str = "rank") -> DataFrame:
    """SQL ``rank()`` of ``value`` inside each group, computed without gathering groups.

    Equal values share the rank of their first position; nulls sort last and
    share a rank.  The tie fix-up is a keyed ``min`` over ``(group, value)``,
    which aggregates partially before its shuffle.
    """
    v = F.col(value)
    order = [v.desc_nulls_last() if descending else v.asc_nulls_last()]
    pos = group_positions(df, keys, order)
    first_pos = pos.groupBy(*keys, value).agg(F.min("_pos").alias("_first_pos"))
    renamed = first_pos.select(*[F.col(c).alias(f"_r_{c}") for c in [*keys, value]], "_first_pos")
    cond = [pos[c].eqNullSafe(renamed[f"_r_{c}"]) for c in [*keys, value]]
    joined = pos.join(renamed, cond, "inner")
    return joined.select(*df.columns, (F.col("_first_pos") + 1).cast("int").alias(out),
                         F.col("_n").alias("_group_size"))


def group_prefix_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Running sums of ``sums`` inside each group in ``order``, without gathering a group.

    Each output row carries ``_cum_<col>``: the sum over all rows of its group
    that sort at or before it.  The data is range-partitioned on
    ``(keys, order)``; running sums are taken inside each partition's piece of
    a group (a bounded window), and the totals of earlier pieces, one row per
    partition and group, are joined back as offsets.
    """
    keys, order, sums = list(keys), list(order), list(sums)
    cols = [F.col(k) for k in keys] + [F.col(o) for o in order]
    local = df.repartitionByRange(*cols).withColumn("_part", F.spark_partition_id())
    piece = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in sums:
        local = local.withColumn(f"_loc_{c}", F.sum(F.col(c)).over(piece))
    local = stored_copy(local, "prefix-sums")
    totals = local.groupBy("_part", *keys).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums])
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *keys, *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                                              for c in sums])
    offsets = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in ["_part", *keys]], *[f"_off_{c}" for c in sums])
    cond = [local["_part"] == offsets["_o__part"]] + [local[k].eqNullSafe(offsets[f"_o_{k}"]) for k in keys]
    joined = local.join(offsets, cond, "inner")
    return joined.select(*df.columns, *[(F.col(f"_off_{c}") + F.col(f"_loc_{c}")).alias(f"_cum_{c}") for c in sums])
