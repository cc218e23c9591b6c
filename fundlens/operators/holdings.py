"""Portfolio holdings: snapshots, as-of lookups, holding intervals and look-through.

Holdings are effective-dated snapshots: the latest snapshot on or before a
date replaces the whole earlier one, so a tranche missing from it is no
longer held.  Snapshot dates are resolved first and rows are then equi-joined,
rather than carrying individual rows forward.

As-of lookups use a tagged union: probe rows and value rows are unioned,
partitioned by the join key, ordered by date (value rows first on equal
dates unless the lookup is strict), and each probe takes the last value row
seen.  That is one shuffle by key and a linear pass, with no range join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.dates import OPEN_END_DATE


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_date: str, right_date: str,
              right_cols: Sequence[str], strict: bool = False, prefix: str = "") -> DataFrame:
    """For each left row, the right row with the greatest date ``<=`` (``<`` when strict) its date.

    The chosen right row's columns come back whole, as a struct, so a null in
    it is never filled from an older row.  Left rows without a match get nulls.
    """
    by = list(by)
    lcols = left.columns
    tagged_left = left.select(*[F.col(c) for c in by], F.col(left_date).alias("_d"), F.lit(1).alias("_side"),
                              F.struct(*[F.col(c) for c in lcols]).alias("_l"),
                              F.lit(None).cast(right.select(F.struct(right_date, *right_cols)).schema[0].dataType)
                              .alias("_r"))
    tagged_right = right.select(*[F.col(c) for c in by], F.col(right_date).alias("_d"),
                                F.lit(0 if not strict else 2).alias("_side"),
                                F.lit(None).cast(left.select(F.struct(*lcols)).schema[0].dataType).alias("_l"),
                                F.struct(F.col(right_date), *[F.col(c) for c in right_cols]).alias("_r"))
    u = tagged_left.unionByName(tagged_right)
    w = Window.partitionBy(*by).orderBy("_d", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = u.withColumn("_m", F.last("_r", ignorenulls=True).over(w)).filter(F.col("_side") == 1)
    return matched.select(*[F.col(f"_l.{c}").alias(c) for c in lcols],
                          *[F.col(f"_m.{c}").alias(prefix + c) for c in [right_date, *right_cols]])


def latest_snapshot(holdings: DataFrame, as_of=None, key: str = "portfolio_code", date: str = "adj_date") -> DataFrame:
    """Rows of each portfolio's latest snapshot (on or before ``as_of`` when given)."""
    h = holdings
    if as_of is not None:
        h = h.filter(F.col(date) <= F.lit(as_of).cast("date"))
    latest = h.groupBy(key).agg(F.max(date).alias(date))
    return h.join(latest, [key, date], "left_semi")


def mapped_tranches(holdings: DataFrame, terms: DataFrame) -> DataFrame:
    """Holdings rows whose tranche has terms with an underlying fund, with that ``fund_code``."""
    t = terms.filter(F.col("fund_code").isNotNull()).select("tranche_code", "fund_code")
    return holdings.join(t, "tranche_code", "inner")


def holding_intervals(holdings: DataFrame, key: str = "portfolio_code", item: str = "tranche_code",
                      date: str = "adj_date") -> DataFrame:
    """Half-open intervals ``[date_start, date_end)`` during which each item was held.

    Snapshots of a portfolio are its distinct dates in order.  Runs of
    consecutive snapshots holding an item (gaps and islands on the snapshot
    index) become one interval ending at the first snapshot without it, or
    open-ended when the run reaches the last snapshot.
    """
    snaps = holdings.select(key, date).distinct() \
        .withColumn("_i", F.row_number().over(Window.partitionBy(key).orderBy(date)))
    held = holdings.select(key, item, date).distinct().join(snaps, [key, date], "inner")
    run = F.col("_i") - F.row_number().over(Window.partitionBy(key, item).orderBy("_i"))
    runs = held.withColumn("_run", run).groupBy(key, item, "_run").agg(
        F.min(date).alias("date_start"), F.max("_i").alias("_last"))
    nxt = snaps.select(key, (F.col("_i") - 1).alias("_last"), F.col(date).alias("_next"))
    out = runs.join(nxt, [key, "_last"], "left")
    return out.select(key, item, "date_start",
                      F.coalesce("_next", F.lit(OPEN_END_DATE).cast("date")).alias("date_end"))


def snapshot_asof(requests: DataFrame, holdings: DataFrame, key: str = "portfolio_code",
                  req_date: str = "trade_date", date: str = "adj_date") -> DataFrame:
    """Attach to each ``(key, req_date)`` request its latest snapshot date on or before it."""
    snaps = holdings.select(key, date).distinct()
    j = asof_join(requests.select(key, req_date).distinct(), snaps.withColumn("_snap", F.col(date)), [key],
                  req_date, date, ["_snap"], prefix="_m_")
    return j.select(key, req_date, F.col("_m__snap").alias("_snap_date"))
