"""Operators on long dated series ``(code, date, value)``.

Every operator here partitions by the series code and orders by date, so a
chain of them costs one shuffle by code plus in-partition sorts.  Running
frames are always ``unboundedPreceding .. currentRow`` (linear streaming
frames); where a value from the *next* row is needed the order is reversed
instead of using an ``unboundedFollowing`` frame, which Spark evaluates with a
quadratic frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.dates import friday_label


def _w(key: str | Sequence[str], order: str, desc: bool = False):
    keys = [key] if isinstance(key, str) else list(key)
    o = F.col(order).desc() if desc else F.col(order)
    return Window.partitionBy(*keys).orderBy(o)


def running(key, order, desc: bool = False):
    return _w(key, order, desc).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def weekly_last(df: DataFrame, key: str = "fund_code", date: str = "nav_date",
                values: Sequence[str] = ("nav", "nav_acc"), require: str | None = "nav_acc",
                label: str = "week_date") -> DataFrame:
    """Last observation of each Monday-to-Sunday week, labelled with its Friday.

    Rows whose ``require`` column is null are ignored.  The week's row is the
    one with the greatest date; its true date is kept in ``date``.  This is a
    keyed aggregate (``max_by``) with map-side partial aggregation, so the
    shuffle carries at most one row per code and week from each input split.
    """
    if require is not None:
        df = df.filter(F.col(require).isNotNull())
    picked = F.max_by(F.struct(F.col(date), *[F.col(v) for v in values]), F.col(date))
    return (df.groupBy(key, friday_label(date).alias(label))
              .agg(picked.alias("_last"))
              .select(key, label, F.col(f"_last.{date}").alias(date),
                      *[F.col(f"_last.{v}").alias(v) for v in values]))


def with_returns(df: DataFrame, key, order: str, value: str, out: str = "ret",
                 first: float | None = 0.0, lag: int = 1) -> DataFrame:
    """Simple period return ``value / previous value - 1``.

    The first row of each series gets ``first`` (0 by convention, ``None`` for
    null); a zero previous value gives null.
    """
    prev = F.lag(F.col(value), lag).over(_w(key, order))
    ret = F.try_divide(F.col(value), prev) - F.lit(1.0)
    is_first = F.row_number().over(_w(key, order)) <= lag
    return df.withColumn(out, F.when(is_first, F.lit(first).cast("double")).otherwise(ret))


def rebased(df: DataFrame, key, order: str, value: str, out: str = "growth") -> DataFrame:
    """``value / first value`` of each series (null when the first value is 0)."""
    first = F.first(F.col(value)).over(running(key, order))
    return df.withColumn(out, F.try_divide(F.col(value), first))


def with_drawdown(df: DataFrame, key, order: str, value: str, out: str = "drawdown") -> DataFrame:
    """``value / running maximum - 1``; null when the running maximum is <= 0."""
    peak = F.max(F.col(value)).over(running(key, order))
    return df.withColumn(out, F.when(peak > 0, F.col(value) / peak - F.lit(1.0)))


def interpolate_inner(df: DataFrame, key, order: str, value: str) -> DataFrame:
    """Linear interpolation by row position, only between known values.

    A null ``k`` rows after known value ``a`` in a gap ending at ``b`` after
    ``n`` nulls becomes ``a + (b - a) * k / (n + 1)``; leading and trailing
    nulls stay null.
    """
    rn = F.row_number().over(_w(key, order))
    df = df.withColumn("_rn", rn)
    known = F.when(F.col(value).isNotNull(), F.struct(F.col("_rn").alias("i"), F.col(value).alias("v")))
    df = (df.withColumn("_prev", F.last(known, ignorenulls=True).over(running(key, order)))
            .withColumn("_next", F.last(known, ignorenulls=True).over(running(key, order, desc=True))))
    a, b = F.col("_prev.v"), F.col("_next.v")
    ia, ib = F.col("_prev.i"), F.col("_next.i")
    filled = a + (b - a) * (F.col("_rn") - ia) / (ib - ia)
    out = F.when(F.col(value).isNotNull(), F.col(value)).when(
        F.col("_prev").isNotNull() & F.col("_next").isNotNull(), filled)
    return df.withColumn(value, out).drop("_rn", "_prev", "_next")


def monthly_points(df: DataFrame, key: str, date: str, value: str, point: str = "point_date") -> DataFrame:
    """First row of each series plus the last row of every calendar month.

    Year and month are both compared.  The result keeps ``point`` (the row's
    date) and ``value``; a point that is both the first row and a month end
    appears once.
    """
    month = F.trunc(F.col(date), "month")
    w = _w(key, date)
    nxt_month = F.lead(month).over(w)
    is_first = F.row_number().over(w) == 1
    is_month_end = nxt_month.isNull() | (nxt_month != month)
    return (df.filter(F.col(value).isNotNull())
              .withColumn("_keep", is_first | is_month_end)
              .filter("_keep")
              .select(key, F.col(date).alias(point), value))


def latest_n(df: DataFrame, key: str, order: str, n: int) -> DataFrame:
    """Last ``n`` rows of each series (all rows when ``n`` is 0)."""
    if n <= 0:
        return df
    rn = F.row_number().over(_w(key, order, desc=True))
    return df.withColumn("_rn", rn).filter(F.col("_rn") <= n).drop("_rn")


def forward_fill_on_spine(series: DataFrame, spine: DataFrame, key: str, date: str, value: str,
                          backfill: bool = False, start_at_first: bool = True,
                          flag: str | None = None) -> DataFrame:
    """Densify each series on a shared date spine and carry values forward.

    ``spine`` has one column named ``date``.  Each series gets every spine
    date from its own first date (or from the spine's start when
    ``backfill`` is set or ``start_at_first`` is false).  Missing values take
    the latest earlier value; with ``backfill`` leading gaps take the first
    value.  ``flag`` names an optional boolean column that is true on carried
    rows.

    The cross product is bounded per code by the spine length and is formed by
    a range join against each code's first date; the spine itself is bounded
    by the calendar (one row per week or day), not by the data size.
    """
    bounds = series.groupBy(key).agg(F.min(date).alias("_first"))
    from_first = start_at_first and not backfill
    cond = (spine[date] >= bounds["_first"]) if from_first else (spine[date] >= F.lit("0001-01-01").cast("date"))
    grid = bounds.join(F.broadcast(spine), cond, "inner").drop("_first")
    dense = grid.join(series.select(key, date, F.col(value).alias("_v")), [key, date], "left")
    carried = F.last(F.col("_v"), ignorenulls=True).over(running(key, date))
    dense = dense.withColumn(value, carried)
    if backfill:
        lead_fill = F.last(F.col("_v"), ignorenulls=True).over(running(key, date, desc=True))
        dense = dense.withColumn(value, F.coalesce(F.col(value), lead_fill))
    if flag:
        dense = dense.withColumn(flag, F.col("_v").isNull())
    return dense.drop("_v")
