"""Trading-calendar operators.

The trading calendar has one row per trading day, and every day-level lookup
built from it has one row per calendar day of its span: both are bounded by
time, not by the number of funds or stocks.  They are the only tables here
ordered by a window without a partition key, and the only ones broadcast to
the large tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.dates import friday_label, sunday_week_number, sunday_weekday


def calendar_attributes(calendar: DataFrame, date: str = "trade_date") -> DataFrame:
    """Weekday (Sunday = 0) and Sunday-first week number of each trading day."""
    return calendar.select(date, sunday_weekday(date).cast("int").alias("weekday"),
                           sunday_week_number(date).alias("week"))


def day_lookup(calendar: DataFrame, dates: DataFrame, date: str = "trade_date") -> DataFrame:
    """Dense day table ``(day, next_trading, prev_trading)`` over the span of both inputs.

    ``next_trading`` is the first trading day on or after the day and
    ``prev_trading`` the last on or before it; null outside the calendar.
    """
    cal = calendar.select(F.col(date).alias("_t"))
    span = (cal.select(F.col("_t").alias("_d"))
               .unionByName(dates.select(F.col(dates.columns[0]).alias("_d")))
               .agg(F.min("_d").alias("lo"), F.max("_d").alias("hi")))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    flagged = days.join(F.broadcast(cal.distinct()), days["day"] == cal["_t"], "left")
    asc = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    desc = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.select("day",
                          F.last("_t", ignorenulls=True).over(desc).alias("next_trading"),
                          F.last("_t", ignorenulls=True).over(asc).alias("prev_trading"))


def snap_dates(df: DataFrame, date: str, calendar: DataFrame, cal_date: str = "trade_date") -> DataFrame:
    """Add ``next_trading`` and ``prev_trading`` for ``date`` by an equi-join on the day table."""
    lookup = day_lookup(calendar.select(cal_date), df.select(date), cal_date)
    return df.join(F.broadcast(lookup), df[date] == lookup["day"], "left").drop("day")


def calendar_ordinals(calendar: DataFrame, date: str = "trade_date") -> DataFrame:
    """Number the trading days 1, 2, ... in date order."""
    return calendar.select(date).distinct().withColumn("ordinal", F.row_number().over(Window.orderBy(date)))


def trading_day_offsets(calendar: DataFrame, back: int = 19, forward: int = 20,
                        date: str = "trade_date") -> DataFrame:
    """Trading day ``back`` positions earlier and ``forward`` positions later."""
    w = Window.orderBy(date)
    cal = calendar.select(date).distinct()
    return cal.select(date, F.lag(date, back).over(w).alias(f"back_{back}"),
                      F.lead(date, forward).over(w).alias(f"fwd_{forward}"))


def trading_days_between(df: DataFrame, start: str, end: str, calendar: DataFrame,
                         date: str = "trade_date", out: str = "trading_days") -> DataFrame:
    """Number of trading days in ``(start, end]`` per row, by difference of cumulative ordinals.

    A correlated count per row would be a nested-loop join; the day table
    holds each day's count of trading days up to it, so two equi-joins do.
    """
    cal = calendar.select(date).distinct()
    span = (cal.select(F.col(date).alias("_d"))
               .unionByName(df.select(F.col(start).alias("_d")))
               .unionByName(df.select(F.col(end).alias("_d")))
               .agg(F.min("_d").alias("lo"), F.max("_d").alias("hi")))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    flagged = days.join(F.broadcast(cal), days["day"] == cal[date], "left")
    cum = flagged.select("day", F.sum(F.col(date).isNotNull().cast("int")).over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"))
    a = cum.select(F.col("day").alias("_a_day"), F.col("_cum").alias("_a"))
    b = cum.select(F.col("day").alias("_b_day"), F.col("_cum").alias("_b"))
    out_df = (df.join(F.broadcast(a), df[start] == a["_a_day"], "left")
                .join(F.broadcast(b), df[end] == b["_b_day"], "left"))
    return out_df.withColumn(out, (F.col("_b") - F.col("_a")).cast("int")).drop("_a_day", "_a", "_b_day", "_b")


def week_ends(calendar: DataFrame, date: str = "trade_date") -> DataFrame:
    """Last trading day of each Monday-to-Sunday week."""
    return calendar.groupBy(friday_label(date).alias("_wk")).agg(F.max(date).alias("week_end")).select("week_end")
