"""Helpers shared by the job plans: table access and the trading calendar."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.sources.tables import load

# The broad market index whose trading days define the calendar.
CALENDAR_INDEX = "IDX300.XI"
# Futures products and the market index each one tracks.
FUTURES_INDEX = {"IF": "IDX300.XI", "IH": "IDX050.XI", "IC": "IDX500.XI"}
# Strategy indexes are stored beside market indexes under this code prefix.
STRATEGY_INDEX_PREFIX = "STG_"
# Holdings row that stands for the portfolio's cash.
CASH_CODE = "CASH"


class Tables:
    """Lazy, typed access to the tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.base_dir, name)

    @cached_property
    def calendar(self) -> DataFrame:
        """Distinct trading days of the calendar index (one row per day)."""
        return trading_calendar(self.index_daily)

    @cached_property
    def positions(self) -> DataFrame:
        """Position rows with exact repeats counted once.

        All rows of a fund's date are in one partition, so jobs that group by both don't shuffle them again.
        """
        return self.security_positions.repartition("fund_code", "nav_date").distinct()


def trading_calendar(index_daily: DataFrame, index_code: str = CALENDAR_INDEX) -> DataFrame:
    return (index_daily.filter(F.col("index_code") == index_code)
                       .select("trade_date").distinct())


def date_lit(value: str):
    return F.lit(value).cast("date")
