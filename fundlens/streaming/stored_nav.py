"""Streaming the vendor feed straight into the stored fund values.

Each micro-batch is merged into the stored table together with its number, so stopping, killing and restarting the
stream loses and repeats nothing.  Rows from the feed carry their arrival: a later correction replaces them, however the
feed is cut into batches.  Rows that were stored otherwise carry none and always stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.operators import merge as M
from fundlens.sources import parts as PS
from fundlens.sources.tables import SCHEMAS
from fundlens.streaming.nav_ingest import batch_candidates, feed_stream

FED_NAV = T.StructType([*SCHEMAS["fund_nav"].fields, T.StructField("landed_at", T.TimestampType())])
MARKS = T.StructType([T.StructField("fund_code", T.StringType()), T.StructField("trade_date_latest", T.DateType())])
# New values fall in the latest months, so a daily batch leaves nearly all files in place.
BY_MONTH = "date_format(nav_date, 'yyyy-MM')"
BY_FUND = "pmod(xxhash64(fund_code), 16)"


def create_nav_tables(nav: DataFrame, nav_root: str, marks_root: str) -> None:
    """Store the fund values that the stream starts from, and an empty table of delivery marks."""
    PS.create_table(nav.withColumn("landed_at", F.lit(None).cast("timestamp")), nav_root, BY_MONTH)
    PS.create_table(nav.sparkSession.createDataFrame([], MARKS), marks_root, BY_FUND)


def with_latest_values(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Stored values with the latest arrival for every fund and date that has no value of another origin."""
    own = stored.filter(F.col("landed_at").isNull())
    fed = stored.filter(F.col("landed_at").isNotNull()).select(*M.NAV_KEY, "nav", "nav_acc", "landed_at")
    fed = fed.unionByName(arrived.select(*fed.columns)).join(own.select(*M.NAV_KEY), list(M.NAV_KEY), "left_anti")
    latest = M.latest_feed_rows(fed, carry=("nav", "nav_acc", "landed_at"))
    return own.unionByName(latest.withColumn("source_mark", F.lit(0)).withColumn("nav_tot", F.lit(None).cast("double")))


def with_latest_marks(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return stored.unionByName(arrived).groupBy("fund_code").agg(F.max("trade_date_latest").alias("trade_date_latest"))


def stream_into_stored_nav(spark: SparkSession, feed_path: str, nav_root: str, marks_root: str, work_dir: str,
                           files_per_batch: int | None = None) -> None:
    """Take every feed file that has landed since the last run into the tables of :func:`create_nav_tables`.

    ``work_dir`` keeps the stream's progress; a restart with the same folder goes on where the last run ended.
    """
    checkpoint = os.path.join(work_dir, "_checkpoint")

    def take(batch: DataFrame, number: int) -> None:
        PS.update_table(spark, nav_root, FED_NAV, batch_candidates(batch), with_latest_values, checkpoint, number)
        PS.update_table(spark, marks_root, MARKS, M.latest_trade_dates(batch), with_latest_marks, checkpoint, number)

    query = (feed_stream(spark, feed_path, files_per_batch).writeStream.foreachBatch(take)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stored_nav(spark: SparkSession, nav_root: str) -> DataFrame:
    """The stored fund values, without the arrival stamps."""
    return PS.read_table(spark, nav_root, FED_NAV).select(*M.NAV_COLUMNS)
