"""Readers for uploaded files and landed vendor payloads.

Uploads and payloads are parsed on the executors: CSV lines through a fixed
positional schema, JSON documents through ``from_json``.  Lines or documents
that do not parse are returned apart as a quarantine table rather than
dropped silently or failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.functions.dates import parse_date_text

# Positional layout of a NAV upload: date, unit value, optional accumulated value.
NAV_FILE_SCHEMA = T.StructType([
    T.StructField("date_text", T.StringType()),
    T.StructField("nav_text", T.StringType()),
    T.StructField("nav_acc_text", T.StringType()),
])


def read_nav_files(spark: SparkSession, paths: Sequence[str] | str, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read headerless NAV uploads and map each file to its fund.

    ``manifest`` has ``file_name`` and ``fund_code``.  Returns ``(rows,
    quarantine)``: rows ``fund_code, nav_date, nav, nav_acc`` and the lines
    whose date or numbers do not parse, with their file name.  A two-column
    file means ``nav_acc = nav``.
    """
    raw = (spark.read.schema(NAV_FILE_SCHEMA).option("header", "false").option("mode", "PERMISSIVE")
                .csv(paths).withColumn("file_name", F.col("_metadata.file_name")))
    parsed = raw.select(
        "file_name", "date_text",
        parse_date_text("date_text").alias("nav_date"),
        F.expr("try_cast(trim(nav_text) AS DOUBLE)").alias("nav"),
        F.expr("try_cast(trim(nav_acc_text) AS DOUBLE)").alias("nav_acc"),
        F.col("nav_text"), F.col("nav_acc_text"))
    bad_number = ((F.col("nav_text").isNotNull() & (F.trim("nav_text") != "") & F.col("nav").isNull())
                  | (F.col("nav_acc_text").isNotNull() & (F.trim("nav_acc_text") != "") & F.col("nav_acc").isNull()))
    bad = F.col("nav_date").isNull() | bad_number
    quarantine = parsed.filter(bad).select("file_name", "date_text", "nav_text", "nav_acc_text")
    good = parsed.filter(~bad).join(manifest.select("file_name", "fund_code"), "file_name", "inner")
    two_cols = F.col("nav_acc_text").isNull()
    rows = good.select("fund_code", "nav_date", "nav",
                       F.when(two_cols, F.col("nav")).otherwise(F.col("nav_acc")).alias("nav_acc"))
    return rows, quarantine


def unpivot_wide_nav(wide: DataFrame, date_col: str = "nav_date_week", source_mark: int = 2,
                     header: DataFrame | None = None) -> DataFrame:
    """One column per fund to long stored-value rows; blank cells give no row.

    Spark cannot plan a table of many thousand columns.  Such an upload comes
    with its ``header``, one row whose array ``funds`` names the columns after
    the date, and each row of ``wide`` holds their values in the array
    ``cells``.  The unit value is also used as the accumulated value.
    """
    if header is None:
        funds = [c for c in wide.columns if c != date_col]
        long = wide.select(F.col(date_col).cast("date").alias("nav_date"),
                           *[F.col(f"`{c}`").cast("double").alias(c) for c in funds]) \
            .unpivot(["nav_date"], [F.col(f"`{c}`") for c in funds], "fund_code", "nav")
    else:
        long = wide.crossJoin(F.broadcast(header)).select(
            F.col(date_col).cast("date").alias("nav_date"), F.inline(F.arrays_zip("funds", "cells"))) \
            .select("nav_date", F.col("funds").alias("fund_code"), F.col("cells").cast("double").alias("nav"))
    return long.filter(F.col("nav").isNotNull()).select(
        "fund_code", "nav_date", "nav", F.col("nav").alias("nav_acc"),
        F.lit(source_mark).cast("int").alias("source_mark"))


# Vendor field names that differ from the stored column names.
VENDOR_FIELD_RENAMES = {"oi": "position"}


def parse_vendor_payload(payloads: DataFrame, code_col: str, text_col: str,
                         fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Parse JSON payloads ``{"YYYY-MM-DD": {FIELD: value}}`` into typed daily rows.

    Field names are matched case-insensitively and returned lower-cased
    (``OI`` becomes ``position``).  Returns ``(rows, quarantine)``; payloads
    that are not valid JSON objects go to the quarantine with their code.
    """
    schema = T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))
    parsed = payloads.select(code_col, text_col, F.from_json(F.col(text_col), schema,
                                                            {"mode": "PERMISSIVE"}).alias("_doc"))
    quarantine = parsed.filter(F.col("_doc").isNull()).select(code_col, text_col)
    entries = parsed.filter(F.col("_doc").isNotNull()).select(code_col, F.explode("_doc").alias("_day", "_vals"))
    entries = entries.withColumn("_vals", F.transform_keys("_vals", lambda k, v: F.lower(k)))
    out = [F.col(code_col), F.to_date("_day").alias("trade_date")]
    for f in fields:
        name = VENDOR_FIELD_RENAMES.get(f.lower(), f.lower())
        out.append(F.element_at("_vals", F.lit(f.lower())).alias(name))
    return entries.select(*out), quarantine
