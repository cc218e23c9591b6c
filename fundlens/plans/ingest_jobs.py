"""Ingest and maintenance jobs for stored fund values.

Every job returns the complete new table (or the parsed rows) as a lazy
DataFrame.  The ``run_*`` functions are the scheduled forms: they read the
current version, apply the merge and write a new version, never overwriting
the files being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import cleansing as CL
from fundlens.operators import merge as M
from fundlens.plans.common import Tables
from fundlens.plans.performance_reports import refresh_stats
from fundlens.plans.series_views import weekly_fund_nav
from fundlens.sources import files as FL
from fundlens.sources import versions as VS
from fundlens.sources.tables import SCHEMAS, read_table


def read_nav_range(spark: SparkSession, sf_dir: str, start: str | None = "2023-01-01",
                   end: str | None = "2023-06-30") -> DataFrame:
    """Stored values of the in-house funds between two inclusive dates, typed by a fixed schema.

    The code list is a DataFrame applied as a semi join, so it never passes
    through the driver; the date bounds are pushed into the Parquet scan.
    """
    t = Tables(spark, sf_dir)
    codes = t.fund_info.filter(F.col("in_house") == 1).select("fund_code")
    return read_table(spark, sf_dir, "fund_nav", codes=codes, start=start, end=end)


READ_NAV_RANGE_SQL = """
SELECT n.* FROM fund_nav n
WHERE n.fund_code IN (SELECT fund_code FROM fund_info WHERE in_house = 1)
  AND n.nav_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'
"""


def incoming_feed_rows(t: Tables) -> DataFrame:
    """Feed rows with a value date and unit value, latest arrival per key, as stored rows."""
    latest = M.latest_feed_rows(t.nav_feed.filter(F.col("nav").isNotNull()))
    return M.as_nav_rows(latest, source_mark=0)


FEED_CTE = """
feed AS (
  SELECT fund_code, nav_date, nav, nav_acc, 0 AS source_mark, CAST(NULL AS DOUBLE) AS nav_tot FROM (
    SELECT *, row_number() OVER (PARTITION BY fund_code, nav_date
                                 ORDER BY landed_at DESC, nav DESC NULLS LAST, nav_acc DESC NULLS LAST) AS k
    FROM nav_feed WHERE nav_date IS NOT NULL AND nav IS NOT NULL) WHERE k = 1)
"""


def upsert_nav_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace-or-insert of the latest feed values into stored values."""
    t = Tables(spark, sf_dir)
    return M.upsert(t.fund_nav, incoming_feed_rows(t), M.NAV_KEY)


UPSERT_NAV_ROWS_SQL = "WITH " + FEED_CTE + """
SELECT * FROM fund_nav n WHERE NOT EXISTS (SELECT 1 FROM feed f WHERE f.fund_code = n.fund_code AND f.nav_date = n.nav_date)
UNION ALL SELECT * FROM feed
"""


def replace_nav_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the whole stored history of every fund with incoming feed values."""
    t = Tables(spark, sf_dir)
    return M.replace_series(t.fund_nav, incoming_feed_rows(t))


REPLACE_NAV_SERIES_SQL = "WITH " + FEED_CTE + """
SELECT * FROM fund_nav WHERE fund_code NOT IN (SELECT fund_code FROM feed)
UNION ALL SELECT * FROM feed
"""


def patch_nav_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update unit and accumulated values of stored rows from the latest feed rows."""
    t = Tables(spark, sf_dir)
    patch = M.latest_feed_rows(t.nav_feed)
    return M.patch_columns(t.fund_nav, patch, M.NAV_KEY, ["nav", "nav_acc"])


PATCH_NAV_COLUMNS_SQL = """
WITH p AS (SELECT fund_code, nav_date, nav, nav_acc FROM (
    SELECT *, row_number() OVER (PARTITION BY fund_code, nav_date
                                 ORDER BY landed_at DESC, nav DESC NULLS LAST, nav_acc DESC NULLS LAST) AS k
    FROM nav_feed WHERE nav_date IS NOT NULL) WHERE k = 1 AND nav IS NOT NULL AND nav_acc IS NOT NULL)
SELECT n.fund_code, n.nav_date, coalesce(p.nav, n.nav) AS nav, coalesce(p.nav_acc, n.nav_acc) AS nav_acc,
       n.source_mark, n.nav_tot
FROM fund_nav n LEFT JOIN p USING (fund_code, nav_date)
"""


def vendor_nav_daily_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nightly load: add feed values for dates without a stored value; stored values always win."""
    t = Tables(spark, sf_dir)
    new_nav, _ = M.promote_vendor_nav(t.nav_feed, t.fund_nav)
    return new_nav


VENDOR_NAV_DAILY_UPDATE_SQL = "WITH " + FEED_CTE + """
SELECT * FROM fund_nav
UNION ALL SELECT * FROM feed f
WHERE NOT EXISTS (SELECT 1 FROM fund_nav n WHERE n.fund_code = f.fund_code AND n.nav_date = f.nav_date)
"""


def run_vendor_nav_daily_update(spark: SparkSession, feed_path: str, nav_root: str, marks_root: str) -> str:
    """Scheduled nightly load against a versioned stored-value table.

    Reads the feed with its fixed schema and the current stored version,
    writes the merged table as a new version and records each fund's
    greatest delivered trade date.  Rerunning adds nothing: promoted keys are
    then stored and the anti join skips them.
    """
    feed = spark.read.schema(SCHEMAS["nav_feed"]).parquet(feed_path)
    nav = VS.read_current(spark, nav_root, SCHEMAS["fund_nav"])
    new_nav, _ = M.promote_vendor_nav(feed, nav)
    path = VS.write_version(new_nav, nav_root)
    marks = M.latest_trade_dates(feed)
    if VS.list_versions(spark, marks_root):  # a feed of new files alone must not lower or drop other funds' marks
        marks = marks.unionByName(VS.read_current(spark, marks_root, marks.schema))
        marks = marks.groupBy("fund_code").agg(*[F.max(c).alias(c) for c in marks.columns if c != "fund_code"])
    VS.write_version(marks, marks_root)
    return path


def series_to_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One publishable document per fund: weekly time axis and accumulated values."""
    w = weekly_fund_nav(Tables(spark, sf_dir))
    docs = w.groupBy("fund_code").agg(F.sort_array(F.collect_list(F.struct("week_date", "nav_acc"))).alias("_s"))
    return docs.select("fund_code", F.col("_s.week_date").alias("time"), F.col("_s.nav_acc").alias("nav_acc"),
                       F.to_json(F.struct(F.transform("_s.week_date", lambda d: F.date_format(d, "yyyy-MM-dd")).alias("time"),
                                          F.col("_s.nav_acc").alias("nav_acc"))).alias("doc"))


def run_series_to_json(spark: SparkSession, sf_dir: str, out_root: str) -> str:
    """Write the documents to a result table keyed by fund, as a new version."""
    return VS.write_version(series_to_json(spark, sf_dir).select("fund_code", "doc"), out_root)


def clean_nav(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored values without a unit value dropped, missing accumulated values filled."""
    return CL.clean_nav(Tables(spark, sf_dir).fund_nav)


CLEAN_NAV_SQL = """
SELECT fund_code, nav_date, nav, coalesce(nav_acc, nav) AS nav_acc, source_mark, nav_tot
FROM fund_nav WHERE nav IS NOT NULL
"""


def detect_scale_breaks(spark: SparkSession, sf_dir: str, cut: str = "2019-01-01") -> DataFrame:
    """Funds whose accumulated value drops by more than half across the cut date."""
    return CL.detect_scale_breaks(Tables(spark, sf_dir).fund_nav, cut)


DETECT_SCALE_BREAKS_SQL = """
WITH b AS (SELECT fund_code, arg_max(nav_date, nav_date) AS date_before, arg_max(nav_acc, nav_date) AS nav_acc_before
           FROM fund_nav WHERE nav_date < DATE '2019-01-01' GROUP BY 1),
a AS (SELECT fund_code, arg_min(nav_date, nav_date) AS date_after, arg_min(nav_acc, nav_date) AS nav_acc_after
      FROM fund_nav WHERE nav_date >= DATE '2019-01-01' GROUP BY 1)
SELECT b.fund_code, date_before, date_after, nav_acc_before, nav_acc_after,
       nav_acc_after / NULLIF(nav_acc_before, 0) AS ratio
FROM b JOIN a USING (fund_code) WHERE nav_acc_after / NULLIF(nav_acc_before, 0) < 0.5
"""


def scale_break_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored values with every scale break undone."""
    repaired, _ = CL.repair_scale_breaks(Tables(spark, sf_dir).fund_nav)
    return repaired


SCALE_BREAK_REPAIR_SQL = """
WITH k AS (SELECT fund_code, nav_date, nav_acc,
                  lead(nav_acc) OVER (PARTITION BY fund_code ORDER BY nav_date) AS nxt
           FROM fund_nav WHERE nav_acc IS NOT NULL),
br AS (SELECT fund_code, nav_date FROM k WHERE nav_acc > 0 AND nxt / nav_acc < 0.5)
SELECT n.fund_code, n.nav_date,
       n.nav / pow(100, (SELECT count(*) FROM br WHERE br.fund_code = n.fund_code AND br.nav_date >= n.nav_date)) AS nav,
       n.nav_acc / pow(100, (SELECT count(*) FROM br WHERE br.fund_code = n.fund_code AND br.nav_date >= n.nav_date)) AS nav_acc,
       n.source_mark, n.nav_tot
FROM fund_nav n
"""


def run_scale_break_repair(spark: SparkSession, nav_root: str, log_root: str) -> str:
    """Repair the current stored version, log the breaks found and write a new version."""
    nav = VS.read_current(spark, nav_root, SCHEMAS["fund_nav"])
    repaired, breaks = CL.repair_scale_breaks(nav)
    VS.write_version(breaks, log_root)
    return VS.write_version(repaired, nav_root)


def import_nav_files(spark: SparkSession, nav: DataFrame, paths, manifest: DataFrame,
                     funds: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Import per-fund NAV uploads, replacing each fund's stored values over the uploaded range.

    Returns ``(new_nav, quarantine, refreshed_stats)``.  Uploaded rows are
    cleaned (no unit value dropped, missing accumulated value filled), a
    repeated date keeps the greatest unit then accumulated value, and each
    fund's stored rows between its least and greatest uploaded date are
    replaced.  Statistics are refreshed for the imported funds only.
    """
    rows, quarantine = FL.read_nav_files(spark, paths, manifest)
    rows = CL.clean_nav(rows)
    rows = rows.groupBy("fund_code", "nav_date").agg(
        F.max_by(F.struct("nav", "nav_acc"), F.struct("nav", "nav_acc")).alias("_r")) \
        .select("fund_code", "nav_date", "_r.nav", "_r.nav_acc")
    incoming = M.as_nav_rows(rows, source_mark=2)
    new_nav = M.replace_range(nav, incoming)
    touched = incoming.select("fund_code").distinct()
    stats = refresh_stats(touched, new_nav.select("fund_code", "nav_date", "nav_acc"))
    return new_nav, quarantine, stats


def unpivot_nav_wide(wide: DataFrame, header: DataFrame | None = None) -> DataFrame:
    """Long stored-value rows from a wide upload with one column per fund, or one cell per fund named by ``header``."""
    return FL.unpivot_wide_nav(wide, "nav_date_week", header=header)


def parse_bar_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily bar rows from landed JSON payloads keyed by date."""
    rows, quarantine = FL.parse_vendor_payload(payloads, "stock_code", "payload",
                                               ["OPEN", "HIGH", "LOW", "CLOSE", "VOLUME", "AMT"])
    return rows, quarantine
