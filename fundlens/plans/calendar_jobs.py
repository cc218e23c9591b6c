"""Calendar and incremental-load planning jobs.

These jobs decide what the loaders still have to fetch: trading-day
lookups, pending date ranges per stock or fund, gaps in early history or in a
newly added column, futures listing scan dates, and weekly industry
membership snapshots.  Per-code work is a keyed aggregate joined to the
calendar-bounded day lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.dates import SENTINEL_DATE, iso_week_key
from fundlens.operators import calendar as C
from fundlens.plans.common import Tables, date_lit

LOAD_FLOOR = "2014-01-01"


def calendar_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekday (Sunday = 0) and Sunday-first week number of every trading day."""
    return C.calendar_attributes(Tables(spark, sf_dir).calendar)


CALENDAR_ATTRIBUTES_SQL = """
SELECT DISTINCT trade_date, CAST(dayofweek(trade_date) AS INTEGER) AS weekday,
       CAST(floor((dayofyear(trade_date) + 6 - dayofweek(trade_date)) / 7) AS INTEGER) AS week
FROM index_daily WHERE index_code = 'IDX300.XI'
"""


def snap_to_trading_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearest trading day on or after, and on or before, every stored value date."""
    t = Tables(spark, sf_dir)
    dates = t.fund_nav.select("nav_date").distinct()
    return C.snap_dates(dates, "nav_date", t.calendar).select("nav_date", "next_trading", "prev_trading")


SNAP_TO_TRADING_DAY_SQL = """
WITH cal AS (SELECT DISTINCT trade_date FROM index_daily WHERE index_code = 'IDX300.XI'),
d AS (SELECT DISTINCT nav_date FROM fund_nav)
SELECT nav_date, (SELECT min(trade_date) FROM cal WHERE trade_date >= nav_date) AS next_trading,
       (SELECT max(trade_date) FROM cal WHERE trade_date <= nav_date) AS prev_trading
FROM d
"""


def trading_day_offset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trading day 19 positions earlier and 20 positions later (factor warm-up windows)."""
    return C.trading_day_offsets(Tables(spark, sf_dir).calendar, back=19, forward=20)


TRADING_DAY_OFFSET_SQL = """
WITH cal AS (SELECT DISTINCT trade_date FROM index_daily WHERE index_code = 'IDX300.XI')
SELECT trade_date, lag(trade_date, 19) OVER w AS back_19, lead(trade_date, 20) OVER w AS fwd_20
FROM cal WINDOW w AS (ORDER BY trade_date)
"""


def pending_bar_ranges(spark: SparkSession, sf_dir: str, as_of: str = "2023-12-29",
                       floor: str = LOAD_FLOOR) -> DataFrame:
    """Per listed stock, the range of daily bars still to request, snapped to trading days."""
    t = Tables(spark, sf_dir)
    stocks = t.security_info.filter(F.col("sec_kind") == "stock").select("sec_code", "list_date", "delist_date")
    last = t.stock_daily.groupBy("stock_code").agg(F.max("trade_date").alias("_last"))
    j = stocks.join(last, stocks["sec_code"] == last["stock_code"], "left")
    start = F.greatest(F.coalesce(F.date_add("_last", 1), date_lit(floor)), date_lit(floor), F.col("list_date"))
    limit = F.date_sub(date_lit(as_of), 1)
    delist_ok = (F.col("delist_date") > date_lit(SENTINEL_DATE)) & (F.col("delist_date") < limit)
    end = F.when(delist_ok, F.col("delist_date")).otherwise(limit)
    raw = j.select("sec_code", start.alias("_from"), end.alias("_to"))
    snapped = C.snap_dates(raw, "_from", t.calendar).select("sec_code", "_to", F.col("next_trading").alias("date_from"))
    snapped = C.snap_dates(snapped, "_to", t.calendar).select("sec_code", "date_from",
                                                              F.col("prev_trading").alias("date_to"))
    return snapped.filter(F.col("date_from").isNotNull() & F.col("date_to").isNotNull()
                          & (F.col("date_from") <= F.col("date_to")))


PENDING_BAR_RANGES_SQL = """
WITH cal AS (SELECT DISTINCT trade_date FROM index_daily WHERE index_code = 'IDX300.XI'),
s AS (SELECT sec_code, list_date, delist_date FROM security_info WHERE sec_kind = 'stock'),
l AS (SELECT stock_code, max(trade_date) AS last FROM stock_daily GROUP BY 1),
r AS (SELECT s.sec_code, greatest(coalesce(l.last + 1, DATE '2014-01-01'), DATE '2014-01-01', s.list_date) AS f,
             CASE WHEN s.delist_date > DATE '1900-01-01' AND s.delist_date < DATE '2023-12-28'
                  THEN s.delist_date ELSE DATE '2023-12-28' END AS t
      FROM s LEFT JOIN l ON l.stock_code = s.sec_code),
x AS (SELECT sec_code, (SELECT min(trade_date) FROM cal WHERE trade_date >= f) AS date_from,
             (SELECT max(trade_date) FROM cal WHERE trade_date <= t) AS date_to FROM r)
SELECT * FROM x WHERE date_from IS NOT NULL AND date_to IS NOT NULL AND date_from <= date_to
"""


def pending_nav_ranges(spark: SparkSession, sf_dir: str, as_of: str = "2023-12-31",
                       floor: str = LOAD_FLOOR) -> DataFrame:
    """Per vendor-fed fund, the calendar-day range of values still to request."""
    t = Tables(spark, sf_dir)
    funds = t.fund_info.filter(F.col("in_house") == 0).select("fund_code", "setup_date", "maturity_date")
    last = t.fund_nav.groupBy("fund_code").agg(F.max("nav_date").alias("_last"))
    j = funds.join(last, "fund_code", "left")
    start = F.greatest(F.coalesce(F.date_add("_last", 1), date_lit(floor)), date_lit(floor), F.col("setup_date"))
    limit = F.date_sub(date_lit(as_of), 1)
    mat_ok = (F.col("maturity_date") > date_lit(SENTINEL_DATE)) & (F.col("maturity_date") < limit)
    end = F.when(mat_ok, F.col("maturity_date")).otherwise(limit)
    return j.select("fund_code", start.alias("date_from"), end.alias("date_to")) \
        .filter(F.col("date_from") <= F.col("date_to"))


PENDING_NAV_RANGES_SQL = """
WITH l AS (SELECT fund_code, max(nav_date) AS last FROM fund_nav GROUP BY 1),
r AS (SELECT f.fund_code, greatest(coalesce(l.last + 1, DATE '2014-01-01'), DATE '2014-01-01', f.setup_date) AS date_from,
             CASE WHEN f.maturity_date > DATE '1900-01-01' AND f.maturity_date < DATE '2023-12-30'
                  THEN f.maturity_date ELSE DATE '2023-12-30' END AS date_to
      FROM fund_info f LEFT JOIN l USING (fund_code) WHERE f.in_house = 0)
SELECT * FROM r WHERE date_from <= date_to
"""


def listing_history_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stocks whose listing date precedes their first stored bar, with the missing range."""
    t = Tables(spark, sf_dir)
    first = t.stock_daily.groupBy("stock_code").agg(F.min("trade_date").alias("_first"))
    j = first.join(t.security_info.select("sec_code", "list_date"), first["stock_code"] == F.col("sec_code"), "inner")
    return j.filter(F.col("list_date") < F.date_sub("_first", 1)).select(
        "sec_code", F.col("list_date").alias("date_from"), F.date_sub("_first", 1).alias("date_to"))


LISTING_HISTORY_GAPS_SQL = """
WITH f AS (SELECT stock_code, min(trade_date) AS first FROM stock_daily GROUP BY 1)
SELECT s.sec_code, s.list_date AS date_from, CAST(f.first - 1 AS DATE) AS date_to
FROM f JOIN security_info s ON s.sec_code = f.stock_code WHERE s.list_date < f.first - 1
"""


def column_gaps(spark: SparkSession, sf_dir: str, column: str = "pe_ttm", floor: str = LOAD_FLOOR) -> DataFrame:
    """Per stock, the leading stretch of bars where a newly added column is still empty."""
    bars = Tables(spark, sf_dir).stock_daily
    agg = bars.groupBy("stock_code").agg(
        F.min("trade_date").alias("_first"), F.max("trade_date").alias("_last"),
        F.min(F.when(F.col(column).isNotNull(), F.col("trade_date"))).alias("_filled"))
    date_from = F.greatest(F.col("_first"), date_lit(floor))
    date_to = F.least(F.coalesce(F.col("_filled"), F.col("_last")), F.col("_last"))
    return agg.select("stock_code", date_from.alias("date_from"), date_to.alias("date_to")) \
        .filter(F.col("date_from") < F.col("date_to"))


COLUMN_GAPS_SQL = """
WITH a AS (SELECT stock_code, min(trade_date) AS f, max(trade_date) AS l,
                  min(trade_date) FILTER (WHERE pe_ttm IS NOT NULL) AS p FROM stock_daily GROUP BY 1)
SELECT stock_code, greatest(f, DATE '2014-01-01') AS date_from, least(coalesce(p, l), l) AS date_to
FROM a WHERE greatest(f, DATE '2014-01-01') < least(coalesce(p, l), l)
"""

# Futures products scanned for new contracts, with their launch dates.
FUTURES_PRODUCTS = [("IF", "2013-01-01"), ("IH", "2013-01-01"), ("IC", "2013-01-01")]


def contract_scan_dates(spark: SparkSession, sf_dir: str, as_of: str = "2024-01-01",
                        step_days: int = 60) -> DataFrame:
    """Dates on which to ask the vendor for newly listed futures contracts, per product."""
    t = Tables(spark, sf_dir)
    products = spark.createDataFrame(FUTURES_PRODUCTS, "product string, launch string") \
        .select("product", F.col("launch").cast("date").alias("launch"))
    futures = t.security_info.filter(F.col("sec_kind") == "future").select("sec_code", "list_date")
    # Few products against the futures master: a broadcast pattern join.
    matched = F.broadcast(products).join(
        futures, F.expr("regexp_like(sec_code, concat('^', product, '[0-9]'))"), "left")
    since = matched.groupBy("product", "launch").agg(F.max("list_date").alias("_latest")) \
        .select("product", F.coalesce("_latest", "launch").alias("_since"))
    last = F.date_sub(date_lit(as_of), 1)
    steps = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.datediff(last, F.col("_since")) / step_days).cast("int") - 1))
    scans = since.select("product", "_since", F.explode(steps).alias("_k")) \
        .select("product", F.date_add("_since", F.col("_k") * step_days).alias("scan_date")) \
        .filter(F.col("scan_date") < last)
    finals = since.select("product", last.alias("scan_date"))
    return scans.unionByName(finals)


CONTRACT_SCAN_DATES_SQL = """
WITH p(product, launch) AS (VALUES ('IF', DATE '2013-01-01'), ('IH', DATE '2013-01-01'), ('IC', DATE '2013-01-01')),
s AS (SELECT p.product, coalesce(max(f.list_date), p.launch) AS since FROM p
      LEFT JOIN security_info f ON f.sec_kind = 'future' AND regexp_matches(f.sec_code, '^' || p.product || '[0-9]')
      GROUP BY p.product, p.launch),
k AS (SELECT product, CAST(since + CAST(60 * i AS INTEGER) AS DATE) AS scan_date
      FROM s, range(0, 200) t(i))
SELECT product, scan_date FROM k WHERE scan_date < DATE '2023-12-31'
UNION ALL SELECT product, DATE '2023-12-31' FROM s
"""


def _members_at_week_ends(t: Tables, after: str | None = None, until: str | None = None) -> DataFrame:
    ends = C.week_ends(t.calendar)
    if after is not None:
        ends = ends.filter(F.col("week_end") > date_lit(after))
    if until is not None:
        ends = ends.filter(F.col("week_end") <= date_lit(until))
    stocks = t.security_info.filter((F.col("sec_kind") == "stock") & F.col("industry").isNotNull()) \
        .select("sec_code", "industry", "list_date", "delist_date")
    listed = (F.col("list_date") <= F.col("week_end")) & (
        F.col("delist_date").isNull() | (F.col("delist_date") <= date_lit(SENTINEL_DATE))
        | (F.col("delist_date") > F.col("week_end")))
    # Week ends are bounded by the calendar (about 52 a year): broadcast range join.
    return stocks.join(F.broadcast(ends), listed, "inner")


def sector_snapshots(spark: SparkSession, sf_dir: str, last_loaded: str = "2022-12-31") -> DataFrame:
    """Industry membership of listed stocks at each week end after the last loaded snapshot."""
    m = _members_at_week_ends(Tables(spark, sf_dir), after=last_loaded)
    return m.select("industry", "sec_code", F.col("week_end").alias("snapshot_date"))


WEEK_ENDS_CTE = """
we AS (SELECT max(trade_date) AS week_end FROM index_daily WHERE index_code = 'IDX300.XI'
       GROUP BY CAST(trade_date + CAST(5 - isodow(trade_date) AS INTEGER) AS DATE)),
mem AS (SELECT s.industry, s.sec_code, we.week_end FROM security_info s JOIN we
        ON s.list_date <= we.week_end AND (s.delist_date IS NULL OR s.delist_date <= DATE '1900-01-01'
                                           OR s.delist_date > we.week_end)
        WHERE s.sec_kind = 'stock' AND s.industry IS NOT NULL)
"""

SECTOR_SNAPSHOTS_SQL = "WITH " + WEEK_ENDS_CTE + """
SELECT industry, sec_code, week_end AS snapshot_date FROM mem WHERE week_end > DATE '2022-12-31'
"""


def universe_union(spark: SparkSession, sf_dir: str, start: str = "2023-01-01", end: str = "2023-12-31") -> DataFrame:
    """Distinct codes over the weekly membership snapshots of a year, with first appearance."""
    m = _members_at_week_ends(Tables(spark, sf_dir))
    m = m.filter(F.col("week_end").between(date_lit(start), date_lit(end)))
    return m.groupBy("sec_code").agg(F.min("week_end").alias("first_seen"))


UNIVERSE_UNION_SQL = "WITH " + WEEK_ENDS_CTE + """
SELECT sec_code, min(week_end) AS first_seen FROM mem
WHERE week_end BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' GROUP BY 1
"""


def period_keys(spark: SparkSession, sf_dir: str, as_of: str = "2023-12-31", months: int = 36) -> DataFrame:
    """ISO year-week key of every stored value date and whether it is in the trailing window."""
    d = Tables(spark, sf_dir).fund_nav.select("nav_date").distinct()
    lo = F.add_months(date_lit(as_of), -months)
    return d.select("nav_date", iso_week_key("nav_date").alias("week_key"),
                    ((F.col("nav_date") > lo) & (F.col("nav_date") <= date_lit(as_of))).alias("in_window"))


PERIOD_KEYS_SQL = """
SELECT DISTINCT nav_date, printf('%04d-%02d', isoyear(nav_date), weekofyear(nav_date)) AS week_key,
       nav_date > DATE '2020-12-31' AND nav_date <= DATE '2023-12-31' AS in_window
FROM fund_nav
"""
