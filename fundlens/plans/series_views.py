"""Series views of stored fund values: weekly values, returns, rebasing, fills.

Each job reads ``fund_nav`` (or the strategy indexes) and returns a long
table keyed by code and date.  The SQL constants beside each job state the
same result in plain SQL over tables registered under their own names; the
test-suite runs them in DuckDB against the Spark result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.dates import friday_label
from fundlens.operators import series as S
from fundlens.plans.common import STRATEGY_INDEX_PREFIX, Tables, date_lit

RANGE_START, RANGE_END = "2019-01-01", "2023-12-31"


def weekly_fund_nav(t: Tables) -> DataFrame:
    return S.weekly_last(t.fund_nav.select("fund_code", "nav_date", "nav", "nav_acc"))


# Shared SQL: last row of each Monday-Sunday week per fund, labelled with its Friday.
WEEKLY_CTE = """
weekly AS (
  SELECT fund_code, week_date, nav_date, nav, nav_acc FROM (
    SELECT fund_code, nav_date, nav, nav_acc,
           CAST(nav_date + CAST(5 - isodow(nav_date) AS INTEGER) AS DATE) AS week_date,
           row_number() OVER (PARTITION BY fund_code, nav_date + CAST(5 - isodow(nav_date) AS INTEGER)
                              ORDER BY nav_date DESC) AS rn
    FROM fund_nav WHERE nav_acc IS NOT NULL) WHERE rn = 1)
"""


def weekly_nav(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Last value of each fund's Monday-to-Sunday week, labelled with the Friday."""
    return weekly_fund_nav(Tables(spark, sf_dir))


WEEKLY_NAV_SQL = "WITH " + WEEKLY_CTE + "SELECT * FROM weekly"


def weekly_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Week-on-week simple returns of each fund's weekly accumulated value."""
    w = weekly_fund_nav(Tables(spark, sf_dir)).select("fund_code", "week_date", "nav_acc")
    return S.with_returns(w, "fund_code", "week_date", "nav_acc")


WEEKLY_RETURNS_SQL = "WITH " + WEEKLY_CTE + """
SELECT fund_code, week_date, nav_acc,
       CASE WHEN lag(nav_acc) OVER w IS NULL THEN 0.0
            WHEN lag(nav_acc) OVER w = 0 THEN NULL
            ELSE nav_acc / lag(nav_acc) OVER w - 1 END AS ret
FROM weekly WINDOW w AS (PARTITION BY fund_code ORDER BY week_date)
"""


def rebased_nav(spark: SparkSession, sf_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Weekly value rebased to 1 at each fund's first week inside the range."""
    w = weekly_fund_nav(Tables(spark, sf_dir))
    w = w.filter(F.col("week_date").between(date_lit(start), date_lit(end)))
    return S.rebased(w, "fund_code", "week_date", "nav_acc").select("fund_code", "week_date", "growth")


REBASED_NAV_SQL = "WITH " + WEEKLY_CTE + """
SELECT fund_code, week_date,
       CASE WHEN first_value(nav_acc) OVER w = 0 THEN NULL
            ELSE nav_acc / first_value(nav_acc) OVER w END AS growth
FROM weekly WHERE week_date BETWEEN DATE '2019-01-01' AND DATE '2023-12-31'
WINDOW w AS (PARTITION BY fund_code ORDER BY week_date)
"""


def weekly_spine(labels: DataFrame, col: str = "week_date") -> DataFrame:
    """Every Friday from the smallest to the greatest label (bounded by the calendar)."""
    bounds = labels.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias(col))


def filled_weekly_panel(spark: SparkSession, sf_dir: str, backfill: bool = False) -> DataFrame:
    """All funds on one weekly spine, gaps carried forward and flagged."""
    w = weekly_fund_nav(Tables(spark, sf_dir)).select("fund_code", "week_date", "nav_acc")
    spine = weekly_spine(w)
    return S.forward_fill_on_spine(w, spine, "fund_code", "week_date", "nav_acc",
                                   backfill=backfill, flag="filled") \
        .select("fund_code", "week_date", "nav_acc", "filled")


FILLED_WEEKLY_PANEL_SQL = "WITH " + WEEKLY_CTE + """,
spine AS (SELECT CAST(unnest(generate_series(min(week_date), max(week_date), INTERVAL 7 DAY)) AS DATE) AS week_date
          FROM weekly),
firsts AS (SELECT fund_code, min(week_date) AS f FROM weekly GROUP BY 1),
grid AS (SELECT fund_code, s.week_date FROM firsts JOIN spine s ON s.week_date >= firsts.f)
SELECT g.fund_code, g.week_date,
       (SELECT w.nav_acc FROM weekly w WHERE w.fund_code = g.fund_code AND w.week_date <= g.week_date
        ORDER BY w.week_date DESC LIMIT 1) AS nav_acc,
       NOT EXISTS (SELECT 1 FROM weekly w WHERE w.fund_code = g.fund_code AND w.week_date = g.week_date) AS filled
FROM grid g
"""


def interpolate_inner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill null accumulated values linearly by row position between known values."""
    nav = Tables(spark, sf_dir).fund_nav.select("fund_code", "nav_date", "nav_acc")
    return S.interpolate_inner(nav, "fund_code", "nav_date", "nav_acc")


INTERPOLATE_INNER_SQL = """
WITH r AS (SELECT fund_code, nav_date, nav_acc,
                  row_number() OVER (PARTITION BY fund_code ORDER BY nav_date) AS i FROM fund_nav),
k AS (SELECT * FROM r WHERE nav_acc IS NOT NULL)
SELECT r.fund_code, r.nav_date,
       CASE WHEN r.nav_acc IS NOT NULL THEN r.nav_acc
            WHEN a.i IS NOT NULL AND b.i IS NOT NULL THEN a.nav_acc + (b.nav_acc - a.nav_acc) * (r.i - a.i) / (b.i - a.i)
       END AS nav_acc
FROM r
LEFT JOIN LATERAL (SELECT i, nav_acc FROM k WHERE k.fund_code = r.fund_code AND k.i < r.i ORDER BY k.i DESC LIMIT 1) a ON TRUE
LEFT JOIN LATERAL (SELECT i, nav_acc FROM k WHERE k.fund_code = r.fund_code AND k.i > r.i ORDER BY k.i LIMIT 1) b ON TRUE
"""


def growth_panel(spark: SparkSession, sf_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Growth of one unit per fund on the union of weekly labels, filled before the range cut."""
    w = weekly_fund_nav(Tables(spark, sf_dir)).select("fund_code", "week_date", "nav_acc")
    spine = w.select("week_date").distinct()
    dense = S.forward_fill_on_spine(w, spine, "fund_code", "week_date", "nav_acc", backfill=True)
    dense = dense.filter(F.col("week_date").between(date_lit(start), date_lit(end)))
    dense = S.with_returns(dense, "fund_code", "week_date", "nav_acc", out="_r", first=0.0)
    # Running product of (1 + r); a null return (zero previous value) nulls the rest.
    w_run = S.running("fund_code", "week_date")
    broken = F.max(F.col("_r").isNull().cast("int")).over(w_run) > 0
    first = F.first("nav_acc").over(w_run)
    is_first = F.row_number().over(S._w("fund_code", "week_date")) == 1
    growth = F.when(is_first, F.lit(1.0)).when(~broken, F.try_divide(F.col("nav_acc"), first))
    return dense.select("fund_code", "week_date", growth.alias("growth"))


GROWTH_PANEL_SQL = "WITH " + WEEKLY_CTE + """,
spine AS (SELECT DISTINCT week_date FROM weekly),
funds AS (SELECT DISTINCT fund_code FROM weekly),
grid AS (SELECT f.fund_code, s.week_date FROM funds f, spine s),
filled AS (
  SELECT g.fund_code, g.week_date,
         coalesce((SELECT w.nav_acc FROM weekly w WHERE w.fund_code = g.fund_code AND w.week_date <= g.week_date
                   ORDER BY w.week_date DESC LIMIT 1),
                  (SELECT w.nav_acc FROM weekly w WHERE w.fund_code = g.fund_code ORDER BY w.week_date LIMIT 1)) AS v
  FROM grid g),
cut AS (SELECT * FROM filled WHERE week_date BETWEEN DATE '2019-01-01' AND DATE '2023-12-31'),
r AS (SELECT *, CASE WHEN lag(v) OVER w IS NULL THEN 0.0 WHEN lag(v) OVER w = 0 THEN NULL ELSE v / lag(v) OVER w - 1 END AS ret
      FROM cut WINDOW w AS (PARTITION BY fund_code ORDER BY week_date))
SELECT fund_code, week_date,
       CASE WHEN row_number() OVER w2 = 1 THEN 1.0
            WHEN bool_or(ret IS NULL) OVER w2 THEN NULL
            WHEN first_value(v) OVER w2 = 0 THEN NULL
            ELSE v / first_value(v) OVER w2 END AS growth
FROM r WINDOW w2 AS (PARTITION BY fund_code ORDER BY week_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def strategy_index_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekly panel of the strategy indexes, gaps carried forward on their shared labels."""
    idx = Tables(spark, sf_dir).index_daily
    stg = idx.filter(F.col("index_code").startswith(STRATEGY_INDEX_PREFIX)) \
             .select("index_code", "trade_date", F.col("close").alias("value"))
    weekly = S.weekly_last(stg, key="index_code", date="trade_date", values=("value",), require="value")
    spine = weekly.select("week_date").distinct()
    return S.forward_fill_on_spine(weekly.select("index_code", "week_date", "value"), spine,
                                   "index_code", "week_date", "value") \
        .select("index_code", "week_date", "value")


STRATEGY_INDEX_PANEL_SQL = """
WITH s AS (SELECT index_code, trade_date, close AS value FROM index_daily
           WHERE starts_with(index_code, 'STG_') AND close IS NOT NULL),
wk AS (SELECT index_code, CAST(trade_date + CAST(5 - isodow(trade_date) AS INTEGER) AS DATE) AS week_date,
              arg_max(value, trade_date) AS value FROM s GROUP BY 1, 2),
spine AS (SELECT DISTINCT week_date FROM wk),
firsts AS (SELECT index_code, min(week_date) AS f FROM wk GROUP BY 1)
SELECT f.index_code, sp.week_date,
       (SELECT value FROM wk WHERE wk.index_code = f.index_code AND wk.week_date <= sp.week_date
        ORDER BY wk.week_date DESC LIMIT 1) AS value
FROM firsts f JOIN spine sp ON sp.week_date >= f.f
"""


def drawdown_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accumulated value against its running high, per fund and stored date."""
    nav = Tables(spark, sf_dir).fund_nav.select("fund_code", "nav_date", "nav_acc") \
        .filter(F.col("nav_acc").isNotNull())
    return S.with_drawdown(nav, "fund_code", "nav_date", "nav_acc").select("fund_code", "nav_date", "drawdown")


DRAWDOWN_SERIES_SQL = """
SELECT fund_code, nav_date,
       CASE WHEN max(nav_acc) OVER w > 0 THEN nav_acc / max(nav_acc) OVER w - 1 END AS drawdown
FROM fund_nav WHERE nav_acc IS NOT NULL
WINDOW w AS (PARTITION BY fund_code ORDER BY nav_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def monthly_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Returns across each fund's first value and every calendar month's last value."""
    nav = Tables(spark, sf_dir).fund_nav.select("fund_code", "nav_date", "nav_acc")
    pts = S.monthly_points(nav, "fund_code", "nav_date", "nav_acc")
    return S.with_returns(pts, "fund_code", "point_date", "nav_acc").select(
        "fund_code", "point_date", "nav_acc", "ret")


MONTHLY_RETURNS_SQL = """
WITH n AS (SELECT fund_code, nav_date, nav_acc FROM fund_nav WHERE nav_acc IS NOT NULL),
p AS (SELECT fund_code, nav_date AS point_date, nav_acc FROM n
      WHERE nav_date = (SELECT min(nav_date) FROM n n2 WHERE n2.fund_code = n.fund_code)
         OR nav_date = (SELECT max(nav_date) FROM n n3 WHERE n3.fund_code = n.fund_code
                        AND date_trunc('month', n3.nav_date) = date_trunc('month', n.nav_date)))
SELECT fund_code, point_date, nav_acc,
       CASE WHEN lag(nav_acc) OVER w IS NULL THEN 0.0 WHEN lag(nav_acc) OVER w = 0 THEN NULL
            ELSE nav_acc / lag(nav_acc) OVER w - 1 END AS ret
FROM p WINDOW w AS (PARTITION BY fund_code ORDER BY point_date)
"""


def latest_nav_rows(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """Last ``n`` stored values per fund, with returns taken over the full history."""
    nav = Tables(spark, sf_dir).fund_nav.select("fund_code", "nav_date", "nav", "nav_acc") \
        .filter(F.col("nav_acc").isNotNull())
    with_ret = S.with_returns(nav, "fund_code", "nav_date", "nav_acc")
    return S.latest_n(with_ret, "fund_code", "nav_date", n)


LATEST_NAV_ROWS_SQL = """
WITH r AS (
  SELECT fund_code, nav_date, nav, nav_acc,
         CASE WHEN lag(nav_acc) OVER w IS NULL THEN 0.0 WHEN lag(nav_acc) OVER w = 0 THEN NULL
              ELSE nav_acc / lag(nav_acc) OVER w - 1 END AS ret,
         row_number() OVER (PARTITION BY fund_code ORDER BY nav_date DESC) AS k
  FROM fund_nav WHERE nav_acc IS NOT NULL WINDOW w AS (PARTITION BY fund_code ORDER BY nav_date))
SELECT fund_code, nav_date, nav, nav_acc, ret FROM r WHERE k <= 5
"""
