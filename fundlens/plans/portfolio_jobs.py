"""Portfolio jobs: holdings views, look-through, tranche values and valuation.

A portfolio holds tranches (subscriptions to underlying funds).  These jobs
resolve snapshots, map tranches to funds, look through to strategy mixes,
derive tranche value series and value every portfolio on a date.  The main
shuffles are by portfolio (snapshots, ledger) and by fund (values).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.operators import holdings as H
from fundlens.operators.series import interpolate_inner, running, weekly_last
from fundlens.plans.common import CALENDAR_INDEX, CASH_CODE, Tables, date_lit
from fundlens.sources.tables import FEE_KINDS, between_dates


def nav_asof_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each holding, the underlying fund's latest stored value on or before the rebalance date."""
    t = Tables(spark, sf_dir)
    h = H.mapped_tranches(t.holdings.filter(F.col("tranche_code") != CASH_CODE), t.tranche_terms) \
        .select("portfolio_code", "tranche_code", "adj_date", "fund_code")
    nav = t.fund_nav.select("fund_code", "nav_date", "nav", "nav_acc")
    j = H.asof_join(h, nav, ["fund_code"], "adj_date", "nav_date", ["nav", "nav_acc"])
    return j.select("portfolio_code", "tranche_code", "adj_date", "fund_code", "nav_date", "nav", "nav_acc")


NAV_ASOF_LOOKUP_SQL = """
SELECT h.portfolio_code, h.tranche_code, h.adj_date, t.fund_code, n.nav_date, n.nav, n.nav_acc
FROM holdings h JOIN tranche_terms t ON t.tranche_code = h.tranche_code AND t.fund_code IS NOT NULL
ASOF LEFT JOIN fund_nav n ON n.fund_code = t.fund_code AND n.nav_date <= h.adj_date
WHERE h.tranche_code <> 'CASH'
"""


def latest_members(t: Tables, as_of: str | None = None) -> DataFrame:
    """``(portfolio_code, fund_code)`` of mapped tranches in each portfolio's latest snapshot."""
    snap = H.latest_snapshot(t.holdings, as_of)
    return H.mapped_tranches(snap.filter(F.col("tranche_code") != CASH_CODE), t.tranche_terms) \
        .select("portfolio_code", "fund_code").distinct()


def align_common_dates(spark: SparkSession, sf_dir: str, min_obs: int = 10) -> DataFrame:
    """Per portfolio, member weekly values on the weeks every long-enough member reports."""
    t = Tables(spark, sf_dir)
    members = latest_members(t)
    weekly = weekly_last(t.fund_nav.select("fund_code", "nav_date", "nav", "nav_acc")) \
        .select("fund_code", "week_date", "nav_acc")
    counts = weekly.groupBy("fund_code").agg(F.count(F.lit(1)).alias("_n"))
    kept = members.join(counts.filter(F.col("_n") >= min_obs), "fund_code", "inner").drop("_n")
    n_members = kept.groupBy("portfolio_code").agg(F.count(F.lit(1)).alias("_m"))
    panel = kept.join(weekly, "fund_code", "inner")
    per_week = panel.groupBy("portfolio_code", "week_date").agg(F.count(F.lit(1)).alias("_c"))
    common = per_week.join(n_members, "portfolio_code").filter(F.col("_c") == F.col("_m")).select(
        "portfolio_code", "week_date")
    return panel.join(common, ["portfolio_code", "week_date"], "inner").select(
        "portfolio_code", "fund_code", "week_date", "nav_acc")


LATEST_MEMBERS_CTE = """
latest AS (SELECT portfolio_code, max(adj_date) AS d FROM holdings GROUP BY 1),
members AS (SELECT DISTINCT h.portfolio_code, t.fund_code FROM holdings h
            JOIN latest l ON l.portfolio_code = h.portfolio_code AND l.d = h.adj_date
            JOIN tranche_terms t ON t.tranche_code = h.tranche_code
            WHERE t.fund_code IS NOT NULL AND h.tranche_code <> 'CASH')
"""

ALIGN_COMMON_DATES_SQL = """
WITH weekly AS (SELECT fund_code, CAST(nav_date + CAST(5 - isodow(nav_date) AS INTEGER) AS DATE) AS week_date,
                       arg_max(nav_acc, nav_date) AS nav_acc
                FROM fund_nav WHERE nav_acc IS NOT NULL GROUP BY 1, 2),
""" + LATEST_MEMBERS_CTE + """,
kept AS (SELECT m.* FROM members m WHERE (SELECT count(*) FROM weekly w WHERE w.fund_code = m.fund_code) >= 10),
panel AS (SELECT k.portfolio_code, w.* FROM kept k JOIN weekly w USING (fund_code))
SELECT p.portfolio_code, p.fund_code, p.week_date, p.nav_acc FROM panel p
WHERE (SELECT count(*) FROM panel q WHERE q.portfolio_code = p.portfolio_code AND q.week_date = p.week_date)
    = (SELECT count(*) FROM kept k WHERE k.portfolio_code = p.portfolio_code)
"""


def holding_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Intervals during which each portfolio held each tranche."""
    return H.holding_intervals(Tables(spark, sf_dir).holdings)


HOLDING_INTERVALS_SQL = """
WITH s AS (SELECT portfolio_code, adj_date, row_number() OVER (PARTITION BY portfolio_code ORDER BY adj_date) AS i
           FROM (SELECT DISTINCT portfolio_code, adj_date FROM holdings)),
h AS (SELECT DISTINCT h.portfolio_code, h.tranche_code, s.i, s.adj_date FROM holdings h
      JOIN s USING (portfolio_code, adj_date)),
r AS (SELECT *, i - row_number() OVER (PARTITION BY portfolio_code, tranche_code ORDER BY i) AS g FROM h),
runs AS (SELECT portfolio_code, tranche_code, min(adj_date) AS date_start, max(i) AS last_i FROM r GROUP BY 1, 2, g)
SELECT runs.portfolio_code, runs.tranche_code, runs.date_start, coalesce(s.adj_date, DATE '9999-12-31') AS date_end
FROM runs LEFT JOIN s ON s.portfolio_code = runs.portfolio_code AND s.i = runs.last_i + 1
"""


def mask_to_holding_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each tranche's fund values, blanked outside the periods its portfolio held it."""
    t = Tables(spark, sf_dir)
    intervals = H.holding_intervals(t.holdings)
    pairs = intervals.select("portfolio_code", "tranche_code").distinct() \
        .join(t.tranche_terms.filter(F.col("fund_code").isNotNull()).select("tranche_code", "fund_code"),
              "tranche_code", "inner")
    rows = pairs.join(t.fund_nav.select("fund_code", "nav_date", "nav_acc"), "fund_code", "inner")
    inside = rows.join(intervals, ["portfolio_code", "tranche_code"], "inner") \
        .filter((F.col("nav_date") >= F.col("date_start")) & (F.col("nav_date") < F.col("date_end"))) \
        .select("portfolio_code", "tranche_code", "nav_date").distinct().withColumn("held", F.lit(True))
    out = rows.join(inside, ["portfolio_code", "tranche_code", "nav_date"], "left")
    held = F.coalesce("held", F.lit(False))
    return out.select("portfolio_code", "tranche_code", "nav_date",
                      F.when(held, F.col("nav_acc")).alias("nav_acc"), held.alias("held"))


MASK_TO_HOLDING_PERIODS_SQL = "WITH iv AS (" + HOLDING_INTERVALS_SQL + """),
pairs AS (SELECT DISTINCT iv.portfolio_code, iv.tranche_code, t.fund_code FROM iv
          JOIN tranche_terms t ON t.tranche_code = iv.tranche_code WHERE t.fund_code IS NOT NULL)
SELECT p.portfolio_code, p.tranche_code, n.nav_date,
       CASE WHEN EXISTS (SELECT 1 FROM iv WHERE iv.portfolio_code = p.portfolio_code AND iv.tranche_code = p.tranche_code
                         AND n.nav_date >= iv.date_start AND n.nav_date < iv.date_end) THEN n.nav_acc END AS nav_acc,
       EXISTS (SELECT 1 FROM iv WHERE iv.portfolio_code = p.portfolio_code AND iv.tranche_code = p.tranche_code
               AND n.nav_date >= iv.date_start AND n.nav_date < iv.date_end) AS held
FROM pairs p JOIN fund_nav n ON n.fund_code = p.fund_code
"""


def holdings_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current non-cash tranches of each portfolio with start date, scale and latest stored value."""
    t = Tables(spark, sf_dir)
    snap = H.latest_snapshot(t.holdings).filter(F.col("tranche_code") != CASH_CODE)
    latest = t.fund_nav.groupBy("fund_code").agg(
        F.max("nav_date").alias("nav_date_latest"), F.max_by("nav_acc", "nav_date").alias("nav_acc_latest"))
    return (snap.join(t.tranche_terms.select("tranche_code", "date_start"), "tranche_code", "left")
                .join(latest.withColumnRenamed("fund_code", "tranche_code"), "tranche_code", "left")
                .select("portfolio_code", "tranche_code", "adj_date", "date_start", "invest_scale",
                        "nav_date_latest", "nav_acc_latest"))


HOLDINGS_OVERVIEW_SQL = """
WITH latest AS (SELECT portfolio_code, max(adj_date) AS d FROM holdings GROUP BY 1),
nl AS (SELECT fund_code, max(nav_date) AS nav_date_latest, arg_max(nav_acc, nav_date) AS nav_acc_latest
       FROM fund_nav GROUP BY 1)
SELECT h.portfolio_code, h.tranche_code, h.adj_date, t.date_start, h.invest_scale, nl.nav_date_latest, nl.nav_acc_latest
FROM holdings h JOIN latest l ON l.portfolio_code = h.portfolio_code AND l.d = h.adj_date
LEFT JOIN tranche_terms t ON t.tranche_code = h.tranche_code
LEFT JOIN nl ON nl.fund_code = h.tranche_code
WHERE h.tranche_code <> 'CASH'
"""


def allocation_history(spark: SparkSession, sf_dir: str, level: str = "fund") -> DataFrame:
    """Invested scale per rebalance date by tranche or underlying fund, cash apart."""
    t = Tables(spark, sf_dir)
    h = t.holdings.join(t.tranche_terms.select("tranche_code", F.col("fund_code").alias("_fund")),
                        "tranche_code", "left")
    if level == "tranche":
        name = F.col("tranche_code")
    else:
        name = F.when(F.col("tranche_code") == CASH_CODE, F.lit(CASH_CODE)).otherwise(
            F.coalesce("_fund", "portfolio_code"))
    return h.groupBy("portfolio_code", "adj_date", name.alias("name")).agg(F.sum("invest_scale").alias("scale"))


ALLOCATION_HISTORY_SQL = """
SELECT h.portfolio_code, h.adj_date,
       CASE WHEN h.tranche_code = 'CASH' THEN 'CASH' ELSE coalesce(t.fund_code, h.portfolio_code) END AS name,
       sum(h.invest_scale) AS scale
FROM holdings h LEFT JOIN tranche_terms t ON t.tranche_code = h.tranche_code GROUP BY 1, 2, 3
"""


def strategy_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strategy mix history per fund or tranche, a tranche resolving to its fund."""
    t = Tables(spark, sf_dir)
    funds = t.fund_info.select(F.col("fund_code").alias("code"), F.col("fund_code").alias("_resolved"))
    tranches = t.tranche_terms.join(t.fund_info.select(F.col("fund_code").alias("tranche_code")), "tranche_code",
                                    "left_anti") \
        .filter(F.col("fund_code").isNotNull()) \
        .select(F.col("tranche_code").alias("code"), F.col("fund_code").alias("_resolved"))
    subjects = funds.unionByName(tranches)
    mixes = t.strategy_mix.groupBy("fund_code", "trade_date").agg(
        F.sort_array(F.collect_list(F.struct("stg_code", "stg_pct"))).alias("mix"))
    return subjects.join(mixes.withColumnRenamed("fund_code", "_resolved"), "_resolved", "inner") \
        .select("code", "trade_date", "mix")


def strategy_lookthrough_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strategy weights of each portfolio over time, looking through holdings to fund mixes."""
    t = Tables(spark, sf_dir)
    mapped = H.mapped_tranches(t.holdings, t.tranche_terms).select(
        "portfolio_code", "adj_date", "fund_code", F.coalesce("invest_scale", F.lit(0.0)).alias("scale"))
    first = t.holdings.groupBy("portfolio_code").agg(F.min("adj_date").alias("_first"))
    mix_dates = mapped.select("portfolio_code", "fund_code").distinct() \
        .join(t.strategy_mix.select("fund_code", "trade_date").distinct(), "fund_code", "inner") \
        .join(first, "portfolio_code").filter(F.col("trade_date") >= F.col("_first")) \
        .select("portfolio_code", "trade_date")
    dates = t.holdings.select("portfolio_code", F.col("adj_date").alias("trade_date")).unionByName(mix_dates).distinct()
    snap = H.snapshot_asof(dates, t.holdings)
    rows = snap.join(mapped, (snap["portfolio_code"] == mapped["portfolio_code"])
                     & (snap["_snap_date"] == mapped["adj_date"]), "inner") \
        .select(snap["portfolio_code"], "trade_date", "fund_code", "scale")
    denom = F.sum("scale").over(Window.partitionBy("portfolio_code", "trade_date"))
    rows = rows.withColumn("_w", F.try_divide(F.col("scale"), F.when(denom != 0, denom)))
    # Each fund's mix date on t: latest strategy_mix date on or before t.
    probes = rows.select("fund_code", "trade_date").distinct()
    mdates = t.strategy_mix.select("fund_code", F.col("trade_date").alias("mix_date")).distinct()
    asof = H.asof_join(probes, mdates.withColumn("_md", F.col("mix_date")), ["fund_code"], "trade_date",
                       "mix_date", ["_md"], prefix="_a_").select("fund_code", "trade_date", F.col("_a__md").alias("mix_date"))
    mix = t.strategy_mix.select("fund_code", F.col("trade_date").alias("mix_date"), "stg_code",
                                F.coalesce("stg_pct", F.lit(0.0)).alias("stg_pct"))
    expo = rows.filter(F.col("_w").isNotNull()).join(asof, ["fund_code", "trade_date"], "inner") \
        .join(mix, ["fund_code", "mix_date"], "inner")
    pct = expo.groupBy("portfolio_code", "trade_date", "stg_code").agg(F.sum(F.col("_w") * F.col("stg_pct")).alias("pct"))
    return pct.filter(F.col("pct") != 0)


STRATEGY_LOOKTHROUGH_REPORT_SQL = """
WITH mapped AS (SELECT h.portfolio_code, h.adj_date, t.fund_code, coalesce(h.invest_scale, 0) AS scale
                FROM holdings h JOIN tranche_terms t ON t.tranche_code = h.tranche_code WHERE t.fund_code IS NOT NULL),
firsts AS (SELECT portfolio_code, min(adj_date) AS f FROM holdings GROUP BY 1),
dates AS (SELECT DISTINCT portfolio_code, adj_date AS t FROM holdings
          UNION SELECT DISTINCT m.portfolio_code, s.trade_date FROM (SELECT DISTINCT portfolio_code, fund_code FROM mapped) m
          JOIN strategy_mix s ON s.fund_code = m.fund_code JOIN firsts f ON f.portfolio_code = m.portfolio_code
          WHERE s.trade_date >= f.f),
snap AS (SELECT d.portfolio_code, d.t, (SELECT max(adj_date) FROM holdings h WHERE h.portfolio_code = d.portfolio_code
                                          AND h.adj_date <= d.t) AS sd FROM dates d),
rows AS (SELECT s.portfolio_code, s.t, m.fund_code, m.scale,
                m.scale / NULLIF(sum(m.scale) OVER (PARTITION BY s.portfolio_code, s.t), 0) AS w
         FROM snap s JOIN mapped m ON m.portfolio_code = s.portfolio_code AND m.adj_date = s.sd),
mixd AS (SELECT r.*, (SELECT max(trade_date) FROM strategy_mix x WHERE x.fund_code = r.fund_code AND x.trade_date <= r.t) AS md
         FROM rows r WHERE w IS NOT NULL)
SELECT m.portfolio_code, m.t AS trade_date, x.stg_code, sum(m.w * coalesce(x.stg_pct, 0)) AS pct
FROM mixd m JOIN strategy_mix x ON x.fund_code = m.fund_code AND x.trade_date = m.md
GROUP BY 1, 2, 3 HAVING sum(m.w * coalesce(x.stg_pct, 0)) <> 0
"""


def next_valuation_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Next valuation date of each portfolio: day after its last ledger date, else its setup date."""
    t = Tables(spark, sf_dir)
    own = t.tranche_terms.filter(F.col("tranche_code") == F.col("fund_code")).select("fund_code").distinct()
    last = t.valuation_ledger.groupBy(F.col("portfolio_code").alias("fund_code")).agg(F.max("nav_date").alias("_last"))
    setup = t.fund_info.select("fund_code", "setup_date")
    return own.join(last, "fund_code", "left").join(setup, "fund_code", "left").select(
        "fund_code", F.coalesce(F.date_add("_last", 1), F.col("setup_date")).alias("next_date"))


NEXT_VALUATION_DATE_SQL = """
SELECT DISTINCT t.fund_code,
       coalesce((SELECT max(nav_date) FROM valuation_ledger v WHERE v.portfolio_code = t.fund_code) + 1,
                (SELECT setup_date FROM fund_info f WHERE f.fund_code = t.fund_code)) AS next_date
FROM tranche_terms t WHERE t.tranche_code = t.fund_code
"""


def tranche_nav_derivation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each tranche's value series: fund accumulated value over its value on the start date."""
    t = Tables(spark, sf_dir)
    terms = t.tranche_terms.filter(F.col("fund_code").isNotNull() & (F.col("tranche_code") != F.col("fund_code"))) \
        .select("tranche_code", "fund_code", "date_start", "date_end")
    nav = t.fund_nav.select("fund_code", "nav_date", "nav_acc")
    base = terms.join(nav.select("fund_code", F.col("nav_date").alias("date_start"), F.col("nav_acc").alias("_base")),
                      ["fund_code", "date_start"], "left")
    rows = base.join(nav, "fund_code", "inner").filter(
        (F.col("nav_date") >= F.col("date_start")) & (F.col("date_end").isNull() | (F.col("nav_date") <= F.col("date_end"))))
    v = F.try_divide(F.col("nav_acc"), F.when(F.col("_base") != 0, F.col("_base")))
    return rows.select("tranche_code", "nav_date", v.alias("nav"), v.alias("nav_acc"),
                       F.lit(2).cast("int").alias("source_mark"))


TRANCHE_NAV_DERIVATION_SQL = """
SELECT t.tranche_code, n.nav_date, n.nav_acc / NULLIF(b.nav_acc, 0) AS nav, n.nav_acc / NULLIF(b.nav_acc, 0) AS nav_acc,
       2 AS source_mark
FROM tranche_terms t JOIN fund_nav n ON n.fund_code = t.fund_code
LEFT JOIN fund_nav b ON b.fund_code = t.fund_code AND b.nav_date = t.date_start
WHERE t.fund_code IS NOT NULL AND t.tranche_code <> t.fund_code
  AND n.nav_date >= t.date_start AND (t.date_end IS NULL OR n.nav_date <= t.date_end)
"""


def tranche_ledger_values(shares: DataFrame, nav: DataFrame) -> DataFrame:
    """Tranche value = round(shares * underlying fund's unit value, 2)."""
    return shares.join(nav, "fund_code", "inner").withColumn(
        "value", F.round(F.col("share") * F.col("nav"), 2))


def portfolio_valuation(spark: SparkSession, sf_dir: str, as_of: str = "2023-12-29") -> DataFrame:
    """Value every portfolio on ``as_of``: tranche values, cash and accrued fees to a unit value."""
    t = Tables(spark, sf_dir)
    return value_portfolios(t.holdings, t.tranche_terms, t.fund_nav, t.valuation_ledger, as_of)


def value_portfolios(holdings: DataFrame, terms: DataFrame, nav: DataFrame, ledger: DataFrame, as_of: str,
                     overrides: DataFrame | None = None) -> DataFrame:
    """Valuation of every portfolio with holdings on or before ``as_of``.

    ``overrides`` (optional: ``portfolio_code, share, cash_amount,
    other_fee``) replace the stored share, cash or other fee in the result;
    fee bases always use the stored prior state.
    """
    d = date_lit(as_of)
    snap = H.latest_snapshot(holdings, as_of).filter(F.col("tranche_code") != CASH_CODE)
    unit = nav.filter(F.col("nav").isNotNull() & (F.col("nav_date") <= d)).groupBy("fund_code").agg(
        F.max_by("nav", "nav_date").alias("_u"))
    tr = terms.select("tranche_code", "fund_code", "share_confirmed")
    values = snap.join(tr, "tranche_code", "left").join(unit, "fund_code", "left") \
        .select("portfolio_code", F.coalesce(F.round(F.col("share_confirmed") * F.col("_u"), 2), F.lit(0.0)).alias("_v"))
    portfolios = H.latest_snapshot(holdings, as_of).select("portfolio_code").distinct()
    mv = portfolios.join(values.groupBy("portfolio_code").agg(F.sum("_v").alias("market_value")), "portfolio_code",
                         "left").withColumn("market_value", F.coalesce("market_value", F.lit(0.0)))
    fee_cols = [f"{k}_fee" for k in FEE_KINDS]
    prior = ledger.filter(F.col("nav_date") < d).groupBy("portfolio_code").agg(
        F.max_by(F.struct("share", "cash_amount", "market_value", *fee_cols, "other_fee"), "nav_date").alias("_p"))
    prior_net = (F.coalesce("_p.market_value", F.lit(0.0)) + F.coalesce("_p.cash_amount", F.lit(0.0))
                 - sum(F.coalesce(F.col(f"_p.{c}"), F.lit(0.0)) for c in [*fee_cols, "other_fee"]))
    own = terms.filter(F.col("tranche_code") == F.col("fund_code")).select(
        F.col("tranche_code").alias("portfolio_code"), "date_start", "day_count", "invest_amount", "share_confirmed",
        *[F.col(f"{k}_fee_rate") for k in FEE_KINDS], *[F.col(f"{k}_fee_calc_mode") for k in FEE_KINDS])
    state = mv.join(prior, "portfolio_code", "left").join(own, "portfolio_code", "left")
    has_prior = F.col("_p").isNotNull()
    state = state.select(
        "*",
        F.when(has_prior, F.col("_p.share")).otherwise(F.col("share_confirmed")).alias("_share"),
        F.when(has_prior, F.col("_p.cash_amount")).otherwise(F.col("invest_amount")).alias("_cash"),
        F.when(has_prior, prior_net).otherwise(F.col("invest_amount")).alias("_net"))
    days = F.datediff(d, F.col("date_start")) + 1
    day_count = F.coalesce(F.col("day_count"), F.lit(365))
    fees = {}
    for k in FEE_KINDS:
        base = F.when(F.coalesce(F.col(f"{k}_fee_calc_mode"), F.lit(0)) == 0, F.col("_share")).otherwise(F.col("_net"))
        fees[f"{k}_fee"] = F.coalesce(F.col(f"{k}_fee_rate"), F.lit(0.0)) * base * days / day_count
    out = state.select("portfolio_code", d.alias("nav_date"), F.col("_share").alias("share"), "market_value",
                       F.col("_cash").alias("cash_amount"), *[v.alias(n) for n, v in fees.items()],
                       F.lit(0.0).alias("other_fee"))
    if overrides is not None:
        o = overrides.select("portfolio_code", *[F.col(c).alias(f"_o_{c}") for c in ("share", "cash_amount", "other_fee")])
        out = out.join(o, "portfolio_code", "left").select(
            *[F.coalesce(f"_o_{c}", c).alias(c) if c in ("share", "cash_amount", "other_fee") else F.col(c)
              for c in out.columns])
    cap_tot = F.col("market_value") + F.coalesce("cash_amount", F.lit(0.0))
    cap_net = cap_tot - sum(F.coalesce(F.col(c), F.lit(0.0)) for c in [*fee_cols, "other_fee"])
    out = out.withColumn("cap_tot", cap_tot).withColumn("cap_net", cap_net)
    unit_nav = F.when(F.coalesce(F.col("share"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.col("cap_net") / F.col("share"))
    return out.withColumn("nav", unit_nav)


PORTFOLIO_VALUATION_SQL = """
WITH snapd AS (SELECT portfolio_code, max(adj_date) AS d FROM holdings WHERE adj_date <= DATE '2023-12-29' GROUP BY 1),
rows AS (SELECT h.portfolio_code, h.tranche_code FROM holdings h JOIN snapd s
         ON s.portfolio_code = h.portfolio_code AND s.d = h.adj_date WHERE h.tranche_code <> 'CASH'),
u AS (SELECT fund_code, arg_max(nav, nav_date) AS u FROM fund_nav WHERE nav IS NOT NULL AND nav_date <= DATE '2023-12-29'
      GROUP BY 1),
vals AS (SELECT r.portfolio_code, coalesce(round(t.share_confirmed * u.u, 2), 0) AS v FROM rows r
         LEFT JOIN tranche_terms t ON t.tranche_code = r.tranche_code LEFT JOIN u ON u.fund_code = t.fund_code),
mv AS (SELECT s.portfolio_code, coalesce((SELECT sum(v) FROM vals WHERE vals.portfolio_code = s.portfolio_code), 0) AS mv
       FROM snapd s),
pr AS (SELECT portfolio_code, arg_max(share, nav_date) AS share, arg_max(cash_amount, nav_date) AS cash,
              arg_max(coalesce(market_value, 0) + coalesce(cash_amount, 0) - coalesce(manage_fee, 0) - coalesce(custodian_fee, 0)
                      - coalesce(admin_fee, 0) - coalesce(storage_fee, 0) - coalesce(other_fee, 0), nav_date) AS net
       FROM valuation_ledger WHERE nav_date < DATE '2023-12-29' GROUP BY 1),
st AS (SELECT mv.portfolio_code, mv.mv, o.*, pr.portfolio_code IS NOT NULL AS hp,
              CASE WHEN pr.portfolio_code IS NOT NULL THEN pr.share ELSE o.share_confirmed END AS sh,
              CASE WHEN pr.portfolio_code IS NOT NULL THEN pr.cash ELSE o.invest_amount END AS ca,
              CASE WHEN pr.portfolio_code IS NOT NULL THEN pr.net ELSE o.invest_amount END AS net
       FROM mv LEFT JOIN pr USING (portfolio_code)
       LEFT JOIN (SELECT * FROM tranche_terms WHERE tranche_code = fund_code) o ON o.tranche_code = mv.portfolio_code),
f AS (SELECT portfolio_code, sh AS share, mv AS market_value, ca AS cash_amount,
        coalesce(manage_fee_rate, 0) * CASE WHEN coalesce(manage_fee_calc_mode, 0) = 0 THEN sh ELSE net END
          * (DATE '2023-12-29' - date_start + 1) / coalesce(day_count, 365) AS manage_fee,
        coalesce(custodian_fee_rate, 0) * CASE WHEN coalesce(custodian_fee_calc_mode, 0) = 0 THEN sh ELSE net END
          * (DATE '2023-12-29' - date_start + 1) / coalesce(day_count, 365) AS custodian_fee,
        coalesce(admin_fee_rate, 0) * CASE WHEN coalesce(admin_fee_calc_mode, 0) = 0 THEN sh ELSE net END
          * (DATE '2023-12-29' - date_start + 1) / coalesce(day_count, 365) AS admin_fee,
        coalesce(storage_fee_rate, 0) * CASE WHEN coalesce(storage_fee_calc_mode, 0) = 0 THEN sh ELSE net END
          * (DATE '2023-12-29' - date_start + 1) / coalesce(day_count, 365) AS storage_fee,
        0.0 AS other_fee FROM st),
c AS (SELECT *, market_value + coalesce(cash_amount, 0) AS cap_tot FROM f)
SELECT portfolio_code, DATE '2023-12-29' AS nav_date, share, market_value, cash_amount, manage_fee, custodian_fee,
       admin_fee, storage_fee, other_fee, cap_tot,
       cap_tot - coalesce(manage_fee, 0) - coalesce(custodian_fee, 0) - coalesce(admin_fee, 0) - coalesce(storage_fee, 0)
         - other_fee AS cap_net,
       CASE WHEN coalesce(share, 0) = 0 THEN 0.0 ELSE (cap_tot - coalesce(manage_fee, 0) - coalesce(custodian_fee, 0)
         - coalesce(admin_fee, 0) - coalesce(storage_fee, 0) - other_fee) / share END AS nav
FROM c
"""


def delete_tranche_nav(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The valuation ledger without one valuation date of a fund and all its tranches.

    The request is the ledger's busiest portfolio and its last date; the same
    codes and date are removed from stored values by :func:`remove_tranche_date`.
    """
    t = Tables(spark, sf_dir)
    ledger = t.valuation_ledger
    per = ledger.groupBy("portfolio_code").agg(F.count(F.lit(1)).alias("_n"), F.max("nav_date").alias("_d"))
    top = per.agg(F.max("_n").alias("_top"))
    # Ties on the row count go to the smallest code; both steps are global partial aggregates.
    pick = per.join(F.broadcast(top), per["_n"] == top["_top"], "inner") \
        .agg(F.min_by(F.struct("portfolio_code", "_d"), F.col("portfolio_code")).alias("_p"))
    busiest = pick.select(F.col("_p.portfolio_code").alias("_f"), F.col("_p._d").alias("_d"))
    codes = affected_codes(t.tranche_terms, busiest)
    return remove_tranche_date(ledger, codes, "portfolio_code")


def affected_codes(terms: DataFrame, requests: DataFrame) -> DataFrame:
    """``(code, _d)``: each requested fund ``_f`` and every tranche of it, with the date to remove."""
    tranches = terms.join(requests, terms["fund_code"] == requests["_f"], "inner").select(
        F.col("tranche_code").alias("code"), "_d")
    return requests.select(F.col("_f").alias("code"), "_d").unionByName(tranches).distinct()


def remove_tranche_date(table: DataFrame, codes: DataFrame, code_col: str, date_col: str = "nav_date") -> DataFrame:
    """Drop rows whose code and date match a removal request."""
    req = codes.select(F.col("code").alias(code_col), F.col("_d").alias(date_col))
    return table.join(req, [code_col, date_col], "left_anti")


DELETE_TRANCHE_NAV_SQL = """
WITH b AS (SELECT portfolio_code AS f, max(nav_date) AS d FROM valuation_ledger GROUP BY 1
           ORDER BY count(*) DESC, portfolio_code LIMIT 1),
codes AS (SELECT f AS code FROM b UNION SELECT tranche_code FROM tranche_terms WHERE fund_code = (SELECT f FROM b))
SELECT * FROM valuation_ledger v
WHERE NOT (v.portfolio_code IN (SELECT code FROM codes) AND v.nav_date = (SELECT d FROM b))
"""


def portfolio_return_panel(spark: SparkSession, sf_dir: str, index_code: str = "IDX300.XI") -> DataFrame:
    """Current tranches of each portfolio on the portfolio's own Friday-labelled dates.

    Each current tranche's fund values (and the market index) are placed on
    the portfolio's labels, interpolated by row position between known
    values, rebased to their first value, and given the return of each
    period; ``is_last`` marks the last-period row of every series.
    """
    from fundlens.functions.dates import friday_label
    from fundlens.operators import series as S

    t = Tables(spark, sf_dir)
    labels = t.fund_nav.filter(F.col("nav_acc").isNotNull()) \
        .join(t.holdings.select(F.col("portfolio_code").alias("fund_code")).distinct(), "fund_code", "left_semi") \
        .select(F.col("fund_code").alias("portfolio_code"), friday_label("nav_date").alias("week_date")).distinct()
    current = H.mapped_tranches(H.latest_snapshot(t.holdings).filter(F.col("tranche_code") != CASH_CODE),
                                t.tranche_terms).select("portfolio_code", F.col("tranche_code").alias("series_code"),
                                                        "fund_code")
    weekly = weekly_last(t.fund_nav.select("fund_code", "nav_date", "nav", "nav_acc")).select(
        "fund_code", "week_date", "nav_acc")
    tr = labels.join(current, "portfolio_code", "inner").join(weekly, ["fund_code", "week_date"], "left") \
        .select("portfolio_code", "series_code", "week_date", F.col("nav_acc").alias("value"))
    idx = t.index_daily.filter(F.col("index_code") == index_code).select(
        friday_label("trade_date").alias("week_date"), "trade_date", "close") \
        .groupBy("week_date").agg(F.max_by("close", "trade_date").alias("value"))
    ix = labels.join(F.broadcast(idx), "week_date", "left").select(
        "portfolio_code", F.lit(index_code).alias("series_code"), "week_date", "value")
    own = labels.join(weekly.withColumnRenamed("fund_code", "portfolio_code"), ["portfolio_code", "week_date"], "left") \
        .select("portfolio_code", F.col("portfolio_code").alias("series_code"), "week_date",
                F.col("nav_acc").alias("value"))
    panel = tr.unionByName(ix).unionByName(own)
    keys = ["portfolio_code", "series_code"]
    panel = S.interpolate_inner(panel, keys, "week_date", "value")
    first = F.first("value", ignorenulls=True).over(S.running(keys, "week_date"))
    panel = panel.withColumn("value", F.try_divide(F.col("value"), first))
    panel = S.with_returns(panel, keys, "week_date", "value", out="ret")
    last = F.max(F.when(F.col("value").isNotNull(), F.col("week_date"))).over(Window.partitionBy(*keys))
    return panel.withColumn("is_last", F.col("week_date") == last)


def portfolio_nav_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chart series of every portfolio: its own values, those of all its past and present tranches, and the market index."""
    t = Tables(spark, sf_dir)
    return chart_panel(t.holdings, t.tranche_terms, t.fund_nav, t.index_daily)


def chart_panel(holdings: DataFrame, terms: DataFrame, nav: DataFrame, index_daily: DataFrame, start=None, end=None,
                index_code: str = CALENDAR_INDEX) -> DataFrame:
    """``portfolio_code``, ``kind`` (portfolio, tranche or index), ``series_code``, ``week_date`` and ``value``.

    Weeks are those in which the portfolio or one of its tranches has a value, from the portfolio's first
    to its last.  Gaps between known values are interpolated.  A tranche has rows only while it was held, and the
    index starts at 1.  ``start`` and ``end`` limit the weeks shown.
    """
    values = weekly_last(nav.select("fund_code", "nav_date", "nav", "nav_acc")).select(
        "fund_code", "week_date", F.col("nav_acc").alias("value"))
    index = weekly_last(index_daily.filter(F.col("index_code") == index_code), "index_code", "trade_date", ["close"], "close") \
        .select(F.col("index_code").alias("fund_code"), "week_date", F.col("close").alias("value"))
    held = H.holding_intervals(holdings).filter(F.col("tranche_code") != CASH_CODE).groupBy("portfolio_code", "tranche_code") \
        .agg(F.collect_list(F.struct("date_start", "date_end")).alias("held"))
    funds = terms.groupBy("tranche_code").agg(F.min("fund_code").alias("fund_code")).filter(F.col("fund_code").isNotNull())
    tranches = held.join(funds, "tranche_code", "inner").select(
        "portfolio_code", F.lit("tranche").alias("kind"), F.col("tranche_code").alias("series_code"), "fund_code", "held")
    portfolios = holdings.filter(F.col("portfolio_code").isNotNull()).select("portfolio_code").distinct()
    always = F.lit(None).cast(tranches.schema["held"].dataType).alias("held")
    own = portfolios.select("portfolio_code", F.lit("portfolio").alias("kind"), F.col("portfolio_code").alias("series_code"),
                            F.col("portfolio_code").alias("fund_code"), always)
    market = portfolios.select("portfolio_code", F.lit("index").alias("kind"), F.lit(index_code).alias("series_code"),
                               F.lit(index_code).alias("fund_code"), always)

    weeks = own.unionByName(tranches).join(values, "fund_code", "inner").groupBy("portfolio_code", "week_date") \
        .agg(F.max(F.col("kind") == "portfolio").alias("_own"))
    span = Window.partitionBy("portfolio_code")
    own_week = F.when(F.col("_own"), F.col("week_date"))
    weeks = weeks.withColumn("_from", F.min(own_week).over(span)).withColumn("_to", F.max(own_week).over(span)) \
        .filter(F.col("week_date").between(F.col("_from"), F.col("_to"))).select("portfolio_code", "week_date")

    keys = ["portfolio_code", "kind", "series_code"]
    panel = weeks.join(own.unionByName(tranches).unionByName(market), "portfolio_code", "inner") \
        .join(values.unionByName(index), ["fund_code", "week_date"], "left")
    panel = between_dates(interpolate_inner(panel, keys, "week_date", "value"), "week_date", start, end)
    shown = F.col("held").isNull() | F.exists("held", lambda i: (F.col("week_date") >= i["date_start"]) & (F.col("week_date") < i["date_end"]))
    first = F.first("value", ignorenulls=True).over(running(keys, "week_date"))
    return panel.filter(F.col("value").isNotNull() & shown).select(
        *keys, "week_date", F.when(F.col("kind") == "index", F.try_divide("value", first)).otherwise(F.col("value")).alias("value"))
