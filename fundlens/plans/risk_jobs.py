"""Stress-test inputs, marginal and copula fits, strategy moments and allocation.

Return panels per portfolio are built with joins, weekly aggregates and
windows; the copula fit and the mean-variance programme run per portfolio or
per request in grouped pandas functions on bounded inputs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.dates import friday_label
from fundlens.operators import risk as RK
from fundlens.operators.series import with_returns
from fundlens.plans.common import STRATEGY_INDEX_PREFIX, Tables, date_lit
from fundlens.plans.portfolio_jobs import LATEST_MEMBERS_CTE, latest_members

STRESS_AS_OF = "2023-12-29"


def risk_panel(t: Tables, as_of: str = STRESS_AS_OF, lookback_days: int = 365) -> DataFrame:
    """Weekly member returns per portfolio on the weeks all remaining members report."""
    a = date_lit(as_of)
    members = latest_members(t, as_of)
    nav = t.fund_nav.filter((F.col("nav_date") >= F.date_sub(a, lookback_days)) & (F.col("nav_date") <= a)) \
        .select("fund_code", "nav_date", "nav_acc")
    weekly = nav.groupBy("fund_code", friday_label("nav_date").alias("week_date")).agg(
        F.max_by("nav_acc", "nav_date").alias("nav_acc"))
    n_labels = weekly.groupBy("fund_code").agg(F.count(F.lit(1)).alias("_n"))
    kept = members.join(n_labels.filter(F.col("_n") > 1), "fund_code", "inner").drop("_n")
    n_members = kept.groupBy("portfolio_code").agg(F.count(F.lit(1)).alias("_m"))
    panel = kept.join(weekly.filter(F.col("nav_acc").isNotNull()), "fund_code", "inner")
    per_week = panel.groupBy("portfolio_code", "week_date").agg(F.count(F.lit(1)).alias("_c"))
    common = per_week.join(n_members, "portfolio_code").filter(F.col("_c") == F.col("_m")) \
        .select("portfolio_code", "week_date", "_m")
    n_common = common.groupBy("portfolio_code").agg(F.count(F.lit(1)).alias("_k"))
    common = common.join(n_common.filter(F.col("_k") >= 2), "portfolio_code", "inner")
    rows = panel.join(common, ["portfolio_code", "week_date"], "inner")
    rows = with_returns(rows, ["portfolio_code", "fund_code"], "week_date", "nav_acc", out="ret")
    return rows.select("portfolio_code", "fund_code", "week_date", "ret", (F.lit(1.0) / F.col("_m")).alias("weight"))


def stress_risk_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekly return panel of each portfolio's current members over the past year, equal weights."""
    return risk_panel(Tables(spark, sf_dir))


STRESS_RISK_INPUTS_SQL = "WITH " + LATEST_MEMBERS_CTE.replace(
    "FROM holdings GROUP BY 1", "FROM holdings WHERE adj_date <= DATE '2023-12-29' GROUP BY 1") + """,
w AS (SELECT fund_code, CAST(nav_date + CAST(5 - isodow(nav_date) AS INTEGER) AS DATE) AS week_date,
             arg_max(nav_acc, nav_date) AS nav_acc FROM fund_nav
      WHERE nav_date BETWEEN DATE '2023-12-29' - INTERVAL 365 DAY AND DATE '2023-12-29' GROUP BY 1, 2),
kept AS (SELECT m.* FROM members m WHERE (SELECT count(*) FROM w WHERE w.fund_code = m.fund_code) > 1),
panel AS (SELECT k.portfolio_code, w.* FROM kept k JOIN w USING (fund_code) WHERE w.nav_acc IS NOT NULL),
cw AS (SELECT portfolio_code, week_date FROM panel GROUP BY 1, 2
       HAVING count(*) = (SELECT count(*) FROM kept k WHERE k.portfolio_code = panel.portfolio_code)),
cw2 AS (SELECT * FROM cw WHERE portfolio_code IN (SELECT portfolio_code FROM cw GROUP BY 1 HAVING count(*) >= 2)),
r AS (SELECT p.* FROM panel p JOIN cw2 USING (portfolio_code, week_date))
SELECT portfolio_code, fund_code, week_date,
       CASE WHEN row_number() OVER x = 1 THEN 0.0 ELSE nav_acc / NULLIF(lag(nav_acc) OVER x, 0) - 1 END AS ret,
       1.0 / (SELECT count(*) FROM kept k WHERE k.portfolio_code = r.portfolio_code) AS weight
FROM r WINDOW x AS (PARTITION BY portfolio_code, fund_code ORDER BY week_date)
"""


def marginals(t: Tables) -> DataFrame:
    panel = risk_panel(t)
    stats = panel.groupBy("portfolio_code", "fund_code").agg(F.avg("ret").alias("mu"), F.stddev_pop("ret").alias("sigma"))
    j = panel.join(stats, ["portfolio_code", "fund_code"], "inner")
    z = F.try_divide(F.col("ret") - F.col("mu"), F.when(F.col("sigma") != 0, F.col("sigma")))
    return j.select("portfolio_code", "fund_code", "week_date", "ret", "mu", "sigma", RK.normal_cdf(z).alias("u"))


def fit_marginals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normal fit per member fund and the probability transform of every weekly return."""
    return marginals(Tables(spark, sf_dir))


def fit_copula(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maximum-likelihood Clayton copula parameter per portfolio."""
    m = marginals(Tables(spark, sf_dir)).select("portfolio_code", "fund_code", "week_date", "u")
    return RK.fit_clayton(m)


def strategy_weekly_returns(t: Tables) -> DataFrame:
    """Strategy index returns on the ISO weeks every strategy index reports, first return 0."""
    stg = t.index_daily.filter(F.col("index_code").startswith(STRATEGY_INDEX_PREFIX) & F.col("close").isNotNull())
    wk = F.format_string("%04d-%02d", F.extract(F.lit("YEAROFWEEK"), "trade_date"), F.weekofyear("trade_date"))
    weekly = stg.groupBy("index_code", wk.alias("week_key")).agg(F.max_by("close", "trade_date").alias("close"))
    n_idx = weekly.select("index_code").distinct().agg(F.count(F.lit(1)).alias("_n"))
    counts = weekly.groupBy("week_key").agg(F.count(F.lit(1)).alias("_c"))
    common = counts.join(F.broadcast(n_idx), F.col("_c") == F.col("_n"), "inner").select("week_key")
    rows = weekly.join(common, "week_key", "inner")
    return with_returns(rows, "index_code", "week_key", "close", out="ret")


def return_moments(t: Tables) -> DataFrame:
    r = strategy_weekly_returns(t).select("index_code", "week_key", "ret")
    a = r.select(F.col("index_code").alias("index_i"), "week_key", F.col("ret").alias("_ri"))
    b = r.select(F.col("index_code").alias("index_j"), "week_key", F.col("ret").alias("_rj"))
    # Pairs of strategy indexes (a fixed, small set) per week: an equi-join on the week key.
    pairs = a.join(b, "week_key", "inner")
    return pairs.groupBy("index_i", "index_j").agg(F.avg("_ri").alias("mean_i"), F.covar_samp("_ri", "_rj").alias("cov"))


def strategy_return_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean vector and covariance matrix of weekly strategy index returns on common weeks."""
    return return_moments(Tables(spark, sf_dir))


STRATEGY_RETURN_MOMENTS_SQL = """
WITH s AS (SELECT index_code, printf('%04d-%02d', isoyear(trade_date), weekofyear(trade_date)) AS wk, trade_date, close
           FROM index_daily WHERE starts_with(index_code, 'STG_') AND close IS NOT NULL),
w AS (SELECT index_code, wk, arg_max(close, trade_date) AS close FROM s GROUP BY 1, 2),
c AS (SELECT wk FROM w GROUP BY 1 HAVING count(*) = (SELECT count(DISTINCT index_code) FROM w)),
r AS (SELECT index_code, wk, CASE WHEN row_number() OVER x = 1 THEN 0.0 ELSE close / NULLIF(lag(close) OVER x, 0) - 1 END AS ret
      FROM w JOIN c USING (wk) WINDOW x AS (PARTITION BY index_code ORDER BY wk))
SELECT a.index_code AS index_i, b.index_code AS index_j, avg(a.ret) AS mean_i, covar_samp(a.ret, b.ret) AS cov
FROM r a JOIN r b USING (wk) GROUP BY 1, 2
"""


def optimise_allocation(moments: DataFrame, requests: DataFrame) -> DataFrame:
    """Mean-variance weights per request.

    ``requests`` has ``request_id`` and ``chosen`` (array of index codes).
    Each request is co-grouped with the moments (the strategy count bounds
    both) and solved in one pandas call: weights in ``[0.33 / k, min(3 / N,
    1)]`` for the ``k`` chosen of ``N`` strategies, summing to 1; unchosen
    strategies get 0.
    """
    m = moments.withColumn("_g", F.lit(1))
    r = requests.withColumn("_g", F.lit(1))

    def solve(mom: pd.DataFrame, req: pd.DataFrame) -> pd.DataFrame:
        names = sorted(set(mom["index_i"]))
        pos = {n: i for i, n in enumerate(names)}
        n = len(names)
        cov = np.zeros((n, n))
        mu = np.zeros(n)
        for row in mom.itertuples(index=False):
            cov[pos[row.index_i], pos[row.index_j]] = row.cov
            mu[pos[row.index_i]] = row.mean_i
        out = []
        for rq in req.itertuples(index=False):
            chosen = [c for c in names if c in set(rq.chosen)]
            k = len(chosen)
            idx = [pos[c] for c in chosen]
            lo = np.full(k, 0.33 / k)
            hi = np.full(k, min(3.0 / n, 1.0))
            w = RK.mean_variance_weights(mu[idx], cov[np.ix_(idx, idx)], lo, hi)
            full = dict.fromkeys(names, 0.0)
            full.update({c: float(x) for c, x in zip(chosen, w)})
            out += [(rq.request_id, c, full[c]) for c in names]
        return pd.DataFrame(out, columns=["request_id", "index_code", "weight"])

    return m.groupBy("_g").cogroup(r.groupBy("_g")).applyInPandas(
        solve, "request_id string, index_code string, weight double")


def strategy_allocation_optimiser(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean-variance weights across all strategy indexes under the weight bounds."""
    t = Tables(spark, sf_dir)
    moments = return_moments(t)
    codes = t.index_daily.filter(F.col("index_code").startswith(STRATEGY_INDEX_PREFIX)).select("index_code").distinct()
    requests = codes.agg(F.collect_list("index_code").alias("chosen")).select(F.lit("all").alias("request_id"), "chosen")
    return optimise_allocation(moments, requests).select("index_code", "weight")
