"""Looking through portfolios: the securities behind them, and what each fund made or cost.

Snapshots are small beside the positions.  So the funds and dates that snapshots need are found first, from two narrow
columns, and only those positions are read in full and shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.operators import holdings as H
from fundlens.plans.common import CASH_CODE, Tables, date_lit


def with_shares(holdings: DataFrame) -> DataFrame:
    """Each holding's ``share`` of its snapshot; null scales count as 0, and snapshots without money are left out."""
    scale = F.coalesce("invest_scale", F.lit(0.0))
    total = F.sum(scale).over(Window.partitionBy("portfolio_code", "adj_date"))
    return holdings.withColumn("_total", total).filter(F.col("_total") != 0).withColumn("share", scale / F.col("_total")).drop("_total")


def security_weights(holdings: DataFrame, terms: DataFrame, positions: DataFrame) -> DataFrame:
    """Long and short weight of every security that each snapshot holds through its funds.

    A fund brings in the positions of its latest date on or before the snapshot.  Repeated position rows count once.
    """
    funds = (H.mapped_tranches(with_shares(holdings), terms)
              .groupBy("portfolio_code", "adj_date", "fund_code").agg(F.sum("share").alias("share")))
    dates = positions.select("fund_code", "nav_date").distinct()
    funds = H.asof_join(funds, dates, ["fund_code"], "adj_date", "nav_date", []).filter(F.col("nav_date").isNotNull())
    needed = funds.select("fund_code", "nav_date").distinct()
    columns = positions.columns
    # One shuffle serves the removal of repeated rows and the sums.
    rows = (positions.join(needed, ["fund_code", "nav_date"], "left_semi").select(*columns)
                     .repartition("fund_code", "nav_date", "sec_code").distinct())
    side = lambda kind: F.sum(F.when(F.col("sec_type") == kind, F.coalesce("value_pct", F.lit(0.0))).otherwise(0.0))
    held = rows.groupBy("fund_code", "nav_date", "sec_code").agg(side(0).alias("_long"), side(1).alias("_short"))
    return (funds.join(held, ["fund_code", "nav_date"]).groupBy("portfolio_code", "adj_date", "sec_code")
                 .agg(F.sum(F.col("share") * F.col("_long")).alias("long_weight"),
                      F.sum(F.col("share") * F.col("_short")).alias("short_weight"), F.count(F.lit(1)).alias("fund_count")))


def portfolio_security_lookthrough(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The securities that each portfolio ultimately holds, to show concentration and overlap."""
    t = Tables(spark, sf_dir)
    return security_weights(t.holdings, t.tranche_terms, t.security_positions)


PORTFOLIO_SECURITY_LOOKTHROUGH_SQL = """
WITH s AS (SELECT *, coalesce(invest_scale, 0) AS scale, sum(coalesce(invest_scale, 0)) OVER (PARTITION BY portfolio_code, adj_date) AS total
           FROM holdings),
f AS (SELECT portfolio_code, adj_date, t.fund_code, sum(scale / total) AS share FROM s JOIN tranche_terms t USING (tranche_code)
      WHERE total <> 0 AND t.fund_code IS NOT NULL GROUP BY ALL),
d AS (SELECT f.*, p.nav_date FROM f ASOF JOIN (SELECT DISTINCT fund_code, nav_date FROM security_positions) p
      ON p.fund_code = f.fund_code AND p.nav_date <= f.adj_date),
p AS (SELECT DISTINCT * FROM security_positions)
SELECT portfolio_code, adj_date, sec_code,
       coalesce(sum(share * coalesce(value_pct, 0)) FILTER (WHERE sec_type = 0), 0) AS long_weight,
       coalesce(sum(share * coalesce(value_pct, 0)) FILTER (WHERE sec_type = 1), 0) AS short_weight,
       count(DISTINCT fund_code) AS fund_count
FROM d JOIN p USING (fund_code, nav_date) GROUP BY ALL
"""


def return_contributions(holdings: DataFrame, terms: DataFrame, nav: DataFrame, end: str) -> DataFrame:
    """What each tranche added to its portfolio's return between one rebalance and the next, or ``end``."""
    last = date_lit(end)
    snapshots = holdings.select("portfolio_code", "adj_date").distinct().withColumn(
        "period_end", F.least(F.lead("adj_date").over(Window.partitionBy("portfolio_code").orderBy("adj_date")), last))
    funds = terms.select("tranche_code", "fund_code")
    rows = (with_shares(holdings).filter(F.col("adj_date") < last).join(snapshots, ["portfolio_code", "adj_date"])
            .join(funds, "tranche_code", "left")
            .select("portfolio_code", F.col("adj_date").alias("period_start"), "tranche_code", "period_end",
                    F.col("share").alias("weight"), "fund_code"))
    # Each fund's value is looked up once a date, however many portfolios ask for it.
    asked = (rows.filter(F.col("fund_code").isNotNull())
                 .select("fund_code", F.explode(F.array("period_start", "period_end")).alias("date")).distinct())
    values = H.asof_join(asked, nav.filter(F.col("nav_acc").isNotNull()), ["fund_code"], "date", "nav_date", ["nav_acc"])
    for name in ("start", "end"):
        value = values.select("fund_code", F.col("date").alias(f"period_{name}"), F.col("nav_acc").alias(f"_{name}"))
        rows = rows.join(value, ["fund_code", f"period_{name}"], "left")
    gained = F.when(F.col("tranche_code") == CASH_CODE, 0.0).otherwise(F.try_divide("_end", "_start") - 1)
    return rows.withColumn("fund_return", gained).select(
        "portfolio_code", "period_start", "tranche_code", "period_end", "weight", "fund_return",
        (F.col("weight") * F.col("fund_return")).alias("contribution"))


def portfolio_return_contribution(spark: SparkSession, sf_dir: str, end: str = "2023-12-29") -> DataFrame:
    """Which underlying funds made or cost each portfolio its return in every period between two rebalances."""
    t = Tables(spark, sf_dir)
    return return_contributions(t.holdings, t.tranche_terms, t.fund_nav, end)


PORTFOLIO_RETURN_CONTRIBUTION_SQL = """
WITH s AS (SELECT *, sum(coalesce(invest_scale, 0)) OVER (PARTITION BY portfolio_code, adj_date) AS total FROM holdings),
e AS (SELECT portfolio_code, adj_date, coalesce(least(lead(adj_date) OVER (PARTITION BY portfolio_code ORDER BY adj_date),
                                                      DATE '2023-12-29'), DATE '2023-12-29') AS period_end
      FROM (SELECT DISTINCT portfolio_code, adj_date FROM holdings)),
r AS (SELECT portfolio_code, adj_date AS period_start, tranche_code, period_end, coalesce(invest_scale, 0) / total AS weight, t.fund_code
      FROM s JOIN e USING (portfolio_code, adj_date) LEFT JOIN tranche_terms t USING (tranche_code)
      WHERE total <> 0 AND adj_date < DATE '2023-12-29'),
n AS (SELECT fund_code, nav_date, nav_acc FROM fund_nav WHERE nav_acc IS NOT NULL),
a AS (SELECT r.*, n.nav_acc AS v0 FROM r ASOF LEFT JOIN n ON n.fund_code = r.fund_code AND n.nav_date <= r.period_start),
b AS (SELECT a.*, n.nav_acc AS v1 FROM a ASOF LEFT JOIN n ON n.fund_code = a.fund_code AND n.nav_date <= a.period_end),
c AS (SELECT *, CASE WHEN tranche_code = 'CASH' THEN 0 WHEN v0 <> 0 THEN v1 / v0 - 1 END AS fund_return FROM b)
SELECT portfolio_code, period_start, tranche_code, period_end, weight, fund_return, weight * fund_return AS contribution FROM c
"""
