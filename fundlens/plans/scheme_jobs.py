"""What-if portfolios: backtests and the figures stored with each scheme.

A scheme names funds and the money to put in each.  Its backtest buys every fund once, in the first week in which all
of them have a value, and never rebalances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.operators import performance as P
from fundlens.plans.common import Tables
from fundlens.plans.performance_reports import FUND_LEAGUE_TABLE_SQL
from fundlens.plans.series_views import WEEKLY_CTE, weekly_fund_nav
from fundlens.sources import versions as VS
from fundlens.sources.tables import SCHEMAS

# Name of each figure in the stored schemes, and in a performance summary.
FIGURES = {
    "return_rate": "period_return", "calmar_ratio": "calmar", "mdd": "max_drawdown", "cagr": "cagr",
    "ann_volatility": "volatility", "ann_downside_volatility": "downside_vol", "nav_min": "min_value",
    "max_loss_monthly": "worst_month", "max_profit_monthly": "best_month", "final_value": "final_value",
    "mdd_max_period": "longest_underwater", "profit_loss_ratio": "profit_loss", "sortino_ratio": "sortino",
    "max_loss_weekly": "worst_period", "max_profit_weekly": "best_period", "win_ratio": "win_ratio",
}
STORED_SCHEME = T.StructType([*SCHEMAS["schemes"].fields,
                              *[T.StructField(c, T.IntegerType() if c == "mdd_max_period" else T.DoubleType()) for c in FIGURES]])


def scheme_values(schemes: DataFrame, weekly: DataFrame) -> DataFrame:
    """Weekly value of each scheme: ``scheme_id``, ``week_date``, ``value``.

    ``weekly`` has one row per fund and week.  Members are funds with a positive scale and a row within the scheme's
    period.  A member without a row in a week keeps its last value.

    Members meet the fund values once, by fund; all later steps are keyed by scheme and share one shuffle.
    """
    members = (schemes.select("scheme_id", "backtest_start", "backtest_end", F.explode("funds").alias("f"))
                      .filter("f.invest_scale > 0")
                      .groupBy("scheme_id", "backtest_start", "backtest_end", F.col("f.fund_code").alias("fund_code"))
                      .agg(F.sum("f.invest_scale").alias("scale")))
    inside = ((F.col("week_date") >= F.coalesce("backtest_start", "week_date"))
              & (F.col("week_date") <= F.coalesce("backtest_end", "week_date")))
    rows = (members.join(weekly.select("fund_code", "week_date", "nav_acc"), "fund_code").filter(inside)
                   .select("scheme_id", "fund_code", "scale", "week_date", "nav_acc").repartition("scheme_id"))
    held = rows.groupBy("scheme_id", "fund_code", "scale").agg(F.min("week_date").alias("_first"))
    held = held.withColumn("_start", F.max("_first").over(Window.partitionBy("scheme_id")))
    weeks = rows.select("scheme_id", "week_date").distinct()
    cells = weeks.join(held, "scheme_id").join(rows.drop("scale"), ["scheme_id", "fund_code", "week_date"], "left")
    past = Window.partitionBy("scheme_id", "fund_code").orderBy("week_date")
    cells = cells.withColumn("_nav", F.last("nav_acc", ignorenulls=True).over(past)).filter(F.col("week_date") >= F.col("_start"))
    amount = F.col("scale") * F.try_divide("_nav", F.first("_nav").over(past))
    # Added up in the order of the codes, so that weeks with equal values have equal sums.
    parts = F.sort_array(F.collect_list(F.struct("fund_code", "_amount")))
    return (cells.withColumn("_amount", amount).groupBy("scheme_id", "week_date").agg(parts.alias("_parts"))
                 .select("scheme_id", "week_date",
                         F.aggregate("_parts", F.lit(0.0), lambda total, part: total + part["_amount"]).alias("value")))


def scheme_backtest(spark: SparkSession, sf_dir: str, freq: int = 50, rf: float = 0.02) -> DataFrame:
    """Performance figures of every what-if portfolio that has a member with values in its period."""
    t = Tables(spark, sf_dir)
    return backtest_figures(t.schemes, weekly_fund_nav(t), freq, rf)


def backtest_figures(schemes: DataFrame, weekly: DataFrame, freq: int = 50, rf: float = 0.02) -> DataFrame:
    found = P.performance_summary(scheme_values(schemes, weekly), "scheme_id", "week_date", "value", freq=freq, rf=rf)
    return found.select("scheme_id", *[F.col(source).alias(name) for name, source in FIGURES.items()])


def with_figures(schemes: DataFrame, figures: DataFrame) -> DataFrame:
    """The stored schemes with new figures; a scheme without a new backtest keeps those it has."""
    new = figures.select("scheme_id", F.struct(*FIGURES).alias("_new"))
    figure = lambda c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
    return schemes.join(new, "scheme_id", "left").select(*[figure(c) if c in FIGURES else F.col(c) for c in STORED_SCHEME.names])


def run_scheme_backtest(spark: SparkSession, sf_dir: str, schemes_root: str) -> str:
    """Backtest the stored schemes and write their figures as the next version of the table at ``schemes_root``."""
    schemes = VS.read_current(spark, schemes_root, STORED_SCHEME)
    return VS.write_version(with_figures(schemes, backtest_figures(schemes, weekly_fund_nav(Tables(spark, sf_dir)))), schemes_root)


# The figures are those of the league table over the schemes' series, so its statement is used on them.
SCHEME_BACKTEST_SQL = "WITH weekly AS (WITH " + WEEKLY_CTE.replace("weekly AS", "fund_weekly AS") + """,
m AS (SELECT scheme_id, backtest_start, backtest_end, f.fund_code, sum(f.invest_scale) AS scale
      FROM (SELECT scheme_id, backtest_start, backtest_end, unnest(funds) AS f FROM schemes)
      WHERE f.invest_scale > 0 GROUP BY ALL),
x AS (SELECT m.scheme_id, fund_code, scale, week_date, nav_acc FROM m JOIN fund_weekly USING (fund_code)
      WHERE week_date >= coalesce(backtest_start, week_date) AND week_date <= coalesce(backtest_end, week_date)),
s AS (SELECT scheme_id, max(f) AS start FROM (SELECT scheme_id, fund_code, min(week_date) AS f FROM x GROUP BY ALL) GROUP BY 1),
g AS (SELECT * FROM (SELECT DISTINCT scheme_id, week_date FROM x) JOIN s USING (scheme_id)
      JOIN (SELECT DISTINCT scheme_id, fund_code, scale FROM x) USING (scheme_id) WHERE week_date >= start),
c AS (SELECT g.scheme_id, g.week_date, g.fund_code, g.scale, x.nav_acc
      FROM g ASOF JOIN x ON x.scheme_id = g.scheme_id AND x.fund_code = g.fund_code AND x.week_date <= g.week_date),
a AS (SELECT *, scale * (nav_acc / NULLIF(first_value(nav_acc) OVER (PARTITION BY scheme_id, fund_code ORDER BY week_date), 0)) AS amount
      FROM c)
SELECT scheme_id AS fund_code, week_date, sum(amount ORDER BY fund_code) AS nav_acc FROM a GROUP BY scheme_id, week_date)
""" + FUND_LEAGUE_TABLE_SQL.removeprefix("WITH " + WEEKLY_CTE).replace(
    "SELECT c.fund_code, start_date,", "SELECT c.fund_code AS scheme_id, start_date,")
SCHEME_BACKTEST_SQL = ("SELECT scheme_id, " + ", ".join(f"{source} AS {name}" for name, source in FIGURES.items())
                       + " FROM (" + SCHEME_BACKTEST_SQL + ")")
