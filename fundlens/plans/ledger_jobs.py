"""Bringing the valuation ledger of every portfolio up to date, week by week.

A week's fees may depend on the net assets of the week before, and on nothing else of it.  So holdings and fund
values of all missed weeks are looked up at once; only the net assets are then carried from week to week,
within one short list per portfolio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.operators import holdings as H
from fundlens.operators import merge as M
from fundlens.plans.common import CASH_CODE, Tables, date_lit
from fundlens.plans.portfolio_jobs import FEE_KINDS
from fundlens.sources import parts as PS
from fundlens.sources.tables import SCHEMAS

LEDGER_KEY = ("portfolio_code", "nav_date")
FEES = [f"{kind}_fee" for kind in FEE_KINDS]


def total(columns) -> Column:
    """Sum of columns, nulls counting as 0."""
    return sum((F.coalesce(c, F.lit(0.0)) for c in columns), F.lit(0.0))


def missed_weeks(ledger: DataFrame, holdings: DataFrame, until: str) -> DataFrame:
    """``portfolio_code``, ``nav_date`` of each missed valuation and ``adj_date`` of the snapshot that holds on it.

    Valuations are due every seven days after the last stored one.  Dates before a portfolio's first snapshot are left out.
    """
    last = ledger.groupBy("portfolio_code").agg(F.max("nav_date").alias("_last"))
    following = F.lead("adj_date").over(Window.partitionBy("portfolio_code").orderBy("adj_date"))
    snapshots = holdings.select("portfolio_code", "adj_date").distinct().withColumn("_next", following).join(last, "portfolio_code")
    # The weeks of a snapshot are counted from the last valuation: from its own date to the day before the next one.
    first_week = F.greatest(F.lit(1), F.ceil(F.datediff("adj_date", "_last") / 7).cast("int"))
    end = F.least(date_lit(until), F.date_sub("_next", 1))
    last_week = F.floor(F.datediff(end, "_last") / 7).cast("int")
    weeks = snapshots.withColumn("_from", first_week).withColumn("_to", last_week).filter("_from <= _to")
    return (weeks.withColumn("_week", F.explode(F.sequence("_from", "_to")))
                 .select("portfolio_code", F.date_add("_last", F.col("_week") * 7).alias("nav_date"), "adj_date"))


def market_values(weeks: DataFrame, holdings: DataFrame, terms: DataFrame, nav: DataFrame) -> DataFrame:
    """``portfolio_code``, ``nav_date`` and the summed ``market_value`` of the tranches held; what can't be valued counts as 0."""
    tranches = terms.filter(F.col("fund_code").isNotNull()).select("tranche_code", "fund_code", "share_confirmed")
    held = (weeks.join(holdings.filter(F.col("tranche_code") != CASH_CODE).select("portfolio_code", "adj_date", "tranche_code"), ["portfolio_code", "adj_date"])
                 .join(tranches, "tranche_code"))
    # Each fund is looked up once a date, however many portfolios hold it.
    wanted = held.select("fund_code", "nav_date").distinct()
    units = H.asof_join(wanted, nav.filter(F.col("nav").isNotNull()), ["fund_code"], "nav_date", "nav_date", ["nav"], prefix="unit_")
    values = (held.join(units, ["fund_code", "nav_date"])
                  .groupBy(*LEDGER_KEY).agg(F.sum(F.round(F.col("share_confirmed") * F.col("unit_nav"), 2)).alias("market_value")))
    return weeks.join(values, list(LEDGER_KEY), "left").select(*LEDGER_KEY, F.coalesce("market_value", F.lit(0.0)).alias("market_value"))


def missed_valuations(ledger: DataFrame, holdings: DataFrame, terms: DataFrame, nav: DataFrame, until: str) -> DataFrame:
    """The ledger rows of all missed weeks up to ``until``, each built on the one before.

    Share and cash carry over from the last stored row.  Fees are charged on the share or, in mode 1, on the net assets of
    the week before.  A portfolio without terms of its own has null fees, which count as 0.
    """
    state = F.struct(F.col("share").alias("share"), F.col("cash_amount").alias("cash_amount"),
                     (total(["market_value", "cash_amount"]) - total([*FEES, "other_fee"])).alias("net"))
    prior = ledger.groupBy("portfolio_code").agg(F.max_by(state, "nav_date").alias("_prior")).select("portfolio_code", "_prior.*")
    own = terms.filter(F.col("tranche_code") == F.col("fund_code")).select(
        F.col("tranche_code").alias("portfolio_code"), "date_start", F.coalesce("day_count", F.lit(365)).alias("day_count"),
        *[F.coalesce(f"{kind}_fee_rate", F.lit(0.0)).alias(f"{kind}_rate") for kind in FEE_KINDS],
        *[(F.coalesce(f"{kind}_fee_calc_mode", F.lit(0)) != 0).alias(f"{kind}_on_net") for kind in FEE_KINDS])
    values = market_values(missed_weeks(ledger, holdings, until), holdings, terms, nav)
    # As many entries as there are missed weeks.
    weeks = values.groupBy("portfolio_code").agg(F.sort_array(F.collect_list(F.struct("nav_date", "market_value"))).alias("_weeks"))
    due = weeks.join(prior, "portfolio_code").join(own, "portfolio_code", "left")

    def fee(kind: str, day, net) -> Column:
        years = (F.datediff(day, F.col("date_start")) + 1) / F.col("day_count")
        return F.col(f"{kind}_rate") * F.when(F.col(f"{kind}_on_net"), net).otherwise(F.col("share")) * years

    def next_net(nets, week) -> Column:
        before = F.element_at(nets, -1)
        net = week["market_value"] + F.coalesce("cash_amount", F.lit(0.0)) - total([fee(kind, week["nav_date"], before) for kind in FEE_KINDS])
        return F.concat(nets, F.array(net))

    rows = due.withColumn("_nets", F.aggregate("_weeks", F.array("net"), next_net)).select("*", F.posexplode("_weeks").alias("_at", "_week"))
    rows = rows.select("*", "_week.*", F.get("_nets", F.col("_at")).alias("_before"))
    rows = rows.select("portfolio_code", "nav_date", "share", "market_value", "cash_amount",
                       *[fee(kind, F.col("nav_date"), F.col("_before")).alias(f"{kind}_fee") for kind in FEE_KINDS], F.lit(0.0).alias("other_fee"))
    rows = rows.withColumn("cap_tot", total(["market_value", "cash_amount"])).withColumn("cap_net", F.col("cap_tot") - total(FEES))
    return rows.withColumn("nav", F.when(F.coalesce("share", F.lit(0.0)) == 0, 0.0).otherwise(F.try_divide("cap_net", "share")))


def valuation_ledger_catch_up(spark: SparkSession, sf_dir: str, until: str = "2023-12-31") -> DataFrame:
    """The valuations that every portfolio's ledger lacks up to ``until``."""
    t = Tables(spark, sf_dir)
    return missed_valuations(t.valuation_ledger, t.holdings, t.tranche_terms, t.fund_nav, until)


VALUATION_LEDGER_CATCH_UP_SQL = """
WITH RECURSIVE prior AS (
  SELECT portfolio_code, nav_date AS last, share, cash_amount,
         coalesce(market_value, 0) + coalesce(cash_amount, 0) - coalesce(manage_fee, 0) - coalesce(custodian_fee, 0)
           - coalesce(admin_fee, 0) - coalesce(storage_fee, 0) - coalesce(other_fee, 0) AS net
  FROM valuation_ledger QUALIFY row_number() OVER (PARTITION BY portfolio_code ORDER BY nav_date DESC) = 1),
due AS (SELECT portfolio_code, last + 7 * w::INT AS d FROM prior, range(1, 1000) r(w) WHERE last + 7 * w::INT <= DATE '2023-12-31'),
snap AS (SELECT due.portfolio_code, d, max(adj_date) AS adj_date FROM due JOIN holdings h
         ON h.portfolio_code = due.portfolio_code AND adj_date <= d GROUP BY ALL),
held AS (SELECT s.portfolio_code, d, t.fund_code, t.share_confirmed FROM snap s JOIN holdings h USING (portfolio_code, adj_date)
         JOIN tranche_terms t ON t.tranche_code = h.tranche_code WHERE h.tranche_code <> 'CASH'),
unit AS (SELECT k.fund_code, d, arg_max(nav, nav_date) AS u FROM (SELECT DISTINCT fund_code, d FROM held) k
         JOIN fund_nav n ON n.fund_code = k.fund_code AND n.nav_date <= d AND nav IS NOT NULL GROUP BY ALL),
worth AS (SELECT portfolio_code, d, sum(round(share_confirmed * u, 2)) AS mv FROM held JOIN unit USING (fund_code, d) GROUP BY ALL),
weeks AS (SELECT s.portfolio_code, d, coalesce(mv, 0) AS mv, row_number() OVER (PARTITION BY s.portfolio_code ORDER BY d) AS k
          FROM snap s LEFT JOIN worth USING (portfolio_code, d)),
own AS (SELECT * FROM tranche_terms WHERE tranche_code = fund_code),
valued AS (
  SELECT portfolio_code, 0::BIGINT AS k, last AS d, share, NULL::DOUBLE AS mv, cash_amount, NULL::DOUBLE AS m, NULL::DOUBLE AS c,
         NULL::DOUBLE AS a, NULL::DOUBLE AS s, net FROM prior
  UNION ALL
  SELECT *, mv + coalesce(cash_amount, 0) - coalesce(m, 0) - coalesce(c, 0) - coalesce(a, 0) - coalesce(s, 0) AS net FROM (
    SELECT v.portfolio_code, w.k, w.d, v.share, w.mv, v.cash_amount,
           coalesce(manage_fee_rate, 0) * CASE WHEN coalesce(manage_fee_calc_mode, 0) = 0 THEN v.share ELSE v.net END
             * (w.d - date_start + 1) / coalesce(day_count, 365) AS m,
           coalesce(custodian_fee_rate, 0) * CASE WHEN coalesce(custodian_fee_calc_mode, 0) = 0 THEN v.share ELSE v.net END
             * (w.d - date_start + 1) / coalesce(day_count, 365) AS c,
           coalesce(admin_fee_rate, 0) * CASE WHEN coalesce(admin_fee_calc_mode, 0) = 0 THEN v.share ELSE v.net END
             * (w.d - date_start + 1) / coalesce(day_count, 365) AS a,
           coalesce(storage_fee_rate, 0) * CASE WHEN coalesce(storage_fee_calc_mode, 0) = 0 THEN v.share ELSE v.net END
             * (w.d - date_start + 1) / coalesce(day_count, 365) AS s
    FROM valued v JOIN weeks w ON w.portfolio_code = v.portfolio_code AND w.k = v.k + 1 LEFT JOIN own ON own.tranche_code = v.portfolio_code))
SELECT portfolio_code, d AS nav_date, share, mv AS market_value, cash_amount, m AS manage_fee, c AS custodian_fee, a AS admin_fee,
       s AS storage_fee, 0.0::DOUBLE AS other_fee, mv + coalesce(cash_amount, 0) AS cap_tot, net AS cap_net,
       CASE WHEN coalesce(share, 0) = 0 THEN 0 ELSE net / share END AS nav
FROM valued WHERE k > 0
"""


def run_valuation_ledger_catch_up(spark: SparkSession, ledger_root: str, holdings: DataFrame, terms: DataFrame, nav: DataFrame, until: str) -> bool:
    """Append the missed valuations to the ledger stored in parts at ``ledger_root``; a second run adds nothing."""
    schema = SCHEMAS["valuation_ledger"]
    rows = missed_valuations(PS.read_table(spark, ledger_root, schema), holdings, terms, nav, until)
    return PS.update_table(spark, ledger_root, schema, rows, lambda stored, new: M.insert_missing(stored, new, LEDGER_KEY))
