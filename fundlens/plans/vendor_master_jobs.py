"""Master tables and dividends from landed vendor answers.

The vendor sends category lists, the terms of single securities and funds, and dividend records, again and again.  The jobs
reduce them to one row per code first, so their results don't depend on the order or the number of answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.dates import sentinel_to_null
from fundlens.operators.calendar import trading_days_between
from fundlens.operators.cleansing import parse_contracts
from fundlens.operators.merge import insert_missing
from fundlens.plans.common import Tables
from fundlens.sources import parts as PS
from fundlens.sources.tables import SCHEMAS

DIVIDEND_DATES = ["record_date", "ex_date", "pay_date", "implement_date"]
# A fund in several lists of one day gets the first of these strategies; others come after them, by name.
PRECEDENCE = ("alpha", "arbitrage", "cta", "macro", "event_driven", "long_short", "bond", "money_market", "multi")


def clean_dividends(answers: DataFrame, securities: DataFrame) -> DataFrame:
    """One row per distinct dividend of a stock that was listed before the report date and not delisted by it.

    An answer replaces what earlier ones said about the same stock and report date.  Sentinel dates become null, and
    records without any date of an event are left out.
    """
    sent = answers.filter(F.col("request") == "dividends").select(F.col("code").alias("stock_code"), "landed_at", F.explode("dividends").alias("_d"))
    latest = (sent.groupBy("stock_code", F.col("_d.report_date").alias("report_date"))
                  .agg(F.max("landed_at").alias("landed_at")))
    records = (sent.select("stock_code", "landed_at", "_d.*").join(latest, ["stock_code", "report_date", "landed_at"], "left_semi").drop("landed_at"))
    records = records.withColumns({c: sentinel_to_null(c) for c in DIVIDEND_DATES}).filter(F.coalesce(*DIVIDEND_DATES).isNotNull()).distinct()
    stocks = securities.filter(F.col("sec_kind") == "stock").select(
        F.col("sec_code").alias("stock_code"), "list_date", sentinel_to_null("delist_date").alias("_delisted"))
    listed = (F.col("list_date") < F.col("report_date")) & (F.col("_delisted").isNull() | (F.col("report_date") < F.col("_delisted")))
    return records.join(stocks, "stock_code").filter(listed).select(*records.columns)


def latest_terms(answers: DataFrame, kinds: list[str]) -> DataFrame:
    """``kind``, ``code`` and the terms last answered for it, with a trimmed name and no sentinel dates."""
    terms = (answers.filter((F.col("request") == "terms") & F.col("kind").isin(kinds) & F.col("terms").isNotNull())
                    .groupBy("kind", "code").agg(F.max_by("terms", "landed_at").alias("_t")).select("kind", "code", "_t.*"))
    return terms.withColumn("name", F.trim("name")).withColumn("end_date", sentinel_to_null("end_date"))


def listed_members(answers: DataFrame, kinds: list[str]) -> DataFrame:
    """``kind``, ``list``, ``code`` and the last day on which the list held the code."""
    members = answers.filter((F.col("request") == "list") & F.col("kind").isin(kinds)).select(
        "kind", F.col("code").alias("list"), F.explode("codes").alias("code"), F.to_date("landed_at").alias("_day"))
    return members.filter(F.col("code").isNotNull()).groupBy("kind", "list", "code").agg(F.max("_day").alias("listed_on"))


def fund_strategies(members: DataFrame, precedence: tuple[str, ...] = PRECEDENCE) -> DataFrame:
    """One ``strategy_type`` per fund: that of its latest list, and of several lists of that day the first in ``precedence``."""
    place = F.array_position(F.array(*map(F.lit, precedence)), F.col("list"))
    rank = F.struct(F.datediff(F.lit("1970-01-01"), "listed_on"), F.when(place > 0, place).otherwise(len(precedence) + 1), "list")
    return members.groupBy(F.col("code").alias("fund_code")).agg(F.min_by("list", rank).alias("strategy_type"))


def build_fund_master(answers: DataFrame, stored: DataFrame, managers: DataFrame) -> DataFrame:
    """The fund master with every fund whose terms have landed.

    Stored funds keep their attributes; a missing strategy or manager is filled in.  New funds take the vendor's attributes
    and the id of a manager known by name.
    """
    ids = managers.groupBy("manager_name").agg(F.min("manager_id").alias("_id"))
    strategies = fund_strategies(listed_members(answers, ["fund"]))
    terms = latest_terms(answers, ["fund"]).filter(F.col("name").isNotNull() & F.col("start_date").isNotNull()).select(
        F.col("code").alias("fund_code"), F.col("name").alias("_name"), F.col("manager_name").alias("_manager"), "start_date", "end_date")
    vendor = terms.join(strategies.withColumnRenamed("strategy_type", "_strategy"), "fund_code", "left")
    both = stored.withColumn("_stored", F.lit(True)).join(vendor, "fund_code", "full")
    known = F.col("_stored").isNotNull()
    both = both.withColumns({
        "fund_name": F.when(known, F.col("fund_name")).otherwise(F.col("_name")),
        "strategy_type": F.coalesce("strategy_type", "_strategy"), "manager_name": F.coalesce("manager_name", "_manager"),
        "setup_date": F.when(known, F.col("setup_date")).otherwise(F.col("start_date")),
        "maturity_date": F.when(known, F.col("maturity_date")).otherwise(F.col("end_date")),
        "in_house": F.when(known, F.col("in_house")).otherwise(0)})
    return (both.join(ids, "manager_name", "left").withColumn("manager_id", F.coalesce("manager_id", "_id"))
                .select(*stored.columns, (~known).alias("is_new")))


def new_securities(answers: DataFrame, stored: DataFrame) -> DataFrame:
    """Listed stocks and futures that ``stored`` lacks, in its columns, with each contract's ``product`` and ``tick_size``.

    A listed code without terms, or without a starting date, waits until they land.
    """
    codes = listed_members(answers, ["stock", "future"]).select("kind", "code").distinct()
    terms = latest_terms(answers, ["stock", "future"]).filter(F.col("start_date").isNotNull())
    rows = codes.join(terms, ["kind", "code"]).select(
        F.col("code").alias("sec_code"), F.col("name").alias("sec_name"), F.col("kind").alias("sec_kind"), F.col("start_date").alias("list_date"),
        F.col("end_date").alias("delist_date"), F.lit(None).cast("string").alias("industry"), "tick_text", "multiplier")
    new = rows.join(stored.select("sec_code"), "sec_code", "left_anti")
    return new.join(parse_contracts(new.filter(F.col("sec_kind") == "future")), "sec_code", "left")


def dividend_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean dividends of all stocks that were listed at the report date."""
    t = Tables(spark, sf_dir)
    return clean_dividends(t.vendor_answers, t.security_info)


def fund_master_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fund master, completed from the vendor's category lists and terms."""
    t = Tables(spark, sf_dir)
    return build_fund_master(t.vendor_answers, t.fund_info, t.manager_info)


def security_master_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stocks and futures that the vendor lists and the security master lacks."""
    t = Tables(spark, sf_dir)
    return new_securities(t.vendor_answers, t.security_info)


def trading_days_until(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trading days from each day of a structured fund to its next conversion; null if that lies beyond the calendar."""
    t = Tables(spark, sf_dir)
    days = t.structured_fund_daily.filter(F.col("close_a").isNotNull() & F.col("next_conversion_date").isNotNull())
    counted = trading_days_between(days, "trade_date", "next_conversion_date", t.calendar)
    end = t.calendar.agg(F.max("trade_date").alias("_end"))  # one row
    inside = F.when(F.col("next_conversion_date") <= F.col("_end"), F.col("trading_days"))
    return counted.join(F.broadcast(end)).select("fund_code", "trade_date", "next_conversion_date", inside.alias("trading_days"))


TRADING_DAYS_UNTIL_SQL = """
WITH cal AS (SELECT trade_date AS day, row_number() OVER (ORDER BY trade_date) AS n FROM index_daily WHERE index_code = 'IDX300.XI')
SELECT fund_code, trade_date, next_conversion_date,
       CASE WHEN next_conversion_date <= (SELECT max(day) FROM cal)
            THEN coalesce((SELECT max(n) FROM cal WHERE day <= next_conversion_date), 0)
                 - coalesce((SELECT max(n) FROM cal WHERE day <= trade_date), 0) END AS trading_days
FROM structured_fund_daily WHERE close_a IS NOT NULL AND next_conversion_date IS NOT NULL
"""


def run_security_master_refresh(spark: SparkSession, answers: DataFrame, master_root: str) -> bool:
    """Add new securities to the master stored in parts at ``master_root``; a second run adds nothing."""
    schema = SCHEMAS["security_info"]
    rows = new_securities(answers, PS.read_table(spark, master_root, schema)).select(*schema.fieldNames())
    return PS.update_table(spark, master_root, schema, rows, lambda stored, new: insert_missing(stored, new, ["sec_code"]))
