"""Loading the daily bars that the vendor has answered with.

Answers overlap, are sent again with corrections, or break off in transit.  A bar is loaded if its day isn't stored yet
and the security was listed on it; values of a column that was added later are filled in on stored rows.  Both rest on
what is stored, so a second run over the same answers changes nothing, and an answer that arrives late fills its gap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.dates import SENTINEL_DATE
from fundlens.operators.merge import patch_columns
from fundlens.plans.calendar_jobs import LOAD_FLOOR
from fundlens.plans.common import STRATEGY_INDEX_PREFIX, Tables, date_lit
from fundlens.sources import versions as VS
from fundlens.sources.files import parse_vendor_payload
from fundlens.sources.tables import D, DB, S, SCHEMAS, _schema

KEY = ["kind", "code", "trade_date"]
PRICES = ["open", "high", "low", "close"]
VALUES = [*PRICES, "volume", "amt", "pe_ttm", "position"]
# Columns that were added after the first loads, so that stored rows may lack them.
ADDED = ["pe_ttm"]
# The stored table of each kind of security, and its code column.
FUTURE_BARS = _schema(("sec_code", S), ("trade_date", D), *[(c, DB) for c in VALUES if c != "pe_ttm"])
STORED = {"stock": (SCHEMAS["stock_daily"], "stock_code"), "index": (SCHEMAS["index_daily"], "index_code"), "future": (FUTURE_BARS, "sec_code")}


def landed_bars(answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per security and day, and the answers that can't be read.

    Of several answers the latest counts, value by value: a null never hides an earlier value.
    """
    sent = answers.filter(F.col("request") == "bars").withColumn("answer", F.struct("kind", "code", "landed_at"))
    rows, broken = parse_vendor_payload(sent, "answer", "payload", [*VALUES[:-1], "oi"])
    latest = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.col("answer.landed_at"))).alias(c)
    bars = (rows.filter(F.col("trade_date").isNotNull())
                .groupBy(F.col("answer.kind").alias("kind"), F.col("answer.code").alias("code"), "trade_date").agg(*map(latest, VALUES)))
    return bars, broken.select("answer.*", "payload")


def bars_to_load(bars: DataFrame, stored: DataFrame, securities: DataFrame, floor: str = LOAD_FLOOR) -> DataFrame:
    """Landed bars with an ``action``: ``append`` for a day that isn't stored, ``patch`` for new values on a stored one.

    ``stored`` has the key and the added columns.  Stocks and futures need a row in ``securities``, indexes a stored bar.
    """
    listed = securities.select(F.col("sec_kind").alias("kind"), F.col("sec_code").alias("code"), "list_date",
                               F.when(F.col("delist_date") > date_lit(SENTINEL_DATE), F.col("delist_date")).alias("delist_date"))
    nothing = F.lit(None).cast("date")
    indexes = stored.filter(F.col("kind") == "index").select("kind", "code", nothing.alias("list_date"), nothing.alias("delist_date")).distinct()
    day = F.col("trade_date")
    open_days = (day >= F.greatest("list_date", date_lit(floor))) & (day <= F.coalesce("delist_date", day))
    known = stored.select(*KEY, F.lit(True).alias("_stored"), *[F.col(c).alias(f"_{c}") for c in ADDED])
    found = bars.join(listed.unionByName(indexes), ["kind", "code"]).filter(open_days).join(known, KEY, "left")
    fills = reduce(lambda a, b: a | b, [F.col(c).isNotNull() & F.col(f"_{c}").isNull() for c in ADDED])
    action = F.when(F.col("_stored") & fills, "patch").when(F.col("_stored").isNull() & F.coalesce(*PRICES).isNotNull(), "append")
    return found.withColumn("action", action).filter(F.col("action").isNotNull()).select(*KEY, "action", *VALUES)


def stored_bars(tables: dict[str, DataFrame]) -> DataFrame:
    """Key and added columns of the stored bars of every kind; strategy indexes aren't the vendor's."""
    parts = []
    for kind, table in tables.items():
        code = F.col(STORED[kind][1])
        extra = [F.col(c) if c in table.columns else F.lit(0.0).alias(c) for c in ADDED]  # a column it doesn't have needs no values
        parts.append(table.filter(~code.startswith(STRATEGY_INDEX_PREFIX)).select(F.lit(kind).alias("kind"), code.alias("code"), "trade_date", *extra))
    return reduce(DataFrame.unionByName, parts)


def still_missing(loaded: DataFrame, stored: DataFrame) -> DataFrame:
    """Stocks without a bar on the market's last day, with the days after their last bar: what to ask the vendor for next.

    The market's last day is the latest one on which an index has a bar, stored or loaded.
    """
    have = stored.select(*KEY).unionByName(loaded.select(*KEY))
    market = have.filter(F.col("kind") == "index").agg(F.max("trade_date").alias("date_to"))
    last = have.filter(F.col("kind") == "stock").groupBy("code").agg(F.date_add(F.max("trade_date"), 1).alias("date_from"))
    return last.join(F.broadcast(market), F.col("date_from") <= F.col("date_to"))  # one row


def market_bar_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The bars that the landed answers add to the stored stocks, indexes and futures, and the values they fill in."""
    t = Tables(spark, sf_dir)
    bars, _ = landed_bars(t.vendor_answers)
    return bars_to_load(bars, stored_bars({"stock": t.stock_daily, "index": t.index_daily}), t.security_info)


def run_market_bar_load(spark: SparkSession, answers: DataFrame, securities: DataFrame, roots: dict[str, str]) -> dict[str, str]:
    """Write the next version of the stored bars of each kind; ``roots`` names their tables."""
    tables = {kind: VS.read_current(spark, root, STORED[kind][0]) for kind, root in roots.items()}
    load = bars_to_load(landed_bars(answers)[0], stored_bars(tables), securities)
    written = {}
    for kind, table in tables.items():
        code = STORED[kind][1]
        rows = load.filter(F.col("kind") == kind).withColumnRenamed("code", code)
        added = [c for c in ADDED if c in table.columns]
        patched = patch_columns(table, rows.filter(F.col("action") == "patch"), [code, "trade_date"], added) if added else table
        new = rows.filter(F.col("action") == "append")
        new = new.select(*[c for c in table.columns if c in new.columns])
        written[kind] = VS.write_version(patched.unionByName(new, allowMissingColumns=True), roots[kind])
    return written
