"""Writing the results of the master and portfolio jobs back to stored tables.

Every function takes the folder of the input tables and the roots of tables stored in parts (see
:mod:`fundlens.sources.parts`).  Running one again on the same input leaves the tables' content as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import merge as M
from fundlens.plans import calendar_jobs, master_jobs, portfolio_jobs
from fundlens.plans.common import Tables
from fundlens.plans.ledger_jobs import LEDGER_KEY
from fundlens.sources import parts as PS
from fundlens.sources.tables import SCHEMAS, D, S, _schema

SNAPSHOTS = _schema(("industry", S), ("sec_code", S), ("snapshot_date", D))


def _insert(keys):
    return lambda stored, rows: M.insert_missing(stored, rows, keys)


def _patch(keys, columns):
    return lambda stored, rows: M.patch_columns(stored, rows, keys, columns)


def store_managers(spark: SparkSession, base_dir: str, manager_root: str, fund_root: str) -> None:
    """Add newly seen managers, and set the missing manager ids of funds."""
    directory = master_jobs.manager_directory_sync(spark, base_dir)
    new = directory.filter("is_new").select("manager_id", "manager_name", F.lit(None).cast("string").alias("alias"), "review_status")
    PS.update_table(spark, manager_root, SCHEMAS["manager_info"], new, _insert(["manager_name"]))
    funds = Tables(spark, base_dir).fund_info.filter("manager_id is null")
    ids = master_jobs.fill_manager_ids(funds, directory).filter("manager_id is not null")
    PS.update_table(spark, fund_root, SCHEMAS["fund_info"], ids, _patch(["fund_code"], ["manager_id"]))


def store_strategy_mixes(spark: SparkSession, base_dir: str, mix_root: str, fund_root: str) -> None:
    """Add a mix for each fund without one, and give these funds their rank.  The mixes are cut by fund."""
    seeds = master_jobs.strategy_mix_seed(spark, base_dir)
    PS.update_table(spark, mix_root, SCHEMAS["strategy_mix"], seeds, _insert(["fund_code"]))
    PS.update_table(spark, fund_root, SCHEMAS["fund_info"], seeds, _patch(["fund_code"], ["fund_rank"]))


def store_sector_snapshots(spark: SparkSession, base_dir: str, snapshot_root: str, first: str = "2013-12-31") -> None:
    """Append the industry members of every week end after the last stored snapshot, or after ``first``."""
    last = PS.read_table(spark, snapshot_root, SNAPSHOTS).agg(F.max("snapshot_date")).first()[0]
    rows = calendar_jobs.sector_snapshots(spark, base_dir, str(last or first))
    PS.update_table(spark, snapshot_root, SNAPSHOTS, rows, DataFrame.unionByName)


def store_tranche_values(spark: SparkSession, base_dir: str, nav_root: str) -> None:
    """Replace the stored series of every tranche by the one derived from its fund.  The values are cut by fund code."""
    rows = portfolio_jobs.tranche_nav_derivation(spark, base_dir).select(
        F.col("tranche_code").alias("fund_code"), "nav_date", "nav", "nav_acc", "source_mark", F.lit(None).cast("double").alias("nav_tot"))
    PS.update_table(spark, nav_root, SCHEMAS["fund_nav"], rows, M.replace_series)


def store_valuations(spark: SparkSession, base_dir: str, ledger_root: str, as_of: str) -> None:
    """Append the valuation of every portfolio on ``as_of``; valuations that are stored already stay."""
    rows = portfolio_jobs.portfolio_valuation(spark, base_dir, as_of)
    PS.update_table(spark, ledger_root, SCHEMAS["valuation_ledger"], rows, _insert(LEDGER_KEY))


def remove_valuations(spark: SparkSession, requests: DataFrame, terms: DataFrame, nav_root: str, ledger_root: str) -> None:
    """Remove single dates of funds and all their tranches from the stored values and the ledger.

    ``requests`` has ``fund_code`` and ``nav_date``.
    """
    codes = portfolio_jobs.affected_codes(terms, requests.select(F.col("fund_code").alias("_f"), F.col("nav_date").alias("_d")))
    for root, table, code in ((nav_root, "fund_nav", "fund_code"), (ledger_root, "valuation_ledger", "portfolio_code")):
        rows = codes.select(F.col("code").alias(code), F.col("_d").alias("nav_date"))
        PS.update_table(spark, root, SCHEMAS[table], rows, lambda stored, gone, key=[code, "nav_date"]: stored.join(gone, key, "left_anti"))
