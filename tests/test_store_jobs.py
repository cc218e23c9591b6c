"""Results written back to stored tables: each is read back, and each job runs twice."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundlens.plans import calendar_jobs, portfolio_jobs
from fundlens.plans import store_jobs as J
from fundlens.sources import parts as PS
from fundlens.sources.tables import SCHEMAS, load
from tests.conftest import data_dir

CUT = {"fund_info": "'all'", "manager_info": "'all'", "strategy_mix": "pmod(xxhash64(fund_code), 2)", "fund_nav": "pmod(xxhash64(fund_code), 4)",
       "valuation_ledger": "year(nav_date)"}


@pytest.fixture
def folder():
    return data_dir("sf0.001")


@pytest.fixture
def stored(spark, folder, tmp_path):
    def create(name):
        PS.create_table(load(spark, folder, name), str(tmp_path / name), CUT[name])
        return str(tmp_path / name)
    return create


def twice(spark, job, **roots):
    """Content of the tables after a run, which a second run must not change."""
    seen = []
    for _ in range(2):
        job()
        seen.append({name: sorted(map(tuple, PS.read_table(spark, root, SCHEMAS[name]).collect()), key=str) for name, root in roots.items()})
    assert seen[0] == seen[1]
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in seen[0].items()}


def test_sector_snapshots(spark, folder, tmp_path):
    root = str(tmp_path / "snapshots")
    PS.create_table(calendar_jobs.sector_snapshots(spark, folder, "2013-12-31").filter("snapshot_date < '2020-01-01'"), root, "year(snapshot_date)")
    for _ in range(2):
        J.store_sector_snapshots(spark, folder, root)
        got = PS.read_table(spark, root, J.SNAPSHOTS)
        want = calendar_jobs.sector_snapshots(spark, folder, "2013-12-31")
        assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_tranche_values(spark, folder, stored):
    root = stored("fund_nav")
    after = twice(spark, lambda: J.store_tranche_values(spark, folder, root), fund_nav=root)["fund_nav"]
    derived = portfolio_jobs.tranche_nav_derivation(spark, folder).withColumnRenamed("tranche_code", "fund_code")
    tranches = after.join(derived.select("fund_code").distinct(), "fund_code", "left_semi")
    assert tranches.count() == derived.count() > 0
    before = load(spark, folder, "fund_nav").join(derived, "fund_code", "left_anti")
    assert before.exceptAll(after).count() == 0


def test_valuations_are_added_and_removed(spark, folder, stored):
    nav, ledger = stored("fund_nav"), stored("valuation_ledger")
    after = twice(spark, lambda: J.store_valuations(spark, folder, ledger, "2023-12-29"), valuation_ledger=ledger)["valuation_ledger"]
    old, valued = load(spark, folder, "valuation_ledger"), portfolio_jobs.portfolio_valuation(spark, folder)
    new = valued.join(old, ["portfolio_code", "nav_date"], "left_anti").count()
    assert new > 0 and after.count() == old.count() + new

    code, day = after.agg(F.max_by(F.struct("portfolio_code", "nav_date"), "nav_date")).first()[0]
    requests = spark.createDataFrame([(code, day), ("unknown", dt.date(2020, 1, 1))], "fund_code string, nav_date date")
    gone = twice(spark, lambda: J.remove_valuations(spark, requests, load(spark, folder, "tranche_terms"), nav, ledger), fund_nav=nav, valuation_ledger=ledger)
    assert gone["valuation_ledger"].count() == after.count() - 1
    assert gone["fund_nav"].filter((F.col("fund_code") == code) & (F.col("nav_date") == F.lit(day))).count() == 0
