"""Securities behind portfolios, and the contribution of each fund."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlens.plans import lookthrough_jobs as J
from fundlens.sources.tables import SCHEMAS
from tests.conftest import assert_same, data_dir

DAY = dt.date(2023, 3, 1)


def later(days: int) -> dt.date:
    return DAY + dt.timedelta(days=days)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql, key", [
    (J.portfolio_security_lookthrough, J.PORTFOLIO_SECURITY_LOOKTHROUGH_SQL, ["portfolio_code", "adj_date", "sec_code"]),
    (J.portfolio_return_contribution, J.PORTFOLIO_RETURN_CONTRIBUTION_SQL, ["portfolio_code", "period_start", "tranche_code"]),
])
def test_matches_sql(spark, folder, job, sql, key):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder), key)


@pytest.fixture(scope="module")
def held(spark):
    """Made up: P holds fund F twice, G without money and cash; Q has no money at all."""
    holdings = spark.createDataFrame([("P", "T1", DAY, 10.0), ("P", "T2", DAY, 20.0), ("P", "T3", DAY, None), ("P", "CASH", DAY, 70.0),
                                      ("P", "T1", later(30), 5.0), ("Q", "T1", DAY, None)], SCHEMAS["holdings"])
    terms = spark.createDataFrame([("T1", "F"), ("T2", "F"), ("T3", "G"), ("T4", None)], "tranche_code string, fund_code string")
    return holdings, terms


def test_securities_by_hand(spark, held):
    row = lambda fund, sec, day, kind, pct: (fund, sec, day, 1 - 2 * kind, 1, kind, None, None, None, None, pct, None)
    positions = spark.createDataFrame([row("F", "X", DAY, 0, 0.5), row("F", "X", DAY, 0, 0.5), row("F", "X", DAY, 1, -0.2), row("F", "Y", DAY, 0, None),
                                       row("F", "X", later(-7), 0, 0.9), row("F", "Z", later(1), 0, 0.1), row("G", "X", later(-90), 0, 1.0)],
                                      SCHEMAS["security_positions"])
    got = {(r.portfolio_code, r.adj_date, r.sec_code): (round(r.long_weight, 9), round(r.short_weight, 9), r.fund_count)
           for r in J.security_weights(*held, positions).collect()}
    assert got == {("P", DAY, "X"): (0.15, -0.06, 2), ("P", DAY, "Y"): (0.0, 0.0, 1), ("P", later(30), "Z"): (0.1, 0.0, 1)}


def test_contributions_by_hand(spark, held):
    nav = spark.createDataFrame([("F", later(-3), 2.0), ("F", later(1), None), ("F", later(30), 3.0), ("F", later(50), 6.0), ("G", later(2), 1.0)],
                                "fund_code string, nav_date date, nav_acc double")
    got = {(r.portfolio_code, r.period_start, r.tranche_code): (r.period_end, r.weight, r.fund_return, r.contribution)
           for r in J.return_contributions(*held, nav, later(60).isoformat()).collect()}
    assert got == {("P", DAY, "T1"): (later(30), 0.1, 0.5, 0.05), ("P", DAY, "T2"): (later(30), 0.2, 0.5, 0.1),
                   ("P", DAY, "T3"): (later(30), 0.0, None, None), ("P", DAY, "CASH"): (later(30), 0.7, 0.0, 0.0),
                   ("P", later(30), "T1"): (later(60), 1.0, 1.0, 1.0)}
