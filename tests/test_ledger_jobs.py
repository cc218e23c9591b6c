"""Catching up on valuations: the weekly recurrence, late first holdings, and runs that repeat."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlens.plans import ledger_jobs as J
from fundlens.sources import parts as PS
from fundlens.sources.tables import SCHEMAS, load
from tests.conftest import assert_same, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    d = data_dir(folder)
    assert_same(J.valuation_ledger_catch_up(spark, d), J.VALUATION_LEDGER_CATCH_UP_SQL, d, ["portfolio_code", "nav_date"])


def frame(spark, table, *rows):
    fields = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[table])


def test_fees_build_on_the_week_before(spark):
    day = lambda d: dt.date(2023, 1, d)
    ledger = frame(spark, "valuation_ledger", dict(portfolio_code="P", nav_date=day(1), share=10.0, market_value=90.0, cash_amount=10.0))
    # The first snapshot comes after the first missed week; the second one holds cash only.
    holdings = frame(spark, "holdings", dict(portfolio_code="P", tranche_code="T", adj_date=day(10)), dict(portfolio_code="P", tranche_code="CASH", adj_date=day(10)),
                     dict(portfolio_code="P", tranche_code="CASH", adj_date=day(22)))
    terms = frame(spark, "tranche_terms", dict(tranche_code="T", fund_code="F", share_confirmed=100.0),
                  dict(tranche_code="P", fund_code="P", date_start=day(1), day_count=360, manage_fee_rate=0.36, manage_fee_calc_mode=1))
    nav = frame(spark, "fund_nav", dict(fund_code="F", nav_date=day(3), nav=2.0), dict(fund_code="F", nav_date=day(15), nav=None))
    rows = J.missed_valuations(ledger, holdings, terms, nav, "2023-01-25").orderBy("nav_date").collect()
    assert [(r.nav_date.day, r.market_value) for r in rows] == [(15, 200.0), (22, 0.0)]
    first = 0.36 * 100 * 15 / 360
    second = 0.36 * (210 - first) * 22 / 360
    assert [r.manage_fee for r in rows] == pytest.approx([first, second])
    assert [r.nav for r in rows] == pytest.approx([(210 - first) / 10, (10 - second) / 10])


def test_second_run_adds_nothing(spark, tmp_path):
    ledger, holdings, terms, nav = (load(spark, data_dir("sf0.001"), n) for n in ("valuation_ledger", "holdings", "tranche_terms", "fund_nav"))
    root, schema = str(tmp_path / "ledger"), SCHEMAS["valuation_ledger"]
    PS.create_table(ledger, root, "year(nav_date)")
    assert J.run_valuation_ledger_catch_up(spark, root, holdings, terms, nav, "2023-12-31")
    grown = PS.read_table(spark, root, schema)
    assert grown.count() > ledger.count() and ledger.exceptAll(grown).count() == 0
    assert not J.run_valuation_ledger_catch_up(spark, root, holdings, terms, nav, "2023-12-31")
