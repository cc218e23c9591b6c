"""Masters and dividends from vendor answers.  All answers here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlens.plans import vendor_master_jobs as J
from fundlens.sources import parts as PS
from fundlens.sources.tables import SCHEMAS, load
from tests.conftest import assert_same, data_dir

day = lambda d: dt.date(2023, 5, d)
NONE = dt.date(1900, 1, 1)


def frame(spark, table, *rows):
    fields = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[table])


def answer(code, request, kind, hour=0, **content):
    return dict(code=code, request=request, kind=kind, landed_at=dt.datetime(2023, 6, 1, hour), **content)


def test_dividends_at_both_ends_of_a_listing(spark):
    record = lambda report, cash=1.0, ex=day(30): (day(report), cash, None, None, NONE, ex, None, NONE)
    stocks = frame(spark, "security_info", dict(sec_code="A", sec_kind="stock", list_date=day(1), delist_date=day(9)),
                   dict(sec_code="B", sec_kind="stock", list_date=day(1), delist_date=NONE))
    answers = frame(spark, "vendor_answers",
                    answer("A", "dividends", "stock", dividends=[record(1), record(2), record(2), record(8), record(9)]),
                    answer("B", "dividends", "stock", dividends=[record(9), record(5), record(6, ex=NONE)]),
                    answer("B", "dividends", "stock", 1, dividends=[record(5, cash=2.0)]),
                    answer("C", "dividends", "stock", dividends=[record(5)]), answer("D", "dividends", "stock"))
    rows = J.clean_dividends(answers, stocks).collect()
    assert sorted((r.stock_code, r.report_date.day, r.cash_before_tax) for r in rows) == [("A", 2, 1.0), ("A", 8, 1.0), ("B", 5, 2.0), ("B", 9, 1.0)]
    assert {(r.record_date, r.ex_date) for r in rows} == {(None, day(30))}


@pytest.mark.parametrize("backwards", [False, True])
def test_fund_in_several_lists_gets_one_strategy(spark, backwards):
    term = lambda name, start=day(1), end=NONE: (name, start, end, None, None, "M")
    sent = [answer("multi", "list", "fund", codes=["F1", "F2", None, "F1"]), answer("alpha", "list", "fund", codes=["F1", "F3", "F4"]),
            answer("special", "list", "fund", codes=["F2", "F4"]), answer("F1", "terms", "fund", terms=term(" First ")),
            answer("F2", "terms", "fund", terms=term("old")), answer("F2", "terms", "fund", 1, terms=term("Second", end=day(20))),
            answer("F3", "terms", "fund", terms=term("No date", start=None)), answer("F4", "terms", "fund", terms=term("Other name"))]
    stored = frame(spark, "fund_info", dict(fund_code="F4", fund_name="Fourth", setup_date=day(3), in_house=1), dict(fund_code="F5", fund_name="Fifth", setup_date=day(3), in_house=0))
    managers = frame(spark, "manager_info", dict(manager_id=8, manager_name="M"))
    rows = J.build_fund_master(frame(spark, "vendor_answers", *(sent[::-1] if backwards else sent)), stored, managers).collect()
    assert sorted((r.fund_code, r.fund_name, r.strategy_type, r.manager_id, r.maturity_date, r.in_house, r.is_new) for r in rows) == [
        ("F1", "First", "alpha", 8, None, 0, True), ("F2", "Second", "multi", 8, day(20), 0, True),
        ("F4", "Fourth", "alpha", 8, None, 1, False), ("F5", "Fifth", None, None, None, 0, False)]


def test_security_master_grows_once(spark, tmp_path):
    stored, answers = (load(spark, data_dir("sf0.01"), n) for n in ("security_info", "vendor_answers"))
    new = J.new_securities(answers, stored).collect()
    assert new and all(r.list_date for r in new) and {r.product for r in new if r.sec_kind == "future"} <= {"IF", "IH", "IC", "IM", "T", "TF", "TS", "TL"}
    root = str(tmp_path / "master")
    PS.create_table(stored, root, "sec_kind")
    assert J.run_security_master_refresh(spark, answers, root)
    assert PS.read_table(spark, root, stored.schema).count() == stored.count() + len(new)
    assert not J.run_security_master_refresh(spark, answers, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_days_until_conversion(spark, folder):
    d = data_dir(folder)
    assert_same(J.trading_days_until(spark, d), J.TRADING_DAYS_UNTIL_SQL, d, ["fund_code", "trade_date"])
    assert J.fund_master_build(spark, d).groupBy("fund_code").count().filter("count > 1").count() == 0
    assert J.dividend_import(spark, d).count() > 0
