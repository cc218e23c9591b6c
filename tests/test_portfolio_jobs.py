import datetime as dt

import pytest

from fundlens.plans import portfolio_jobs as PJ
from tests.conftest import assert_same, data_dir

CASES = [
    (PJ.nav_asof_lookup, PJ.NAV_ASOF_LOOKUP_SQL, ["portfolio_code", "tranche_code", "adj_date"]),
    (PJ.align_common_dates, PJ.ALIGN_COMMON_DATES_SQL, ["portfolio_code", "fund_code", "week_date"]),
    (PJ.holding_intervals, PJ.HOLDING_INTERVALS_SQL, ["portfolio_code", "tranche_code", "date_start"]),
    (PJ.mask_to_holding_periods, PJ.MASK_TO_HOLDING_PERIODS_SQL, ["portfolio_code", "tranche_code", "nav_date"]),
    (PJ.holdings_overview, PJ.HOLDINGS_OVERVIEW_SQL, ["portfolio_code", "tranche_code"]),
    (PJ.allocation_history, PJ.ALLOCATION_HISTORY_SQL, ["portfolio_code", "adj_date", "name"]),
    (PJ.strategy_lookthrough_report, PJ.STRATEGY_LOOKTHROUGH_REPORT_SQL, ["portfolio_code", "trade_date", "stg_code"]),
    (PJ.next_valuation_date, PJ.NEXT_VALUATION_DATE_SQL, ["fund_code"]),
    (PJ.tranche_nav_derivation, PJ.TRANCHE_NAV_DERIVATION_SQL, ["tranche_code", "nav_date"]),
    (PJ.portfolio_valuation, PJ.PORTFOLIO_VALUATION_SQL, ["portfolio_code"]),
    (PJ.delete_tranche_nav, PJ.DELETE_TRANCHE_NAV_SQL, ["portfolio_code", "nav_date"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    assert_same(job(spark, d), sql, d, key)


def test_strategy_timeline_sorted(spark):
    rows = PJ.strategy_timeline(spark, data_dir("odd")).collect()
    keys = [(r["code"], r["trade_date"]) for r in rows]
    assert len(keys) == len(set(keys))
    for r in rows:
        codes = [m["stg_code"] for m in r["mix"]]
        assert codes == sorted(codes)


def test_holding_runs_hand_case(spark):
    from fundlens.operators.holdings import holding_intervals
    d = [dt.date(2024, 1, i) for i in (1, 2, 3, 4)]
    rows = [("P", "T", d[0], 1.0), ("P", "T", d[1], 0.0), ("P", "X", d[2], 1.0), ("P", "T", d[3], None)]
    df = spark.createDataFrame(rows, "portfolio_code string, tranche_code string, adj_date date, invest_scale double")
    got = sorted((r["date_start"], r["date_end"]) for r in holding_intervals(df).filter("tranche_code = 'T'").collect())
    assert got == [(d[0], d[2]), (d[3], dt.date(9999, 12, 31))]


def test_valuation_hand_case(spark):
    from fundlens.sources.tables import SCHEMAS
    day = dt.date(2024, 3, 13)
    start = dt.date(2024, 1, 1)
    holdings = spark.createDataFrame([("P", "T1", start, 1.0), ("P", "CASH", start, 1.0)],
                                     "portfolio_code string, tranche_code string, adj_date date, invest_scale double")
    terms_rows = [
        dict(tranche_code="P", fund_code="P", tranche_name="P", date_start=start, manage_fee_rate=0.01,
             manage_fee_calc_mode=0, invest_amount=1_000_000.0, share_confirmed=1_000_000.0),
        dict(tranche_code="T1", fund_code="F", tranche_name="T1", date_start=start, invest_amount=900_000.0,
             share_confirmed=900_000.0)]
    terms = spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS["tranche_terms"].fields) for r in terms_rows],
                                  SCHEMAS["tranche_terms"])
    nav = spark.createDataFrame([("F", day, 1.0, 1.0, 0, None)], SCHEMAS["fund_nav"])
    ledger = spark.createDataFrame([("P", dt.date(2024, 1, 5), 1_000_000.0, 0.0, 150_000.0, 0.0, 0.0, 0.0, 0.0, 0.0,
                                     1.0, 150_000.0, 150_000.0)], SCHEMAS["valuation_ledger"])
    r = PJ.value_portfolios(holdings, terms, nav, ledger, day.isoformat()).collect()[0]
    assert r["manage_fee"] == pytest.approx(2000.0)
    assert r["nav"] == pytest.approx(1.048)
    over = spark.createDataFrame([("P", 2_000_000.0, None, None)],
                                 "portfolio_code string, share double, cash_amount double, other_fee double")
    r2 = PJ.value_portfolios(holdings, terms, nav, ledger, day.isoformat(), overrides=over).collect()[0]
    assert r2["nav"] == pytest.approx(1.048 / 2)


def test_chart_panel_hand_case(spark):
    fridays = [dt.date(2024, 1, 5) + dt.timedelta(weeks=i) for i in range(5)]
    holdings = spark.createDataFrame([("P", "T", fridays[0], 1.0), ("P", "CASH", fridays[3], 1.0)],
                                     "portfolio_code string, tranche_code string, adj_date date, invest_scale double")
    terms = spark.createDataFrame([("T", "F"), ("CASH", None)], "tranche_code string, fund_code string")
    nav = [("P", fridays[0], 1.0), ("P", fridays[3], 1.3), ("F", fridays[0], 2.0), ("F", fridays[2], 4.0), ("F", fridays[3], 5.0),
           ("F", fridays[4], 6.0), ("F", fridays[1], None)]
    nav = spark.createDataFrame([(c, d, v, v) for c, d, v in nav], "fund_code string, nav_date date, nav double, nav_acc double")
    index = spark.createDataFrame([(PJ.CALENDAR_INDEX, d, 100.0 + 10 * i) for i, d in enumerate(fridays)],
                                  "index_code string, trade_date date, close double")
    got = {(r["kind"], r["week_date"]): r["value"] for r in PJ.chart_panel(holdings, terms, nav, index).collect()}
    want = {("portfolio", 0): 1.0, ("portfolio", 2): 1.15, ("portfolio", 3): 1.3, ("tranche", 0): 2.0, ("tranche", 2): 4.0,
            ("index", 0): 1.0, ("index", 2): 1.2, ("index", 3): 1.3}
    assert got == pytest.approx({(kind, fridays[i]): v for (kind, i), v in want.items()})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chart_panel_has_one_value_per_week(spark, folder):
    panel = PJ.portfolio_nav_panel(spark, data_dir(folder))
    keys = ["portfolio_code", "kind", "series_code", "week_date"]
    assert panel.count() == panel.select(*keys).distinct().count() > 0
