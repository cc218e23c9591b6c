import pytest

from fundlens.plans import series_views as V
from tests.conftest import assert_same, data_dir

CASES = [
    (V.weekly_nav, V.WEEKLY_NAV_SQL, ["fund_code", "week_date"]),
    (V.weekly_returns, V.WEEKLY_RETURNS_SQL, ["fund_code", "week_date"]),
    (V.rebased_nav, V.REBASED_NAV_SQL, ["fund_code", "week_date"]),
    (V.filled_weekly_panel, V.FILLED_WEEKLY_PANEL_SQL, ["fund_code", "week_date"]),
    (V.interpolate_inner, V.INTERPOLATE_INNER_SQL, ["fund_code", "nav_date"]),
    (V.growth_panel, V.GROWTH_PANEL_SQL, ["fund_code", "week_date"]),
    (V.strategy_index_panel, V.STRATEGY_INDEX_PANEL_SQL, ["index_code", "week_date"]),
    (V.drawdown_series, V.DRAWDOWN_SERIES_SQL, ["fund_code", "nav_date"]),
    (V.monthly_returns, V.MONTHLY_RETURNS_SQL, ["fund_code", "point_date"]),
    (V.latest_nav_rows, V.LATEST_NAV_ROWS_SQL, ["fund_code", "nav_date"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    assert_same(job(spark, d), sql, d, key)


def test_weekly_label_example(spark):
    import datetime as dt

    from fundlens.operators.series import weekly_last
    df = spark.createDataFrame([("F", dt.date(2024, 1, 4), 1.0, 1.0), ("F", dt.date(2024, 1, 7), 1.2, 1.2)],
                               "fund_code string, nav_date date, nav double, nav_acc double")
    rows = weekly_last(df).collect()
    assert len(rows) == 1
    assert rows[0]["week_date"] == dt.date(2024, 1, 5) and rows[0]["nav_acc"] == 1.2


def test_interpolation_example(spark):
    import datetime as dt

    from fundlens.operators.series import interpolate_inner
    vals = [None, 1.0, None, None, 4.0, None]
    days = [1, 2, 5, 9, 10, 20]
    df = spark.createDataFrame([("F", dt.date(2024, 1, d), v) for d, v in zip(days, vals)],
                               "fund_code string, nav_date date, nav_acc double")
    out = [r["nav_acc"] for r in interpolate_inner(df, "fund_code", "nav_date", "nav_acc").orderBy("nav_date").collect()]
    assert out == [None, 1.0, 2.0, 3.0, 4.0, None]
