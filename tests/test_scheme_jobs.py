"""Backtests of what-if portfolios, and the figures stored with them."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlens.plans import scheme_jobs as J
from fundlens.sources.tables import SCHEMAS
from tests.conftest import assert_same, data_dir

FRIDAY = dt.date(2023, 1, 6)


def week(n: int) -> dt.date:
    return FRIDAY + dt.timedelta(weeks=n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    assert_same(J.scheme_backtest(spark, data_dir(folder)), J.SCHEME_BACKTEST_SQL, data_dir(folder), "scheme_id")


def test_values_carry_on_and_start_together(spark):
    # Made up: B starts a week later than A and skips a week; C has no scale, D no values.
    weekly = spark.createDataFrame([("A", week(0), 1.0), ("A", week(1), 2.0), ("A", week(2), 3.0), ("A", week(3), 4.0), ("A", week(9), 9.0),
                                    ("B", week(1), 10.0), ("B", week(3), 5.0), ("C", week(0), 1.0)], "fund_code string, week_date date, nav_acc double")
    funds = [("A", 100.0, None), ("B", 50.0, None), ("B", 50.0, None), ("C", None, None), ("C", 0.0, None), ("D", 10.0, None)]
    schemes = spark.createDataFrame([(1, "one", None, week(0), week(4), funds, None), (2, "open", None, week(2), None, funds[:1], None),
                                     (3, "none", None, week(0), None, funds[3:], None)], SCHEMAS["schemes"])
    got = {(r.scheme_id, r.week_date): r.value for r in J.scheme_values(schemes, weekly).collect()}
    assert got == {(1, week(1)): 200.0, (1, week(2)): 250.0, (1, week(3)): 250.0,
                   (2, week(2)): 100.0, (2, week(3)): pytest.approx(400 / 3), (2, week(9)): pytest.approx(300.0)}
