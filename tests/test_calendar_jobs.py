import pytest

from fundlens.plans import calendar_jobs as C
from tests.conftest import assert_same, data_dir

CASES = [
    (C.calendar_attributes, C.CALENDAR_ATTRIBUTES_SQL, ["trade_date"]),
    (C.snap_to_trading_day, C.SNAP_TO_TRADING_DAY_SQL, ["nav_date"]),
    (C.trading_day_offset, C.TRADING_DAY_OFFSET_SQL, ["trade_date"]),
    (C.pending_bar_ranges, C.PENDING_BAR_RANGES_SQL, ["sec_code"]),
    (C.pending_nav_ranges, C.PENDING_NAV_RANGES_SQL, ["fund_code"]),
    (C.listing_history_gaps, C.LISTING_HISTORY_GAPS_SQL, ["sec_code"]),
    (C.column_gaps, C.COLUMN_GAPS_SQL, ["stock_code"]),
    (C.contract_scan_dates, C.CONTRACT_SCAN_DATES_SQL, ["product", "scan_date"]),
    (C.sector_snapshots, C.SECTOR_SNAPSHOTS_SQL, ["industry", "sec_code", "snapshot_date"]),
    (C.universe_union, C.UNIVERSE_UNION_SQL, ["sec_code"]),
    (C.period_keys, C.PERIOD_KEYS_SQL, ["nav_date"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    assert_same(job(spark, d), sql, d, key)


def test_iso_week_examples(spark):
    import datetime as dt

    from fundlens.functions.dates import iso_week_key, sunday_week_number, sunday_weekday
    df = spark.createDataFrame([(dt.date(2021, 1, 4),), (dt.date(2021, 1, 1),)], "d date")
    rows = df.select(iso_week_key("d").alias("k"), sunday_weekday("d").alias("w"),
                     sunday_week_number("d").alias("n")).collect()
    assert [r["k"] for r in rows] == ["2021-01", "2020-53"]
    assert rows[1]["w"] == 5 and rows[1]["n"] == 0
