"""Loading landed bars: corrections, broken answers, and runs that repeat."""

from __future__ import annotations

import datetime as dt

from fundlens.plans import bar_load_jobs as J
from fundlens.sources.tables import SCHEMAS

DAY = dt.date(2023, 5, 1)


def test_corrections_gaps_and_listing(spark):
    # Made-up answers: a first one, a correction without a close, one that broke off, and an unlisted stock.
    stamp = lambda hour: dt.datetime(2023, 6, 1, hour)
    sent = [("A", "stock", stamp(1), '{"2023-05-01": {"CLOSE": 1.0, "PE_TTM": 9.0}, "2023-05-02": {"OPEN": 2.0, "CLOSE": 3.0}, "2023-05-09": {"CLOSE": 7.0}}'),
            ("A", "stock", stamp(2), '{"2023-05-02": {"OPEN": 2.5, "CLOSE": null}, "2023-05-03": {"PE_TTM": 4.0}}'),
            ("A", "stock", stamp(3), '{"2023-05-02": {"OPEN": 99.0}, "2023-05-0'), ("B", "stock", stamp(1), '{"2023-05-02": {"CLOSE": 3.0}}'),
            ("I", "index", stamp(1), '{"2023-05-04": {"CLOSE": 5.0}}')]
    answers = spark.createDataFrame([(c, "bars", k, t, p) for c, k, t, p in sent], "code string, request string, kind string, landed_at timestamp, payload string")
    stored = spark.createDataFrame([("stock", "A", DAY, None), ("index", "I", DAY, 0.0)], "kind string, code string, trade_date date, pe_ttm double")
    securities = spark.createDataFrame([("A", "stock", DAY, dt.date(2023, 5, 8))], "sec_code string, sec_kind string, list_date date, delist_date date")
    bars, broken = J.landed_bars(answers)
    assert [(r.code, r.landed_at) for r in broken.collect()] == [("A", stamp(3))]
    found = J.bars_to_load(bars, stored, securities)
    assert sorted((r.code, r.trade_date.day, r.action, r.open, r.close, r.pe_ttm) for r in found.collect()) == [
        ("A", 1, "patch", None, 1.0, 9.0), ("A", 2, "append", 2.5, 3.0, None), ("I", 4, "append", None, 5.0, None)]
    missing = J.still_missing(found, stored).collect()
    assert [(r.code, r.date_from.day, r.date_to.day) for r in missing] == [("A", 3, 4)]
