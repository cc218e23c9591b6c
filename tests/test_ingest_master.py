import datetime as dt

import pytest

NAV_KEY = ["fund_code", "nav_date"]


def test_parse_dates_examples(spark):
    from fundlens.functions.dates import parse_date_text
    df = spark.createDataFrame([("2016/7/15",), ("20160715",), ("2016-07-15",), ("2016.07.15",), ("2016-13-01",),
                                ("junk",)], "t string")
    got = [r[0] for r in df.select(parse_date_text("t")).collect()]
    assert got[:4] == [dt.date(2016, 7, 15)] * 4 and got[4] is None and got[5] is None
