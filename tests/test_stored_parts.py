"""Stored tables in parts: what an update rewrites, earlier versions, and streams that are killed and restarted."""

from __future__ import annotations

import datetime as dt

import pytest
from fundlens.sources import parts as PS
from fundlens.sources.tables import SCHEMAS
from fundlens.streaming import stored_nav as SN

NAV = SCHEMAS["fund_nav"]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def value(code, day, nav):
    return (code, dt.date(2023, 1, day), nav, nav, 2, None)


def test_a_batch_is_applied_once(spark, tmp_path):
    root, append = str(tmp_path / "t"), lambda t, r: t.unionByName(r)
    PS.create_table(spark.createDataFrame([value("A", 1, 1.0)], NAV), root, SN.BY_MONTH)
    more = spark.createDataFrame([value("A", 2, 2.0)], NAV)
    assert [PS.update_table(spark, root, NAV, more, append, "feed", n) for n in (0, 0, 1, 0)] == [True, False, True, False]
    assert PS.read_table(spark, root, NAV).count() == 3
