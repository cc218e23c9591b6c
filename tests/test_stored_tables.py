"""Ranks at a size that takes several partitions, and tables that are updated again and again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fundlens.operators.ranking import group_positions, group_prefix_sums


@pytest.fixture(scope="module")
def values(spark):
    # Distinct values, so that every position has one right answer.
    return spark.range(2_000_000).select((F.col("id") % 4).alias("g"), F.pmod(F.xxhash64("id"), F.lit(1 << 50)).alias("v"),
                                         (F.col("id") % 7).alias("x"))


def test_positions_match_a_plain_window(values):
    window = Window.partitionBy("g").orderBy("v")
    want = values.select("g", "v", (F.row_number().over(window) - 1).alias("want"))
    got = group_positions(values, ["g"], [F.col("v")])
    row = got.join(want, ["g", "v"]).agg(F.count("*"), F.count_if(F.col("_pos") != F.col("want")), F.count_if(F.col("_n") != 500_000)).first()
    assert tuple(row) == (2_000_000, 0, 0)


def test_prefix_sums_match_a_plain_window(values):
    window = Window.partitionBy("g").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    want = values.select("g", "v", F.sum("x").over(window).alias("want"))
    got = group_prefix_sums(values, ["g"], ["v"], ["x"])
    row = got.join(want, ["g", "v"]).agg(F.count("*"), F.count_if(F.col("_cum_x") != F.col("want"))).first()
    assert tuple(row) == (2_000_000, 0)
