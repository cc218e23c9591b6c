"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from fundlens.session import build_session

OWN_TABLES = ["fund_info", "manager_info", "fund_nav", "nav_feed", "tranche_terms", "holdings",
              "strategy_mix", "valuation_ledger", "security_positions", "stock_daily",
              "security_info", "index_daily", "industry_daily", "schemes", "structured_fund_daily"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="fundlens-test-ckpt-")
    s = build_session("local[4]", "fundlens-tests", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    yield s


@pytest.fixture(scope="session")
def sf_dir():
    return data_dir("sf0.01")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in OWN_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10] if type(v).__name__ in ("date", "Timestamp", "datetime") and len(str(v)) >= 10 else str(v)
    return v


def to_rows(pdf: pd.DataFrame, cols):
    rows = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        rows.append(tuple(_norm(x) for x in rec))
    return rows


def assert_same(spark_df, sql: str, folder: str, key, rel: float = 1e-6, abs_: float = 1e-6):
    """Compare a Spark result with the SQL statement run in DuckDB on the same tables."""
    got = spark_df.toPandas()
    want = duck_for(folder).execute(sql).fetchdf()
    cols = list(got.columns)
    assert set(cols) == set(want.columns), (cols, list(want.columns))
    key = [key] if isinstance(key, str) else list(key)
    g = sorted(to_rows(got, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    w = sorted(to_rows(want, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    keys_g = [tuple(r[cols.index(k)] for k in key) for r in g]
    assert len(set(keys_g)) == len(keys_g), "duplicate keys in result"
    for rg, rw in zip(g, w):
        for c, a, b in zip(cols, rg, rw):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (c, rg, rw)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_), (c, rg, rw)
            else:
                assert a == b, (c, rg, rw)
