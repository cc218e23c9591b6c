"""Typed readers for the back-office tables.

Every table is read with a fixed schema, never an inferred one, so that a
malformed or drifting file fails loudly instead of changing column types under
a running job.  Filters on codes and dates are expressed as DataFrame
predicates so Catalyst pushes them into the Parquet scan (row-group skipping
on ``nav_date`` and dictionary filtering on codes).
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, DB, I, L, TS = (T.StringType(), T.DateType(), T.DoubleType(), T.IntegerType(),
                      T.LongType(), T.TimestampType())


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


FEE_KINDS = ("manage", "custodian", "admin", "storage")

SCHEMAS: dict[str, T.StructType] = {
    "fund_info": _schema(("fund_code", S), ("fund_name", S), ("alias", S), ("strategy_type", S),
                         ("manager_name", S), ("manager_id", L), ("setup_date", D),
                         ("maturity_date", D), ("in_house", I), ("fund_rank", I)),
    "manager_info": _schema(("manager_id", L), ("manager_name", S), ("alias", S),
                            ("review_status", I)),
    "fund_nav": _schema(("fund_code", S), ("nav_date", D), ("nav", DB), ("nav_acc", DB),
                        ("source_mark", I), ("nav_tot", DB)),
    "nav_feed": _schema(("fund_code", S), ("trade_date", D), ("nav_date", D), ("nav", DB),
                        ("nav_acc", DB), ("landed_at", TS)),
    "tranche_terms": _schema(("tranche_code", S), ("fund_code", S), ("tranche_name", S),
                             ("date_start", D), ("date_end", D), ("day_count", I),
                             *[c for k in FEE_KINDS
                               for c in ((f"{k}_fee_rate", DB), (f"{k}_fee_calc_mode", I))],
                             ("invest_amount", DB), ("share_confirmed", DB)),
    "holdings": _schema(("portfolio_code", S), ("tranche_code", S), ("adj_date", D),
                        ("invest_scale", DB)),
    "strategy_mix": _schema(("fund_code", S), ("stg_code", S), ("trade_date", D), ("stg_pct", DB)),
    "valuation_ledger": _schema(("portfolio_code", S), ("nav_date", D), ("share", DB),
                                ("market_value", DB), ("cash_amount", DB), ("manage_fee", DB),
                                ("custodian_fee", DB), ("admin_fee", DB), ("storage_fee", DB),
                                ("other_fee", DB), ("nav", DB), ("cap_tot", DB), ("cap_net", DB)),
    "security_positions": _schema(("fund_code", S), ("sec_code", S), ("nav_date", D),
                                  ("direction", I), ("position", L), ("sec_type", I),
                                  ("cost_unit", DB), ("cost_tot", DB), ("cost_pct", DB),
                                  ("value_tot", DB), ("value_pct", DB), ("trade_status", S)),
    "stock_daily": _schema(("stock_code", S), ("trade_date", D), ("open", DB), ("high", DB),
                           ("low", DB), ("close", DB), ("adjfactor", DB), ("volume", DB),
                           ("amt", DB), ("pct_chg", DB), ("turn", DB), ("total_shares", DB),
                           ("free_float_shares", DB), ("pe_ttm", DB), ("mkt_cap_float", DB)),
    "security_info": _schema(("sec_code", S), ("sec_name", S), ("sec_kind", S), ("list_date", D),
                             ("delist_date", D), ("industry", S), ("tick_text", S),
                             ("multiplier", DB)),
    "index_daily": _schema(("index_code", S), ("trade_date", D), ("index_name", S), ("open", DB),
                           ("high", DB), ("low", DB), ("close", DB), ("volume", DB), ("amt", DB)),
    "industry_daily": _schema(("industry", S), ("trade_date", D), ("pct_chg", DB), ("weight_idx300", DB),
                              ("weight_idx050", DB), ("weight_idx500", DB)),
    "schemes": _schema(("scheme_id", L), ("scheme_name", S), ("source_portfolio", S), ("backtest_start", D),
                       ("backtest_end", D),
                       ("funds", T.ArrayType(_schema(("fund_code", S), ("invest_scale", DB),
                                                     ("strategies", T.ArrayType(_schema(("strategy", S), ("percent", DB))))))),
                       ("targets", T.ArrayType(_schema(("strategy", S), ("operator", S), ("percent", DB))))),
    "structured_fund_daily": _schema(("fund_code", S), ("trade_date", D), ("close_a", DB), ("next_conversion_date", D)),
    "vendor_answers": _schema(("code", S), ("request", S), ("kind", S), ("landed_at", TS), ("payload", S),
                              ("codes", T.ArrayType(S)),
                              ("terms", _schema(("name", S), ("start_date", D), ("end_date", D), ("tick_text", S),
                                                ("multiplier", DB), ("manager_name", S))),
                              ("dividends", T.ArrayType(_schema(
                                  ("report_date", D), ("cash_before_tax", DB), ("cash_after_tax", DB), ("stock_ratio", DB),
                                  ("record_date", D), ("ex_date", D), ("pay_date", D), ("implement_date", D))))),
}

# Key column and date column used by the filtered reader, per table.
CODE_DATE_COLUMNS = {
    "fund_nav": ("fund_code", "nav_date"),
    "nav_feed": ("fund_code", "trade_date"),
    "holdings": ("portfolio_code", "adj_date"),
    "strategy_mix": ("fund_code", "trade_date"),
    "valuation_ledger": ("portfolio_code", "nav_date"),
    "security_positions": ("fund_code", "nav_date"),
    "stock_daily": ("stock_code", "trade_date"),
    "index_daily": ("index_code", "trade_date"),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table from ``base_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def _as_date(value) -> Column | None:
    if value is None:
        return None
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(value).cast("date")


def between_dates(df: DataFrame, date_col: str, start=None, end=None) -> DataFrame:
    """Inclusive date filter; either bound may be ``None`` meaning unbounded."""
    cond = F.lit(True)
    lo, hi = _as_date(start), _as_date(end)
    if lo is not None:
        cond = cond & (F.col(date_col) >= lo)
    if hi is not None:
        cond = cond & (F.col(date_col) <= hi)
    return df.filter(cond)


def read_table(spark: SparkSession, base_dir: str, name: str, codes: Iterable[str] | DataFrame | None = None,
               start=None, end=None) -> DataFrame:
    """Typed scan of a keyed table by a code list and inclusive dates.

    ``codes`` may be a Python list (pushed into the scan as an ``IN`` filter)
    or a DataFrame with one column of codes, which is applied as a left-semi
    join so that an arbitrarily long code list never passes through the
    driver.
    """
    df = load(spark, base_dir, name)
    code_col, date_col = CODE_DATE_COLUMNS[name]
    df = between_dates(df, date_col, start, end)
    if codes is None:
        return df
    if isinstance(codes, DataFrame):
        wanted = codes.select(F.col(codes.columns[0]).alias(code_col)).distinct()
        return df.join(wanted, code_col, "left_semi")
    return df.filter(F.col(code_col).isin(list(codes)))
