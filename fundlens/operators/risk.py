"""Stress-test and allocation numerics on Spark tables.

Return panels, marginal fits and moments are joins, windows and keyed
aggregates.  Only the per-portfolio parameter fit and the per-request
quadratic programme run in Python, through ``applyInPandas`` on groups whose
size is bounded by a portfolio's members times a year of weeks, or by the
number of strategies.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf


def _normal_cdf_batch(x: pd.Series) -> pd.Series:
    vals = x.to_numpy(dtype="float64", na_value=np.nan)
    out = np.array([0.5 * math.erfc(-v / math.sqrt(2.0)) if v == v else np.nan for v in vals])
    return pd.Series(out)


def normal_cdf(x: Column) -> Column:
    """Standard normal cumulative probability ``0.5 * erfc(-x / sqrt(2))``, Arrow-batched."""
    return pandas_udf(_normal_cdf_batch, "double")(x)


def clayton_loglik(u: np.ndarray, theta: float) -> float:
    """Log-likelihood of a Clayton copula for weeks-by-members uniforms ``u``."""
    n, d = u.shape
    const = sum(math.log1p(k * theta) for k in range(d))
    logu = np.log(u)
    s = np.exp(-theta * logu).sum(axis=1) - d + 1
    return float(n * const + (-theta - 1) * logu.sum() + (-d - 1.0 / theta) * np.log(s).sum())


def maximise_bounded(f, lo: float, hi: float, grid: int = 901, tol: float = 1e-10) -> float:
    """Maximise a scalar function on ``[lo, hi]``: dense grid, then golden-section refinement."""
    xs = np.linspace(lo, hi, grid)
    vals = np.array([f(x) for x in xs])
    i = int(np.nanargmax(vals))
    a, b = xs[max(i - 1, 0)], xs[min(i + 1, grid - 1)]
    g = (math.sqrt(5) - 1) / 2
    c, d = b - g * (b - a), a + g * (b - a)
    fc, fd = f(c), f(d)
    while b - a > tol:
        if fc > fd:
            b, d, fd = d, c, fc
            c = b - g * (b - a)
            fc = f(c)
        else:
            a, c, fc = c, d, fd
            d = a + g * (b - a)
            fd = f(d)
    best = (a + b) / 2
    return max([best, xs[i]], key=f)


def fit_clayton(uniforms: DataFrame, lo: float = 1.0, hi: float = 10.0) -> DataFrame:
    """Maximum-likelihood Clayton parameter per portfolio on ``[lo, hi]``.

    ``uniforms`` has ``portfolio_code, fund_code, week_date, u``.  Portfolios
    with fewer than two members or any null ``u`` give no row.
    """
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        code = pdf["portfolio_code"].iloc[0]
        if pdf["u"].isna().any():
            return pd.DataFrame(columns=["portfolio_code", "theta", "d", "n_weeks", "loglik"])
        wide = pdf.pivot_table(index="week_date", columns="fund_code", values="u", aggfunc="first")
        if wide.shape[1] < 2 or wide.isna().any().any():
            return pd.DataFrame(columns=["portfolio_code", "theta", "d", "n_weeks", "loglik"])
        u = wide.to_numpy(dtype="float64")
        theta = maximise_bounded(lambda t: clayton_loglik(u, t), lo, hi)
        return pd.DataFrame({"portfolio_code": [code], "theta": [theta], "d": [u.shape[1]],
                             "n_weeks": [u.shape[0]], "loglik": [clayton_loglik(u, theta)]})

    schema = "portfolio_code string, theta double, d int, n_weeks long, loglik double"
    return uniforms.groupBy("portfolio_code").applyInPandas(fit, schema)


def project_to_box_simplex(v: np.ndarray, lo: np.ndarray, hi: np.ndarray, total: float = 1.0) -> np.ndarray:
    """Euclidean projection onto ``{w : sum w = total, lo <= w <= hi}`` by bisection on the shift."""
    a, b = (lo - v).min() - 1.0, (hi - v).max() + 1.0
    for _ in range(64):
        m = (a + b) / 2
        s = np.clip(v + m, lo, hi).sum()
        if s > total:
            b = m
        else:
            a = m
    return np.clip(v + (a + b) / 2, lo, hi)


def mean_variance_weights(mu: np.ndarray, cov: np.ndarray, lo: np.ndarray, hi: np.ndarray,
                          iters: int = 3000) -> np.ndarray:
    """Minimise ``w' cov w / 2 - mu' w`` with ``sum w = 1`` and ``lo <= w <= hi``.

    Accelerated projected gradient, then an exact solve of the optimality
    system on the variables found strictly inside their bounds.  Returns NaNs
    when the bounds admit no solution.
    """
    n = len(mu)
    if lo.sum() > 1 + 1e-12 or hi.sum() < 1 - 1e-12:
        return np.full(n, np.nan)
    lip = max(float(np.linalg.eigvalsh(cov).max()), 1e-12)
    w = project_to_box_simplex(np.full(n, 1.0 / n), lo, hi)
    y, t = w.copy(), 1.0
    for _ in range(iters):
        w_next = project_to_box_simplex(y - (cov @ y - mu) / lip, lo, hi)
        t_next = (1 + math.sqrt(1 + 4 * t * t)) / 2
        y = w_next + (t - 1) / t_next * (w_next - w)
        w, t = w_next, t_next
    free = (w > lo + 1e-9) & (w < hi - 1e-9)
    if free.any():
        fixed = ~free
        k = int(free.sum())
        a = np.zeros((k + 1, k + 1))
        a[:k, :k] = cov[np.ix_(free, free)]
        a[:k, k] = 1.0
        a[k, :k] = 1.0
        rhs = np.concatenate([mu[free] - cov[np.ix_(free, fixed)] @ w[fixed], [1.0 - w[fixed].sum()]])
        try:
            sol = np.linalg.solve(a, rhs)[:k]
            cand = w.copy()
            cand[free] = sol
            if (np.all(cand >= lo - 1e-12) and np.all(cand <= hi + 1e-12)
                    and _objective(cand, mu, cov) <= _objective(w, mu, cov) + 1e-15):
                w = cand
        except np.linalg.LinAlgError:
            pass
    return w


def _objective(w: np.ndarray, mu: np.ndarray, cov: np.ndarray) -> float:
    return float(0.5 * w @ cov @ w - mu @ w)
