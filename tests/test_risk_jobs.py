import math

import numpy as np
import pytest

from fundlens.operators import risk as RK
from fundlens.plans import risk_jobs as RJ
from tests.conftest import assert_same, data_dir, duck_for

CASES = [
    (RJ.stress_risk_inputs, RJ.STRESS_RISK_INPUTS_SQL, ["portfolio_code", "fund_code", "week_date"]),
    (RJ.strategy_return_moments, RJ.STRATEGY_RETURN_MOMENTS_SQL, ["index_i", "index_j"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    assert_same(job(spark, d), sql, d, key)


def test_marginals_and_copula(spark):
    d = data_dir("sf0.01")
    panel = duck_for(d).execute(RJ.STRESS_RISK_INPUTS_SQL).fetchdf()
    got = RJ.fit_marginals(spark, d).toPandas()
    assert len(got) == len(panel)
    for (p, f), grp in panel.groupby(["portfolio_code", "fund_code"]):
        mu, sd = grp["ret"].mean(), grp["ret"].std(ddof=0)
        mine = got[(got.portfolio_code == p) & (got.fund_code == f)].sort_values("week_date")
        assert mine["mu"].iloc[0] == pytest.approx(mu, abs=1e-12)
        for r, u in zip(grp.sort_values("week_date")["ret"], mine["u"]):
            if sd > 0:
                assert u == pytest.approx(0.5 * math.erfc(-((r - mu) / sd) / math.sqrt(2)), abs=1e-12)
            else:
                assert u is None or u != u
    fits = RJ.fit_copula(spark, d).toPandas()
    for row in fits.itertuples():
        sub = got[got.portfolio_code == row.portfolio_code]
        u = sub.pivot_table(index="week_date", columns="fund_code", values="u").to_numpy()
        grid = max(RK.clayton_loglik(u, t) for t in np.linspace(1, 10, 9001))
        assert 1 <= row.theta <= 10 and row.loglik >= grid - 1e-6


def test_allocation_optimum(spark):
    d = data_dir("sf0.01")
    w = RJ.strategy_allocation_optimiser(spark, d).toPandas().set_index("index_code")["weight"]
    mom = RJ.strategy_return_moments(spark, d).toPandas()
    names = sorted(set(mom.index_i))
    n = len(names)
    cov = np.array([[mom[(mom.index_i == a) & (mom.index_j == b)]["cov"].iloc[0] for b in names] for a in names])
    mu = np.array([mom[mom.index_i == a]["mean_i"].iloc[0] for a in names])
    x = w.loc[names].to_numpy()
    lo, hi = 0.33 / n, min(3 / n, 1)
    assert x.sum() == pytest.approx(1, abs=1e-6)
    assert (x >= lo - 1e-9).all() and (x <= hi + 1e-9).all()
    obj = 0.5 * x @ cov @ x - mu @ x
    rng = np.random.default_rng(0)
    for _ in range(2000):
        y = RK.project_to_box_simplex(x + rng.normal(scale=0.05, size=n), np.full(n, lo), np.full(n, hi))
        assert 0.5 * y @ cov @ y - mu @ y >= obj - 1e-8
