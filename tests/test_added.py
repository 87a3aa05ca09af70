"""Sector correlation, drawdowns and rolling volatility against pandas brute force."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsight.jobs import growth, prices, risk


def test_drawdowns_match_a_running_peak_scan(spark, sf01):
    got = growth.drawdown_report(spark, sf01).toPandas().set_index("Ticker")
    values = growth.growth_rows(spark, sf01).toPandas().sort_values(["Ticker", "Date"])
    for ticker, g in values.groupby("Ticker"):
        v = g.Investment_Value_Numeric.to_numpy()
        dates = g.Date.to_numpy()
        best = (0.0, None, None)
        peak_i = 0
        for i in range(len(v)):
            if v[i] > v[peak_i]:
                peak_i = i
            dd = v[i] / v[peak_i] - 1 if v[peak_i] else 0.0
            if best[1] is None or dd < best[0]:
                best = (dd, i, peak_i)
        row = got.loc[ticker]
        assert row.Max_Drawdown_Pct == pytest.approx(best[0] * 100, abs=1e-9)
        assert row.Trough_Date == dates[best[1]] and row.Peak_Date == dates[best[2]]


def test_rolling_volatility_matches_pandas_rolling_std(spark, sf01):
    got = risk.volatility_history(spark, sf01).toPandas().sort_values(["Ticker", "Date"])
    ret = prices.daily_returns(spark, sf01).toPandas().sort_values(["Ticker", "Date"])
    want = (ret.groupby("Ticker").Daily_Return_Filled
            .transform(lambda s: s.rolling(252).std(ddof=1)) * math.sqrt(252) * 100)
    a = got.Volatility_Annual_Pct.to_numpy(dtype=float)
    b = want.to_numpy(dtype=float)
    assert (np.isnan(a) == np.isnan(b)).all()
    ok = ~np.isnan(b)
    assert np.allclose(a[ok], b[ok], rtol=1e-7, atol=1e-9)
    assert pd.notna(a).sum() > 0


@pytest.mark.parametrize("job,column", [(prices.pivot_returns, "Daily_Return_Filled"),
                                        (prices.pivot_returns_mean, "Daily_Return")])
def test_return_grids_match_a_pandas_pivot(spark, sf01, job, column):
    grid = job(spark, sf01)
    assert grid.columns == ["Date", "Block", "Returns"]
    wide = (grid.select("Date", F.explode("Returns").alias("Ticker", "value")).toPandas()
            .pivot(index="Date", columns="Ticker", values="value"))
    long = prices.daily_returns(spark, sf01).toPandas()
    want = long.pivot_table(index="Date", columns="Ticker", values=column, aggfunc="mean",
                            dropna=False).reindex(index=wide.index, columns=wide.columns)
    assert list(wide.columns) == sorted(long.Ticker.unique())
    assert len(wide) == long.Date.nunique()
    a = wide.to_numpy(dtype=float)
    b = want.to_numpy(dtype=float)
    assert (np.isnan(a) == np.isnan(b)).all()
    ok = ~np.isnan(a)
    assert np.allclose(a[ok], b[ok], rtol=0, atol=0)


def test_rolling_beta_matches_pandas_rolling_moments(spark, sf01):
    got = risk.rolling_beta(spark, sf01, window=60).toPandas().sort_values(["Ticker", "Date"])
    ret = prices.daily_returns(spark, sf01).toPandas()
    market = ret.groupby("Date").Daily_Return_Filled.mean().rename("m")
    ret = ret.join(market, on="Date").sort_values(["Ticker", "Date"])

    def beta(g):
        cov = g.Daily_Return_Filled.rolling(60).cov(g.m)
        var = g.m.rolling(60).var()
        return cov / var
    want = ret.groupby("Ticker", group_keys=False)[["Daily_Return_Filled", "m"]].apply(beta)
    a = got.Beta.to_numpy(dtype=float)
    b = want.to_numpy(dtype=float)
    assert (np.isnan(a) == np.isnan(b)).all()
    ok = ~np.isnan(a)
    assert ok.sum() > 0
    assert np.allclose(a[ok], b[ok], rtol=1e-6, atol=1e-9)
