"""Savings plans, rotation, outlooks and portfolios against plain versions."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
import pytest

from barsight.jobs import strategies as jobs
from barsight.operators import portfolio, strategies
from barsight.sources import tables
from tests.conftest import assert_frames_match, data_dir

FOLDERS = ["sf0.01", "odd"]


def _adjusted(spark, folder):
    """Adjusted returns of every ticker, by the general job functions."""
    return jobs._adjusted_returns(tables.daily_bars(spark, folder)).toPandas().sort_values(
        ["Ticker", "Date"])


@pytest.mark.parametrize("scale", FOLDERS)
def test_monthly_plan_matches_a_plain_loop(spark, scale):
    folder = data_dir(scale)
    got = jobs.monthly_plan(spark, folder).toPandas().set_index("Ticker")
    rows = _adjusted(spark, folder)
    start = (pd.Timestamp(rows.Date.max()) - pd.DateOffset(months=60)).date()
    rows = rows[(rows.Date >= start) & (rows.Price > 0) & np.isfinite(rows.Price)]
    assert set(got.index) == set(rows.Ticker)
    for ticker, own in rows.groupby("Ticker"):
        buys = own.groupby([d.strftime("%Y-%m") for d in own.Date]).first()
        last, row = own.iloc[-1], got.loc[ticker]
        assert row.Invested == 5000 * len(buys)
        assert row.Value == pytest.approx((5000 / buys.Price).sum() * last.Price)
        assert row.Lump_Value == pytest.approx(row.Invested / buys.Price.iloc[0] * last.Price)
        ages = np.array([(last.Date - d).days for d in buys.Date])
        if ages.max() < 365:
            assert np.isnan(row.Annual_Return_Pct)
        else:
            worth = [(5000 * (1 + row.Annual_Return_Pct / 100 + e) ** (ages / 365)).sum()
                     for e in (-2e-4, 2e-4)]
            assert worth[0] <= row.Value <= worth[1]


@pytest.mark.parametrize("scale", FOLDERS)
def test_momentum_rotation_matches_sql(spark, scale):
    folder = data_dir(scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW daily_bars AS SELECT * FROM read_parquet('{folder}/daily_bars.parquet')")
    assert_frames_match(jobs.momentum_rotation(spark, folder),
                        con.sql(jobs.MOMENTUM_ROTATION_SQL).df(), ["Top_N", "Date"])


def test_year_outcomes_match_drawn_years():
    rng = np.random.default_rng(5)
    for returns in (rng.normal(0.0005, 0.02, 700), rng.standard_t(3, 1500) * 0.01,
                    np.append(np.zeros(900), [0.1, -0.2, 1 / 0.9 - 1, -0.1]),
                    np.append(rng.normal(0, 0.01, 999), -1.0)):
        drawn = np.prod(1 + rng.choice(returns, (40_000, 252)), axis=1)
        *values, loss = strategies.year_outcomes(returns)
        for q, value in zip((5, 50, 95), values):
            low, high = np.percentile(drawn, [q - 1, q + 1])
            assert low * 0.999 <= value <= high * 1.001
        assert loss == pytest.approx((drawn < 1 - 1e-9).mean(), abs=0.015)
    assert strategies.year_outcomes(np.zeros(300)) == (1.0, 1.0, 1.0, 0.0)


@pytest.mark.parametrize("scale", FOLDERS)
def test_wealth_outlook_covers_the_right_tickers(spark, scale):
    folder = data_dir(scale)
    got = jobs.wealth_outlook(spark, folder).toPandas().set_index("Ticker")
    rows = _adjusted(spark, folder)
    own = rows.groupby("Ticker").Date.agg(["count", "max"])
    assert set(got.index) == set(own[(own["count"] >= 252) & (own["max"] == rows.Date.max())].index)
    assert (got.Value_P05 <= got.Value_P50).all() and (got.Value_P50 <= got.Value_P95).all()
    assert got.Loss_Chance_Pct.between(0, 100).all()


@pytest.mark.parametrize("scale", FOLDERS)
def test_no_ticker_would_calm_the_portfolio(spark, scale, monkeypatch):
    # Few new tickers in each pass, so that several passes are needed.
    monkeypatch.setattr(portfolio, "NEW_TICKERS", 5)
    folder = data_dir(scale)
    got = jobs.minimum_risk_portfolio(spark, folder).toPandas()
    rows = _adjusted(spark, folder)
    last = rows.Date.max()
    start = (pd.Timestamp(last) - pd.DateOffset(months=60)).date()
    dates = np.unique(rows.Date[rows.Date >= start])
    sd = rows.groupby("Ticker").Daily_Return_Filled.std() * np.sqrt(252) * 100
    span = rows.groupby("Ticker").Date.agg(["min", "max"])
    able = span.index[(span["min"] <= dates[0]) & (span["max"] == last) & (sd.round(2) >= 5)]
    wide = rows[rows.Date >= start].pivot(index="Date", columns="Ticker", values="Daily_Return_Filled")
    wide = wide.reindex(index=dates, columns=able).fillna(0.0)
    assert set(got.Ticker) <= set(able) and (len(got) > 0) == (len(able) > 0)
    if len(got):
        assert got.Weight.sum() == pytest.approx(1) and (got.Weight > 0).all()
        mix = wide[got.Ticker].to_numpy() @ got.Weight.to_numpy()
        assert np.allclose(got.Portfolio_Volatility_Pct, mix.std(ddof=1) * np.sqrt(252) * 100)
        with_mix = ((mix - mix.mean()) @ wide.to_numpy()) / (len(mix) - 1)
        assert with_mix.min() >= 0.99 * mix.var(ddof=1)


def test_strategies_of_empty_tables(spark):
    series = spark.createDataFrame([], "Date date, Ticker string, Price double, Adjusted double")
    returns = spark.createDataFrame([], "Date date, Ticker string, Daily_Return_Filled double")
    calendar = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 2, 3)], "Date date")
    assert strategies.monthly_plan(series).count() == 0
    assert strategies.momentum_rotation(series).count() == 0
    assert portfolio.minimum_risk_portfolio(returns, calendar).count() == 0
    assert portfolio.minimum_risk_portfolio(returns, calendar.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_volatility_forecast(spark, scale):
    folder = data_dir(scale)
    got = jobs.volatility_forecast(spark, folder).toPandas().set_index("Ticker").sort_index()
    rows = _adjusted(spark, folder)
    dates = np.unique(rows.Date)
    as_of = dates[-22]
    year = rows[rows.Date <= as_of].groupby("Ticker").tail(252).groupby("Ticker")
    able = year.Date.agg(["count", "max"])
    able = able.index[(able["count"] == 252) & (able["max"] == as_of)]
    assert list(got.index) == sorted(able)
    factor = np.sqrt(252) * 100
    assert np.allclose(got.Trailing_Pct, year.Daily_Return.std()[got.index] * factor)
    later = rows[rows.Date > as_of].groupby("Ticker").Daily_Return.agg(["count", "std"])
    actual = (later["std"] * factor).where(later["count"] >= 10).reindex(got.index)
    assert np.allclose(got.Actual_Pct, actual, equal_nan=True)
    assert (got.Forecast_Pct >= 0).all()
    errors = got.dropna().sub(got.Actual_Pct, axis=0).abs().mean()
    if got.Actual_Pct.notna().sum() >= 100:
        assert errors.Forecast_Pct <= errors.Trailing_Pct


def test_later_bars_change_no_forecast(spark, sf01):
    bars = tables.daily_bars(spark, sf01)
    as_of = dt.date(2024, 6, 28)
    whole = jobs.forecast.volatility_forecast(jobs._adjusted_returns(bars), as_of)
    cut = jobs.forecast.volatility_forecast(
        jobs._adjusted_returns(bars.filter(bars.trade_date <= as_of)), as_of)
    columns = ["Ticker", "Trailing_Pct", "Forecast_Pct"]
    assert_frames_match(whole.select(columns), cut.select(columns).toPandas(), ["Ticker"])
