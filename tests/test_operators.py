"""Hand-sized cases for the operators' edge semantics."""

from __future__ import annotations

import collections
import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsight.functions.amounts import lakh_format
from barsight.functions.labels import (NEUTRAL, STRONG_BEARISH, STRONG_BULLISH, WEAK_BEARISH,
                                       WEAK_BULLISH, classify_risk, classify_trend)
from barsight.functions.numeric import round_half_even, round_half_up
from barsight.operators import risk
from barsight.operators.ranking import numbered
from barsight.operators.series import price_series, with_moving_average, with_returns
from barsight.schemas import DAILY_BARS

DAY0 = dt.date(2024, 1, 1)
LOADED = dt.datetime(2024, 2, 1, 10, 0)


def bars_of(spark, prices: dict[str, list], sector: str = "S"):
    """Made-up landed bars from {ticker: [price per consecutive day, None for null]}."""
    rows = []
    for ticker, series in prices.items():
        for i, p in enumerate(series):
            if p == "missing":
                continue
            rows.append((DAY0 + dt.timedelta(days=i), ticker, sector,
                         None if p is None else float(p), None if p is None else float(p), 1,
                         LOADED))
    return spark.createDataFrame(rows, DAILY_BARS)


# The hand panel, made up for the test: four consecutive days, "missing" marks a
# day without a row.
HAND = {
    "A.X": [100, 110, 99, 108.9],
    "B&B.X": [50, 45, 49.5, 44.55],
    "FLAT": [10, 10, 10, 10],
    "GAP": [20, "missing", 22, 11],
    "NEW": ["missing", "missing", "missing", 5],
    "OLD": [8, 10, "missing", "missing"],
}


def collect_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_hand_panel_risk_with_filled_and_null_first_returns(spark):
    bars = bars_of(spark, HAND)
    series = price_series(bars)
    members = risk.memberships(bars)
    filled = collect_map(risk.risk_profile(with_returns(series, fill_value=0.0), members),
                         "Ticker", "Volatility_Annual_Pct")
    assert filled == {"A.X": 151.99, "B&B.X": 151.99, "FLAT": 0.0, "GAP": 510.29, "NEW": None,
                      "OLD": 280.62}
    ret = collect_map(risk.risk_profile(with_returns(series, fill_value=0.0), members),
                      "Ticker", "Return_Annual_Pct")
    assert ret == {"A.X": 630.0, "B&B.X": -630.0, "FLAT": 0.0, "GAP": -3360.0, "NEW": 0.0,
                   "OLD": 3150.0}
    unfilled = with_returns(series, fill_value=None, filled_col=None)
    nb = risk.risk_profile(unfilled, members, return_col="Daily_Return", rounding="half_up")
    assert collect_map(nb, "Ticker", "Volatility_Annual_Pct") == {
        "A.X": 183.3, "B&B.X": 183.3, "FLAT": 0.0, "GAP": 673.5, "NEW": None, "OLD": None}
    assert collect_map(nb, "Ticker", "Return_Annual_Pct") == {
        "A.X": 840.0, "B&B.X": -840.0, "FLAT": 0.0, "GAP": -5040.0, "NEW": None, "OLD": 6300.0}


def test_returns_carry_prices_over_nulls_and_stop_after_zero(spark):
    series = price_series(bars_of(spark, {"N": [10, None, 12], "Z": [10, 0, 5]}))
    rows = with_returns(series).orderBy("Ticker", "Date").collect()
    assert [r["Daily_Return_Filled"] for r in rows if r["Ticker"] == "N"] == [0.0, 0.0,
                                                                             pytest.approx(0.2)]
    assert [r["Daily_Return_Filled"] for r in rows if r["Ticker"] == "Z"] == [0.0, -1.0, 0.0]


def test_moving_average_with_null_prices_inside_the_frame(spark):
    series = price_series(bars_of(spark, {"T": [1, 2, None, 4, 5, 6]}))
    out = with_moving_average(with_moving_average(series, "Price", 3, name="full"), "Price", 3,
                              partial=True, name="part").orderBy("Date").collect()
    assert [r["full"] for r in out] == [None, None, None, None, None, 5.0]
    assert [r["part"] for r in out] == [1.0, 1.5, 1.5, 3.0, 4.5, 5.0]


@pytest.mark.parametrize("length,defined", [(49, 0), (50, 1), (51, 2)])
def test_full_moving_average_needs_fifty_rows(spark, length, defined):
    series = price_series(bars_of(spark, {"T": list(range(1, length + 1))}))
    got = with_moving_average(series, "Price", 50, name="m").filter("m IS NOT NULL").count()
    assert got == defined


def test_price_series_picks_latest_load_then_larger_close(spark):
    # Made-up landings of one day: a correction, a NaN copy and a null copy.
    later = LOADED + dt.timedelta(days=3)
    rows = [
        (DAY0, "T", "A", 10.0, 9.0, 1, LOADED),
        (DAY0, "T", "B", 11.0, 9.5, 2, later),      # corrected close, later load
        (DAY0, "T", "B", float("nan"), 9.9, 3, later),  # same load, NaN counts as null
        (DAY0, "U", "A", None, 1.0, 1, LOADED),
        (DAY0, "U", "A", 7.0, 1.0, 1, LOADED),
    ]
    series = price_series(spark.createDataFrame(rows, DAILY_BARS), with_sectors=True)
    got = {r["Ticker"]: r for r in series.collect()}
    assert got["T"]["Price"] == 11.0 and got["T"]["Adj_Close"] == 9.5 and got["T"]["Rows"] == 3
    assert sorted(got["T"]["Sectors"]) == ["A", "B"]
    assert got["U"]["Price"] == 7.0 and got["U"]["Rows"] == 2


@pytest.mark.parametrize("diff,batch,notebook", [
    (2.01, STRONG_BULLISH, STRONG_BULLISH), (2.0, WEAK_BULLISH, WEAK_BULLISH),
    (0.01, WEAK_BULLISH, WEAK_BULLISH), (0.0, NEUTRAL, WEAK_BEARISH), (None, NEUTRAL, WEAK_BEARISH),
    (-0.01, WEAK_BEARISH, WEAK_BEARISH), (-2.0, WEAK_BEARISH, WEAK_BEARISH),
    (-2.01, STRONG_BEARISH, STRONG_BEARISH)])
def test_trend_labels(spark, diff, batch, notebook):
    df = spark.createDataFrame([(diff,)], "d double")
    row = df.select(classify_trend("d").alias("b"), classify_trend("d", neutral=False).alias("n")).first()
    assert (row["b"], row["n"]) == (batch, notebook)


@pytest.mark.parametrize("vol,base,label", [
    (15.99, 20.0, "Low"), (16.0, 20.0, "Standard"), (24.0, 20.0, "Standard"),
    (24.01, 20.0, "High"), (21.6, 18.0, "High"), (30.0, None, "Standard"), (None, 20.0, "Standard")])
def test_risk_classes(spark, vol, base, label):
    df = spark.createDataFrame([(vol, base)], "v double, b double")
    assert df.select(classify_risk("v", "b")).first()[0] == label


def test_roundings_differ_on_ties(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (-0.001,)], "x double")
    rows = df.select(round_half_even("x", 2).alias("e"), round_half_up("x", 2).alias("u")).collect()
    assert [r["e"] for r in rows] == [1.01, 0.12, 0.0]
    assert [r["u"] for r in rows] == [1.02, 0.13, 0.0]
    assert math.copysign(1.0, rows[2]["e"]) == 1.0


@pytest.mark.parametrize("value,text", [
    (None, "0"), (999.0, "999"), (1000.0, "1,000"), (100000.0, "1,00,000"),
    (1234567.9, "12,34,567"), (123456789.0, "12,34,56,789"), (-1234.0, "-1,234"), (-0.5, "0")])
def test_lakh_format(spark, value, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(lakh_format("v")).first()[0] == text


def brute_force_pairs(values: dict[str, dict[int, float]]):
    out = {}
    for a, xa in values.items():
        for b, xb in values.items():
            days = sorted(set(xa) & set(xb))
            x = np.array([xa[d] for d in days])
            y = np.array([xb[d] for d in days])
            if len(days) < 2 or np.ptp(x) == 0 or np.ptp(y) == 0:
                out[(a, b)] = None
            else:
                out[(a, b)] = 1.0 if a == b else float(np.corrcoef(x, y)[0, 1])
    return out


def returns_of(spark, tickers: int, days: int = 40):
    """Made-up daily returns of ``tickers`` tickers, and the list of those tickers."""
    rng = np.random.default_rng(3)
    rows = [(f"T{t:03}", DAY0 + dt.timedelta(days=d), float(rng.normal()))
            for t in range(tickers) for d in range(days)]
    values = spark.createDataFrame(rows, "Ticker string, Date date, r double")
    return values, values.select("Ticker").distinct()


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_numbered_is_gap_free_over_many_partitions(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"),
                                     (F.col("id") % 13).alias("g")).repartition(16)
    out = numbered(df, [F.col("g").desc(), F.col("k").asc()], "Pos").toPandas()
    out = out.sort_values("Pos")
    assert out["Pos"].tolist() == list(range(1, 5001))
    expected = sorted(zip(out["g"], out["k"]), key=lambda t: (-t[0], t[1]))
    assert list(zip(out["g"], out["k"])) == expected


def test_duplicate_bars_reads_each_row_once(spark):
    from barsight.operators.quality import duplicate_bars
    rows = [("A", "x", 1.0), ("A", "x", 1.0), ("A", "y", None), ("B", "x", 2.0), ("C", "x", 3.0),
            ("C", "y", 3.0), ("D", "x", float("nan")), ("D", "x", None), ("E", "x", 0.0), ("E", "x", -0.0)]
    bars = spark.createDataFrame(rows, "ticker string, sector string, close double").withColumn(
        "trade_date", F.lit(DAY0))
    found = duplicate_bars(bars)
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in found.collect()) == [
        ("A", 3, 2, 2, True), ("C", 2, 2, 1, False), ("D", 2, 1, 1, False), ("E", 2, 1, 1, False)]


def test_an_extreme_price_leaves_other_windows_alone(spark):
    import datetime as dt
    for bad in (1e17, float("inf"), 0.01):
        prices = [bad if k == 5 else 100.0 + k % 3 for k in range(70)]
        df = spark.createDataFrame([(DAY0 + dt.timedelta(k), "A", p) for k, p in enumerate(prices)],
                                   "Date date, Ticker string, Price double")
        got = [r["MA50"] for r in with_moving_average(df).orderBy("Date").collect()]
        assert got[:49] == [None] * 49
        assert got[55:] == pytest.approx([sum(prices[k - 49:k + 1]) / 50 for k in range(55, 70)])


def test_lakh_format_of_non_finite_values_is_zero(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),)], "v double")
    assert [r[0] for r in df.select(lakh_format("v")).collect()] == ["0", "0"]


def test_numbered_after_a_shuffled_aggregate(spark):
    # An aggregate's output order depends on shuffle fetch order; numbering
    # must still give each row one position, in key order, without gaps.
    base = spark.range(0, 20000).select((F.col("id") % 3001).alias("k"), F.col("id").alias("v"))
    agg = base.repartition(23).groupBy("k").agg(F.sum("v").alias("s"))
    out = numbered(agg, [F.col("s").desc(), F.col("k")], "Pos").toPandas().sort_values("Pos")
    assert out["Pos"].tolist() == list(range(1, 3002))
    assert out["s"].is_monotonic_decreasing


def test_last_series_rows_are_each_tickers_newest_average(spark, sf01):
    from barsight.operators.signals import last_series_rows, latest_signals, signals_from_last_rows
    from barsight.sources import tables
    bars = tables.daily_bars(spark, sf01)
    series = price_series(bars)
    last = last_series_rows(series)
    assert last.count() == series.select("Ticker").distinct().count()
    got = sorted(tuple(r) for r in signals_from_last_rows(last).collect())
    assert got == sorted(tuple(r) for r in latest_signals(series, bars).collect())


def test_trailing_figures_take_each_tickers_frames_together(spark):
    values, _ = returns_of(spark, 3)
    market = risk.market_returns(values, "r")
    for rows in (risk.rolling_volatility(values, "r", 10), risk.rolling_beta(values, market, "r", 10)):
        # Window frames would add up ten rows again for every row.
        assert "Window" not in rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count() == 120 and rows.filter(F.col(rows.columns[2]).isNotNull()).count() == 93
