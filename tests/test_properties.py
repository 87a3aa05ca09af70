"""Laws the analytics obey whatever the data: scaling, ordering, partitioning, symmetry."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from barsight.operators import growth, signals
from barsight.operators.series import price_series, with_returns
from barsight.schemas import DAILY_BARS

DAY0 = dt.date(2024, 1, 1)
LOADED = dt.datetime(2024, 6, 1)

prices = st.lists(st.one_of(st.none(), st.floats(min_value=0.5, max_value=5000.0)),
                  min_size=1, max_size=40)


def bars_from(spark, series: dict[str, list], scale: dict[str, float] | None = None):
    """Made-up landed bars from generated price lists, optionally scaled per ticker."""
    rows = []
    for ticker, ps in series.items():
        k = (scale or {}).get(ticker, 1.0)
        for i, p in enumerate(ps):
            rows.append((DAY0 + dt.timedelta(days=i), ticker, "S",
                         None if p is None else p * k, None, 1, LOADED))
    return spark.createDataFrame(rows, DAILY_BARS)


def returns_of(df):
    out = with_returns(price_series(df)).select("Ticker", "Date", "Daily_Return").collect()
    return {(r[0], r[1]): r[2] for r in out}


@settings(max_examples=12, deadline=None)
@given(ps=prices, k=st.floats(min_value=0.01, max_value=100.0))
def test_scaling_prices_leaves_returns_unchanged(spark, ps, k):
    plain = returns_of(bars_from(spark, {"A": ps}))
    scaled = returns_of(bars_from(spark, {"A": ps}, {"A": k}))
    assert plain.keys() == scaled.keys()
    for key, r in plain.items():
        if r is None:
            assert scaled[key] is None
        else:
            assert abs(scaled[key] - r) <= 1e-9 * max(1.0, abs(r))


@settings(max_examples=8, deadline=None)
@given(ps=st.lists(st.floats(min_value=1.0, max_value=1000.0), min_size=2, max_size=30))
def test_final_growth_is_last_over_first_price(spark, ps):
    values = growth.wealth_growth(with_returns(price_series(bars_from(spark, {"A": ps}))))
    last = values.orderBy(F.col("Date").desc()).first()["Investment_Value_Numeric"]
    assert abs(last - round(100000 * ps[-1] / ps[0])) <= 1.0


@settings(max_examples=8, deadline=None)
@given(ps=st.lists(st.floats(min_value=1.0, max_value=1000.0), min_size=2, max_size=30))
def test_product_and_log_growth_agree_on_positive_prices(spark, ps):
    r = with_returns(price_series(bars_from(spark, {"A": ps})))
    prod = {x["Date"]: x["Investment_Value_Numeric"] for x in growth.wealth_growth(r).collect()}
    logs = {x["Date"]: x["Cumulative_Growth"] for x in growth.wealth_growth_log(r).collect()}
    for d, v in prod.items():
        if logs[d] is not None:
            assert abs(v - logs[d] * 100000) <= 1.0


def test_input_order_and_partitioning_do_not_matter(spark, sf01):
    from barsight.sources import tables
    bars = tables.daily_bars(spark, sf01)
    shuffled = bars.orderBy(F.rand(7)).repartition(13)

    def snapshot(df):
        s = price_series(df)
        return sorted(tuple(r) for r in signals.latest_signals(s, df).collect())
    assert snapshot(bars) == snapshot(shuffled)
