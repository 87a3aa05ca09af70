"""What a stake would have made, or may make, under a plan: monthly saving, moving into the
tickers with the most momentum, and the spread of possible outcomes after a year.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsight.functions.numeric import round_half_even
from barsight.operators.growth import PRINCIPAL
from barsight.operators.series import by_ticker, with_returns
from barsight.operators.signals import with_trend

DASHBOARD_SIZES = range(3, 11)
YEAR = 252
# Points of the grid on which the outcomes of a year are added up.
GRID = 2 ** 18


def _yearly_rate(years: Column, ratio: Column) -> Column:
    """The rate r at which payments of 1, made ``years`` ago, have grown to ``ratio``.

    The sum of (1 + r)^years rises with r, so halving an interval for ln(1 + r) finds it.
    """
    def halved(ends: Column, _: Column) -> Column:
        middle = (ends["low"] + ends["high"]) / 2
        grown = F.aggregate(years, F.lit(0.0), lambda total, y: total + F.exp(middle * y))
        return F.when(grown > ratio, F.struct(ends["low"].alias("low"), middle.alias("high"))
                      ).otherwise(F.struct(middle.alias("low"), ends["high"].alias("high")))

    widest = F.struct(F.lit(-700.0).alias("low"), F.lit(700.0).alias("high"))
    return F.expm1(F.aggregate(F.sequence(F.lit(1), F.lit(64)), widest, halved)["low"])


def monthly_plan(series: DataFrame, amount: float = 5000.0) -> DataFrame:
    """What buying for ``amount`` at each month's first price has made with each ticker.

    Prices that are null, infinite or not above 0 are passed over.  Lump_Value is the worth
    had all the money gone in at the first price.  The yearly return is null when the first
    purchase is less than 365 days before the last price.
    """
    priced = series.filter((F.col("Price") > 0) & (F.col("Price") < float("inf")))
    point = F.struct("Date", "Price")
    months = priced.groupBy("Ticker", F.trunc("Date", "month").alias("_month")).agg(
        F.min(point).alias("_buy"), F.max(point).alias("_end"))
    held = months.groupBy("Ticker").agg(
        F.sum(F.lit(1.0) / F.col("_buy.Price")).alias("_shares"), F.min("_buy").alias("_first"),
        F.max("_end").alias("_last"), F.array_sort(F.collect_list("_buy.Date")).alias("_dates"))
    last = F.col("_last.Price")
    years = F.transform("_dates", lambda d: F.datediff(F.col("_last.Date"), d) / 365.0)
    invested = F.size("_dates") * F.lit(float(amount))
    long_enough = F.datediff(F.col("_last.Date"), F.col("_first.Date")) >= 365
    return held.select(
        "Ticker", invested.alias("Invested"),
        (F.col("_shares") * amount * last).alias("Value"),
        (invested * last / F.col("_first.Price")).alias("Lump_Value"),
        F.when(long_enough, round_half_even(
            _yearly_rate(years, F.col("_shares") * last) * 100.0, 2)).alias("Annual_Return_Pct"))


def momentum_rotation(series: DataFrame, sizes: Iterable[int] = DASHBOARD_SIZES,
                      principal: float = PRINCIPAL) -> DataFrame:
    """A stake moved on each month's last trading day into that day's top tickers.

    ``series`` holds (Date, Ticker, Price, Adjusted): momentum, the distance from the 50-row
    average, comes from Price and growth from Adjusted.  Market_Value is the worth of the
    same stake split over all tickers with a distance.  A ticker without rows in the month
    after keeps its worth.  Each ticker-month becomes one row before anything is ranked.
    """
    sizes = list(sizes)
    daily = with_returns(with_trend(series), price="Adjusted")
    months = daily.groupBy("Ticker", F.trunc("Date", "month").alias("_month")).agg(
        F.product(F.lit(1.0) + F.col("Daily_Return_Filled")).alias("_growth"),
        F.max(F.struct("Date", "MA_Diff_Pct")).alias("_at"))
    # One row per month of the calendar.
    calendar = series.groupBy(F.trunc("Date", "month").alias("_month")).agg(
        F.max("Date").alias("Date")).withColumn(
        "_next", F.lead("_month").over(Window.orderBy("_month")))
    after = F.lead(F.struct("_month", "_growth")).over(
        Window.partitionBy("Ticker").orderBy("_month"))
    picks = (months.withColumn("_after", after).join(F.broadcast(calendar), "_month")
             .filter((F.col("_at.Date") == F.col("Date")) & F.col("_at.MA_Diff_Pct").isNotNull())
             .select("Date", "Ticker", F.col("_at.MA_Diff_Pct").alias("_diff"), F.coalesce(
                 F.when(F.col("_after._month") == F.col("_next"), F.col("_after._growth")),
                 F.lit(1.0)).alias("_gain")))
    place = F.row_number().over(Window.partitionBy("Date").orderBy(F.desc("_diff"), "Ticker"))
    top = picks.withColumn("_place", place).filter(F.col("_place") <= max(sizes)).groupBy(
        "Date").agg(F.map_from_arrays(F.array(*map(F.lit, sizes)), F.array(*[
            F.avg(F.when(F.col("_place") <= n, F.col("_gain"))) for n in sizes])).alias("_gains"))
    market = picks.groupBy("Date").agg(F.avg("_gain").alias("_market"))
    steps = (calendar.select("Date").join(market, "Date", "left").join(top, "Date", "left")
             .filter(F.col("Date") >= market.select(F.min("Date")).scalar())
             .withColumn("Top_N", F.explode(F.array(*map(F.lit, sizes)))))
    before = Window.partitionBy("Top_N").orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    worth = lambda gain: F.coalesce(F.product(gain).over(before), F.lit(1.0)) * F.lit(principal)
    return (steps.withColumn("_gain", F.col("_gains")[F.col("Top_N")]).select(
        "Top_N", "Date", worth(F.col("_gain")).alias("Value"),
        worth(F.col("_market")).alias("Market_Value")))


def year_outcomes(returns: np.ndarray, days: int = YEAR) -> tuple[float, float, float, float]:
    """5th, 50th and 95th percentile of a product of ``days`` drawn factors, and P(below 1).

    The logarithms of the factors are laid on a fine grid, and the distribution of their sum
    is the grid's ``days``-fold convolution.  A factor of 0 or less ends the year at nothing.
    """
    factors = 1.0 + np.sort(returns)
    logs = np.log(factors[factors > 0])
    survive = (len(logs) / len(factors)) ** days
    if not np.any(logs):
        value = [float(q > 1 - survive) for q in (0.05, 0.5, 0.95)]
        return *value, 1 - survive
    reach = (abs(logs.mean()) * days + 12 * logs.std() * days ** 0.5 + 4 * np.abs(logs).max())
    step = 2 * reach / GRID
    low = np.floor(logs / step)
    share = logs / step - low
    places = np.concatenate([low, low + 1]).astype(int) % GRID
    single = np.bincount(places, np.concatenate([1 - share, share]), GRID) / len(logs)
    chance = np.fft.fftshift(np.fft.irfft(np.fft.rfft(single) ** days, GRID)).clip(0)
    below = 1 - survive + survive * np.cumsum(chance / chance.sum())
    value = [0.0 if q <= 1 - survive else
             float(np.exp((np.searchsorted(below, q) - GRID // 2) * step)) for q in (0.05, 0.5, 0.95)]
    # Sums that cancel out lie within a few steps of 0; they are no loss.
    return *value, float(below[GRID // 2 - 32])


def wealth_outlook(returns: DataFrame, latest: Column, principal: float = PRINCIPAL,
                   min_rows: int = YEAR) -> DataFrame:
    """Bad, middling and good worth of a stake after a year of returns like those so far.

    One row per ticker with a row on ``latest`` and at least ``min_rows`` rows.  Each day of
    the year repeats one of the ticker's past filled returns, all equally likely.
    """
    past = returns.groupBy("Ticker").agg(
        F.collect_list("Daily_Return_Filled").alias("returns"), F.max("Date").alias("_last")
    ).filter((F.size("returns") >= min_rows) & (F.col("_last") == latest))

    def outcomes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = np.array([year_outcomes(np.asarray(r)) for r in frame["returns"]]).reshape(-1, 4)
            yield pd.DataFrame({
                "Ticker": frame["Ticker"], "Value_P05": found[:, 0] * principal,
                "Value_P50": found[:, 1] * principal, "Value_P95": found[:, 2] * principal,
                "Loss_Chance_Pct": found[:, 3] * 100})

    return past.select("Ticker", "returns").mapInPandas(
        outcomes, "Ticker string, Value_P05 double, Value_P50 double, Value_P95 double, "
                  "Loss_Chance_Pct double")
