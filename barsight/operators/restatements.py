"""Which published trend labels would read differently today.

A day's run knows only the bars that had landed by then.  A bar that lands or is corrected
later can change the labels of up to 50 of its ticker's days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsight.functions.labels import classify_trend
from barsight.operators.series import price_series
from barsight.operators.signals import ma_distance

WINDOW = 50
SIDES = ("Published", "Final")


def _window(prices: np.ndarray) -> tuple[float, float]:
    """The newest price and the mean of a full window, added up from the oldest price on."""
    full = len(prices) == WINDOW and not np.isnan(prices).any()
    return prices[-1], sum(prices.tolist()) / WINDOW if full else np.nan


def restated_days(date: np.ndarray, known: np.ndarray, price: np.ndarray) -> list[tuple]:
    """(day, was there, price, mean, final price, final mean) of days with later landings.

    Takes one ticker's landed values ordered by ``date`` and by ``known``, the first day
    whose run knows them.  All are day numbers.
    """
    last = np.flatnonzero(np.append(date[1:] != date[:-1], True))
    final, out = price[last], []
    # The newest run that misses something about each day.
    missed = known[last] - 1
    for k, at in enumerate(last.tolist()):
        day, low = date[at], max(k + 1 - WINDOW, 0)
        if missed[low:k + 1].max() < day:
            continue
        # Go back until the run's own 50 days are found; some of the latest may be missing.
        reach = 2 * WINDOW
        while True:
            start = max(at + 1 - reach, 0)
            seen = start + np.flatnonzero(known[start:at + 1] <= day)
            seen = seen[np.append(np.diff(date[seen]) != 0, True)[:len(seen)]]
            if len(seen) >= WINDOW or start == 0:
                break
            reach *= 2
        there = bool(len(seen)) and date[seen[-1]] == day
        before = _window(price[seen[-WINDOW:]]) if there else (np.nan, np.nan)
        out.append((day, there, *before, *_window(final[low:k + 1])))
    return out


def signal_restatements(landings: DataFrame, delay_days: int = 2) -> DataFrame:
    """Rows of the trend history whose label was published differently, or not at all.

    The run for a date knows the landings with a trade date up to it that landed before
    midnight UTC ``delay_days`` later.  Copies collapse before the shuffle, and only tickers
    with late landings are looked at day by day.
    """
    landed = F.floor(F.unix_seconds("loaded_at") / 86400).cast("int")
    known = F.greatest(landed + 1 - delay_days, F.unix_date("trade_date"))
    # One price for each time at which a run could first see it.
    values = price_series(landings.withColumn("ticker", F.struct("ticker", known.alias("known")))
                          ).select("Ticker.ticker", "Ticker.known", F.unix_date("Date").alias("date"),
                                   "Price")
    late = F.max(F.col("known") > F.col("date")).over(Window.partitionBy("ticker"))

    def restated(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["date", "known"])
        found = restated_days(*[rows[c].to_numpy() for c in ("date", "known", "Price")])
        out = pd.DataFrame(found, columns=["day", "there", "p0", "m0", "p1", "m1"])
        return out.assign(Ticker=rows["ticker"].iloc[0])[["Ticker", *out.columns]]

    days = values.withColumn("_late", late).filter("_late").drop("_late").groupBy(
        "ticker").applyInPandas(restated, "Ticker string, day int, there boolean, p0 double, "
                                          "m0 double, p1 double, m1 double")
    for k, side in enumerate(SIDES):
        price, mean = (F.when(~F.isnan(f"{c}{k}"), F.col(f"{c}{k}")) for c in "pm")
        days = days.withColumns({f"p{k}": price, f"m{k}": mean}).withColumn(
            f"{side}_Diff_Pct", ma_distance(f"p{k}", f"m{k}"))
        days = days.withColumn(f"{side}_Trend", classify_trend(f"{side}_Diff_Pct"))
    published = F.when(F.col("there"), F.col("Published_Trend"))
    return days.withColumn("Published_Trend", published).filter(
        ~F.col("there") | ~F.col("Published_Trend").eqNullSafe(F.col("Final_Trend"))).select(
        "Ticker", F.date_from_unix_date("day").alias("Date"), "Published_Trend", "Final_Trend",
        "Published_Diff_Pct", "Final_Diff_Pct")
