"""Annualised risk and return per ticker, and comparison with sector baselines.

Risk is aggregated per ticker right after the series windows, which already
partitioned the data by ticker, so the aggregate adds no shuffle.  Each
ticker's sectors come from a keys-only distinct over two columns and are
joined on at the end (both sides hold about one row per ticker): a ticker
landed under two sectors gets one row per sector, both from its single
series.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsight.functions.labels import classify_risk
from barsight.functions.numeric import rounder
from barsight.operators.series import join_calendar
from barsight.sources.staging import stage

TRADING_DAYS = 252


def memberships(bars: DataFrame) -> DataFrame:
    """Distinct (Ticker, Sector) pairs of landed bars.

    A keys-only aggregate with a map-side partial step: repeated rows
    collapse before the shuffle, and the result has about one row per ticker.
    """
    return bars.select(F.col("ticker").alias("Ticker"), F.col("sector").alias("Sector")).distinct()


def risk_profile(returns: DataFrame, membership: DataFrame,
                 return_col: str = "Daily_Return_Filled", periods: int = TRADING_DAYS,
                 rounding: str = "half_even") -> DataFrame:
    """Volatility and mean return per (Ticker, Sector), in annual percent.

    The measures come from the ticker's single series; ``membership`` gives
    the ticker's sectors, so a ticker landed under two sectors gets two equal
    rows.  Volatility_Annual_Pct = sample std x sqrt(periods) x 100 (null
    below two returns); Return_Annual_Pct = mean x periods x 100 (not
    compounded).  Null returns are ignored, so the notebook flavour passes
    unfilled returns.  The per-ticker aggregate reuses the series windows'
    partitioning by ticker.
    """
    rnd = rounder(rounding)
    per_ticker = returns.groupBy("Ticker").agg(
        F.stddev_samp(return_col).alias("_sd"),
        F.avg(return_col).alias("_mean"))
    return per_ticker.join(membership, "Ticker").select(
        "Ticker", "Sector",
        rnd(F.col("_sd") * F.lit(math.sqrt(periods) * 100.0), 2).alias("Volatility_Annual_Pct"),
        rnd(F.col("_mean") * F.lit(float(periods) * 100.0), 2).alias("Return_Annual_Pct"))


def compare_with_baselines(risk: DataFrame, baselines: DataFrame,
                           low: float = 0.8, high: float = 1.2,
                           rounding: str = "half_up") -> DataFrame:
    """Attach each sector's standard volatility, the risk class and the gap.

    Sector names match as exact text; a sector without a baseline keeps a
    null baseline and is classed Standard.  The baseline table has one row
    per sector; adaptive execution broadcasts it at run time when small.
    """
    base = baselines.select(F.col("sector").alias("Sector"),
                            F.col("std_volatility_pct").alias("Std_Volatility_Pct"))
    joined = risk.join(base, "Sector", "left")
    return (joined
            .withColumn("Risk_Comparison",
                        classify_risk("Volatility_Annual_Pct", "Std_Volatility_Pct", low, high))
            .withColumn("Volatility_vs_Std_Pct",
                        rounder(rounding)(F.col("Volatility_Annual_Pct")
                                          - F.col("Std_Volatility_Pct"), 2)))


def _trailing(rows: DataFrame, value_cols: list[str], window: int, name: str,
              measure: Callable) -> DataFrame:
    """Date, Ticker and ``measure`` over each row's trailing ``window`` rows of its ticker.

    ``measure`` takes one array per value column, with a frame of ``window`` values in each
    row, and returns one figure per frame, NaN for none.  Rows before the first full frame
    have none.  Spark's own frames add up all their rows again for every row, one value at a
    time; here a ticker's frames are added up together.
    """
    def run(pdf):
        pdf = pdf.sort_values("Date")
        out = np.full(len(pdf), np.nan)
        # Slices of a ticker's frames keep memory small however long its history is.
        for start in range(0, len(pdf) - window + 1, 4096):
            part = slice(start, start + 4096 + window - 1)
            frames = [sliding_window_view(pdf[c].to_numpy("f8", na_value=np.nan)[part], window)
                      for c in value_cols]
            with np.errstate(all="ignore"):
                found = measure(*frames)
            out[start + window - 1:start + window - 1 + len(found)] = found
        return pd.DataFrame({"Date": pdf["Date"], "Ticker": pdf["Ticker"], name: out})

    figures = rows.select("Date", "Ticker", *value_cols).groupBy("Ticker").applyInPandas(
        run, f"Date date, Ticker string, {name} double")
    return figures.withColumn(name, F.when(~F.isnan(name), F.col(name)))


def rolling_volatility(returns: DataFrame, return_col: str = "Daily_Return_Filled",
                       window: int = TRADING_DAYS, periods: int = TRADING_DAYS) -> DataFrame:
    """Annualised volatility over the trailing ``window`` returns of every series row.

    Sample standard deviation of the last ``window`` non-null returns x
    sqrt(periods) x 100, null until the frame holds ``window`` of them.
    """
    def volatility(frames):
        return np.std(frames, axis=1, ddof=1) * math.sqrt(periods) * 100.0

    return _trailing(returns, [return_col], window, "Volatility_Annual_Pct", volatility)


def market_returns(returns: DataFrame, return_col: str = "Daily_Return_Filled") -> DataFrame:
    """Equal-weight market return per date: the mean return of the tickers trading that day.

    One row per trading day; the per-date mean is a partial aggregate, so a
    day with every ticker on it collapses map-side before the shuffle.
    """
    return returns.groupBy("Date").agg(F.avg(return_col).alias("Market_Return"))


def rolling_beta(returns: DataFrame, market: DataFrame, return_col: str = "Daily_Return_Filled",
                 window: int = TRADING_DAYS) -> DataFrame:
    """Beta of each ticker's returns to the market return over its trailing ``window`` rows.

    Beta = cov(r, m) / var(m) over the last ``window`` series rows (sample
    moments), null until the frame is full or when the market is constant over it.
    ``market`` holds (Date, Market_Return) and is expected to be calendar-sized.
    """
    def beta(r, m):
        moves = m - m.mean(axis=1, keepdims=True)
        spread = (moves * moves).sum(axis=1)
        # Deviations of the market add up to zero, so the returns need no centring.
        beta = (r * moves).sum(axis=1) / spread
        return np.where(spread > 1e-12 * (m * m).mean(axis=1) * (window - 1), beta, np.nan)

    return _trailing(join_calendar(returns, market), [return_col, "Market_Return"], window, "Beta",
                     beta)


def sector_rotation(returns: DataFrame, membership: DataFrame,
                    return_col: str = "Daily_Return_Filled") -> DataFrame:
    """Equal-weight return of each sector per calendar month.

    The sector's daily return is the mean return of its tickers trading that
    day (a ticker in two sectors counts in both); the month return compounds
    those daily returns (a -100% day gives -100%).  One row per (Sector, Month) with Tickers (distinct
    tickers that month), Days (trading days) and Month_Return_Pct.  Both
    steps are keyed aggregates with map-side partial steps, so a large sector
    combines before its shuffle.
    """
    rows = returns.join(membership, "Ticker")
    daily = rows.groupBy("Sector", "Date").agg(F.avg(return_col).alias("_r"))
    monthly = daily.groupBy("Sector", F.trunc("Date", "month").alias("Month")).agg(
        F.count(F.lit(1)).alias("Days"),
        (F.product(F.lit(1.0) + F.col("_r")) - F.lit(1.0)).alias("_g"))
    tickers = rows.groupBy("Sector", F.trunc("Date", "month").alias("Month")).agg(
        F.count_distinct("Ticker").alias("Tickers"))
    return monthly.join(tickers, ["Sector", "Month"]).select(
        "Sector", "Month", F.col("Tickers").cast("long").alias("Tickers"),
        F.col("Days").cast("long").alias("Days"),
        (F.col("_g") * F.lit(100.0)).alias("Month_Return_Pct"))


def return_frontier(risk: DataFrame) -> DataFrame:
    """Rows of (Ticker, Volatility_Annual_Pct, Return_Annual_Pct) that no other row beats.

    A row is beaten by one that is at least as calm and as rewarding and better in one
    of the two.  Rows without finite figures are left out; equal rows stay or go together.

    In order of volatility, a row stays when its return is above all returns before it.
    Each range of volatilities takes its own running maximum; what the ranges before it
    reach comes from one row per range.
    """
    v, r = F.col("Volatility_Annual_Pct"), F.col("Return_Annual_Pct")
    finite = risk.filter((F.abs(v) < float("inf")) & (F.abs(r) < float("inf")))
    best = finite.groupBy(v).agg(F.max(r).alias("Return_Annual_Pct"))
    parts = max(1, risk.sparkSession.sparkContext.defaultParallelism)
    ranged = stage(best.repartitionByRange(parts, "Volatility_Annual_Pct").withColumn(
        "_range", F.spark_partition_id()), "frontier")
    earlier = Window.unboundedPreceding, -1
    ranges = ranged.groupBy("_range").agg(F.max(r).alias("_top")).select(
        "_range", F.max("_top").over(Window.orderBy("_range").rowsBetween(*earlier)).alias("_top"))
    inside = F.max(r).over(Window.partitionBy("_range").orderBy(v).rowsBetween(*earlier))
    kept = ranged.withColumn("_inside", inside).join(F.broadcast(ranges), "_range").filter(
        r > F.coalesce(F.greatest("_inside", "_top"), F.lit(float("-inf"))))
    return finite.join(kept.select(v, r), ["Volatility_Annual_Pct", "Return_Annual_Pct"]).select(
        "Ticker", v, r)


def crash_spillover(returns: DataFrame, drop_pct: float = 2.0,
                    return_col: str = "Daily_Return") -> DataFrame:
    """How every other sector did on the days on which one sector crashed.

    ``returns`` holds (Date, Ticker, Sectors, return_col), with the sectors that a ticker
    was landed under that day.  A sector's return is the mean over its tickers; on a
    crash day it is -drop_pct percent or lower.  Sector days are joined, not tickers, so
    the join grows with sectors and days only.
    """
    daily = stage(returns.filter(F.col(return_col).isNotNull())
                  .select("Date", F.explode("Sectors").alias("Sector"), return_col)
                  .groupBy("Sector", "Date").agg(F.avg(return_col).alias("_r"))
                  .withColumn("_crash", F.col("_r") <= -drop_pct / 100), "sector-days")
    crashes = daily.filter("_crash").select("Date", "Sector")
    others = daily.withColumnRenamed("Sector", "Other_Sector")
    return (crashes.join(others, "Date").filter("Sector <> Other_Sector")
            .groupBy("Sector", "Other_Sector").agg(
                F.count(F.lit(1)).alias("Crash_Days"),
                (F.avg("_r") * 100).alias("Mean_Return_Pct"),
                F.count_if("_crash").alias("Also_Crashed")))
