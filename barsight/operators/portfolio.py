"""The mix of tickers that would have fluctuated least.

The covariances of all pairs are never formed.  Each pass over the tickers finds those
that vary least with the mix so far; the driver then weighs them against the tickers in
use, of which an optimal mix needs no more than there are days.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsight.operators.risk import TRADING_DAYS
from barsight.sources.staging import stage

# Tickers brought in by one pass, and how near a mix must come: no ticker's covariance with
# it may lie below this share of its variance.
NEW_TICKERS = 64
CLOSE_ENOUGH = 0.995


def least_variance(cov: np.ndarray) -> np.ndarray:
    """Weights of 0 or more that sum to 1 and have the least variance.

    Solves the same problem without the sum, which only scales the weights: tickers enter
    one at a time, and leave when their weight would fall below 0.
    """
    scale = np.trace(cov) / len(cov) or 1.0
    gram = cov / scale + 1.0 + np.eye(len(cov)) * 1e-10
    weights, used = np.zeros(len(cov)), np.zeros(len(cov), bool)
    for _ in range(20 * len(cov)):
        slope = np.where(used, -np.inf, 1.0 - gram @ weights)
        best = int(slope.argmax())
        if slope[best] <= 1e-9:
            break
        used[best] = True
        while used.any():
            at = np.flatnonzero(used)
            aim, now = np.linalg.solve(gram[np.ix_(at, at)], np.ones(len(at))), weights[at]
            falls = aim <= 0
            if not falls.any():
                weights[at] = aim
                break
            steps = np.full(len(at), np.inf)
            steps[falls] = now[falls] / (now[falls] - aim[falls])
            weights[at] = now + steps.min() * (aim - now)
            gone = at[steps <= steps.min()]
            weights[gone], used[gone] = 0.0, False
    return weights / weights.sum()


def minimum_risk_portfolio(returns: DataFrame, calendar: DataFrame) -> DataFrame:
    """Ticker, Weight and the mix's annual volatility in percent.

    ``returns`` holds (Ticker, Date, Daily_Return_Filled) of the tickers to choose from, and
    ``calendar`` the distinct dates that count, at most a few thousand; a ticker's return is
    0 on dates that it lacks.  No tickers or fewer than two dates give no rows.
    """
    spark = returns.sparkSession
    result = "Ticker string, Weight double, Portfolio_Volatility_Pct double"
    days = calendar.count()
    if days < 2:
        return spark.createDataFrame([], result)
    dates = pd.Index(sorted(r[0] for r in calendar.select("Date").collect()))

    def dense(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = np.zeros((len(frame), days))
            for row, on, values in zip(rows, frame["dates"], frame["values"]):
                row[dates.get_indexer(on)] = values
            yield pd.DataFrame({"Ticker": frame["Ticker"], "returns": list(rows)})

    counted = returns.join(F.broadcast(calendar.select("Date")), "Date", "left_semi")
    vectors = stage(counted.groupBy("Ticker").agg(
        F.collect_list(F.struct("Date", "Daily_Return_Filled")).alias("_rows")).select(
        "Ticker", F.col("_rows.Date").alias("dates"), F.col("_rows.Daily_Return_Filled").alias(
            "values")).mapInPandas(dense, "Ticker string, returns array<double>"), "return-vectors")

    def lowest(mix: np.ndarray | None) -> list:
        """The tickers that vary least with ``mix``, or at all while there is none."""
        def covariances(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                rows = np.stack(frame["returns"]) if len(frame) else np.zeros((0, days))
                with_mix = rows.var(1, ddof=1) if mix is None else rows @ mix / (days - 1)
                yield frame.assign(cov=with_mix)

        return vectors.mapInPandas(
            covariances, "Ticker string, returns array<double>, cov double").orderBy(
            "cov", "Ticker").limit(NEW_TICKERS).collect()

    names: list[str] = []
    rows, weights, variance, mix = np.zeros((0, days)), np.zeros(0), 0.0, None
    while True:
        found = lowest(mix)
        new = [r for r in found if r["Ticker"] not in names]
        if not new or mix is not None and found[0]["cov"] >= CLOSE_ENOUGH * variance - 1e-15:
            break
        names += [r["Ticker"] for r in new]
        rows = np.vstack([rows, [r["returns"] for r in new]])
        weights = least_variance(np.atleast_2d(np.cov(rows)))
        kept = weights > 0
        names, rows, weights = [n for n, k in zip(names, kept) if k], rows[kept], weights[kept]
        mix = weights @ rows
        mix = mix - mix.mean()
        variance = mix @ mix / (days - 1)
    risk = float(np.sqrt(variance * TRADING_DAYS) * 100)
    return spark.createDataFrame([(n, float(w), risk) for n, w in zip(names, weights)], result)
