"""Forecast each ticker's volatility over the next month from the past of all tickers.

The calendar is cut into months of 21 trading days, counted back from the forecast's date,
and each ticker's returns are summed up by month.  A linear model then learns how a month's
volatility follows from that of the three months, the year and all the time before it.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsight.operators.risk import TRADING_DAYS
from barsight.operators.series import join_calendar

MONTH = 21
YEAR = 252
MIN_RETURNS = 10


def _volatility(n: Column, total: Column, squares: Column) -> Column:
    """Annual volatility in percent from the count, sum and sum of squares of returns."""
    variance = F.when(n > 1, F.greatest(squares - total * total / n, F.lit(0.0)) / (n - 1))
    return F.sqrt(variance) * (math.sqrt(TRADING_DAYS) * 100)


def fitted(pairs: DataFrame, target: str, inputs: list[str]) -> list[float] | None:
    """Intercept and slopes of a least-squares fit; only sums reach the driver.

    None when there are fewer than 100 complete rows to learn from.
    """
    terms = [F.lit(1.0), *map(F.col, inputs), F.col(target)]
    size = len(terms)
    sums = pairs.dropna(subset=[target, *inputs]).agg(
        *[F.sum(terms[i] * terms[j]) for i in range(size) for j in range(size)]).first()
    if not sums[0] or sums[0] < 100:
        return None
    products = np.array(sums, float).reshape(size, size)
    ridge = np.diag([0.0] + [1e-6 * sums[0]] * len(inputs))
    return np.linalg.solve(products[:-1, :-1] + ridge, products[:-1, -1]).tolist()


def volatility_forecast(returns: DataFrame, as_of: dt.date) -> DataFrame:
    """Trailing, actual and forecast volatility around ``as_of``, in annual percent.

    ``returns`` holds (Ticker, Date, Daily_Return), null where a row has no return.  One row
    per ticker with a row on ``as_of`` and at least 252 up to it.  Actual_Pct is null with
    fewer than 10 returns in the month after.  Nothing after ``as_of`` enters Forecast_Pct.
    Where too little is known for a model, the trailing volatility is the forecast.
    """
    days = returns.select("Date").distinct()
    past = F.col("Date") <= F.lit(as_of)
    place = F.row_number().over(Window.partitionBy(past).orderBy(
        F.when(past, -F.unix_date("Date")).otherwise(F.unix_date("Date")))) - 1
    # Month 0 follows as_of, month 1 ends on it.
    months = days.withColumn("_month", F.floor(place / MONTH).cast("int") + past.cast("int")).filter(
        past | (F.col("_month") == 0))
    value = F.col("Daily_Return")
    newest = F.row_number().over(Window.partitionBy("Ticker", past).orderBy(F.desc("Date")))
    rows = join_calendar(returns.select("Ticker", "Date", "Daily_Return"), months).withColumn(
        "_newest", newest)
    in_year = past & (F.col("_newest") <= YEAR)
    monthly = rows.groupBy("Ticker", "_month").agg(
        F.count(value).alias("n"), F.sum(value).alias("s"), F.sum(value * value).alias("q"))
    trailing = rows.filter(in_year).groupBy("Ticker").agg(
        (F.stddev_samp(value) * (math.sqrt(TRADING_DAYS) * 100)).alias("Trailing_Pct"),
        F.max("Date").alias("_last"), F.count(F.lit(1)).alias("_rows")).filter(
        (F.col("_last") == F.lit(as_of)) & (F.col("_rows") == YEAR)).select("Ticker", "Trailing_Pct")

    def over(months_back: int) -> Column:
        span = Window.partitionBy("Ticker").orderBy("_month").rangeBetween(1, months_back)
        return _volatility(*[F.sum(c).over(span) for c in ("n", "s", "q")])

    # Each ticker gets a month 0, so that those without later rows have a forecast too.
    ahead = trailing.select("Ticker", F.lit(0).alias("_month"))
    known = monthly.join(ahead, ["Ticker", "_month"], "full").withColumn(
        "_actual", F.when(F.col("n") >= MIN_RETURNS, _volatility(F.col("n"), F.col("s"), F.col("q"))))
    spans = {"_quarter": 3, "_year": 12, "_ever": Window.unboundedFollowing}
    known = known.withColumns({name: over(months_back) for name, months_back in spans.items()})
    model = fitted(known.filter("_month > 0"), "_actual", list(spans))
    estimate = F.lit(None).cast("double") if model is None else sum(
        (slope * F.col(name) for slope, name in zip(model[1:], spans)), F.lit(model[0]))
    return trailing.join(known.filter("_month = 0"), "Ticker").select(
        "Ticker", "Trailing_Pct", F.col("_actual").alias("Actual_Pct"),
        F.greatest(F.coalesce(estimate, "Trailing_Pct", F.lit(0.0)), F.lit(0.0)).alias(
            "Forecast_Pct"))
