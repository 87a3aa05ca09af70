"""Running state of a ticker's series, and extending it with appended days.

The state of a series row is everything the series windows accumulate up to
it: the carried price (last non-null price), the growth factor (running
product of 1 + zero-filled return).  A ticker's last ``window`` rows of state (its
tail) are enough to extend the series with later days: the product continues with
the very same operations and averages find their prices in the tail, so the extended
rows equal a full recomputation bit for bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsight.functions.numeric import safe_divide
from barsight.operators.series import by_ticker, running, with_moving_average

STATE_COLUMNS = ["Date", "Ticker", "Price", "Carried", "Growth", "MA50"]


def series_state(series: DataFrame, window: int = 50) -> DataFrame:
    """Every series row with its running state and full ``window``-row average."""
    w = by_ticker()
    run = running(w)
    state = series.withColumn("Carried", F.last("Price", ignorenulls=True).over(run))
    ret = safe_divide(F.col("Carried"), F.lag("Carried").over(w)) - F.lit(1.0)
    factor = F.lit(1.0) + F.coalesce(ret, F.lit(0.0))
    state = state.withColumn("Growth", F.product(factor).over(run))
    return with_moving_average(state, window=window).select(*STATE_COLUMNS)


def with_tail(state: DataFrame, window: int = 50) -> DataFrame:
    """Add ``_tail``: whether a row is among its ticker's last ``window``.

    It looks ahead in date order, as the state does, so it needs no sort of its own.
    """
    return state.withColumn("_tail", F.lead(F.lit(True), window).over(by_ticker()).isNull())


def extend_state(tail: DataFrame, new_series: DataFrame, window: int = 50) -> DataFrame:
    """State rows for series rows dated after each ticker's tail; only new rows returned.

    The tail's newest row seeds the carried price and the growth product; its older
    rows supply the prices that new averages still hold.  A ticker without a tail starts from nothing, as a new series does.
    """
    w = by_ticker()
    run = running(w)
    newest = F.row_number().over(Window.partitionBy("Ticker").orderBy(F.col("Date").desc()))
    old = tail.withColumn("_seed", newest == 1).withColumn("_new", F.lit(False))
    fresh = new_series.select("Date", "Ticker", "Price", *[
        F.lit(None).cast(t).alias(c) for c, t in (("Carried", "double"), ("Growth", "double"),
                                                  ("MA50", "double"))],
        F.lit(False).alias("_seed"), F.lit(True).alias("_new"))
    both = old.unionByName(fresh)
    seed, new = F.col("_seed"), F.col("_new")
    carried_in = F.when(new, F.col("Price")).when(seed, F.col("Carried"))
    both = both.withColumn("_carried", F.last(carried_in, ignorenulls=True).over(run))
    # Older tail rows keep their stored state; new rows take the continued one.
    both = both.withColumn("Carried", F.when(new, F.col("_carried")).otherwise(F.col("Carried")))
    ret = safe_divide(F.col("Carried"), F.lag("Carried").over(w)) - F.lit(1.0)
    factor = (F.when(new, F.lit(1.0) + F.coalesce(ret, F.lit(0.0)))
              .when(seed, F.col("Growth")).otherwise(F.lit(1.0)))
    both = both.withColumn("_growth", F.product(factor).over(run))
    both = with_moving_average(both, window=window).withColumn("Growth", F.col("_growth"))
    return both.filter(new).select(*STATE_COLUMNS)
