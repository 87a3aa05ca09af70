"""Moving-average trend signals.

Distance from the 50-row average is computed on every series row and labelled
by ``classify_trend``; the latest snapshot keeps the rows on the table's
latest date.  The batch form needs a full 50-row frame and has a Neutral
class; the notebook form averages whatever rows are present, rounds half away
from zero and has no Neutral class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsight.functions.labels import classify_trend, is_bullish
from barsight.functions.numeric import round_half_even, rounder, safe_divide
from barsight.operators.ingest import bar_upsert, valid_updates
from barsight.operators.series import (by_ticker, on_latest_date, price_series, with_moving_average,
                                       with_returns)


def ma_distance(price: str = "Price", ma: str = "MA50", rounding: str = "half_even"):
    """(price - average) / average x 100, rounded to 2 decimals; null on a zero average."""
    return rounder(rounding)(safe_divide(F.col(price) - F.col(ma), F.col(ma)) * F.lit(100.0), 2)


def with_trend(series: DataFrame, window: int = 50, partial: bool = False,
               rounding: str = "half_even", neutral: bool = True) -> DataFrame:
    """Add MA50, MA_Diff_Pct and Trend to every series row."""
    return (with_moving_average(series, "Price", window, partial)
            .withColumn("MA_Diff_Pct", ma_distance("Price", "MA50", rounding))
            .withColumn("Trend", classify_trend("MA_Diff_Pct", neutral=neutral)))


def trend_history(series: DataFrame, window: int = 50) -> DataFrame:
    """Distance and trend label of every ticker on every trading day (batch rules)."""
    return with_trend(series, window).select("Date", "Ticker", "Price", "MA50",
                                             "MA_Diff_Pct", "Trend")


def latest_signals(series: DataFrame, bars: DataFrame, window: int = 50,
                   partial: bool = False, rounding: str = "half_even",
                   neutral: bool = True) -> DataFrame:
    """Signals of every ticker trading on the latest date of ``bars``.

    The distance and label are computed after the snapshot filter, on the
    surviving rows only; the average itself needs the history below it.
    """
    ma = with_moving_average(series, "Price", window, partial)
    snap = on_latest_date(ma, bars)
    return (snap.withColumn("MA_Diff_Pct", ma_distance("Price", "MA50", rounding))
            .withColumn("Trend", classify_trend("MA_Diff_Pct", neutral=neutral))
            .select("Ticker", "Price", "MA50", "MA_Diff_Pct", "Trend"))


def crossovers(history: DataFrame) -> DataFrame:
    """Rows where the price crosses its average between consecutive series rows.

    'up': previous distance <= 0 and current > 0; 'down': previous >= 0 and
    current < 0.  Both distances must be non-null.
    """
    prev = F.lag("MA_Diff_Pct").over(by_ticker())
    cur = F.col("MA_Diff_Pct")
    with_prev = history.withColumn("_prev", prev)
    direction = (F.when((F.col("_prev") <= 0) & (cur > 0), "up")
                 .when((F.col("_prev") >= 0) & (cur < 0), "down"))
    return (with_prev.withColumn("Direction", direction)
            .filter(F.col("_prev").isNotNull() & cur.isNotNull() & F.col("Direction").isNotNull())
            .select("Date", "Ticker", "Direction", "Price", "MA50", "MA_Diff_Pct"))


def last_series_rows(series: DataFrame, window: int = 50) -> DataFrame:
    """Each ticker's newest series row with its full moving average: Ticker, Date, Price, MA50.

    It depends on the ticker's own rows only, so it can be kept per ticker as
    bars arrive; ``signals_from_last_rows`` turns it into the latest signals.
    """
    with_ma = with_moving_average(series, "Price", window)
    newest = with_ma.groupBy("Ticker").agg(
        F.max_by(F.struct("Date", "Price", "MA50"), "Date").alias("_row"))
    return newest.select("Ticker", "_row.Date", "_row.Price", "_row.MA50")


def signals_from_last_rows(last_rows: DataFrame) -> DataFrame:
    """Latest signals from per-ticker newest rows: tickers whose newest row is on the latest date."""
    latest = last_rows.select(F.max("Date")).scalar()
    snap = last_rows.filter(F.col("Date") == latest)
    return (snap.withColumn("MA_Diff_Pct", ma_distance())
            .withColumn("Trend", classify_trend("MA_Diff_Pct"))
            .select("Ticker", "Price", "MA50", "MA_Diff_Pct", "Trend"))


def changed_signals(bars: DataFrame, updates: DataFrame, window: int = 50) -> DataFrame:
    """Tickers whose latest trend label the update loads change, bring in or remove.

    Only tickers with valid update rows are merged and computed anew.  The others can
    only drop out, and only when the loads move the latest date, so their old signals are
    computed in that case alone.
    """
    loaded = valid_updates(updates)
    touched = loaded.select("ticker").distinct()
    before, arrived = (t.select(F.max("trade_date")).first()[0] for t in (bars, loaded))
    latest = max((d for d in (before, arrived) if d is not None), default=None)
    mine = bars.join(touched, "ticker", "left_semi")
    merged = bar_upsert(mine, updates)

    def labelled(table: DataFrame, date, prefix: str) -> DataFrame:
        rows = with_moving_average(price_series(table), window=window).filter(
            F.col("Date") == F.lit(date).cast("date"))
        return rows.withColumn("_diff", ma_distance()).select(
            "Ticker", classify_trend("_diff").alias(f"{prefix}_Trend"),
            F.col("_diff").alias(f"{prefix}_Diff_Pct"))

    old = labelled(mine if latest == before else bars, before, "Old")
    both = old.join(labelled(merged, latest, "New"), "Ticker", "full")
    change = (F.when(F.col("Old_Trend").isNull(), "new").when(F.col("New_Trend").isNull(), "gone")
              .when(F.col("Old_Trend") != F.col("New_Trend"), "changed"))
    return both.withColumn("Change", change).filter("Change IS NOT NULL").select(
        "Ticker", "Change", "Old_Trend", "New_Trend", "Old_Diff_Pct", "New_Diff_Pct")


def backtest(series: DataFrame, window: int = 50, principal: float = 100000.0) -> DataFrame:
    """A stake that is in a ticker only while its trend is bullish, against one that stays in.

    ``series`` holds (Date, Ticker, Price, Adjusted).  The trend comes from Price and the
    return from Adjusted, so a split is no loss.  The trend of the row before decides
    whether a row is held: a day's own price never does, and the first row is not held.
    """
    row = by_ticker()
    held = F.coalesce(is_bullish(F.lag("Trend").over(row)), F.lit(False))
    daily = (with_returns(with_trend(series, window), price="Adjusted").withColumn("_held", held)
             .withColumn("_entry", F.col("_held") & ~F.lag("_held", 1, False).over(row)))
    factor = F.lit(1.0) + F.col("Daily_Return_Filled")
    worth = lambda f: round_half_even(F.coalesce(F.product(f), F.lit(1.0)) * principal, 0)
    return daily.groupBy("Ticker").agg(
        worth(F.when(F.col("_held"), factor)).alias("Signal_Value"), worth(factor).alias("Hold_Value"),
        F.count(F.lit(1)).alias("Days"), F.count_if("_held").alias("Days_Held"),
        F.count_if("_entry").alias("Entries"))
