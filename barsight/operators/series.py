"""The clean price series and the per-ticker window steps built on it.

``price_series`` collapses landed bars to one row per (ticker, trade date):
the latest-loaded row wins, ties go to the larger price with nulls lowest.
Repeated and re-landed rows, and a ticker landed once per sector, all collapse
here.  The collapse is a hash aggregate with a map-side partial step, so a
group of copies however large shrinks to one row before it is shuffled.

All series windows share one specification (``by_ticker``): partitioned by
ticker, ordered by date.  Spark plans them over a single exchange and sort.
A ticker holds at most one row per trading day, so a window partition is
bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsight.functions.numeric import nan_to_null, safe_divide
from barsight.sources.staging import stage

PRICE_CANDIDATES = ("close", "adj_close")
# Trading days of four centuries.
CALENDAR_DAYS = 100_000


def resolve_price_column(bars: DataFrame, preferred: str | None = None) -> str:
    """Pick the price column of a landed table: close, else adj_close.

    The choice is made once per table from its columns; a table with neither
    is an error that lists the columns present.
    """
    candidates = (preferred,) if preferred else PRICE_CANDIDATES
    for name in candidates:
        if name in bars.columns:
            return name
    raise ValueError(
        f"no price column among {list(candidates)}; columns present: {bars.columns}")


def by_ticker() -> Window:
    return Window.partitionBy("Ticker").orderBy("Date")


def running(window: Window | None = None) -> Window:
    return (window or by_ticker()).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _winning_row(bars: DataFrame, price_col: str) -> Column:
    """The latest-loaded row of a group, ties to the larger figures, nulls lowest."""
    others = [c for c in PRICE_CANDIDATES if c != price_col and c in bars.columns]
    fields = [F.col("loaded_at").alias("loaded_at"), nan_to_null(price_col).alias("price")]
    fields += [nan_to_null(c).alias(c) for c in others]
    if "volume" in bars.columns:
        fields.append(F.col("volume").alias("volume"))
    return F.max(F.struct(*fields))


def price_series(bars: DataFrame, price_col: str | None = None,
                 with_sectors: bool = False) -> DataFrame:
    """One price per ticker and trading day.

    Columns: Date, Ticker, Price (NaN as null, null kept), Adj_Close, Volume
    taken from the winning row, and Rows, the number of landed rows behind it.
    With ``with_sectors`` an array of the distinct sector texts seen on that
    ticker and day is added as Sectors.
    """
    price_col = resolve_price_column(bars, price_col)
    aggs = [_winning_row(bars, price_col).alias("_win"), F.count(F.lit(1)).alias("Rows")]
    if with_sectors:
        aggs.append(F.collect_set("sector").alias("Sectors"))
    grouped = bars.groupBy(F.col("ticker").alias("Ticker"),
                           F.col("trade_date").alias("Date")).agg(*aggs)
    adj = F.col("_win.price") if price_col == "adj_close" else F.col("_win.adj_close")
    cols = [F.col("Date"), F.col("Ticker"), F.col("_win.price").alias("Price"),
            (adj if "adj_close" in bars.columns else F.lit(None).cast("double")).alias("Adj_Close"),
            (F.col("_win.volume") if "volume" in bars.columns
             else F.lit(None).cast("long")).alias("Volume"),
            F.col("Rows")]
    if with_sectors:
        cols.append(F.col("Sectors"))
    return grouped.select(*cols)


def raw_and_adjusted(bars: DataFrame) -> DataFrame:
    """Date, Ticker, Price and Adjusted: the close series and the adjusted-close series.

    Each price comes from the row that wins in its own series, and both from one pass.
    """
    return bars.groupBy(F.col("ticker").alias("Ticker"), F.col("trade_date").alias("Date")).agg(
        _winning_row(bars, "close").alias("_raw"),
        _winning_row(bars, "adj_close").alias("_adjusted")).select(
        "Date", "Ticker", F.col("_raw.price").alias("Price"),
        F.col("_adjusted.price").alias("Adjusted"))


def with_returns(series: DataFrame, price: str = "Price", fill_value: float | None = 0.0,
                 return_col: str = "Daily_Return",
                 filled_col: str | None = "Daily_Return_Filled") -> DataFrame:
    """Add the daily return of each series row.

    Return = price / previous row's price - 1, where a null price is first
    replaced by the ticker's last earlier non-null price.  It is null on a
    ticker's first row, while no price has been seen, and after a zero price.
    With ``filled_col`` a copy with nulls replaced by ``fill_value`` is added.
    """
    w = by_ticker()
    carried = F.last(price, ignorenulls=True).over(running(w))
    out = (series.withColumn("_carried", carried)
           .withColumn(return_col,
                       safe_divide(F.col("_carried"), F.lag("_carried").over(w)) - F.lit(1.0))
           .drop("_carried"))
    if filled_col:
        out = out.withColumn(filled_col, F.coalesce(F.col(return_col), F.lit(fill_value)))
    return out


def with_moving_average(frame: DataFrame, price: str = "Price", window: int = 50,
                        partial: bool = False, name: str = "MA50") -> DataFrame:
    """Add the trailing mean over this row and the ``window - 1`` rows before it.

    Full form: null unless the frame holds ``window`` non-null prices.
    Partial form: mean of the non-null prices present, from a ticker's first row.

    Each mean is taken over its own frame, so an extreme price affects only the rows
    whose frame holds it.
    """
    frame_rows = by_ticker().rowsBetween(1 - window, Window.currentRow)
    mean = F.avg(price).over(frame_rows)
    full = F.count(price).over(frame_rows) == window
    return frame.withColumn(name, mean if partial else F.when(full, mean))


def join_calendar(frame: DataFrame, days: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``frame`` on Date with a table of at most one row for each trading day.

    A shuffle by date would send all tickers of a day to one task.  The days are counted
    first and broadcast; only a table of more than ``CALENDAR_DAYS`` is shuffled.
    """
    days = stage(days, "calendar")
    return frame.join(F.broadcast(days) if days.count() <= CALENDAR_DAYS else days, "Date", how)


def latest_date(bars: DataFrame, date_col: str = "trade_date") -> Column:
    """The largest trade date of a table, as a scalar subquery column."""
    return bars.select(F.max(date_col)).scalar()


def on_latest_date(frame: DataFrame, bars: DataFrame, date_col: str = "Date",
                   bars_date_col: str = "trade_date") -> DataFrame:
    """Rows of ``frame`` dated on the global latest date of ``bars``.

    Tickers whose last row is earlier (stale, delisted) drop out.
    """
    return frame.filter(F.col(date_col) == latest_date(bars, bars_date_col))
