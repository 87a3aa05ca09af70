"""Jobs over the clean price series: the series itself, returns, averages, pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsight.functions.numeric import nan_to_null
from barsight.jobs import common
from barsight.operators import correlation as corr
from barsight.operators import quality
from barsight.operators.series import on_latest_date, with_moving_average
from barsight.sources import csv_files, tables

# One price per (ticker, trade_date): latest-loaded row, then larger price,
# NaN read as null and nulls lowest.  ``bars`` is the source relation and
# ``price`` the landed price column; the other price column rides along.
def series_sql(bars: str = "daily_bars", price: str = "close") -> str:
    other = "adj_close" if price == "close" else "close"
    return f"""
series AS (
  SELECT trade_date AS "Date", ticker AS Ticker, px AS Price,
         {'ox' if price == 'close' else 'px'} AS Adj_Close, volume AS Volume, n AS "Rows"
  FROM (
    SELECT trade_date, ticker, volume,
           CASE WHEN isnan({price}) THEN NULL ELSE {price} END AS px,
           CASE WHEN isnan({other}) THEN NULL ELSE {other} END AS ox,
           count(*) OVER (PARTITION BY ticker, trade_date) AS n,
           row_number() OVER (
             PARTITION BY ticker, trade_date
             ORDER BY loaded_at DESC,
                      CASE WHEN isnan({price}) THEN NULL ELSE {price} END DESC NULLS LAST,
                      CASE WHEN isnan({other}) THEN NULL ELSE {other} END DESC NULLS LAST,
                      volume DESC NULLS LAST) AS rn
    FROM {bars})
  WHERE rn = 1)"""


SERIES_SQL = series_sql()

# Daily returns on the series: prices carried forward over nulls, null after
# a zero price, and the zero-filled copy.
RETURNS_TAIL_SQL = """,
carried AS (
  SELECT *, last_value(Price IGNORE NULLS) OVER (
              PARTITION BY Ticker ORDER BY "Date"
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cp
  FROM series),
returns AS (
  SELECT "Date", Ticker, Price, Adj_Close, Volume, "Rows",
         cp / NULLIF(lag(cp) OVER (PARTITION BY Ticker ORDER BY "Date"), 0) - 1 AS Daily_Return,
         coalesce(cp / NULLIF(lag(cp) OVER (PARTITION BY Ticker ORDER BY "Date"), 0) - 1, 0.0)
           AS Daily_Return_Filled
  FROM carried)"""


def returns_sql(bars: str = "daily_bars", price: str = "close") -> str:
    return series_sql(bars, price) + RETURNS_TAIL_SQL


RETURNS_SQL = returns_sql()

PRICE_SERIES_SQL = "WITH " + SERIES_SQL + """
SELECT "Date", Ticker, Price, Adj_Close, Volume, "Rows" FROM series"""

DAILY_RETURNS_SQL = "WITH " + RETURNS_SQL + """
SELECT "Date", Ticker, Price, Daily_Return, Daily_Return_Filled FROM returns"""

LATEST_PRICES_SQL = "WITH " + SERIES_SQL + """
SELECT "Date", Ticker, Price FROM series
WHERE "Date" = (SELECT max(trade_date) FROM daily_bars)"""

LATEST_TRADING_DATE_SQL = """
SELECT max(trade_date) AS Latest_Date, count(DISTINCT ticker) AS Tickers, count(*) AS "Rows"
FROM daily_bars WHERE trade_date = (SELECT max(trade_date) FROM daily_bars)"""

MOVING_AVERAGE_SQL = "WITH " + SERIES_SQL + """
SELECT "Date", Ticker, Price,
       CASE WHEN count(Price) OVER w = 50 THEN avg(Price) OVER w END AS MA50
FROM series
WINDOW w AS (PARTITION BY Ticker ORDER BY "Date" ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)"""

MOVING_AVERAGE_PARTIAL_SQL = "WITH " + SERIES_SQL + """
SELECT "Date", Ticker, Price, avg(Price) OVER w AS MA50
FROM series
WINDOW w AS (PARTITION BY Ticker ORDER BY "Date" ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)"""

COMPLETE_DATES_SQL = "WITH " + RETURNS_SQL + """
SELECT "Date", count(*) AS Tickers FROM returns WHERE Daily_Return IS NOT NULL
GROUP BY "Date" HAVING count(*) = (SELECT count(DISTINCT ticker) FROM daily_bars)"""


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean price panel: one price per ticker and trading day, with the landed row count."""
    return common.series(spark, data_dir)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily return of every series row, raw and zero-filled."""
    return common.returns(spark, data_dir).select(
        "Date", "Ticker", "Price", "Daily_Return", "Daily_Return_Filled")


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker's price on the table's latest trading date."""
    bars = common.bars(spark, data_dir)
    return on_latest_date(common.series(spark, data_dir), bars).select("Date", "Ticker", "Price")


def latest_trading_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest trading date and how many tickers and rows land on it."""
    return quality.latest_trading_date(common.bars(spark, data_dir))


def moving_average(spark: SparkSession, data_dir: str, window: int = 50) -> DataFrame:
    """Trailing ``window``-row average, null until the frame is full of prices."""
    return with_moving_average(common.series(spark, data_dir), "Price", window).select(
        "Date", "Ticker", "Price", "MA50")


def moving_average_partial(spark: SparkSession, data_dir: str, window: int = 50) -> DataFrame:
    """Trailing average over up to ``window`` rows, defined from a ticker's first row."""
    return with_moving_average(common.series(spark, data_dir), "Price", window,
                               partial=True).select("Date", "Ticker", "Price", "MA50")


def complete_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading dates on which every ticker of the table has a daily return."""
    bars = common.bars(spark, data_dir)
    total = bars.select(F.count_distinct("ticker")).scalar()
    return corr.complete_dates(common.returns(spark, data_dir), total)


def pivot_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-by-ticker grid of filled daily returns; a repeated ticker and date is an error."""
    return corr.wide_returns(common.returns(spark, data_dir), "Daily_Return_Filled", "error")


def pivot_returns_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-by-ticker grid of daily returns with repeated entries averaged."""
    return corr.wide_returns(common.returns(spark, data_dir), "Daily_Return", "mean")


def prices_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed bars as the exchanged price file and load it back with declared types."""
    path = f"{common.fresh_dir(spark, 'prices_csv_roundtrip')}/stock_prices.csv"
    bars = common.bars(spark, data_dir)
    if not csv_files.write_price_csv(bars, path):
        return _price_columns(bars)
    return _price_columns(csv_files.read_price_csv(spark, path))


def _price_columns(bars: DataFrame) -> DataFrame:
    return bars.select(F.col("trade_date").alias("Date"), F.col("ticker").alias("Ticker"),
                       F.col("sector").alias("Sector"), nan_to_null("close").alias("Close"),
                       nan_to_null("adj_close").alias("Adj_Close"), F.col("volume").alias("Volume"))


def price_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` landed rows in a fixed order, to check a load by eye."""
    keys = ["ticker", "trade_date", "sector", "loaded_at", "close", "adj_close", "volume"]
    bars = common.bars(spark, data_dir).withColumns(
        {c: nan_to_null(c) for c in ("close", "adj_close")})
    order = [F.asc_nulls_last(c) for c in keys]
    first = bars.orderBy(*order).limit(n)
    return first.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("Position"),
        F.col("trade_date").alias("Date"), F.col("ticker").alias("Ticker"),
        F.col("sector").alias("Sector"), F.col("close").alias("Close"),
        F.col("adj_close").alias("Adj_Close"), F.col("volume").alias("Volume"))


def retag_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per ticker and day under each sector that the basket lists for the ticker now."""
    bars = _latest_bars(common.bars(spark, data_dir))
    listed = tables.basket(spark, data_dir).select(
        F.col("ticker").alias("Ticker"), F.col("sector").alias("Sector")).distinct()
    return bars.join(listed, "Ticker").select(
        "Date", "Ticker", "Sector", "Close", "Adj_Close", "Volume")


def _latest_bars(bars: DataFrame) -> DataFrame:
    """The winning row of each ticker and day: latest landed, then the larger figures."""
    won = F.max(F.struct("loaded_at", nan_to_null("close").alias("Close"),
                         nan_to_null("adj_close").alias("Adj_Close"),
                         F.col("volume").alias("Volume"))).alias("won")
    return bars.groupBy(F.col("ticker").alias("Ticker"), F.col("trade_date").alias("Date")).agg(
        won).select("Ticker", "Date", "won.Close", "won.Adj_Close", "won.Volume")


def split_events(spark: SparkSession, data_dir: str, min_ratio: float = 1.5) -> DataFrame:
    """Days on which the raw price jumps and the adjusted price does not: likely splits."""
    usable = lambda c: (F.col(c) > 0) & (F.col(c) < float("inf"))
    bars = _latest_bars(common.bars(spark, data_dir)).filter(usable("Close") & usable("Adj_Close"))
    factor, before = F.col("Close") / F.col("Adj_Close"), Window.partitionBy("Ticker").orderBy("Date")
    return (bars.select("Ticker", "Date", F.lag("Date").over(before).alias("Previous_Date"),
                        F.lag("Close").over(before).alias("Close_Before"), "Close",
                        (F.lag(factor).over(before) / factor).alias("Ratio"))
            .filter((F.col("Ratio") >= min_ratio) | (F.col("Ratio") <= 1 / min_ratio)))
