"""Data-quality reports over the landed bars.

Calendar-based reports (gaps, staleness) number the table's distinct trade
dates once.  The calendar holds one row per trading day, so it stays small
(about 252 rows a year) however many tickers land; adaptive execution broadcasts
it when it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsight.functions.numeric import nan_to_null
from barsight.operators.series import join_calendar


def trading_calendar(bars: DataFrame) -> DataFrame:
    """Distinct trade dates with their 1-based position: Date, Day_No."""
    dates = bars.select(F.col("trade_date").alias("Date")).distinct()
    return dates.withColumn("Day_No", F.row_number().over(Window.orderBy("Date")).cast("long"))


def duplicate_bars(bars: DataFrame) -> DataFrame:
    """(ticker, trade_date) pairs landed more than once, and whether copies disagree."""
    # Equal copies are counted first, so that sectors and closes are told apart in one pass
    # over what remains, without a row for each of the two counts.
    copies = bars.groupBy(F.col("ticker").alias("Ticker"), F.col("trade_date").alias("Date"),
                          "sector", nan_to_null("close").alias("close")).agg(
        F.count(F.lit(1)).alias("_n"))
    grouped = copies.groupBy("Ticker", "Date").agg(
        F.sum("_n").alias("Rows"),
        F.size(F.collect_set("sector")).alias("Sectors"),
        F.size(F.collect_set("close")).alias("_values"),
        F.max(F.col("close").isNull().cast("int")).alias("_missing"))
    closes = (F.col("_values") + F.col("_missing")).cast("long")
    return (grouped.filter(F.col("Rows") > 1)
            .select("Ticker", "Date", "Rows", F.col("Sectors").cast("long").alias("Sectors"),
                    closes.alias("Closes"), (closes > 1).alias("Conflict")))


def price_quality(bars: DataFrame) -> DataFrame:
    """Per-ticker counts of unusable prices and the ticker's date range."""
    return bars.groupBy(F.col("ticker").alias("Ticker")).agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_if(F.col("close").isNull()).alias("Null_Close"),
        F.count_if(F.isnan("close")).alias("NaN_Close"),
        F.count_if(F.col("close") == 0).alias("Zero_Close"),
        F.count_if(F.col("adj_close").isNull()).alias("Null_Adj_Close"),
        F.min("trade_date").alias("First_Date"),
        F.max("trade_date").alias("Last_Date"))


def price_gaps(bars: DataFrame) -> DataFrame:
    """Calendar days missing strictly inside each ticker's history.

    Each ticker's present days are placed on the calendar; consecutive present
    days more than one calendar position apart enclose a run of missing days,
    which is expanded.  Work is proportional to the rows and the gaps, never
    to tickers x calendar.
    """
    cal = trading_calendar(bars)
    present = join_calendar(bars.select(F.col("ticker").alias("Ticker"),
                                        F.col("trade_date").alias("Date")).distinct(), cal)
    w = Window.partitionBy("Ticker").orderBy("Day_No")
    runs = (present.withColumn("_prev", F.lag("Day_No").over(w))
            .filter(F.col("Day_No") - F.col("_prev") > 1)
            .select("Ticker", (F.col("Day_No") - F.col("_prev") - 1).alias("Gap_Days"),
                    F.explode(F.sequence(F.col("_prev") + 1, F.col("Day_No") - 1)).alias("Day_No")))
    return runs.join(cal, "Day_No").select("Ticker", "Date", "Gap_Days")


def stale_tickers(bars: DataFrame) -> DataFrame:
    """Tickers with no row on the latest date, with how many trading days they trail."""
    cal = trading_calendar(bars)
    last = bars.groupBy(F.col("ticker").alias("Ticker")).agg(F.max("trade_date").alias("Last_Date"))
    days = cal.select(F.max("Day_No")).scalar()
    return (last.join(cal.withColumnRenamed("Date", "Last_Date"), "Last_Date")
            .filter(F.col("Day_No") < days)
            .select("Ticker", "Last_Date", (days - F.col("Day_No")).cast("long").alias("Days_Behind")))


def latest_trading_date(bars: DataFrame) -> DataFrame:
    """One row: the latest trade date, distinct tickers on it and rows on it."""
    latest = bars.select(F.max("trade_date")).scalar()
    on_latest = bars.filter(F.col("trade_date") == latest)
    return on_latest.agg(
        F.max("trade_date").alias("Latest_Date"),
        F.count_distinct("ticker").cast("long").alias("Tickers"),
        F.count(F.lit(1)).alias("Rows")).select(
        F.coalesce(F.col("Latest_Date"), latest).alias("Latest_Date"), "Tickers", "Rows")


def sector_baseline_gaps(basket: DataFrame, bars: DataFrame, baselines: DataFrame) -> DataFrame:
    """Sectors in use without a baseline, and baselines no ticker uses."""
    used = (basket.select("sector", "ticker").unionByName(bars.select("sector", "ticker"))
            .groupBy(F.col("sector").alias("Sector"))
            .agg(F.count_distinct("ticker").cast("long").alias("Tickers")))
    base = baselines.select(F.col("sector").alias("Sector")).distinct()
    missing = (used.join(base, "Sector", "left_anti")
               .select(F.lit("no_baseline").alias("Kind"), "Sector", "Tickers"))
    unused = (base.join(used.select("Sector"), "Sector", "left_anti")
              .select(F.lit("unused_baseline").alias("Kind"), "Sector",
                      F.lit(0).cast("long").alias("Tickers")))
    return missing.unionByName(unused)


def ingest_row_counts(basket: DataFrame, bars: DataFrame) -> DataFrame:
    """Rows landed per ticker of the basket or the bars (0 for a basket ticker with none)."""
    landed = bars.groupBy(F.col("ticker").alias("Ticker")).agg(F.count(F.lit(1)).alias("Rows"))
    members = basket.select(F.col("ticker").alias("Ticker")).distinct().withColumn("_in", F.lit(True))
    joined = landed.join(members, "Ticker", "full_outer")
    return joined.select("Ticker", F.coalesce("Rows", F.lit(0)).cast("long").alias("Rows"),
                         F.coalesce("_in", F.lit(False)).alias("In_Basket"))
