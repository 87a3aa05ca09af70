"""Landing, validation and merging of daily bars.

``bar_upsert`` merges incremental update loads into the history.  Row identity
is (ticker, sector, trade_date); the winner is the row with the latest
loaded_at, then an update over a history row, then the larger load_id, then
the larger close, adj_close and volume (nulls lowest).  The winner is picked
by one aggregate with a map-side partial step, so repeated loads collapse
before the shuffle, and applying the same loads again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsight.functions.landing import clean_ticker, landed_date, rejection_reason
from barsight.functions.numeric import nan_to_null

BAR_COLUMNS = ["trade_date", "ticker", "sector", "close", "adj_close", "volume", "loaded_at"]
QUARANTINE_COLUMNS = ["load_id", "loaded_at", "trade_date", "ticker", "reason"]
HISTORY_MONTHS = 60


def expand_basket(basket: DataFrame) -> DataFrame:
    """One row per distinct (Sector, Ticker) membership, text unchanged."""
    return basket.select(F.col("sector").alias("Sector"), F.col("ticker").alias("Ticker")).distinct()


def fetch_prices(bars: DataFrame, basket: DataFrame, as_of: dt.date | str,
                 months: int = HISTORY_MONTHS) -> DataFrame:
    """Landed bars of basket memberships within [as_of - months, as_of].

    The date range reaches the parquet scan as a pushed filter; the semi join
    keeps each bar once however often its membership repeats in the basket.
    """
    end = F.lit(as_of).cast("date")
    start = F.add_months(end, -months)
    members = basket.select("sector", "ticker")
    kept = bars.filter((F.col("trade_date") >= start) & (F.col("trade_date") <= end))
    return kept.join(members, ["sector", "ticker"], "left_semi").select(*BAR_COLUMNS)


def landed_row_counts(prices: DataFrame) -> DataFrame:
    """Rows per ticker of a landed table, plus a total row with a null Ticker."""
    per = prices.groupBy(F.col("ticker").alias("Ticker")).agg(F.count(F.lit(1)).alias("Rows"))
    total = prices.agg(F.count(F.lit(1)).alias("Rows")).select(
        F.lit(None).cast("string").alias("Ticker"), "Rows")
    return per.unionByName(total)


def with_rejection(updates: DataFrame) -> DataFrame:
    return updates.withColumn("reason", rejection_reason("ticker", "trade_date"))


def quarantined(updates: DataFrame) -> DataFrame:
    """Invalid update rows with the reason ('missing_ticker' or 'bad_date')."""
    return (with_rejection(updates).filter(F.col("reason").isNotNull())
            .select(*QUARANTINE_COLUMNS))


def valid_updates(updates: DataFrame) -> DataFrame:
    """Mergeable update rows with trimmed ticker and the written date; load_id kept."""
    ok = with_rejection(updates).filter(F.col("reason").isNull())
    return ok.select(landed_date("trade_date").alias("trade_date"),
                     clean_ticker("ticker").alias("ticker"), "sector", "close", "adj_close",
                     "volume", "loaded_at", "load_id")


def union_landings(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """History rows and valid update rows appended by column name; nothing merged."""
    return bars.select(*BAR_COLUMNS).unionByName(valid_updates(updates).select(*BAR_COLUMNS))


def _landed(bars: DataFrame) -> DataFrame:
    load = F.col("load_id") if "load_id" in bars.columns else F.lit(None)
    return bars.select(*BAR_COLUMNS, load.isNotNull().cast("int").alias("_is_update"),
                       load.cast("long").alias("load_id"))


def _landings(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """All landed rows with what decides between rows landed at the same time.

    Bars that an earlier merge took from an update name its load in ``load_id``.
    """
    return _landed(bars).unionByName(valid_updates(updates).withColumn("_is_update", F.lit(1)))


def merge_landings(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """``bar_upsert`` with the load each bar came from, so that later loads can be merged in."""
    return _winners(_landings(bars, updates))


def merged_bars(bars: DataFrame) -> DataFrame:
    """One row per (ticker, sector, trade_date) of bars that may each name their load."""
    return _winners(_landed(bars))


def _winners(candidates: DataFrame) -> DataFrame:
    winner = F.max(F.struct(
        F.col("loaded_at"), F.col("_is_update"), F.col("load_id"),
        nan_to_null("close").alias("close"), F.col("adj_close"), F.col("volume")))
    merged = candidates.groupBy("ticker", "sector", "trade_date").agg(winner.alias("_w"))
    return merged.select("trade_date", "ticker", "sector", F.col("_w.close").alias("close"),
                         F.col("_w.adj_close").alias("adj_close"), F.col("_w.volume").alias("volume"),
                         F.col("_w.loaded_at").alias("loaded_at"),
                         F.col("_w.load_id").alias("load_id"))


def bar_upsert(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge valid update rows into the history: one row per (ticker, sector, trade_date)."""
    return merge_landings(bars, updates).drop("load_id")


def price_versions(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Every value that a bar has held, with the time from which and until which it did.

    One row per (ticker, sector, trade_date, Version).  Rows landed together count as one,
    chosen as ``bar_upsert`` does; a later landing opens a version only when the close,
    the adjusted close or the volume differs from the landing before it.  Valid_To is
    null for the current version.  Copies collapse before the shuffle, so the windows
    see one row for each time at which a bar was landed.
    """
    identity = ["ticker", "sector", "trade_date"]
    values = ["close", "adj_close", "volume"]
    won = F.max(F.struct("_is_update", "load_id", nan_to_null("close").alias("close"),
                         nan_to_null("adj_close").alias("adj_close"), "volume")).alias("_w")
    landed = _landings(bars, updates).groupBy(*identity, "loaded_at").agg(won).select(
        *identity, "loaded_at", *[F.col(f"_w.{v}").alias(v) for v in values])
    history = Window.partitionBy(*identity).orderBy("loaded_at")
    before = F.lag(F.struct(*values)).over(history)
    same = F.lit(True)
    for v in values:
        same = same & F.col(v).eqNullSafe(F.col(f"_before.{v}"))
    opened = landed.withColumn("_before", before).filter(F.col("_before").isNull() | ~same)
    return opened.select(*identity, F.row_number().over(history).alias("Version"), *values,
                         F.col("loaded_at").alias("Valid_From"),
                         F.lead("loaded_at").over(history).alias("Valid_To"))
