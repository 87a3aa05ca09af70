"""Streaming jobs: the price history and its results, kept current from update loads.

Each job lands the update table as files, oldest loads first, and streams them.  With
a ``state_dir`` of your own, a job that was stopped goes on where it was when it is
called again; without one, every call starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsight.jobs import common
from barsight.jobs.dashboard import MARKET_OVERVIEW_SQL
from barsight.jobs.growth import WEALTH_GROWTH_SQL
from barsight.jobs.landing import BAR_UPSERT_SQL, VALID_UPDATES_SQL, VALIDATE_BAR_UPDATES_SQL
from barsight.jobs.signals import TREND_SIGNALS_SQL
from barsight.operators import dashboard
from barsight.operators.signals import signals_from_last_rows
from barsight.sources import publish, tables
from barsight.streaming import updates

# What the jobs end with once every load is applied.
_MERGED = "(" + BAR_UPSERT_SQL + ")"
STREAM_BAR_UPSERT_SQL = BAR_UPSERT_SQL
STREAM_QUARANTINE_SQL = VALIDATE_BAR_UPDATES_SQL
STREAM_TREND_SIGNALS_SQL = TREND_SIGNALS_SQL.replace("daily_bars", _MERGED)
STREAM_WEALTH_GROWTH_SQL = WEALTH_GROWTH_SQL.replace("daily_bars", _MERGED)
STREAM_MARKET_OVERVIEW_SQL = MARKET_OVERVIEW_SQL.replace("daily_bars", _MERGED)
STREAM_INGEST_COUNTS_SQL = "WITH " + VALID_UPDATES_SQL + """
SELECT clean_ticker AS Ticker, count(*) AS "Rows", max(day) AS Last_Trade_Date,
       max(loaded_at) AS Last_Loaded_At
FROM checked WHERE clean_ticker IS NOT NULL AND day IS NOT NULL GROUP BY 1"""

LANDING_FILES = 8
FILES_PER_BATCH = 3


def _loads(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """The update table as a stream of files, landed once per state folder."""
    landing = f"{state_dir}/landing"
    if not publish.path_exists(spark, f"{landing}/_SUCCESS"):
        (tables.bar_updates(spark, data_dir)
         .repartitionByRange(LANDING_FILES, "loaded_at", "load_id")
         .write.mode("append").parquet(landing))
    return updates.read_update_stream(spark, landing, FILES_PER_BATCH)


def _merged(spark: SparkSession, data_dir: str, state_dir: str | None, name: str,
            track_series: bool = True) -> updates.UpdateMerger:
    state_dir = state_dir or common.fresh_dir(spark, name)
    merger = updates.UpdateMerger(spark, tables.table_path(data_dir, "daily_bars"),
                                  f"{state_dir}/state", track_series=track_series)
    merger.start(_loads(spark, data_dir, state_dir)).awaitTermination()
    return merger


def stream_bar_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The price history with every arrived load merged in."""
    return _merged(spark, data_dir, state_dir, "stream_bar_upsert", False).merged_prices()


def stream_trend_signals(spark: SparkSession, data_dir: str,
                         state_dir: str | None = None) -> DataFrame:
    """The latest trend signals, current with the arrived loads."""
    merger = _merged(spark, data_dir, state_dir, "stream_trend_signals")
    return signals_from_last_rows(merger.current_last_rows())


def stream_wealth_growth(spark: SparkSession, data_dir: str,
                         state_dir: str | None = None) -> DataFrame:
    """The daily value of a 100000 stake, current with the arrived loads."""
    return _merged(spark, data_dir, state_dir, "stream_wealth_growth").current_growth()


def stream_market_overview(spark: SparkSession, data_dir: str,
                           state_dir: str | None = None) -> DataFrame:
    """The dashboard headline, current with the arrived loads."""
    merger = _merged(spark, data_dir, state_dir, "stream_market_overview")
    return dashboard.market_overview(signals_from_last_rows(merger.current_last_rows()))


def stream_quarantine(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Arrived rows that cannot be merged, with the reason."""
    state_dir = state_dir or common.fresh_dir(spark, "stream_quarantine")
    out = f"{state_dir}/quarantine"
    updates.start_quarantine(_loads(spark, data_dir, state_dir), out,
                             f"{state_dir}/checkpoint").awaitTermination()
    return spark.read.parquet(out)


def stream_ingest_counts(spark: SparkSession, data_dir: str,
                         state_dir: str | None = None) -> DataFrame:
    """Valid arrived rows per ticker, with the newest date and load."""
    state_dir = state_dir or common.fresh_dir(spark, "stream_ingest_counts")
    sink = updates.LatestPerKey(
        spark, f"{state_dir}/counts", ["Ticker"],
        "Ticker string, Rows long, Last_Trade_Date date, Last_Loaded_At timestamp")
    updates.start_ingest_counts(_loads(spark, data_dir, state_dir), sink,
                                f"{state_dir}/checkpoint").awaitTermination()
    return sink.table()
