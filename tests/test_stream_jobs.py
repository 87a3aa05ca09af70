"""Streaming and incremental queries against DuckDB statements of their final results."""

from __future__ import annotations

import os

import duckdb
import pytest

from barsight.jobs import streams
from tests.conftest import TABLES, assert_frames_match

ROUNDED = 0.011

CASES = [
    ("stream_bar_upsert", streams.STREAM_BAR_UPSERT_SQL, ["ticker", "sector", "trade_date"], {}),
    ("stream_quarantine", streams.STREAM_QUARANTINE_SQL,
     ["load_id", "loaded_at", "trade_date", "ticker", "reason"], {}),
    ("stream_ingest_counts", streams.STREAM_INGEST_COUNTS_SQL, ["Ticker"], {}),
    ("stream_trend_signals", streams.STREAM_TREND_SIGNALS_SQL, ["Ticker"], {"MA_Diff_Pct": ROUNDED}),
    ("stream_wealth_growth", streams.STREAM_WEALTH_GROWTH_SQL, ["Ticker", "Date"],
     {"Investment_Value_Numeric": 1e-6}),
    ("stream_market_overview", streams.STREAM_MARKET_OVERVIEW_SQL, ["Bullish"],
     {"Top_Diff_Pct": ROUNDED}),
]


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(sf01, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


@pytest.mark.parametrize("name,statement,keys,tol", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, duck, sf01, name, statement, keys, tol):
    got = getattr(streams, name)(spark, sf01)
    assert_frames_match(got, duck.sql(statement).df(), keys, tol)


def test_loads_landed_together_and_a_resumed_job(spark, tmp_path):
    """The larger load_id wins a tie; a second call goes on from the kept state. Made-up bars."""
    import datetime as dt
    from barsight.schemas import TABLE_SCHEMAS
    at = dt.datetime(2025, 1, 3)
    bars = [(dt.date(2025, 1, 1), "A", "S", 10.0, 10.0, 1, dt.datetime(2025, 1, 1))]
    loads = [(1, at, "2025-01-02", "A", "S", 30.0, 30.0, 1), (2, at, "2025-01-02", "A", "S", 20.0, 20.0, 1),
             (2, at, "n/a", "A", "S", 1.0, 1.0, 1)]
    for name, data in (("daily_bars", bars), ("bar_updates", loads)):
        spark.createDataFrame(data, TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    where, state = str(tmp_path), str(tmp_path / "state")
    for _ in range(2):
        growth = streams.stream_wealth_growth(spark, where, state).orderBy("Date").collect()
        assert [r["Investment_Value_Numeric"] for r in growth] == [100000, 200000]
    later = [(3, dt.datetime(2025, 1, 4), "2025-01-03", "A", "S", 40.0, 40.0, 1)]
    spark.createDataFrame(later, TABLE_SCHEMAS["bar_updates"]).write.mode("append").parquet(
        f"{state}/landing")
    growth = streams.stream_wealth_growth(spark, where, state).orderBy("Date").collect()
    assert [r["Investment_Value_Numeric"] for r in growth] == [100000, 200000, 400000]
    assert [r["reason"] for r in streams.stream_quarantine(spark, where).collect()] == ["bad_date"]
    assert [r["Rows"] for r in streams.stream_ingest_counts(spark, where).collect()] == [2]
