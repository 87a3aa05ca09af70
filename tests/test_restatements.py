"""Restated signals against whole runs on what each day knew."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from barsight.jobs import signals
from barsight.jobs.landing import UNION_LANDINGS_SQL
from barsight.operators.restatements import signal_restatements
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restatements_equal_whole_runs(spark, scale):
    folder, con = data_dir(scale), duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("daily_bars", "bar_updates"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    con.execute(f"CREATE TABLE landed AS {UNION_LANDINGS_SQL}")
    con.execute(f"CREATE TABLE final AS {signals.trend_history_sql('landed')}")
    got = {}
    for r in signals.signal_restatements(spark, folder).collect():
        got.setdefault(r["Date"], {})[r["Ticker"]] = tuple(r)[2:]
    dates = [r[0] for r in con.sql('SELECT DISTINCT "Date" FROM final ORDER BY 1').fetchall()]
    assert got and set(got) <= set(dates)
    for day in dates[40::max(len(dates) // 30, 1)] + dates[-3:]:
        con.execute(f"""CREATE OR REPLACE TABLE known AS SELECT * FROM landed
            WHERE trade_date <= DATE '{day}' AND loaded_at < DATE '{day}' + INTERVAL 2 DAY""")
        want = con.sql(f"""
            SELECT f.Ticker, p.Trend, f.Trend, p.MA_Diff_Pct, f.MA_Diff_Pct
            FROM final f LEFT JOIN ({signals.trend_history_sql('known')}) p
              ON p.Ticker = f.Ticker AND p."Date" = f."Date"
            WHERE f."Date" = DATE '{day}' AND p.Trend IS DISTINCT FROM f.Trend""").fetchall()
        own = got.get(day, {})
        assert set(own) == {r[0] for r in want}, day
        for ticker, *row in want:
            assert own[ticker][:2] == tuple(row[:2])
            assert own[ticker][2:] == pytest.approx(tuple(row[2:]), abs=0.011)


def test_bars_that_land_in_time_restate_nothing(spark):
    start = dt.date(2024, 1, 1)
    rows = [(start + dt.timedelta(k), "A", "S", 100.0 + k % 7, 1.0, 1) for k in range(80)]
    bars = spark.createDataFrame(
        rows, "trade_date date, ticker string, sector string, close double, adj_close double, "
              "volume long").withColumn("loaded_at", F.expr("timestamp(trade_date) + interval 1 day"))
    assert signal_restatements(bars).count() == 0
    assert signal_restatements(bars.union(bars)).count() == 0
    assert signal_restatements(bars.limit(0)).count() == 0
    late = bars.withColumn("loaded_at", F.when(
        F.col("trade_date") == F.lit(start), F.expr("loaded_at + interval 9 day")).otherwise(
        F.col("loaded_at")))
    # The first bar came nine days later: only its own day had no row.
    assert [r["Date"] for r in signal_restatements(late).collect()] == [start]
