"""The streaming update merger on hand-made loads: order, restarts and crashed batches."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from barsight.operators import ingest
from barsight.schemas import BAR_UPDATES, DAILY_BARS
from barsight.session import work_dir
from barsight.streaming import updates as stream

T0 = dt.datetime(2025, 1, 3, 10)


def history(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(3)]
    rows = [(d, t, "S", 10.0 + i, 10.0 + i, 100, T0) for t in ("A", "B") for i, d in enumerate(days)]
    return spark.createDataFrame(rows, DAILY_BARS)


# Made-up update loads: a new day, a correction of an old bar, a late bar for a
# missing day, repeats, and rows that must be quarantined.
LOADS = [
    [(1, T0 + dt.timedelta(days=1), "2025-01-04", "A", "S", 14.0, 14.0, 5),
     (1, T0 + dt.timedelta(days=1), "2025-01-04", "B ", "S", 24.0, 24.0, 5),
     (1, T0 + dt.timedelta(days=1), "n/a", "B", "S", 1.0, 1.0, 1)],
    [(2, T0 + dt.timedelta(days=2), "2025-01-02 00:00:00+05:30", "A", "S", 99.0, 99.0, 7),
     (2, T0 + dt.timedelta(days=2), "2025-01-02 00:00:00+05:30", "A", "S", 99.0, 99.0, 7),
     (2, T0 + dt.timedelta(days=2), "2025-01-05", None, "S", 1.0, 1.0, 1)],
    [(3, T0 + dt.timedelta(days=3), "2024-12-31T00:00:00", "B", "S", 9.0, 9.0, 2)],
]


def land(spark, folder: str, loads: list) -> None:
    for i, rows in enumerate(loads):
        spark.createDataFrame(rows, BAR_UPDATES).coalesce(1).write.parquet(f"{folder}/load-{i:03d}")


def run(spark, merger, landing):
    stream_df = spark.readStream.schema(BAR_UPDATES).option("recursiveFileLookup", True) \
        .option("maxFilesPerTrigger", 1).parquet(landing)
    merger.start(stream_df).awaitTermination()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_upsert_across_a_restart(spark):
    root = work_dir(spark, "test-stream-restart")
    hist = history(spark)
    hist.write.parquet(f"{root}/history")
    merger = stream.UpdateMerger(spark, f"{root}/history", f"{root}/state")
    land(spark, f"{root}/landing/a", LOADS[:1])
    run(spark, merger, f"{root}/landing")
    land(spark, f"{root}/landing/b", LOADS[1:])
    run(spark, merger, f"{root}/landing")
    updates = spark.createDataFrame([r for load in LOADS for r in load], BAR_UPDATES)
    assert rows(merger.merged_prices()) == rows(ingest.bar_upsert(hist, updates))
    assert rows(merger.quarantine()) == rows(ingest.quarantined(updates))
    merged = {(r["ticker"], r["trade_date"]): r["close"] for r in merger.merged_prices().collect()}
    assert merged[("A", dt.date(2025, 1, 2))] == 99.0
    assert merged[("B", dt.date(2024, 12, 31))] == 9.0
    assert merged[("B", dt.date(2025, 1, 4))] == 24.0


def test_unmarked_attempt_of_a_crashed_batch_is_ignored(spark):
    root = work_dir(spark, "test-stream-crash")
    hist = history(spark)
    hist.write.parquet(f"{root}/history")
    merger = stream.UpdateMerger(spark, f"{root}/history", f"{root}/state")
    # A batch that crashed after writing its change rows but before its marker.
    crashed = f"{merger.batches_dir}/{0:012d}/attempt-000000000000"
    spark.createDataFrame([(dt.date(2025, 1, 1), "A", "S", -1.0, -1.0, 1, T0 + dt.timedelta(days=9), 9)],
                          "trade_date date, ticker string, sector string, close double, "
                          "adj_close double, volume long, loaded_at timestamp, load_id long") \
        .write.parquet(f"{crashed}/changes")
    land(spark, f"{root}/landing", LOADS)
    run(spark, merger, f"{root}/landing")
    updates = spark.createDataFrame([r for load in LOADS for r in load], BAR_UPDATES)
    assert rows(merger.merged_prices()) == rows(ingest.bar_upsert(hist, updates))
    assert os.path.basename(merger.published()[0]) != "attempt-000000000000"


def test_per_ticker_outputs_follow_touched_tickers(spark):
    from barsight.operators import growth
    from barsight.operators.series import price_series, with_returns

    def growth_of(bars):
        return growth.wealth_growth(with_returns(price_series(bars)))

    root = work_dir(spark, "test-stream-per-ticker")
    hist = history(spark)
    hist.write.parquet(f"{root}/history")
    merger = stream.UpdateMerger(spark, f"{root}/history", f"{root}/state", {"growth": growth_of})
    land(spark, f"{root}/landing", LOADS)
    run(spark, merger, f"{root}/landing")
    want = growth_of(merger.merged_prices())
    assert rows(merger.current("growth")) == rows(want)
    assert merger.current("growth").filter(F.col("Ticker") == "B").count() == 5


def test_streamed_series_extends_appends_and_recomputes_corrections(spark):
    from barsight.operators import growth
    from barsight.operators.series import price_series, with_returns

    root = work_dir(spark, "test-stream-growth")
    hist = history(spark)
    hist.write.parquet(f"{root}/history")
    # Made-up extra loads: a brand-new ticker over two loads, then another new day.
    extra = [
        [(4, T0 + dt.timedelta(days=4), "2025-01-04", "C", "S", 5.0, 5.0, 1),
         (4, T0 + dt.timedelta(days=4), "2025-01-05", "C", "S", 5.5, 5.5, 1)],
        [(5, T0 + dt.timedelta(days=5), "2025-01-06", "C", "S", 6.05, 6.05, 1),
         (5, T0 + dt.timedelta(days=5), "2025-01-06", "A", "S", 15.0, 15.0, 1)],
    ]
    merger = stream.UpdateMerger(spark, f"{root}/history", f"{root}/state", track_series=True)
    land(spark, f"{root}/landing/a", LOADS[:1] + extra[:1])
    run(spark, merger, f"{root}/landing")
    land(spark, f"{root}/landing/b", LOADS[1:] + extra[1:])
    run(spark, merger, f"{root}/landing")
    merged = merger.merged_prices()
    want = growth.wealth_growth(with_returns(price_series(merged)))
    assert rows(merger.current_growth()) == rows(want)
    assert merger.current_growth().filter(F.col("Ticker") == "C").count() == 3
    from barsight.operators.signals import latest_signals, signals_from_last_rows
    assert rows(signals_from_last_rows(merger.current_last_rows())) == rows(
        latest_signals(price_series(merged), merged))


def test_compaction_folds_batches_without_changing_results(spark):
    from barsight.operators import growth
    from barsight.operators.series import price_series, with_returns
    from barsight.operators.signals import latest_signals, signals_from_last_rows

    root = work_dir(spark, "test-stream-compact")
    hist = history(spark)
    hist.write.parquet(f"{root}/history")
    # Made-up extra loads: a new ticker, then another day for two tickers.
    extra = [
        [(4, T0 + dt.timedelta(days=4), "2025-01-04", "C", "S", 5.0, 5.0, 1)],
        [(5, T0 + dt.timedelta(days=5), "2025-01-06", "C", "S", 6.0, 6.0, 1),
         (5, T0 + dt.timedelta(days=5), "2025-01-06", "A", "S", 15.0, 15.0, 1)],
    ]
    merger = stream.UpdateMerger(spark, f"{root}/history", f"{root}/state", track_series=True,
                                 compact_every=2)
    land(spark, f"{root}/landing/a", LOADS[:2] + extra[:1])
    run(spark, merger, f"{root}/landing")
    land(spark, f"{root}/landing/b", LOADS[2:] + extra[1:])
    run(spark, merger, f"{root}/landing")
    assert merger._base_upto() > 0
    assert len(merger.published()) < 2
    updates = spark.createDataFrame([r for load in LOADS + extra for r in load], BAR_UPDATES)
    merged = ingest.bar_upsert(hist, updates)
    assert rows(merger.merged_prices()) == rows(merged)
    assert rows(merger.quarantine()) == rows(ingest.quarantined(updates))
    assert rows(merger.current_growth()) == rows(
        growth.wealth_growth(with_returns(price_series(merged))))
    assert rows(signals_from_last_rows(merger.current_last_rows())) == rows(
        latest_signals(price_series(merged), merged))


def test_a_late_load_loses_to_a_compacted_one_of_the_same_time(spark):
    # Made-up loads that arrive in the wrong order, the second after a compaction.
    loads = [[(n, T0 + dt.timedelta(days=1), "2025-01-02", "A", "S", float(n), 1.0, 1)]
             for n in (9, 5)]
    root = work_dir(spark, "test-stream-late-load")
    hist = history(spark)
    hist.write.parquet(f"{root}/history")
    merger = stream.UpdateMerger(spark, f"{root}/history", f"{root}/state", compact_every=1)
    for i, load in enumerate(loads):
        land(spark, f"{root}/landing/{i}", [load])
        run(spark, merger, f"{root}/landing")
    updates = spark.createDataFrame(loads[0] + loads[1], BAR_UPDATES)
    assert rows(merger.merged_prices()) == rows(ingest.bar_upsert(hist, updates))
    assert 9.0 in [r["close"] for r in merger.merged_prices().collect()]


def test_latest_per_key_without_batches_is_an_empty_table(spark):
    sink = stream.LatestPerKey(spark, work_dir(spark, "test-latest-empty"), ["Ticker"],
                               "Ticker string, Rows long")
    assert sink.table().count() == 0
    assert sink.table().columns == ["Ticker", "Rows"]


def test_copies_of_a_bar_are_kept_once_and_series_are_shuffled_once(spark):
    root = work_dir(spark, "test-stream-copies")
    hist = history(spark)
    hist.union(hist).union(hist).write.parquet(f"{root}/history")
    merger = stream.UpdateMerger(spark, f"{root}/history", f"{root}/state", track_series=True)
    merger.ensure_base()
    copy = spark.read.parquet(f"{merger._base_attempt()}/history")
    assert copy.count() == hist.count() == merger.current_growth().count()
    plan = stream._series_state(copy)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1
