"""Job-level behaviour: CSV round trips, atomic publishing, idempotent merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from barsight.jobs import  landing
from barsight.operators import ingest
from barsight.schemas import BAR_UPDATES, DAILY_BARS
from barsight.session import work_dir
from barsight.sources import publish, tables


def rows(df: DataFrame) -> list:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_upsert_is_idempotent_and_prefers_updates(spark):
    # Made-up history and update rows, including rows that must be quarantined.
    day = dt.date(2025, 1, 2)
    t0 = dt.datetime(2025, 1, 3, 10)
    t1 = dt.datetime(2025, 1, 4, 10)
    history = spark.createDataFrame([
        (day, "A", "S", 10.0, 10.0, 5, t0),
        (day, "B", "S", 20.0, 20.0, 5, t1),
    ], DAILY_BARS)
    updates = spark.createDataFrame([
        (1, t0, "2025-01-02", " A ", "S", 11.0, 11.0, 6),        # same time: update wins
        (2, t0, "2025-01-02T00:00:00", "B", "S", 21.0, 21.0, 6),  # older than history: loses
        (3, t1, "2025-01-03 00:00:00+05:30", "C", "S", float("nan"), 1.0, 1),
        (3, t1, "2025-02-30", "D", "S", 1.0, 1.0, 1),             # impossible date
        (3, t1, "2025-01-03", None, "S", 1.0, 1.0, 1),
    ], BAR_UPDATES)
    merged = ingest.bar_upsert(history, updates)
    got = {r["ticker"]: r for r in merged.collect()}
    assert got["A"]["close"] == 11.0 and got["B"]["close"] == 20.0
    assert got["C"]["close"] is None and got["C"]["trade_date"] == dt.date(2025, 1, 3)
    assert set(got) == {"A", "B", "C"}
    again = ingest.bar_upsert(merged, updates)
    assert rows(again) == rows(merged)
    reasons = sorted(r["reason"] for r in ingest.quarantined(updates).collect())
    assert reasons == ["bad_date", "missing_ticker"]


def test_empty_fetch_leaves_prices_untouched(spark, sf01):
    root = work_dir(spark, "test-prices")
    bars = tables.daily_bars(spark, sf01)
    basket = tables.basket(spark, sf01)
    first = landing.land_prices(spark, bars, basket, "2024-12-31", root)
    current = publish.current_run(spark, root)
    empty = landing.land_prices(spark, bars, basket, "1990-01-01", root)
    assert empty.count() == 0
    assert publish.current_run(spark, root) == current
    assert first.count() == spark.read.parquet(f"{current}/prices").count() > 0


def test_price_preview_retagged_bars_and_splits(spark, tmp_path):
    """Worked by hand over a few made-up bars."""
    import datetime as dt
    from barsight.jobs import prices
    from barsight.schemas import TABLE_SCHEMAS
    day = lambda k: dt.date(2024, 1, k)
    early, late = dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 2)
    nan = float("nan")
    bars = [(day(2), "B", "Old", 10.0, 5.0, 1, early), (day(3), "B", "Old", 5.0, 5.0, 2, early),
            (day(3), "B", "Old", 5.0, 5.0, 2, early), (day(4), "B", "Old", 50.0, 50.0, 3, early),
            (day(2), "A", "Old", 7.0, None, None, early), (day(2), "A", "Old", nan, 3.0, 4, late),
            (day(2), "C", "Old", 1.0, 1.0, 1, late)]
    basket = [("New", "B", "b", "XN", None), ("New", "B", "b", "XN", None),
              ("New ", "B", "b", "XN", None), ("New", "A", "a", "XN", None),
              ("New", "Z", "z", "XN", None)]
    for name, data in (("daily_bars", bars), ("basket", basket)):
        spark.createDataFrame(data, TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    where = str(tmp_path)
    first = [tuple(r) for r in prices.price_preview(spark, where, 3).orderBy("Position").collect()]
    assert first == [(1, day(2), "A", "Old", 7.0, None, None), (2, day(2), "A", "Old", None, 3.0, 4),
                     (3, day(2), "B", "Old", 10.0, 5.0, 1)]
    tagged = {tuple(r) for r in prices.retag_sectors(spark, where).collect()}
    assert tagged == {(day(2), "A", "New", None, 3.0, 4)} | {
        (day(k), "B", s, c, a, k - 1) for s in ("New", "New ")
        for k, c, a in ((2, 10.0, 5.0), (3, 5.0, 5.0), (4, 50.0, 50.0))}
    assert [tuple(r) for r in prices.split_events(spark, where).collect()] == [
        ("B", day(3), day(2), 10.0, 5.0, 2.0)]
    assert prices.prices_csv_roundtrip(spark, where).count() == len(bars)
