"""Versions, changed signals, backtests, frontiers and spillovers against plain Python.

All prices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from barsight.operators import ingest, risk, signals
from barsight.operators.series import price_series, raw_and_adjusted
from barsight.schemas import BAR_UPDATES, DAILY_BARS

DAY = dt.date(2024, 3, 1)
TIME = dt.datetime(2024, 3, 1, 6)


def bars(spark, rows):
    """rows: (days after DAY, ticker, sector, close, adj_close, hours after TIME)"""
    return spark.createDataFrame(
        [(DAY + dt.timedelta(d), t, s, c, a, 10, TIME + dt.timedelta(hours=h))
         for d, t, s, c, a, h in rows], DAILY_BARS)


def updates(spark, rows):
    """rows: (load_id, hours after TIME, date text, ticker, close)"""
    return spark.createDataFrame(
        [(i, TIME + dt.timedelta(hours=h), d, t, "Tech", c, c, 10) for i, h, d, t, c in rows],
        BAR_UPDATES)


def test_a_returning_value_opens_a_version_and_copies_do_not(spark):
    history = bars(spark, [(0, "A", "Tech", 5.0, 5.0, 0), (0, "A", "Tech", 5.0, 5.0, 0),
                           (0, "A", "Tech", float("nan"), 5.0, 1), (0, "A", "Tech", None, 5.0, 2)])
    loads = updates(spark, [(1, 3, "2024-03-01", " A ", 5.0), (2, 4, "2024-03-01T00:00:00", "A", 5.0),
                            (3, 5, "2024-03-01", "A", 6.0), (4, 5, "2024-03-01", "A", 5.5),
                            (5, 6, "n/a", "A", 9.0)])
    rows = ingest.price_versions(history, loads).orderBy("Version").collect()
    hour = lambda t: None if t is None else int((t - TIME).total_seconds() // 3600)
    assert [(r["Version"], r["close"], hour(r["Valid_From"]), hour(r["Valid_To"])) for r in rows] == [
        (1, 5.0, 0, 1), (2, None, 1, 3), (3, 5.0, 3, 5), (4, 5.5, 5, None)]


def test_current_versions_are_the_merged_bars(spark, sf01):
    from barsight.sources import tables
    history, loads = tables.daily_bars(spark, sf01), tables.bar_updates(spark, sf01)
    key = ["ticker", "sector", "trade_date", "close"]
    current = ingest.price_versions(history, loads).filter("Valid_To IS NULL").select(*key)
    merged = ingest.bar_upsert(history, loads).select(*key)
    assert current.count() == merged.count() and current.exceptAll(merged).isEmpty()


def test_frontier_matches_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    rows = [(f"T{k}", float(rng.randrange(12)), float(rng.randrange(-6, 6))) for k in range(150)]
    rows += [("nan", math.nan, 50.0), ("inf", -math.inf, 50.0), ("null", None, 50.0), ("none", 0.0, None)]
    table = spark.createDataFrame(rows, "Ticker string, Volatility_Annual_Pct double, "
                                        "Return_Annual_Pct double")
    fit = rows[:150]
    want = {t for t, v, r in fit if not any(
        w <= v and s >= r and (w < v or s > r) for _, w, s in fit)}
    assert {r["Ticker"] for r in risk.return_frontier(table).collect()} == want
    assert risk.return_frontier(table.limit(0)).count() == 0


def _panel(seed):
    """Random walks of tickers that trade under changing sectors, some with gaps and nulls."""
    rng, rows = random.Random(seed), []
    for k in range(6):
        price = 100.0
        for d in range(90 if k != 4 else 70):
            price *= 1 + rng.gauss(0, 0.03)
            if rng.random() < 0.95:
                close = None if rng.random() < 0.01 else round(price, 2)
                rows.append((d, f"T{k}", rng.choice(["Tech", "Banks"]), close, price / 2, 0))
    return rows


def _label(diff):
    if diff is None or diff == 0:
        return "Neutral"
    return ("Strong " if abs(diff) > 2 else "Weak ") + ("Bullish" if diff > 0 else "Bearish")


def _series(rows, value):
    out = {}
    for row in sorted(rows, key=lambda r: r[0]):
        out.setdefault(row[1], {})[row[0]] = row[value]
    return out


def test_backtest_matches_a_loop_over_each_ticker(spark):
    rows = _panel(3)
    closes, adjusted = _series(rows, 3), _series(rows, 4)
    got = {r["Ticker"]: r for r in signals.backtest(raw_and_adjusted(bars(spark, rows))).collect()}
    assert got.keys() == closes.keys()
    for ticker, by_day in closes.items():
        days, stake, hold, held_days, entries, held = list(by_day), 1.0, 1.0, 0, 0, False
        for k, day in enumerate(days):
            change = adjusted[ticker][day] / adjusted[ticker][days[k - 1]] if k else 1.0
            frame = [by_day[d] for d in days[max(k - 50, 0):k]]
            trend = "Neutral"
            if len(frame) == 50 and None not in frame:
                mean = sum(frame) / 50
                trend = _label(round((frame[-1] - mean) / mean * 100, 2))
            before, held = held, "Bullish" in trend
            hold *= change
            stake *= change if held else 1.0
            held_days, entries = held_days + held, entries + (held and not before)
        row = got[ticker]
        assert (row["Days"], row["Days_Held"], row["Entries"]) == (len(days), held_days, entries)
        assert abs(row["Signal_Value"] - 100000 * stake) <= 1
        assert abs(row["Hold_Value"] - 100000 * hold) <= 1


def test_spillover_laws(spark):
    series = price_series(bars(spark, _panel(5)), price_col="adj_close", with_sectors=True)
    from barsight.operators.series import with_returns
    rows = {(r["Sector"], r["Other_Sector"]): r for r in risk.crash_spillover(
        with_returns(series, filled_col=None), 1.0).collect()}
    assert rows
    for (a, b), r in rows.items():
        assert a != b and 0 <= r["Also_Crashed"] <= r["Crash_Days"]
        if r["Also_Crashed"]:
            assert rows[b, a]["Also_Crashed"] == r["Also_Crashed"]


@pytest.mark.parametrize("loads, moved", [
    ([], False), ([(1, 5, "bad", "T1", 900.0), (1, 5, "2024-03-02", "  ", 900.0)], False),
    ([(1, 5, "2024-05-29", "T1", 900.0), (1, 5, "2024-05-29", "NEW", 5.0)], False),
    ([(1, 5, "2024-06-03", "T1", 900.0), (2, 6, "2024-06-03", "T1", 1.0)], True)])
def test_changed_signals_equal_the_difference_of_two_full_runs(spark, loads, moved):
    history = bars(spark, [r if r[0] < 89 else (89, *r[1:]) for r in _panel(7)])
    loads = updates(spark, loads)

    def full(table):
        return {r["Ticker"]: (r["Trend"], r["MA_Diff_Pct"]) for r in signals.latest_signals(
            price_series(table), table).collect()}

    before, after = full(history), full(ingest.bar_upsert(history, loads))
    want = {(t, *before.get(t, (None, None)), *after.get(t, (None, None)))
            for t in before.keys() | after.keys()
            if before.get(t, (None,))[0] != after.get(t, (None,))[0]}
    rows = signals.changed_signals(history, loads).collect()
    assert {(r["Ticker"], r["Old_Trend"], r["Old_Diff_Pct"], r["New_Trend"], r["New_Diff_Pct"])
            for r in rows} == want
    assert {r["Change"] for r in rows} >= ({"gone"} if moved else set())
    twice = signals.changed_signals(history, loads.union(loads)).collect()
    assert sorted(map(str, twice)) == sorted(map(str, rows))
