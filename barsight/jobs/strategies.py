"""Strategy jobs: savings plans, momentum rotation, outlooks and the calmest portfolio."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.jobs import common
from barsight.jobs.prices import returns_sql
from barsight.jobs.risk import risk_profile_adjusted
from barsight.jobs.signals import TREND_HISTORY_SQL
from barsight.operators import forecast, portfolio, strategies
from barsight.operators.series import latest_date, price_series, raw_and_adjusted, with_returns

MONTHS = 60


def monthly_plan(spark: SparkSession, data_dir: str, amount: float = 5000.0) -> DataFrame:
    """What a monthly saver made with each ticker over the last five years."""
    bars = common.bars(spark, data_dir)
    recent = bars.filter(F.col("trade_date") >= F.add_months(latest_date(bars), -MONTHS))
    return strategies.monthly_plan(price_series(recent, "adj_close"), amount)


# A stake moved each month into the tickers furthest above their average, against all tickers.
MOMENTUM_ROTATION_SQL = """
WITH trends AS (""" + TREND_HISTORY_SQL + """),
daily AS (WITH """ + returns_sql(price="adj_close") + """ SELECT * FROM returns),
calendar AS (
  SELECT row_number() OVER (ORDER BY max(trade_date)) AS k, date_trunc('month', trade_date) AS m,
         max(trade_date) AS d FROM daily_bars GROUP BY ALL),
growth AS (
  SELECT Ticker, k, product(1 + Daily_Return_Filled) AS g
  FROM daily JOIN calendar ON m = date_trunc('month', "Date") GROUP BY ALL),
picks AS (
  SELECT c.k, c.d, coalesce(g.g, 1) AS g,
         row_number() OVER (PARTITION BY c.k ORDER BY t.MA_Diff_Pct DESC, t.Ticker) AS place
  FROM trends t JOIN calendar c ON c.d = t."Date"
  LEFT JOIN growth g ON g.Ticker = t.Ticker AND g.k = c.k + 1
  WHERE t.MA_Diff_Pct IS NOT NULL),
steps AS (
  SELECT CAST(n AS INTEGER) AS Top_N, c.d AS "Date",
         coalesce(avg(p.g) FILTER (p.place <= n), 1) AS g, coalesce(avg(p.g), 1) AS market
  FROM calendar c CROSS JOIN range(3, 11) sizes(n) LEFT JOIN picks p ON p.k = c.k
  WHERE c.k >= (SELECT min(k) FROM picks) GROUP BY ALL)
SELECT Top_N, "Date", 100000.0 * coalesce(product(g) OVER w, 1) AS Value,
       100000.0 * coalesce(product(market) OVER w, 1) AS Market_Value
FROM steps
WINDOW w AS (PARTITION BY Top_N ORDER BY "Date" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def momentum_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worth of a stake moved each month into the top-momentum tickers, for each list size."""
    return strategies.momentum_rotation(raw_and_adjusted(common.bars(spark, data_dir)))


def _adjusted_returns(bars: DataFrame) -> DataFrame:
    return with_returns(price_series(bars, "adj_close"), fill_value=0.0)


def wealth_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad, middling and good worth of a 100000 stake in a year, and the chance of a loss."""
    bars = common.bars(spark, data_dir)
    return strategies.wealth_outlook(_adjusted_returns(bars), latest_date(bars))


def minimum_risk_portfolio(spark: SparkSession, data_dir: str,
                           min_volatility_pct: float = 5.0) -> DataFrame:
    """The spread over tickers that would have fluctuated least over the last five years.

    To choose from: tickers that trade on the last date, did so by the first, and have at
    least ``min_volatility_pct``; calmer ones hardly trade.
    """
    bars = common.bars(spark, data_dir)
    calendar = bars.filter(
        F.col("trade_date") >= F.add_months(latest_date(bars), -MONTHS)).select(
        F.col("trade_date").alias("Date")).distinct()
    first, last = calendar.agg(F.min("Date"), F.max("Date")).first()
    there = bars.groupBy(F.col("ticker").alias("Ticker")).agg(
        F.min("trade_date").alias("_from"), F.max("trade_date").alias("_to")).filter(
        (F.col("_from") <= F.lit(first)) & (F.col("_to") == F.lit(last)))
    moving = risk_profile_adjusted(spark, data_dir).filter(
        F.col("Volatility_Annual_Pct") >= min_volatility_pct)
    chosen = there.join(moving, "Ticker", "left_semi").select("Ticker")
    return portfolio.minimum_risk_portfolio(
        _adjusted_returns(bars).join(chosen, "Ticker", "left_semi"), calendar)


def volatility_forecast(spark: SparkSession, data_dir: str,
                        as_of: dt.date | None = None) -> DataFrame:
    """Each ticker's volatility in the month after ``as_of``, forecast from bars up to then.

    By default the last date with a whole month after it, so that the forecast can be judged;
    the latest date where the table is shorter than that.
    """
    bars = common.bars(spark, data_dir)
    if as_of is None:
        ends = bars.select("trade_date").distinct().orderBy(F.desc("trade_date")).limit(
            forecast.MONTH + 1).collect()
        if not ends:
            return spark.createDataFrame([], "Ticker string, Trailing_Pct double, "
                                             "Actual_Pct double, Forecast_Pct double")
        as_of = ends[-1 if len(ends) > forecast.MONTH else 0][0]
    return forecast.volatility_forecast(_adjusted_returns(bars), as_of)
