"""Risk jobs: annualised volatility and return, rankings and sector comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.jobs import common
from barsight.jobs.prices import RETURNS_SQL, returns_sql
from barsight.jobs.signals import TREND_SIGNALS_SQL, latest_signal_rows
from barsight.operators import risk as risk_ops
from barsight.operators.ranking import numbered
from barsight.operators.series import price_series, with_returns
from barsight.sources import tables
from barsight.sources.staging import stage

# Volatility and mean of the zero-filled returns per ticker, one row per
# (ticker, sector) landed; both rounded half to even at 2 decimals.
RISK_PROFILE_SQL = "WITH " + RETURNS_SQL + """,
per_ticker AS (
  SELECT Ticker, stddev_samp(Daily_Return_Filled) AS sd, avg(Daily_Return_Filled) AS mu
  FROM returns GROUP BY Ticker),
pairs AS (SELECT DISTINCT ticker AS Ticker, sector AS Sector FROM daily_bars)
SELECT p.Ticker, p.Sector,
       round_even(t.sd * (sqrt(252.0) * 100.0) * 100, 0) / 100 + 0.0 AS Volatility_Annual_Pct,
       round_even(t.mu * (252.0 * 100.0) * 100, 0) / 100 + 0.0 AS Return_Annual_Pct
FROM pairs p JOIN per_ticker t ON p.Ticker = t.Ticker"""


# As the risk profile, with the series price taken from adj_close.
RISK_PROFILE_ADJUSTED_SQL = "WITH " + returns_sql(price="adj_close") + RISK_PROFILE_SQL[
    RISK_PROFILE_SQL.index(",\nper_ticker"):]

# Notebook risk: unfilled returns, half-up rounding, sector baseline, class,
# gap and rank; rows without a volatility are left out.
SECTOR_RISK_REPORT_SQL = "WITH " + RETURNS_SQL + """,
per_ticker AS (
  SELECT Ticker, stddev_samp(Daily_Return) AS sd, avg(Daily_Return) AS mu
  FROM returns GROUP BY Ticker),
pairs AS (SELECT DISTINCT ticker AS Ticker, sector AS Sector FROM daily_bars),
risk AS (
  SELECT p.Ticker, p.Sector,
         round(t.sd * (sqrt(252.0) * 100.0), 2) + 0.0 AS Volatility_Annual_Pct,
         round(t.mu * (252.0 * 100.0), 2) + 0.0 AS Return_Annual_Pct
  FROM pairs p JOIN per_ticker t ON p.Ticker = t.Ticker),
report AS (
  SELECT r.Sector, r.Ticker, r.Volatility_Annual_Pct, r.Return_Annual_Pct,
         b.std_volatility_pct AS Std_Volatility_Pct,
         CASE WHEN r.Volatility_Annual_Pct < b.std_volatility_pct * 0.8e0 THEN 'Low'
              WHEN r.Volatility_Annual_Pct > b.std_volatility_pct * 1.2e0 THEN 'High'
              ELSE 'Standard' END AS Risk_Comparison,
         round(r.Volatility_Annual_Pct - b.std_volatility_pct, 2) + 0.0 AS Volatility_vs_Std_Pct
  FROM risk r LEFT JOIN sector_baselines b ON r.Sector = b.sector
  WHERE r.Volatility_Annual_Pct IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY Volatility_Annual_Pct DESC NULLS LAST, Ticker, Sector)
            AS INTEGER) AS Rank, *
FROM report"""

SECTOR_RISK_SUMMARY_SQL = """
SELECT Sector, count_if(Risk_Comparison = 'Low') AS Low,
       count_if(Risk_Comparison = 'Standard') AS Standard,
       count_if(Risk_Comparison = 'High') AS High, count(*) AS Tickers,
       bool_or(Std_Volatility_Pct IS NOT NULL) AS Has_Baseline,
       avg(Volatility_Annual_Pct) AS Avg_Volatility_Pct
FROM (""" + SECTOR_RISK_REPORT_SQL + """) GROUP BY Sector"""

RISK_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Volatility_Annual_Pct DESC NULLS LAST, Ticker, Sector)
            AS INTEGER) AS Rank, Ticker, Sector, Volatility_Annual_Pct, Return_Annual_Pct
FROM (""" + RISK_PROFILE_SQL + """)"""


RISK_SIGNAL_SCREEN_SQL = """
SELECT r.Ticker, r.Sector, r.Volatility_Annual_Pct, r.Return_Annual_Pct, s.MA_Diff_Pct, s.Trend
FROM (""" + RISK_PROFILE_SQL + """) r JOIN (""" + TREND_SIGNALS_SQL + """) s
  ON r.Ticker = s.Ticker"""


def risk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk per (Ticker, Sector) from zero-filled returns (batch rules)."""
    bars = common.bars(spark, data_dir)
    return risk_ops.risk_profile(common.returns(spark, data_dir), risk_ops.memberships(bars))


def risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised volatility and mean return per ticker and sector; writes the risk table."""
    return common.written(risk_rows(spark, data_dir), spark, "risk_profile", "risk")


def risk_profile_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk measured on adjusted close, so splits and dividends do not distort returns."""
    bars = common.bars(spark, data_dir)
    series = price_series(bars, price_col="adj_close")
    return risk_ops.risk_profile(with_returns(series, fill_value=0.0), risk_ops.memberships(bars))


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk rows ranked from most to least volatile, ranks without gaps."""
    ranked = numbered(risk_rows(spark, data_dir),
                      [F.col("Volatility_Annual_Pct").desc_nulls_last(), F.col("Ticker"),
                       F.col("Sector")], "Rank")
    return ranked.select(F.col("Rank").cast("int").alias("Rank"), "Ticker", "Sector",
                         "Volatility_Annual_Pct", "Return_Annual_Pct")


def compared_rows(spark: SparkSession, data_dir: str, keep_null: bool = False) -> DataFrame:
    """Notebook risk (unfilled returns, half-up rounding) against sector baselines."""
    bars = common.bars(spark, data_dir)
    returns = with_returns(price_series(bars), fill_value=None, filled_col=None)
    rows = risk_ops.risk_profile(returns, risk_ops.memberships(bars), return_col="Daily_Return",
                                 rounding="half_up")
    if not keep_null:
        rows = rows.filter(F.col("Volatility_Annual_Pct").isNotNull())
    return risk_ops.compare_with_baselines(rows, tables.sector_baselines(spark, data_dir))


def sector_report_rows(spark: SparkSession, data_dir: str, keep_null: bool = False) -> DataFrame:
    """The comparison with sector baselines, ranked from most to least volatile."""
    ranked = numbered(compared_rows(spark, data_dir, keep_null), [F.col("Volatility_Annual_Pct").desc_nulls_last(),
                               F.col("Ticker"), F.col("Sector")], "Rank")
    return ranked.select(F.col("Rank").cast("int").alias("Rank"), "Sector", "Ticker",
                         "Volatility_Annual_Pct", "Return_Annual_Pct", "Std_Volatility_Pct",
                         "Risk_Comparison", "Volatility_vs_Std_Pct")


def sector_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's risk against its sector's standard volatility: Low, Standard or High."""
    return sector_report_rows(spark, data_dir)


def sector_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector: how many tickers are Low, Standard or High risk, and their mean volatility."""
    rows = compared_rows(spark, data_dir)
    return rows.groupBy("Sector").agg(
        F.count_if(F.col("Risk_Comparison") == "Low").alias("Low"),
        F.count_if(F.col("Risk_Comparison") == "Standard").alias("Standard"),
        F.count_if(F.col("Risk_Comparison") == "High").alias("High"),
        F.count(F.lit(1)).alias("Tickers"),
        F.max(F.col("Std_Volatility_Pct").isNotNull()).alias("Has_Baseline"),
        F.avg("Volatility_Annual_Pct").alias("Avg_Volatility_Pct"))


def risk_signal_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's annual risk and return beside its latest trend signal."""
    sig = latest_signal_rows(spark, data_dir).select("Ticker", "MA_Diff_Pct", "Trend")
    return risk_rows(spark, data_dir).join(sig, "Ticker").select(
        "Ticker", "Sector", "Volatility_Annual_Pct", "Return_Annual_Pct", "MA_Diff_Pct", "Trend")


VOLATILITY_HISTORY_SQL = "WITH " + RETURNS_SQL + """
SELECT "Date", Ticker,
       CASE WHEN count(Daily_Return_Filled) OVER w = 252
            THEN stddev_samp(Daily_Return_Filled) OVER w * sqrt(252.0) * 100.0 END
         AS Volatility_Annual_Pct
FROM returns
WINDOW w AS (PARTITION BY Ticker ORDER BY "Date" ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)"""

ROLLING_BETA_SQL = "WITH " + RETURNS_SQL + """,
market AS (SELECT "Date", avg(Daily_Return_Filled) AS m FROM returns GROUP BY 1),
j AS (SELECT r.*, market.m FROM returns r JOIN market USING ("Date"))
SELECT "Date", Ticker,
       CASE WHEN count(*) OVER w = 252 AND var_samp(m) OVER w > 0
            THEN covar_samp(Daily_Return_Filled, m) OVER w / var_samp(m) OVER w END AS Beta
FROM j
WINDOW w AS (PARTITION BY Ticker ORDER BY "Date" ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)"""


def volatility_history(spark: SparkSession, data_dir: str, window: int = 252) -> DataFrame:
    """Rolling annualised volatility of zero-filled returns per ticker and day."""
    return risk_ops.rolling_volatility(common.returns(spark, data_dir), window=window)


def rolling_beta(spark: SparkSession, data_dir: str, window: int = 252) -> DataFrame:
    """Each ticker's beta to the equal-weight market return over its trailing 252 rows."""
    bars = common.bars(spark, data_dir)
    returns = common.returns(spark, data_dir)
    market = risk_ops.market_returns(returns)
    return risk_ops.rolling_beta(returns, market, window=window)


SECTOR_ROTATION_SQL = "WITH " + RETURNS_SQL + """,
m AS (SELECT DISTINCT ticker AS Ticker, sector AS Sector FROM daily_bars),
rows AS (SELECT r.*, m.Sector FROM returns r JOIN m USING (Ticker)),
daily AS (SELECT Sector, "Date", avg(Daily_Return_Filled) AS r FROM rows GROUP BY 1, 2),
monthly AS (
  SELECT Sector, date_trunc('month', "Date")::DATE AS Month, count(*) AS Days,
         product(1 + r) - 1 AS g
  FROM daily GROUP BY 1, 2),
tickers AS (
  SELECT Sector, date_trunc('month', "Date")::DATE AS Month, count(DISTINCT Ticker) AS Tickers
  FROM rows GROUP BY 1, 2)
SELECT Sector, Month, Tickers, Days, g * 100.0 AS Month_Return_Pct
FROM monthly JOIN tickers USING (Sector, Month)"""


def sector_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight month return of every sector, to show money moving between sectors."""
    bars = common.bars(spark, data_dir)
    return risk_ops.sector_rotation(common.returns(spark, data_dir), risk_ops.memberships(bars))


RISK_RETURN_FRONTIER_SQL = """
WITH c AS (SELECT DISTINCT Ticker, Volatility_Annual_Pct AS v, Return_Annual_Pct AS r
           FROM (""" + RISK_PROFILE_SQL + """) WHERE isfinite(v) AND isfinite(r))
SELECT CAST(row_number() OVER (ORDER BY v, Ticker) AS INTEGER) AS Position, Ticker,
       v AS Volatility_Annual_Pct, r AS Return_Annual_Pct
FROM c a WHERE NOT EXISTS (
  SELECT 1 FROM c b WHERE b.v <= a.v AND b.r >= a.r AND (b.v < a.v OR b.r > a.r))"""


def risk_return_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers for which no other is at least as calm and as rewarding, and better in one."""
    figures = risk_rows(spark, data_dir).drop("Sector").distinct()
    best = numbered(risk_ops.return_frontier(stage(figures, "risk")),
                    [F.col("Volatility_Annual_Pct"), F.col("Ticker")])
    return best.select("Position", "Ticker", "Volatility_Annual_Pct", "Return_Annual_Pct")


SECTOR_CRASH_SPILLOVER_SQL = "WITH " + returns_sql(price="adj_close") + """,
landed AS (SELECT DISTINCT ticker AS Ticker, trade_date AS "Date", sector AS Sector FROM daily_bars),
days AS (
  SELECT Sector, "Date", avg(Daily_Return) AS r FROM returns JOIN landed USING (Ticker, "Date")
  WHERE Daily_Return IS NOT NULL GROUP BY 1, 2)
SELECT a.Sector, b.Sector AS Other_Sector, count(*) AS Crash_Days, avg(b.r) * 100 AS Mean_Return_Pct,
       count(*) FILTER (b.r <= -0.02) AS Also_Crashed
FROM days a JOIN days b ON a."Date" = b."Date" AND a.Sector <> b.Sector
WHERE a.r <= -0.02 GROUP BY 1, 2"""


def sector_crash_spillover(spark: SparkSession, data_dir: str, drop_pct: float = 2.0) -> DataFrame:
    """Each sector's mean return on the days on which another sector lost ``drop_pct`` percent."""
    series = price_series(common.bars(spark, data_dir), price_col="adj_close", with_sectors=True)
    return risk_ops.crash_spillover(with_returns(series, filled_col=None), drop_pct)
