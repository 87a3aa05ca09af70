"""Growth of a fixed investment over each ticker's series.

Product form (daily batch): value = principal x running product of
(1 + filled return), so day one equals the principal and a -100% day makes
every later value 0.  Log form (notebook): value = principal x exp(running sum
of ln(1 + return)); null and non-positive growth factors are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsight.functions.amounts import lakh_format
from barsight.functions.numeric import round_half_even, round_half_up
from barsight.operators.series import running

PRINCIPAL = 100000.0


def wealth_growth(returns: DataFrame, principal: float = PRINCIPAL,
                  return_col: str = "Daily_Return_Filled") -> DataFrame:
    """Date, Ticker, Investment_Value_Numeric (whole number, ties to even)."""
    factor = F.product(F.lit(1.0) + F.col(return_col)).over(running())
    return returns.select(
        "Date", "Ticker",
        round_half_even(factor * F.lit(principal), 0).alias("Investment_Value_Numeric"))


def wealth_growth_log(returns: DataFrame, principal: float = PRINCIPAL,
                      return_col: str = "Daily_Return") -> DataFrame:
    """The notebook's growth table with its intermediate columns."""
    r = F.col(return_col)
    log_ret = F.when(r.isNotNull() & (F.lit(1.0) + r > 0), F.log(F.lit(1.0) + r))
    return (returns.select("Date", "Ticker", r.alias("Daily_Return"))
            .withColumn("Log_Return", log_ret)
            .withColumn("Sum_Log_Return", F.sum("Log_Return").over(running()))
            .withColumn("Cumulative_Growth", F.exp("Sum_Log_Return"))
            .withColumn("Investment_Value_Numeric",
                        round_half_up(F.col("Cumulative_Growth") * F.lit(principal), 0)))


def formatted_amount(value_col: str = "Investment_Value_Numeric"):
    """The value as a lakh-style grouped string."""
    return lakh_format(value_col)


def drawdowns(growth: DataFrame, value_col: str = "Investment_Value_Numeric") -> DataFrame:
    """Deepest fall of each ticker's value from its running peak.

    Max_Drawdown_Pct = (trough / peak - 1) x 100 at the worst point (0 when
    the value never falls); the peak is the highest value up to the trough,
    dated at its first occurrence; among equal drawdowns the earliest trough
    wins.  Running frames make this one pass per ticker.
    """
    value = F.col(value_col)
    peak = F.max(F.struct(value.alias("v"), (-F.unix_date("Date")).alias("neg_day"))).over(
        running())
    marked = growth.withColumn("_peak", peak)
    dd = F.try_divide(value, F.col("_peak.v")) - F.lit(1.0)
    worst = marked.withColumn("_dd", dd).groupBy("Ticker").agg(F.min(F.struct(
        F.coalesce(F.col("_dd"), F.lit(0.0)).alias("dd"), F.col("Date").alias("trough"),
        F.col("_peak.v").alias("peak_value"), F.col("_peak.neg_day").alias("neg_day"),
        value.alias("trough_value"))).alias("_w"))
    return worst.select(
        "Ticker",
        (F.col("_w.dd") * F.lit(100.0) + F.lit(0.0)).alias("Max_Drawdown_Pct"),
        F.date_from_unix_date(-F.col("_w.neg_day")).alias("Peak_Date"),
        F.col("_w.trough").alias("Trough_Date"),
        F.col("_w.peak_value").alias("Peak_Value"),
        F.col("_w.trough_value").alias("Trough_Value"))


def investment_value(principal: float = PRINCIPAL) -> Column:
    """The value of a stake from a row's unrounded Growth factor (ties to even)."""
    return round_half_even(F.col("Growth") * F.lit(principal), 0)
