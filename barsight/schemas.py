"""Declared schemas of the input tables and published outputs."""

from pyspark.sql import types as T

DAILY_BARS = T.StructType([
    T.StructField("trade_date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

BAR_UPDATES = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("trade_date", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

BASKET = T.StructType([
    T.StructField("sector", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("listed_on", T.DateType()),
])

SECTOR_BASELINES = T.StructType([
    T.StructField("sector", T.StringType()),
    T.StructField("std_volatility_pct", T.DoubleType()),
])

SCREENS = T.StructType([
    T.StructField("screen_id", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("trends", T.ArrayType(T.StringType())),
    T.StructField("sectors", T.ArrayType(T.StringType())),
    T.StructField("top_n", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

# Published outputs, in the column order the dashboard reads.
RISK = T.StructType([
    T.StructField("Ticker", T.StringType()),
    T.StructField("Sector", T.StringType()),
    T.StructField("Volatility_Annual_Pct", T.DoubleType()),
    T.StructField("Return_Annual_Pct", T.DoubleType()),
])

SIGNALS = T.StructType([
    T.StructField("Ticker", T.StringType()),
    T.StructField("Price", T.DoubleType()),
    T.StructField("MA50", T.DoubleType()),
    T.StructField("MA_Diff_Pct", T.DoubleType()),
    T.StructField("Trend", T.StringType()),
])

GROWTH = T.StructType([
    T.StructField("Date", T.DateType()),
    T.StructField("Ticker", T.StringType()),
    T.StructField("Investment_Value_Numeric", T.DoubleType()),
])

CORRELATION_PAIRS = T.StructType([
    T.StructField("Ticker_A", T.StringType()),
    T.StructField("Ticker_B", T.StringType()),
    T.StructField("Correlation", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "daily_bars": DAILY_BARS,
    "bar_updates": BAR_UPDATES,
    "basket": BASKET,
    "sector_baselines": SECTOR_BASELINES,
    "screens": SCREENS,
}
