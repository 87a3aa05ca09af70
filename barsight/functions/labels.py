"""Trend and risk labels.

The trend labels are the dashboard's exact texts, emoji included; the two
arrows carry a trailing variation selector (U+FE0F).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsight.functions.numeric import col_of

# Trend labels, strongest rise to strongest fall, then the neutral label.
STRONG_BULLISH = "Strong Bullish \U0001F680"
WEAK_BULLISH = "Weak Bullish \u2197\ufe0f"
STRONG_BEARISH = "Strong Bearish \U0001FA78"
WEAK_BEARISH = "Weak Bearish \u2198\ufe0f"
NEUTRAL = "Neutral"
TREND_LABELS = (STRONG_BULLISH, WEAK_BULLISH, WEAK_BEARISH, STRONG_BEARISH, NEUTRAL)

# Risk classes against a sector's standard volatility.
RISK_LOW, RISK_STANDARD, RISK_HIGH = "Low", "Standard", "High"


def classify_trend(diff: str | Column, strong: float = 2.0, neutral: bool = True) -> Column:
    """Trend label of an already rounded moving-average distance (percent).

    First match wins: above ``strong`` is Strong Bullish, above 0 Weak Bullish,
    below ``-strong`` Strong Bearish, below 0 Weak Bearish.  What is left (zero
    or null) is Neutral, or Weak Bearish when ``neutral`` is False (the
    notebook's labelling, which has no neutral class).
    """
    d = col_of(diff)
    labels = (F.when(d > strong, STRONG_BULLISH)
              .when(d > 0, WEAK_BULLISH)
              .when(d < -strong, STRONG_BEARISH))
    if neutral:
        return labels.when(d < 0, WEAK_BEARISH).otherwise(NEUTRAL)
    return labels.otherwise(WEAK_BEARISH)


def classify_risk(vol: str | Column, baseline: str | Column,
                  low: float = 0.8, high: float = 1.2) -> Column:
    """Low below ``low`` x baseline, High above ``high`` x baseline, else Standard.

    Standard also covers a null volatility or a null baseline.
    """
    v, b = col_of(vol), col_of(baseline)
    return (F.when(v < b * F.lit(low), RISK_LOW)
            .when(v > b * F.lit(high), RISK_HIGH)
            .otherwise(RISK_STANDARD))


def is_bullish(trend: str | Column) -> Column:
    """Case-sensitive substring test, as the dashboard counts labels."""
    return col_of(trend).contains("Bullish")


def is_bearish(trend: str | Column) -> Column:
    return col_of(trend).contains("Bearish")
