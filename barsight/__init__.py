"""barsight: daily equity analytics on Apache Spark.

From a landed table of daily price bars (ticker, trade date, close, adjusted
close, volume, load time) the package derives a clean price series and from it
daily returns, annualised risk and return, sector risk comparisons, moving
average trend signals, the growth of a fixed investment, return correlations
and the dashboard views built on them.  Every operator is a plain function
from DataFrame to DataFrame; the ``jobs`` modules bind them to table folders.
"""

__version__ = "0.1.0"
