"""marketlens: daily market time-series analytics as Spark DataFrame jobs.

Loads vendor price bars, computes technical, sector and regime features for
any number of symbols at once, trains boosted-tree and seasonal ARIMA
forecasters, settles forecasts against stored prices and answers accuracy,
signal and freshness questions.  Every operator takes and returns Spark
DataFrames; nothing is collected to the driver.
"""

__version__ = "0.1.0"
