"""Fund returns and basket leaders on Spark.

Loads daily prices and dividends, computes each fund's trailing 12-month total return, and reports the top-performing
fund in each basket.
"""

__version__ = "0.2.0"
