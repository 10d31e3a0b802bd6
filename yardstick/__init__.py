"""Reliability analytics for scheduled job runs and profitability analytics for auction lots, on Spark.

Operators are lazy DataFrame transformations built from Spark's own expressions; they never
create, stop or reconfigure a session. ``yardstick.plans`` holds the runnable jobs that read
tables from a folder, and ``yardstick.streaming`` the Structured Streaming variants.
"""

__all__ = ["schemas"]
