"""Call-centre queue analytics on Spark.

Rolls interval-level queue metrics up to days, labels each queue with a line
of business from an effective-dated dimension, cleans client and caller
attributes, derives offered, abandoned, handle-time and service-level measures,
and refreshes a date range of a day-partitioned call fact and its daily
summary in a way that is safe to rerun.
"""

from .config import RunWindow

__all__ = ["RunWindow"]
