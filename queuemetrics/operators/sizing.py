"""Size-checked broadcast for the small side of a join.

A side is broadcast only after counting it against a row limit. Beyond the
limit the join is left to Spark's shuffle join, where adaptive execution can
still split skewed partitions.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that may be broadcast. Dimension-derived sides are short rows of a few
# strings and dates, so this keeps a broadcast well under 100 MB.
DEFAULT_BROADCAST_ROWS = 250_000


def within_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (stops counting just past the limit)."""
    return max_rows > 0 and df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bounded_by: DataFrame = None, fits: Optional[bool] = None
) -> DataFrame:
    """Return ``df`` hinted for broadcast when it has at most ``max_rows`` rows.

    ``bounded_by`` names a table that ``df`` cannot outgrow (a filter,
    projection or aggregate of it); checking that table instead lets several
    derived sides share one check. ``fits`` passes the result of a check the
    caller already made on that table.
    """
    if fits is None:
        fits = within_rows(df if bounded_by is None else bounded_by, max_rows)
    return F.broadcast(df) if fits else df
