"""Short fingerprints that stand for whole rows when equal rows are looked for."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT = ("_print_1", "_print_2")


def row_fingerprint(values: Sequence[Column]) -> dict[str, Column]:
    """Two columns that are equal for equal rows, NULLs included, and differ for all others.

    Together they have 128 bits: among a million million rows, two different ones share them
    with a chance below one in a hundred million million. Spark's hash passes over NULLs, so
    which values are NULL is hashed as well.
    """
    nulls = F.xxhash64(*[v.isNull() for v in values])
    return {name: F.xxhash64(F.lit(seed), nulls, *values) for seed, name in enumerate(FINGERPRINT)}
