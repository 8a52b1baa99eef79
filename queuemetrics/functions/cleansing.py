"""Column rules that clean reported attributes.

All rules are native Spark expressions, so they stay inside whole-stage
code generation and never move rows into Python.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config as C


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True for the three spellings of a missing value: NULL, '' and '-'."""
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | (c == F.lit(C.DASH))


def fill_unassigned(c) -> Column:
    """'-' becomes 'unassigned'; NULL, '' and every other value stay as they are."""
    c = _col(c)
    return F.when(c == F.lit(C.DASH), F.lit(C.UNASSIGNED)).otherwise(c)


def fill_unknown(c) -> Column:
    """NULL, '' and '-' become 'unknown'; other values keep case and spaces."""
    c = _col(c)
    return F.when(is_missing(c), F.lit(C.UNKNOWN)).otherwise(c)


def decode_values(c, mapping: Mapping[str, str]) -> Column:
    """Replace values whose lower-cased form is a key of ``mapping``; keep the rest.

    The comparison is exact on the lower-cased value, without trimming.
    """
    c = _col(c)
    lowered = F.lower(c)
    chain = None
    for code, label in mapping.items():
        cond = lowered == F.lit(code)
        chain = F.when(cond, F.lit(label)) if chain is None else chain.when(cond, F.lit(label))
    return c if chain is None else chain.otherwise(c)


def decode_constituent(c, codes: Mapping[str, str] = C.CONSTITUENT_CODES) -> Column:
    """Missing spellings become 'unknown', then short constituent codes are decoded."""
    return decode_values(fill_unknown(c), codes)


def decode_subfunction(c, aliases: Mapping[str, str] = C.SUBFUNCTION_ALIASES) -> Column:
    """Missing spellings become 'unknown', then sub-function aliases are replaced."""
    return decode_values(fill_unknown(c), aliases)


def scrub_client_name(c, junk: str = C.CLIENT_NAME_JUNK_CHARS) -> Column:
    """Delete LF, CR, tab and no-break space anywhere, then trim outer spaces."""
    return F.trim(F.translate(_col(c), junk, ""))


def client_key(c) -> Column:
    """Normalised client name used to group spellings: scrubbed and lower-cased."""
    return F.lower(scrub_client_name(c))


def is_countable_client(key) -> Column:
    """A normalised client key that names a real client (not NULL, '' or '-')."""
    key = _col(key)
    return key.isNotNull() & (key != F.lit("")) & (key != F.lit(C.DASH))


def name_head(name, suffix_length: int = C.QUEUE_NAME_SUFFIX_LENGTH) -> Column:
    """The queue name without its last ``suffix_length`` characters ('' when shorter)."""
    name = _col(name)
    return F.left(name, F.greatest(F.length(name) - F.lit(suffix_length), F.lit(0)))


def function_from_queue_name(
    name,
    fallback,
    tokens: Sequence[str] = C.QUEUE_NAME_FUNCTION_TOKENS,
    suffix_length: int = C.QUEUE_NAME_SUFFIX_LENGTH,
) -> Column:
    """First token found in the lower-cased head of the queue name, else ``fallback``.

    ``fallback`` is returned raw, so NULL, '' and '-' survive.
    """
    head = F.lower(name_head(name, suffix_length))
    branches = [(head.contains(F.lit(t)), F.lit(t)) for t in tokens]
    first_cond, first_val = branches[0]
    chain = reduce(lambda acc, b: acc.when(b[0], b[1]), branches[1:], F.when(first_cond, first_val))
    return chain.otherwise(_col(fallback))


def name_matches_any(name, patterns: Sequence[str]) -> Column:
    """True when the name contains any of ``patterns``, ignoring case."""
    name = _col(name)
    return reduce(lambda a, b: a | b, [name.ilike(f"%{p}%") for p in patterns])


def resolve_lob(bucket, sector) -> Column:
    """Reported LOB: the sector (NULL or '-' as 'unknown') for the sector bucket, else the bucket."""
    bucket, sector = _col(bucket), _col(sector)
    from_sector = F.coalesce(F.nullif(sector, F.lit(C.DASH)), F.lit(C.UNKNOWN))
    return F.when(bucket == F.lit(C.SECTOR_BUCKET), from_sector).otherwise(bucket)


def callcenter_segment(bucket) -> Column:
    """Segment label for queues of the sector bucket, NULL for all others."""
    return F.when(_col(bucket) == F.lit(C.SECTOR_BUCKET), F.lit(C.SECTOR_SEGMENT))
