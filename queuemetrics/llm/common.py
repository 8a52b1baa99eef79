"""Shared pieces of the text operators: staged tables, folds, hashes and packed columns."""

from __future__ import annotations

import ctypes
import gc
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuemetrics.sources.storage import new_job_dir

# Data of a batch that a function is given at a time; as Python objects it takes several times as much.
SLICE_BYTES = 4 << 20


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the session's shared job folder and read it back.

    Cuts the lineage: later steps, and retries after a lost executor, start from
    the files instead of recomputing what led to them.
    """
    path = new_job_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_column: Column, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id, written as text, modulo ``folds`` (null id: null)."""
    return F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(folds))


def in_fold(id_column: Column, folds: int, held: int) -> Column:
    """True for rows of the held-out fold; rows without an id are never held out."""
    return F.coalesce(fold(id_column, folds) == held, F.lit(False))


def total_bytes(df: DataFrame, column: str) -> int:
    """Bytes in a text column over all rows; sizes the number of groups of later steps."""
    return df.agg(F.sum(F.octet_length(F.col(column)).cast("long"))).first()[0] or 0


def groups_for(amount: float, per_group: float, at_least: int = 1) -> int:
    """How many groups keep each near ``per_group``; grows in proportion to ``amount``."""
    return max(at_least, int(np.ceil(amount / per_group)))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit (splitmix64)."""
    x = np.asarray(x, dtype=np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def texts_of(column: pa.Array) -> list[str]:
    """The texts of an Arrow column, nulls as empty texts."""
    return [t or "" for t in column.to_pylist()]


_tables: dict = {}
_asked: set = set()
_task: list = [None]


def worker_table(key, build):
    """A table of this worker process, built when first asked for and kept for its later tasks.

    Workers outlive the step they were started for, so it goes after a task that did not ask for it.
    """
    _asked.add(key)
    if key not in _tables:
        _tables[key] = build()
    return _tables[key]


def drop_idle_tables(task) -> None:
    """When a new task begins, free the tables that the last one did not ask for."""
    if task != _task[0]:
        idle = _tables.keys() - _asked
        for key in idle:
            del _tables[key]
        if idle:
            # Tables refer to themselves, so only a collection frees them.
            gc.collect()
        _asked.clear()
        _task[0] = task


def _begin() -> None:
    context = TaskContext.get()
    drop_idle_tables(context and context.taskAttemptId())


try:
    _trim = ctypes.CDLL(None).malloc_trim
except (AttributeError, OSError, TypeError):  # only glibc has it, and only it needs it
    _trim = None


def release_memory() -> None:
    """Hand freed memory back to the system; else a worker keeps what its largest batch took."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, about SLICE_BYTES at a time; an empty batch as it is."""
    rows = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, SLICE_BYTES))
    for at in range(0, max(1, batch.num_rows), rows):
        yield batch.slice(at, rows)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches of a ``mapInArrow`` task in slices, without what earlier tasks left in memory."""
    _begin()
    for batch in batches:
        yield from slices(batch)
        release_memory()


def by_group(function):
    """A function for ``applyInArrow`` that leaves no freed memory with the worker."""
    def run(table: pa.Table) -> pa.Table:
        _begin()
        out = function(table)
        release_memory()
        return out

    return run


def _run(function, columns):
    # Looked up by name, so that workers share one set of tables instead of unpickling their own.
    _begin()
    batch = pa.RecordBatch.from_arrays(list(columns), names=[str(i) for i in range(len(columns))])
    out = pa.concat_arrays([function(*part.columns) for part in slices(batch)])
    release_memory()
    return out


def once(function, kind: str):
    """A column function over Arrow arrays that runs once a row.

    Spark may repeat a deterministic function for each column that uses its result;
    marked as not deterministic, a costly one is computed a single time.
    """
    return F.arrow_udf(lambda *columns: _run(function, columns), kind).asNondeterministic()


class RecentTable(dict):
    """Results by key, computed when first asked for, in bounded memory.

    When it holds ``most`` entries a new table is begun; what is asked for again is taken
    over from the last one, so frequent keys are not computed anew.
    """

    def __init__(self, compute, most: int):
        super().__init__()
        self.compute, self.most, self.last = compute, most, {}

    def __missing__(self, key: str):
        value = self.last.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.most:
            self.last = dict(self)
            self.clear()
        # Long keys seldom come again.
        if len(key) < 100:
            self[key] = value
        return value


def list_array(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from all elements in a row and the length of each list."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
