"""Helpers for Python code that runs in Spark tasks on size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rosterhouse.runtime import materialize
from rosterhouse.session import prepare

_BYTES_PER_MIB = 1024 * 1024
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_task_session(
    spark: SparkSession, bulky_results: bool = False
) -> SparkSession:
    """Apply the library's session settings and cap the size of Arrow batches sent to Python.

    By default, Spark sends 10,000 documents per batch regardless of their length. ``bulky_results``
    lowers the cap further so that each result fits in the socket's send buffer: a worker that
    blocks on a write while its input overflows can deadlock.

    The cap is never raised, because a previously built plan may still rely on it.
    """
    max_bytes = _BYTES_PER_MIB if bulky_results else 4 * _BYTES_PER_MIB
    if spark._jconf.arrowMaxBytesPerBatch() > max_bytes:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(max_bytes))
    return prepare(spark)


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and have Spark delete the shuffle files before the next step adds more.

    Otherwise the files remain on disk until garbage collection finds them unused.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def cache_per_worker[D, T](
    spark: SparkSession, build: Callable[[D], T], data: D
) -> Callable[[], T]:
    """Broadcast size-bounded ``data`` and return a function tasks call to get ``build(data)``.

    Each Python worker builds the object once and reuses it, including its caches, across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by ``keys`` to about ``rows`` rows per batch, keeping groups intact.

    The caller must ensure that group sizes are bounded.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for offset in range(0, len(batch), rows):
            combined = pa.concat_batches([*pending, batch.slice(offset, rows)])
            last_group_start = run_boundaries(
                *(combined[key].to_numpy() for key in keys)
            )[-2]
            if last_group_start:
                yield combined.slice(0, last_group_start)
            pending = [combined.slice(last_group_start)]
    yield from pending


def run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows equal in all ``columns``, then the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a fixed pseudorandom permutation of unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
