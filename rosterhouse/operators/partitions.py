"""Partition sizing by row count, for data whose compressed size is a poor guide to memory use."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from rosterhouse.runtime import fits_in_memory

# Approximate limit on the decoded bytes that a single task groups or sorts.
TASK_BYTES = 128 * 1024 * 1024


def spread(rows: DataFrame, keys: Sequence[str], row_bytes: int) -> DataFrame:
    """Repartition rows of about ``row_bytes`` each before grouping by nearly unique ``keys``.

    Such a grouping barely reduces the data, so a task would hold its whole input split or shuffle
    partition. Scaling the partition count with the row count keeps task size bounded. ``rows``
    should be cheap to count.
    """
    num_partitions = (
        1
        if fits_in_memory(rows, TASK_BYTES)
        else math.ceil(rows.count() * row_bytes / TASK_BYTES)
    )
    if num_partitions <= 1:
        return rows
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )
