"""Surrogate id generation without a sequence or a global sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

_NUM_ID_BUCKETS = 1 << 16


def get_max_id(rows: DataFrame, column: str = "id") -> int:
    """Return the maximum id in use, or 0 if there is none."""
    return rows.agg(F.max(column)).first()[0] or 0


def with_surrogate_ids(
    rows: DataFrame, natural_key: Sequence[str], after: int = 0, column: str = "id"
) -> DataFrame:
    """Prepend a column of unique ids greater than ``after``. Ids are not consecutive.

    Rows are hashed on ``natural_key`` into buckets, and each bucket is numbered independently from
    a disjoint set of ids. Unlike hashes, the ids cannot collide; unlike partition-based ids, they
    do not depend on partitioning or task retries.
    """
    bucket = pmod(xxhash64(*natural_key), lit(_NUM_ID_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*natural_key))
        .cast("bigint")
    )
    surrogate_id = (row_number - 1) * _NUM_ID_BUCKETS + col("_lane") + (after + 1)
    return rows.withColumn("_lane", bucket).select(
        surrogate_id.alias(column), *rows.columns
    )
