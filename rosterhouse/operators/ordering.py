"""Skew-resistant lag/lead, rank and quantile operators that never sort a whole key in one task.

A window function sends all rows of a key to one task, and ``percentile`` holds them in memory.
These operators split each key into ordered ranges, process the ranges in parallel, and exchange
only one or two rows per range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    floor,
    lag,
    lead,
    spark_partition_id,
    struct,
    unix_seconds,
    when,
)

from rosterhouse.operators.joins import join_null_safe
from rosterhouse.runtime import checkpoint

_SLICE_SECONDS = 24 * 3600


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous`` and ``following`` structs: the lag and lead per key by ``time_column``.

    The structs contain ``time_column`` and ``extra_columns``, and are null where there is no such
    row. Timestamps must be unique within a key.

    Lag and lead are first computed within each day. Only each day's first and last rows then need
    a window over the whole key, which limits it to two rows per day even for a skewed key.
    """
    day = floor(unix_seconds(time_column) / _SLICE_SECONDS)
    rows = rows.withColumns(
        {"_row": struct(time_column, *extra_columns), "_slice": day}
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(time_column)
    previous_row = lag("_row").over(window)
    next_row = lead("_row").over(window)
    return (
        rows.withColumns({"previous": previous_row, "following": next_row})
        .withColumn(
            "_slice", expr("if(previous IS NULL OR following IS NULL, NULL, _slice)")
        )
        .withColumns(
            {
                "previous": coalesce("previous", previous_row),
                "following": coalesce("following", next_row),
            }
        )
        .drop("_row", "_slice")
    )


def value_positions(
    rows: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the sort position of each distinct non-null value within its key.

    Returns one row per key and value, with the row counts ``below``, ``equal`` to and ``above`` it.

    Equal values are counted before any shuffle. Range partitioning then gives evenly sized
    partitions for any distribution, and each one's offset is the total of the preceding ones.
    """
    counts = (
        rows.where(col(value_column).isNotNull()).groupBy(*keys, value_column).count()
    )
    # Range boundaries are sampled, so checkpoint them before two steps depend on them. Wrapping
    # the keys in a struct lets the join work when a key is null or there are no keys.
    partitioned = checkpoint(
        counts.repartitionByRange(*keys, value_column).select(
            struct(*keys).alias("_group"),
            spark_partition_id().alias("_slice"),
            value_column,
            col("count").alias("equal"),
        )
    )
    group_window = Window.partitionBy("_group")
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(F.sum("equal").alias("_size"))
        .select(
            "_group",
            "_slice",
            (F.sum("_size").over(group_window.orderBy("_slice")) - col("_size")).alias(
                "_offset"
            ),
            F.sum("_size").over(group_window).alias("_total"),
        )
    )
    partition_window = Window.partitionBy("_group", "_slice").orderBy(value_column)
    cumulative_count = col("_offset") + F.sum("equal").over(partition_window)
    return (
        partitioned.join(offsets, ["_group", "_slice"], "left")
        .withColumn("_reached", cumulative_count)
        .selectExpr(
            "_group.*",
            value_column,
            "_reached - equal AS below",
            "equal",
            "_total - _reached AS above",
        )
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], value_column: str, rank_column: str
) -> DataFrame:
    """Add ``rank_column``: one plus the number of rows with the same key and a greater value.

    Ties share a rank, and null values get a null rank.
    """
    rows = checkpoint(rows)
    ranks = value_positions(rows, keys, value_column).select(
        *keys, value_column, (col("above") + 1).alias(rank_column)
    )
    return join_null_safe(rows, ranks, [*keys, value_column], "left")


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each key's non-null ``row_count`` and one quantile column per named probability.

    With n sorted values, quantile q lies at position q * (n - 1), linearly interpolated.
    """
    positions = value_positions(rows, keys, value_column)
    last_index = expr("below + equal + above - 1")
    numeric_value = col(value_column).cast("double")

    def value_at(index: Column) -> Column:
        return F.max(when(col("below") <= index, numeric_value))

    def compute_quantile(probability: float) -> Column:
        position = last_index * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    return positions.groupBy(*keys).agg(
        F.sum("equal").alias("row_count"),
        *(
            compute_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )
