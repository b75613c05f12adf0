"""Expansion of integer ranges into rows without building a whole range as one array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, when

_BLOCK_SIZE = 65_536


def explode_range(
    rows: DataFrame,
    first: Column,
    last: Column,
    output_column: str,
    spread: bool = False,
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last`` inclusive, in ``output_column``.

    A reversed range or a null bound produces no rows. The range is exploded into blocks and then
    into values, so arrays stay small even for billions of values. With ``spread``, the blocks are
    repartitioned so that no single task has to generate an entire range.
    """
    first = first.cast("long")
    last = last.cast("long")
    block_start = col(output_column)
    block_starts = when(
        first <= last, sequence(first, last, lit(_BLOCK_SIZE).cast("long"))
    )
    values = sequence(block_start, least(block_start + (_BLOCK_SIZE - 1), last))
    blocks = rows.withColumn(output_column, explode(block_starts))
    return (blocks.repartition(*blocks.columns) if spread else blocks).withColumn(
        output_column, explode(values)
    )
