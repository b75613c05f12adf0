"""Point-in-interval and overlap joins on half-open time intervals, using only equi-joins.

The distinct timestamps are indexed in order. Each interval is decomposed into aligned (dyadic)
blocks of 1, 2, 4, ... indices, at most two of each size, and each timestamp looks up the one block
of each size that contains it. The two therefore match exactly once if the timestamp lies in the
interval and never otherwise, regardless of the number or length of a key's intervals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
)

from rosterhouse.operators.joins import broadcast_if_small, join_null_safe
from rosterhouse.operators.ordering import value_positions


def join_overlapping(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    start: str = "start_date",
    end: str = "end_date",
) -> DataFrame:
    """Join rows that have equal ``keys`` and overlapping intervals.

    In the result, ``start`` and ``end`` bound the intersection. Empty, reversed and null-bounded
    intervals match nothing. The two sides must have no other column name in common.

    When two intervals overlap, one starts inside the other. The join matches on that condition, so
    its output needs no further filtering.
    """
    left, right = (rows.where(col(start) < col(end)) for rows in (left, right))
    timeline = _Timeline(
        left.select(start, end).union(right.select(start, end)), start, end
    )
    left, right = timeline.numbered(left), timeline.numbered(right)

    def build_join_side(
        intervals: DataFrame, points: DataFrame, is_left: bool
    ) -> DataFrame:
        interval_blocks = timeline.covering(intervals).withColumn(
            "_left_hosts", lit(is_left)
        )
        point_blocks = timeline.holding(points).withColumn(
            "_left_hosts", lit(not is_left)
        )
        return interval_blocks.unionByName(point_blocks).drop("_first", "_end")

    # Exclude each right interval's start index, so that intervals with equal starts match once.
    right_blocks = build_join_side(
        right.withColumn("_first", col("_first") + 1), right, is_left=False
    )
    pairs = build_join_side(left, left, is_left=True).join(
        right_blocks.withColumnsRenamed({start: "_other_start", end: "_other_end"}),
        [*keys, "_left_hosts", "_bits", "_block"],
    )
    overlap_bounds = {
        start: greatest(start, "_other_start"),
        end: least(end, "_other_end"),
    }
    temp_columns = ["_left_hosts", "_bits", "_block", "_other_start", "_other_end"]
    return pairs.withColumns(overlap_bounds).drop(*temp_columns)


def min_active_value(
    intervals: DataFrame, keys: Sequence[str], value_column: str, start: str, end: str
) -> DataFrame:
    """Return each key's minimum active value at every ``instant`` its intervals start or end.

    An interval is active from ``start`` (inclusive) to ``end`` (exclusive); a null end means it is
    open-ended. Instants with no active interval are omitted. ``intervals`` is read three times.

    Values are pre-aggregated per block, so individual intervals are never joined to instants.
    """
    timeline = _Timeline(intervals, start, end)
    blocks = timeline.covering(timeline.numbered(intervals))
    min_per_block = blocks.groupBy(*keys, "_bits", "_block").agg(
        F.min(value_column).alias(value_column)
    )
    bounds = intervals.select(
        *keys, explode(array_compact(array(start, end))).alias("instant")
    )
    point_blocks = timeline.holding(
        timeline.with_step(bounds.distinct(), "instant", "_first")
    )
    joined = join_null_safe(
        point_blocks, min_per_block, [*keys, "_bits", "_block"], "inner"
    )
    return joined.groupBy(*keys, "instant").agg(F.min(value_column).alias(value_column))


class _Timeline:
    """A zero-based, ordered index of the distinct start and end timestamps of ``intervals``."""

    def __init__(self, intervals: DataFrame, start: str, end: str) -> None:
        self._start, self._end = start, end
        instants = intervals.select(
            explode(array(start, end)).alias("instant")
        ).distinct()
        ranks = value_positions(instants, [], "instant").select("instant", "below")
        self._steps = broadcast_if_small(ranks)
        self._bits = self._steps.count().bit_length()

    def with_step(
        self, rows: DataFrame, time_column: str, index_column: str
    ) -> DataFrame:
        indices = self._steps.toDF(time_column, index_column)
        return rows.join(indices, time_column, "left").select(
            *rows.columns, index_column
        )

    def numbered(self, intervals: DataFrame) -> DataFrame:
        """Add the indices ``_first`` and ``_end``. A null end is indexed after all others."""
        indexed = self.with_step(
            self.with_step(intervals, self._start, "_first"), self._end, "_end"
        )
        return indexed.fillna({"_end": 1 << self._bits})

    def covering(self, indexed: DataFrame) -> DataFrame:
        """Decompose each interval into one row per aligned ``_block`` of 2 ** ``_bits`` indices."""
        low = "-shiftright(-_first, _bits)"
        high = "shiftright(_end, _bits)"
        # Blocks low to high - 1 lie within the interval. Sibling pairs merge into the next size.
        unpaired = (
            f"array(if({low} % 2 = 1, {low}, -1), if({high} % 2 = 1, {high} - 1, -1))"
        )
        contained = self._by_size(indexed).where(f"{low} < {high}")
        return contained.withColumn("_block", explode(expr(unpaired))).where(
            "_block >= 0"
        )

    def holding(self, indexed: DataFrame) -> DataFrame:
        """Emit one row per block size, with the ``_block`` that contains the index ``_first``."""
        return self._by_size(indexed).withColumn(
            "_block", expr("shiftright(_first, _bits)")
        )

    def _by_size(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_bits", explode(sequence(lit(0), lit(self._bits))))
