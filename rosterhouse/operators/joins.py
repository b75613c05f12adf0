"""Join helpers for broadcasting small inputs and handling null or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from rosterhouse.operators.conform import identifier
from rosterhouse.runtime import checkpoint, fits_in_memory

# Broadcast size limit, measured as JSON, which approximates the data's size in a hash table.
MAX_BROADCAST_BYTES = 128 * 1024 * 1024
# Approximate minimum size of a hash table entry: the key, the row copy and their pointers.
_LEAST_ROW_BYTES = 96
# Maximum Bloom filter size in 64-bit words. False positives stay low up to ten million keys.
_SIEVE_WORDS = 1 << 20


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint and measure a join's smaller side, then hint a broadcast or sort-merge join.

    Without a hint, Spark learns the size of an aggregate only after it has started shuffling the
    other side, which may be the entire raw history. Nothing is broadcast if the session disables
    broadcasts. Checkpointing and measuring are skipped only for inputs that would fit even
    assuming an extreme compression ratio.
    """
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    if threshold >= 0 and fits_in_memory(rows, MAX_BROADCAST_BYTES):
        return broadcast(rows)
    checkpointed = checkpoint(rows)
    size_sql = f"coalesce(sum(greatest(octet_length(to_json(struct(*))), {_LEAST_ROW_BYTES})), 0)"
    if (
        threshold >= 0
        and checkpointed.selectExpr(size_sql).first()[0] <= MAX_BROADCAST_BYTES
    ):
        return broadcast(checkpointed)
    return checkpointed.hint("merge")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches.

    ``rows`` is not shuffled. The keys are broadcast as a Bloom filter of bounded size, so the false
    positive rate grows with the number of keys. Key types must be the same on both sides.
    """
    key_hash = f"xxhash64({', '.join(map(identifier, keys.columns))})"
    word_index = expr(f"pmod({key_hash}, {_SIEVE_WORDS})")
    bit_positions = (f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (52, 58))
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_match = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(bloom_filter, might_match, "left_semi"), rows.join(
        bloom_filter, might_match, "left_anti"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``rows`` to an aggregate with one row per key, allowing AQE to split skewed keys.

    Adaptive query execution only splits a skewed join if both sides come directly from a shuffle.
    An aggregate on the join keys needs no further shuffle, so a plain join leaves a skewed key in
    one task. A null-safe join hashes differently, which forces a reshuffle of the small summary.
    """
    return join_null_safe(rows, summary.dropna(subset=list(keys)), keys, how)
