"""Exact top-k inner product search over a bit-sliced index of quantised vectors.

The index is a table of blocks, each with one bitmap per component and bit position. Query blocks
are joined to index blocks in a grid of tasks. Each task computes all scores in bit-sliced form with
bitmap additions and decodes only the top k rows of each block. Spark keeps the top k per query
within each task before the shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    forall,
    lit,
    pmod,
    rint,
    row_number,
    sequence,
    struct,
    transform,
    zip_with,
)

from rosterhouse.functions.numbers import is_finite
from rosterhouse.llm.bit_slices import (
    BitSlices,
    add,
    read,
    to_bitmap,
    to_bit_slices,
    top_k_mask,
)
from rosterhouse.llm.tasks import configure_task_session
from rosterhouse.runtime import materialize

Batches = Iterator[pa.RecordBatch]

_QUERIES_PER_BLOCK = 4096
_QUERIES_AT_ONCE = 128
_BLOCKS_PER_STRIPE = 16
# Subset sums are precomputed for each group of this many components and shared by all queries.
_GROUP = 4
_LONG = np.iinfo(np.int64)


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each ``embedding`` component x to floor(scale * x).

    The integers are stored as doubles, which represent them exactly at any magnitude. Rows with a
    null id or vector, or a null or non-finite component, are dropped. Other columns are ignored.
    """
    components = col("embedding").cast("array<double>")
    all_finite = forall(components, lambda x: is_finite(x))
    # Spark's built-in floor would saturate at the maximum long value.
    rounded = transform(components, lambda x: rint(x * scale))
    vector = zip_with(components, rounded, lambda x, n: n - (n > x * scale).cast("int"))
    valid_embeddings = embeddings.where(col("vec_id").isNotNull() & all_finite)
    return valid_embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))


def build_index(vectors: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Build a bit-sliced index of quantised ``vectors``, one row per block, without a shuffle.

    Each block holds its sorted ``ids``, the minimum of each component (``least``), and the bit
    ``slices`` of the offsets from those minimums.
    """
    configure_task_session(vectors.sparkSession)
    schema = "ids array<long>, least array<double>, slices array<binary>"
    return materialize(
        vectors.mapInArrow(partial(_build_bit_sliced_blocks, rows=block_rows), schema)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, skip_own: bool = True
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` top rows per query.

    ``queries`` are quantised vectors. Ties go to the smaller id, and ``skip_own`` excludes rows
    with the query's own id. Shorter vectors are zero-padded. Duplicate index rows are ranked
    separately; queries are deduplicated by id, keeping the smallest vector. The result is empty if
    either input is. Scores are exact at any magnitude, but a returned score must fit in a long.
    """
    spark = configure_task_session(index.sparkSession)
    queries = materialize(
        queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    num_lanes = math.ceil(queries.count() / _QUERIES_PER_BLOCK) or 1
    num_stripes = max(
        index.count() // _BLOCKS_PER_STRIPE, spark.sparkContext.defaultParallelism
    )
    query_blocks = (
        queries.groupBy(pmod(F.hash("vec_id"), lit(num_lanes)).alias("lane"))
        .agg(collect_list(struct("vec_id", "vector")).alias("queries"))
        .withColumn("stripe", explode(sequence(lit(0), lit(num_stripes - 1))))
    )
    index_blocks = index.withColumn(
        "stripe", pmod(F.hash("ids"), lit(num_stripes))
    ).withColumn("lane", explode(sequence(lit(0), lit(num_lanes - 1))))
    candidates = index_blocks.join(query_blocks, ["lane", "stripe"]).mapInArrow(
        partial(_search_blocks, k=k, skip_own=skip_own),
        "query_id long, vec_id long, score long, overflow long",
    )
    window = Window.partitionBy("query_id").orderBy(
        desc("overflow"), desc("score"), "vec_id"
    )
    ranked = candidates.withColumn("rank", row_number().over(window)).where(
        col("rank") <= k
    )
    overflow_error = (
        "raise_error('a best score of query ' || query_id || ' does not fit a long')"
    )
    score_expr = f"if(overflow = 0, score, {overflow_error}) AS score"
    return ranked.selectExpr("query_id", "rank", "vec_id", score_expr)


def _build_bit_sliced_blocks(batches: Batches, rows: int) -> Batches:
    for batch in batches:
        for offset in range(0, len(batch), rows):
            block = batch.slice(offset, rows).sort_by("vec_id")
            max_dim = pc.max(pc.list_value_length(block["vector"])).as_py() or 1
            values = _to_padded_matrix(
                block["vector"], math.ceil(max_dim / _GROUP) * _GROUP
            )
            mins = values.min(axis=0)
            slices = [bitmap.tobytes() for bitmap in to_bit_slices((values - mins).T)]
            ids, mins = block["vec_id"].to_numpy(), mins.astype(float)
            yield pa.record_batch({"ids": [ids], "least": [mins], "slices": [slices]})


def _search_blocks(batches: Batches, k: int, skip_own: bool) -> Batches:
    for cell in (cell for batch in batches for cell in batch.to_struct_array()):
        ids, mins = cell["ids"].values.to_numpy(), _to_exact_integers(
            cell["least"].values.to_numpy()
        )
        slices = [np.frombuffer(bitmap, "<u8") for bitmap in cell["slices"].as_py()]
        sums = _subset_sums(
            [bitmap.reshape(len(mins) // _GROUP, _GROUP, -1) for bitmap in slices]
        )
        for offset in range(0, len(cell["queries"]), _QUERIES_AT_ONCE):
            query_ids, vectors = (
                cell["queries"].values.slice(offset, _QUERIES_AT_ONCE).flatten()
            )
            query_ids = query_ids.to_numpy()
            weights = _to_padded_matrix(vectors, len(mins))
            scores, bias = _weighted_sums(sums, weights)
            eligible = to_bitmap((ids != query_ids[:, None]) | (not skip_own))
            query_idx, row_idx = np.nonzero(top_k_mask(scores, eligible, k))
            exact = (
                read(scores, query_idx, row_idx) - bias + (weights @ mins)[query_idx]
            )
            clipped = exact.clip(_LONG.min, _LONG.max).astype(np.int64)
            columns = [
                query_ids[query_idx],
                ids[row_idx],
                clipped,
                np.sign(exact - clipped).astype(np.int64),
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score", "overflow"])


def _subset_sums(components: BitSlices) -> BitSlices:
    """Compute the sum of every subset within each group of components."""
    subsets = np.arange(1 << _GROUP, dtype=np.uint64)[:, None]
    sums = []
    for member in range(_GROUP):
        included = subsets >> member & 1
        sums = add(
            sums, [bit_slice[:, member, None] * included for bit_slice in components]
        )
    return sums


def _weighted_sums(sums: BitSlices, weights: np.ndarray) -> tuple[BitSlices, int]:
    """Compute each query's inner product with every row, plus a constant bias, by shift-and-add.

    The sign bit of a two's complement weight is negative. Its sum is added as a bitwise complement,
    which keeps all values unsigned but introduces the bias, returned alongside the products.
    """
    total = []
    sign_bit = int(np.abs(weights).max()).bit_length()
    grouped = weights.reshape(len(weights), -1, _GROUP)
    for bit in range(sign_bit + 1):
        subsets = (grouped >> bit & 1).astype(int) @ (1 << np.arange(_GROUP))
        partial_sum: BitSlices = []
        for group, subset in enumerate(subsets.T):
            partial_sum = add(
                partial_sum, [bit_slice[group, subset] for bit_slice in sums]
            )
        if bit == sign_bit:
            partial_sum = [~bit_slice for bit_slice in partial_sum]
        total = add(total, partial_sum, bit)
    return total, ((1 << len(partial_sum)) - 1) << sign_bit


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width``.

    Truncation is safe because the other operand is zero beyond ``width``.
    """
    padded = pc.list_slice(vectors, 0, width, return_fixed_size_list=True)
    return _to_exact_integers(
        padded.flatten().fill_null(0).to_numpy().reshape(len(vectors), width)
    )


def _to_exact_integers(vectors: np.ndarray) -> np.ndarray:
    """Convert integral doubles to int64 if all inner products fit, otherwise to Python ints."""
    if np.abs(vectors).max() * math.sqrt(vectors.shape[-1]) < 2**31:
        return vectors.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(vectors)
