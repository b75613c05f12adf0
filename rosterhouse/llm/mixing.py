"""Sample corpus sources by target weight into evenly mixed, shuffled shards.

Each source's documents are concatenated in a seeded random order, repeated for each additional
epoch, and the resulting stream is split into blocks of equal word count. The source's target
determines an exact block quota. A binary tree over the shards then splits all quotas at once: at
each node, one multivariate hypergeometric draw gives the left child's share, which matches the
distribution of a global shuffle of the blocks. Each shard thus gets a disjoint range of every
source's draws. A permutation maps draws to blocks, and documents are shuffled within each shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from rosterhouse.llm.columns import (
    WHITESPACE,
    document_key,
    pack_columns,
    repeat_rows,
    unpack_columns,
    text_or_empty,
)
from rosterhouse.llm.tasks import configure_task_session
from rosterhouse.operators.joins import join_null_safe
from rosterhouse.operators.ranges import explode_range
from rosterhouse.runtime import materialize

_WORDS_PER_SHARD = 4_000_000
_MIN_SHARDS = 8
# With more shards than this, each task writes several shards sequentially.
_MAX_TASKS = 100_000
# Hypergeometric draws need fewer than 10**9 items, so the block size grows to respect this cap.
_MAX_BLOCKS = 500_000_000
# A prime larger than any quota, so multiplying by it modulo a quota is a permutation.
_STRIDE = 2_654_435_761
# Tree levels expanded per task. The resulting nodes are expanded further in separate tasks.
_LEVELS_PER_TASK = 8


@dataclass(frozen=True)
class MixPlan:
    """The documents sampled for a mix and their shard assignments. Contains no document text.

    ``documents`` has one row per distinct ``doc`` with its ``source``, ``size`` and number of
    ``copies``. ``sources`` has one row per ``source`` with its ``source_size`` and ``target``.
    ``placements`` has a ``shard`` and a ``sort_key`` for each sampled ``doc`` and ``epoch``.
    """

    documents: DataFrame
    sources: DataFrame
    placements: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return each input row's size, source statistics, sampled words (``taken``) and shards."""
        doc_shards = self.placements.groupBy("doc").agg(
            collect_list("shard").alias("shards")
        )
        doc_usage = join_null_safe(self.documents, self.sources, ["source"], "left")
        doc_usage = doc_usage.join(doc_shards, "doc", "left").withColumn(
            "shards", sort_array(coalesce("shards", array()))
        )
        sampled_words = (col("size") * size("shards")).alias("taken")
        return repeat_rows(doc_usage, "copies").select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "shards",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of the planned ``docs`` in order, with ``shard`` and ``epoch``.

        These two columns replace any of the same name. Each shard is shuffled and contained in a
        single partition, ready to be written.
        """
        assigned_docs = pack_columns(docs, doc=document_key("source")).join(
            self.placements, "doc"
        )
        partitioned_docs = assigned_docs.repartitionById(
            min(self.shards, _MAX_TASKS), col("shard").cast("int")
        )
        shuffled_docs = partitioned_docs.sortWithinPartitions("shard", "sort_key")
        return unpack_columns(shuffled_docs, shard=col("shard"), epoch=col("epoch"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_words: int | None = None,
    max_epochs: int = 3,
    shards: int | None = None,
    block_words: int = 8192,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_words`` words, defaulting to the corpus word count.

    ``weights`` maps each ``source`` to a ``weight``; sources without a positive weight are
    excluded. The total is allocated by weight, with each source capped at ``max_epochs`` times its
    size and the excess redistributed to the others. Documents are never split, so a source meets
    its target to within half a document. Sample counts for its documents differ by at most one.

    Words are delimited by ASCII whitespace. Documents with null text or no words are never sampled.
    A null source is treated like any other. Duplicate rows all count and are sampled together; IDs
    may be null or duplicated. The plan is deterministic for the given rows and ``seed``, regardless
    of row order or partitioning.
    """
    configure_task_session(docs.sparkSession)
    word_count = regexp_count(text_or_empty(), lit(f"[^{WHITESPACE}]+")).cast("long")
    documents = materialize(
        docs.groupBy(
            document_key("source").alias("doc"), "source", word_count.alias("size")
        ).agg(count("*").alias("copies"))
    )
    source_sizes = documents.groupBy("source").agg(
        expr("sum(size * copies) AS source_size"), count("*").alias("documents")
    )
    source_weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialize(
        join_null_safe(source_sizes, source_weights, ["source"], "left").fillna(
            0, ["weight"]
        )
    )
    totals = sources.agg(F.sum("source_size"), F.sum("documents")).first()
    corpus_words, doc_count = (total or 0 for total in totals)
    total_words = corpus_words if total_words is None else total_words
    sources = _with_targets(sources, total_words, max_epochs)

    shards = shards or max(_MIN_SHARDS, math.ceil(total_words / _WORDS_PER_SHARD))
    block_words = max(block_words, math.ceil(total_words / _MAX_BLOCKS))
    quotas = sources.select("source", ceil(col("target") / block_words).alias("quota"))
    block_assignments = _assign_blocks_to_shards(
        split_quotas(quotas, shards, seed), seed
    )
    # Assign each document to the block containing its midpoint. The last block ends at the target.
    sampled_docs = (
        _with_midpoint_offsets(
            documents.where("size > 0"), sources, math.isqrt(doc_count) + 1, seed
        )
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("middle", expr("epoch * source_size + middle"))
        .where("middle < target")
        .withColumn("block", floor(col("middle") / block_words))
    )
    placements = join_null_safe(
        sampled_docs, block_assignments, ["source", "block"], "inner"
    ).select(
        "doc", "epoch", "shard", xxhash64(lit(seed), "epoch", "doc").alias("sort_key")
    )
    return MixPlan(documents, sources, placements, shards)


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each source's ``quota`` into per-shard ranges of ``count`` draws starting at ``first``.

    A source's ranges cover its quota without gaps or overlaps, and shard totals differ by at most
    one. Each task holds the quotas of one tree node, which is one number per source.
    """
    nodes = quotas.where("quota > 0").selectExpr(
        "0L AS low",
        f"{shards}L AS high",
        "source",
        "quota",
        "0L AS first",
        "quota AS count",
    )

    def expand_node(node: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _expand_shard_tree(node.sort_by("source"), _LEVELS_PER_TASK, seed)
        )

    for _ in range(0, (shards - 1).bit_length(), _LEVELS_PER_TASK):
        nodes = nodes.groupBy("low").applyInArrow(expand_node, nodes.schema)
    return nodes.select(col("low").alias("shard"), "source", "quota", "first", "count")


def _expand_shard_tree(node: pa.Table, levels: int, seed: int) -> Iterator[pa.Table]:
    """Expand the node for shards [``low``, ``high``) up to ``levels`` deep and yield the leaves."""
    low = node["low"][0].as_py()
    high = node["high"][0].as_py()
    if not levels or high - low == 1:
        yield node
        return
    mid = (low + high) // 2
    starts = node["first"].to_numpy()
    counts = node["count"].to_numpy()
    blocks_per_shard, remainder = divmod(int(counts.sum()), high - low)
    left_capacity = blocks_per_shard * (mid - low) + min(remainder, mid - low)
    left_counts = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
        counts, left_capacity
    )
    for bounds, child_starts, child_counts in (
        ((low, mid), starts, left_counts),
        ((mid, high), starts + left_counts, counts - left_counts),
    ):
        columns = [
            *(np.full(len(node), bound) for bound in bounds),
            node["source"],
            node["quota"],
        ]
        child = pa.table(
            [*columns, child_starts, child_counts], schema=node.schema
        ).filter(child_counts > 0)
        if len(child):
            yield from _expand_shard_tree(child, levels - 1, seed)


def _assign_blocks_to_shards(ranges: DataFrame, seed: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``source`` and ``block``."""
    draws = explode_range(ranges, col("first"), expr("first + count - 1"), "draw")
    offset = pmod(xxhash64(lit(seed), "source"), "quota")
    block = (col("draw") * _STRIDE + offset) % col("quota")
    return draws.select("source", block.alias("block"), "shard")


def _with_targets(sources: DataFrame, total_words: int, max_epochs: int) -> DataFrame:
    """Compute each source's ``target`` word count by water-filling.

    Increase the words per unit of weight until the targets sum to ``total_words`` or every
    weighted source reaches its cap.
    """
    max_words = col("source_size") * max_epochs
    weight = col("weight").cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_words)), F.sum(when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            target = least(weight * words_per_weight, max_words.cast("double"))
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = next_words_per_weight


def _with_midpoint_offsets(
    documents: DataFrame, sources: DataFrame, num_buckets: int, seed: int
) -> DataFrame:
    """Add ``middle``, the word offset of each document's midpoint in its source's shuffled stream.

    This is a two-level prefix sum over hash buckets (``slice``). One window runs over a bucket's
    documents and another over a source's buckets, so each window partition holds at most about the
    square root of the document count.
    """
    bucketed_docs = documents.withColumns(
        {"luck": xxhash64(lit(seed), "doc"), "words": expr("size * copies")}
    ).withColumn("slice", pmod("luck", lit(num_buckets)))
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("slice")
    ) - col("words")
    bucket_offsets = (
        bucketed_docs.groupBy("source", "slice")
        .agg(F.sum("words").alias("words"))
        .select("source", "slice", preceding_words.alias("offset"))
        .transform(join_null_safe, sources, ["source"], "inner")
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source", "slice").orderBy("luck", "doc")
    )
    return (
        bucketed_docs.withColumn("reached", cumulative_words)
        .transform(join_null_safe, bucket_offsets, ["source", "slice"], "inner")
        .withColumn("middle", expr("offset + reached - words / 2"))
    )
