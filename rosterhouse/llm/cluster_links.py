"""Exact similarity verification within candidate clusters, without materializing all pairs.

Each cluster is hash-partitioned into blocks of bounded size, and each pair of blocks is compared
in a *tile*, so even the largest cluster is spread over many tasks. Most pairs in a large group of
near-duplicates need no comparison. Jaccard distance obeys the triangle inequality, so the texts
within half the maximum distance of the cluster's centroid, its *core*, are all linked to each
other, and their links only need to be counted.

Pages built from one template form a large cluster with no core. A prefix filter (Xiao et al., 2008)
splits it: with shingles ordered rarest first, two similar texts share a shingle in both of their
prefixes, and in an even shorter prefix of the smaller text. Texts not connected by such shingles
go to separate clusters, and *passive* texts, which can only be the larger of a pair, need not be
compared with each other.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from rosterhouse.llm.chosen_path import label_connected_components
from rosterhouse.llm.shingles import build_shingle_sets, compute_jaccard_similarities
from rosterhouse.llm.tasks import run_boundaries, rebatch_by_group
from rosterhouse.operators.graph import connected_components
from rosterhouse.operators.joins import join_summary
from rosterhouse.runtime import materialize

Batches = Iterator[pa.RecordBatch]

_ROWS_AT_ONCE = 8192
_SHINGLES_AT_ONCE = 32_768
# Minimum weight of a text, in shingles. This also bounds the number of rows per block.
_LEAST_LOAD = 512
# Up to this many blocks, comparing all pairs is cheaper than prefix filtering first.
_FEW_BLOCKS = 3


def compute_exact_edges(
    members: DataFrame, words: int, threshold: float, block_shingles: int
) -> DataFrame:
    """Return edges from ``src`` to a ``dst`` in its class, with a partial count of its ``links``.

    ``members`` has one row per ``node`` with its ``cluster``, ``text``, ``size`` in shingles, and
    the number of ``copies`` it represents.
    """
    weight = greatest("size", lit(_LEAST_LOAD))

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(weight * condition.cast("int")) / block_shingles)

    block_counts = (
        members.groupBy("cluster")
        .agg(count_blocks(lit(True)).alias("blocks"))
        .where("blocks > 1")
    )
    core_flags = _flag_core_nodes(
        join_summary(members, block_counts, ["cluster"], "inner"),
        words,
        (1 + threshold) / 2,
    )
    core_flags = materialize(
        core_flags.limit(0) if block_counts.isEmpty() else core_flags
    )
    members = members.join(core_flags, "node", "left").fillna({"core": False})

    is_core = col("core")
    is_passive = col("passive")

    def summarize_clusters(members: DataFrame) -> DataFrame:
        cluster_stats = members.groupBy("cluster").agg(
            count_blocks(~is_core & ~is_passive).alias("outer_blocks"),
            count_blocks(is_passive).alias("passive_blocks"),
            count_blocks(is_core).alias("core_blocks"),
            F.min(when(is_core, col("node"))).alias("core_node"),
            F.sum(when(is_core, col("copies"))).alias("core_copies"),
        )
        return materialize(cluster_stats)

    members = members.withColumn("passive", lit(False))
    cluster_stats = summarize_clusters(members)
    large_clusters = cluster_stats.where(col("outer_blocks") > _FEW_BLOCKS).select(
        "cluster"
    )
    if not large_clusters.isEmpty():
        filtered = _apply_prefix_filter(
            members.join(large_clusters, "cluster", "left_semi"), words, threshold
        )
        members = members.join(large_clusters, "cluster", "left_anti").unionByName(
            filtered
        )
        cluster_stats = summarize_clusters(members)
    members = join_summary(members, cluster_stats, ["cluster"], "inner")
    tile_edges = _tiles(members).mapInArrow(
        partial(_compare_tiles, words=words, threshold=threshold),
        "src long, dst long, links long",
    )
    core_edges = members.where(is_core).selectExpr(
        "node", "core_node", "core_copies - copies"
    )
    return materialize(tile_edges.union(core_edges))


def _flag_core_nodes(
    members: DataFrame, words: int, core_threshold: float
) -> DataFrame:
    """Flag each ``node`` in the ``core``, using one block's majority shingles as the centroid."""

    def compute_centroid(block: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(block["text"].combine_chunks(), words)
        shingles, doc_counts = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        centroid = shingles[2 * doc_counts > len(shingle_sets)].tobytes()
        return (
            block.slice(0, 1)
            .select(["cluster", "blocks"])
            .append_column("centre", [[centroid]])
        )

    def compare_to_centroid(block: pa.Table, centroid: pa.Table) -> pa.Table:
        is_core = np.zeros(len(block), bool)
        if len(block) and len(centroid):
            shingle_sets = [np.frombuffer(centroid["centre"][0].as_py(), np.uint64)]
            shingle_sets += build_shingle_sets(block["text"].combine_chunks(), words)
            is_core = (
                compute_jaccard_similarities(shingle_sets, slice(1), slice(1, None))[0]
                > core_threshold
            )
        return pa.table({"node": block["node"], "core": is_core})

    blocks = members.withColumn("block", pmod(xxhash64("node"), "blocks"))
    centroids = (
        blocks.where("block = 0")
        .groupBy("cluster")
        .applyInArrow(compute_centroid, "cluster long, blocks long, centre binary")
        .withColumn("block", expr("explode(sequence(0, blocks - 1))"))
    )
    cogrouped = blocks.groupBy("cluster", "block").cogroup(
        centroids.groupBy("cluster", "block")
    )
    return cogrouped.applyInArrow(compare_to_centroid, "node long, core boolean")


def _apply_prefix_filter(members: DataFrame, words: int, threshold: float) -> DataFrame:
    """Drop members that cannot match, split the rest into subclusters and flag ``passive`` ones."""

    def explode_shingles(batches: Batches) -> Batches:
        for batch in batches:
            shingle_sets = build_shingle_sets(batch["text"], words)
            row_indices = np.repeat(
                np.arange(len(shingle_sets)), list(map(len, shingle_sets))
            )
            rows = pa.table(batch.select(["cluster", "node", "size"]).take(row_indices))
            rows = rows.append_column(
                "shingle", [np.concatenate(shingle_sets).view(np.int64)]
            )
            yield from rows.to_batches(_SHINGLES_AT_ONCE)

    keys = ["cluster", "shingle"]
    shingles = members.mapInArrow(
        explode_shingles, "cluster long, node long, size long, shingle long"
    )
    shared_shingles = join_summary(
        shingles, shingles.groupBy(keys).count().where("count > 1"), keys, "inner"
    )
    # Upper bound on the fraction of a text that overlaps another, if this is their first shared shingle.
    reverse_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    max_overlap = reverse_rank / col("size") + 1e-9
    prefixes = materialize(
        shared_shingles.withColumn("reach", max_overlap)
        .where(col("reach") >= threshold)
        .select(
            *keys,
            "node",
            (col("reach") >= 2 * threshold / (1 + threshold)).alias("early"),
        )
    )
    hubs = prefixes.groupBy(keys).agg(
        expr("min(node) FILTER (WHERE early) AS hub"), count("*").alias("holders")
    )
    matches = join_summary(
        prefixes, hubs.where("hub IS NOT NULL AND holders > 1"), keys, "inner"
    )
    edges = materialize(
        matches.groupBy("node", "hub").agg(F.max("early").alias("early"))
    )
    node_flags = edges.groupBy("node").agg(F.max("early").alias("early"))
    components = connected_components(edges.selectExpr("node AS src", "hub AS dst"))
    reclustered = members.join(
        node_flags.join(components, "node", "left"), "node"
    ).withColumns(
        {
            "cluster": coalesce("component", "node"),
            "passive": expr("NOT (early OR core)"),
        }
    )
    return reclustered.select(members.columns)


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate each text to every tile that includes its block.

    Blocks are numbered outer first, then passive, then core. Passive-passive and core-core block
    pairs are skipped.
    """
    total_blocks = "(outer_blocks + passive_blocks + core_blocks)"
    block_offset = "CASE WHEN core THEN outer_blocks + passive_blocks WHEN passive THEN outer_blocks END"
    skipped_blocks = (
        "CASE WHEN core THEN core_blocks WHEN passive THEN passive_blocks ELSE 0 END"
    )
    block_id = (
        "nvl(first, 0) + pmod(xxhash64(node), if(first IS NULL, outer_blocks, alike))"
    )
    tile_id = f"least(block, other) * {total_blocks} + greatest(block, other) AS tile"
    return (
        members.withColumns(
            {"first": expr(block_offset), "alike": expr(skipped_blocks)}
        )
        .where(f"alike < {total_blocks}")
        .withColumn("block", expr(block_id))
        .withColumn("other", expr(f"explode(sequence(0, {total_blocks} - alike - 1))"))
        .withColumn("other", expr("if(other >= first, other + alike, other)"))
        .selectExpr(
            "cluster",
            tile_id,
            "int(sign(block - other)) AS side",
            "node",
            "copies",
            "text",
        )
        .repartition("cluster", "tile")
        .sortWithinPartitions("cluster", "tile", "side", "node")
    )


def _compare_tiles(batches: Batches, words: int, threshold: float) -> Batches:
    """Yield each linked node's component representative and number of linked rows, per tile.

    The two blocks of a tile have sides -1 and 1; a block compared with itself has side 0.
    """
    for batch in rebatch_by_group(batches, ["cluster", "tile"], _ROWS_AT_ONCE):
        shingle_sets = build_shingle_sets(batch["text"], words)
        sides, nodes, copies = (
            batch[name].to_numpy() for name in ("side", "node", "copies")
        )
        link_counts = np.zeros(len(batch), np.int64)
        labels = np.arange(len(batch))
        bounds = run_boundaries(batch["cluster"].to_numpy(), batch["tile"].to_numpy())
        for tile in map(slice, bounds, bounds[1:]):
            left = slice(0, sides[tile].searchsorted(1))
            right = slice(sides[tile].searchsorted(0), None)
            src, dst = np.nonzero(
                compute_jaccard_similarities(shingle_sets[tile], left, right)
                >= threshold
            )
            dst += right.start
            src, dst = src[src < dst], dst[src < dst]
            np.add.at(link_counts[tile], src, copies[tile][dst])
            np.add.at(link_counts[tile], dst, copies[tile][src])
            labels[tile] = tile.start + label_connected_components(
                tile.stop - tile.start, src, dst
            )
        yield pa.record_batch(
            {"src": nodes, "dst": nodes[labels], "links": link_counts}
        ).filter(link_counts > 0)
