"""Near-duplicate detection using a chosen-path similarity join on sets of word n-grams.

1. Documents with the same set are collapsed into one *node*, with a sketch of one byte per MinHash.
2. All repetitions of the recursion (see ``chosen_path``) advance in parallel. Spark splits buckets
   that are too large for one task; tasks finish the rest and compare sketches in the small ones.
3. Candidate pairs are not enumerated, as that is quadratic for a large group of near-duplicates.
   Tasks emit spanning edges instead, and the connected components form *clusters*.
4. Texts are fetched only for clustered nodes, and every link is verified by exact similarity
   (see ``cluster_links``).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from rosterhouse.llm.chosen_path import ChosenPath
from rosterhouse.llm.cluster_links import compute_exact_edges
from rosterhouse.llm.columns import (
    document_key,
    select_one_row_per_key,
    repeat_rows,
    text_or_empty,
)
from rosterhouse.llm.shingles import (
    NUM_MINHASHES,
    compute_minhashes,
    build_shingle_sets,
)
from rosterhouse.llm.tasks import configure_task_session, rebatch_by_group
from rosterhouse.operators.conform import union_all
from rosterhouse.operators.graph import connected_components
from rosterhouse.operators.joins import join_summary
from rosterhouse.runtime import materialize

Batches = Iterator[pa.RecordBatch]

_ROW_BATCH_SIZE = 8192
# Approximate number of sketches sampled to decide whether an oversized bucket is dense.
_DENSITY_SAMPLE_SIZE = 256


def find_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    search: ChosenPath = ChosenPath(),
    task_bucket: int = 100_000,
    tile_shingles: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``n_links``, ``kept`` and ``doc`` per input row.

    Two rows are linked if the Jaccard similarity of their ``words``-word shingle sets meets
    ``search.threshold``. There are no false positives, and each link is found with at least the
    search's recall. Linked rows form a class, identified by its smallest id; exactly one row with
    that id is kept. ``n_links`` counts the other rows a row is linked to, and ``doc`` is its
    ``document_key``.

    Texts are lowercased and split on whitespace. A text with fewer than ``words`` words is a single
    shingle, so null, empty and blank texts are duplicates of each other. Long texts are never
    truncated. Repeated rows are all counted, and null ids sort last. Other columns are ignored.
    A task holds at most ``task_bucket`` sketches from one bucket, and about ``tile_shingles``
    shingles on each side of a tile.
    """
    configure_task_session(docs.sparkSession)
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_sketches, words=words, search=search),
            f"doc {texts.schema['doc'].dataType.simpleString()}, "
            "digest binary, size long, sketch binary, roots array<long>",
        )
    )
    nodes = materialize(
        sketches.groupBy("digest", "size", "sketch", "roots")
        .agg(
            expr("min(struct(doc.doc_id IS NULL, doc)) AS first"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    clusters = _find_connected_components(
        _find_candidate_edges(nodes, search, task_bucket)
    )
    clustered_nodes = clusters.join(
        nodes.select("node", "first.doc", "copies", "size"), "node"
    )
    members = materialize(
        texts.join(clustered_nodes, "doc").dropDuplicates(["doc"]).drop("doc")
    )
    verified_edges = compute_exact_edges(
        members, words, search.threshold, tile_shingles
    )
    link_counts = verified_edges.groupBy(col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    labeled_nodes = materialize(
        nodes.join(connected_components(verified_edges), "node", "left")
        .join(link_counts, "node", "left")
        .selectExpr(
            "digest",
            "first",
            "copies",
            "coalesce(component, node) AS component",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    classes = labeled_nodes.groupBy("component").agg(
        F.min("first").doc.alias("leader"), F.sum("copies").alias("class_size")
    )
    rows = sketches.groupBy("doc", "digest").count()
    rows = rows.join(
        join_summary(labeled_nodes, classes, ["component"], "inner"), "digest"
    )
    return repeat_rows(rows, "count").selectExpr(
        "doc.doc_id",
        "leader.doc_id AS class_id",
        "class_size",
        "n_links",
        "doc = leader AND copy = 1 AS kept",
        "doc",
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, search: ChosenPath = ChosenPath()
) -> DataFrame:
    """Return the row that ``find_near_duplicates`` keeps for each class, with all its columns.

    For rows with the same id and text, the other columns break ties; see ``select_one_row_per_key``.
    """
    return select_one_row_per_key(
        docs, find_near_duplicates(docs, words, search).where("kept")
    )


def _find_candidate_edges(
    nodes: DataFrame, search: ChosenPath, task_bucket: int
) -> DataFrame:
    """Return spanning edges (``src``, ``dst``) that connect the nodes of every candidate pair."""
    sketches = nodes.select("node", "sketch")
    frontier = nodes.select("node", explode("roots").alias("path"))
    small_buckets, hub_edges = [], []
    for depth in range(1, search.max_depth + 1):
        bucket_sizes = frontier.groupBy("path").count().where("count > 1")
        buckets = materialize(join_summary(frontier, bucket_sizes, ["path"], "inner"))
        fits_in_task = col("count") <= task_bucket
        small_buckets.append(
            buckets.where(fits_in_task).select(
                "node", "path", lit(depth).alias("depth")
            )
        )
        if buckets.where(~fits_in_task).isEmpty():
            break
        oversized = materialize(
            _with_hubs(buckets.where(~fits_in_task).join(sketches, "node"), search)
        )
        # A bucket that cannot be split down to task size becomes a single cluster.
        is_terminal = col("dense") | lit(depth == search.max_depth)
        hub_edges.append(
            oversized.where(is_terminal).selectExpr("node AS src", "hub AS dst")
        )
        frontier = oversized.where(~is_terminal).mapInArrow(
            partial(_split, search=search), "node long, path long"
        )
    bucket_edges = (
        union_all(small_buckets)
        .join(sketches, "node")
        .repartition("path")
        .sortWithinPartitions("path", "sketch")
        .mapInArrow(partial(_link_bucket_members, search=search), "src long, dst long")
    )
    return union_all([bucket_edges, *hub_edges])


def _with_hubs(buckets: DataFrame, search: ChosenPath) -> DataFrame:
    """Add each bucket's smallest node as its ``hub``, and flag whether the bucket is ``dense``."""

    def check_density(sample: pa.Table) -> pa.Table:
        is_dense = search.is_dense(_decode_sketches(sample.sort_by("sketch")["sketch"]))
        return pa.table({"path": sample["path"][:1], "dense": [is_dense]})

    sample = buckets.where(pmod(xxhash64("node"), "count") < _DENSITY_SAMPLE_SIZE)
    density_flags = sample.groupBy("path").applyInArrow(
        check_density, "path long, dense boolean"
    )
    hubs = (
        buckets.groupBy("path")
        .agg(F.min("node").alias("hub"))
        .join(density_flags, "path", "left")
    )
    return join_summary(buckets, hubs.fillna({"dense": False}), ["path"], "inner")


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``cluster`` of every linked ``node``, including each cluster's smallest node."""
    components = connected_components(edges)
    return components.union(
        components.select("component", "component").distinct()
    ).toDF("node", "cluster")


def _compute_sketches(batches: Batches, words: int, search: ChosenPath) -> Batches:
    for batch in batches:
        shingle_sets = build_shingle_sets(batch["text"], words)
        minhashes = np.stack([compute_minhashes(shingles) for shingles in shingle_sets])
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "size": [len(shingles) for shingles in shingle_sets],
                "sketch": [row.tobytes() for row in minhashes.astype(np.uint8)],
                "roots": list(
                    np.ascontiguousarray(search.roots(minhashes)).view(np.int64)
                ),
            }
        )


def _split(batches: Batches, search: ChosenPath) -> Batches:
    for batch in batches:
        paths = batch["path"].to_numpy().view(np.uint64)
        row_indices, child_paths = search.split(
            paths, np.arange(len(batch)), _decode_sketches(batch["sketch"])
        )
        yield pa.record_batch(
            {
                "node": batch["node"].take(row_indices),
                "path": child_paths.view(np.int64),
            }
        )


def _link_bucket_members(batches: Batches, search: ChosenPath) -> Batches:
    for batch in rebatch_by_group(batches, ["path"], _ROW_BATCH_SIZE):
        nodes, first_indices, members = np.unique(
            batch["node"], return_index=True, return_inverse=True
        )
        paths = batch["path"].to_numpy().view(np.uint64)
        depths = batch["depth"].to_numpy()
        labels = nodes[
            search.link(
                paths,
                depths,
                members,
                _decode_sketches(batch["sketch"].take(first_indices)),
            )
        ]
        yield pa.record_batch({"src": nodes, "dst": labels}).filter(nodes != labels)


def _decode_sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
        -1, NUM_MINHASHES
    )
