"""Tests for source mixing: targets, exact quotas, balanced shards and reproducibility."""

import random
import statistics
from collections import Counter, defaultdict

import pytest

from rosterhouse.llm import queries
from rosterhouse.llm.mixing import plan_mix, split_quotas
from tests.compare import rows
from tests.llm.corpus import (
    documents,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def group_by_source(usage_df):
    grouped = defaultdict(list)
    for row in usage_df.collect():
        grouped[row.source].append(row)
    return grouped


def assert_targets_are_met(grouped):
    for group in grouped.values():
        assert group[0].source_size == sum(row.size for row in group)
        deviation = abs(sum(row.taken for row in group) - group[0].target)
        assert deviation <= max(row.size for row in group) / 2 + 1e-6
        epochs = {row.taken / row.size for row in group if row.size} or {0}
        assert max(epochs) <= 3 and max(epochs) - min(epochs) <= 1


def redistribute_targets(sizes):
    """Allocate word targets by cyclic weights 1, 2, 3, redistributing any excess over 3 epochs."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            name for name, weight in weights.items() if weight * scale > 3 * sizes[name]
        ]
        if not capped:
            return targets | {name: weight * scale for name, weight in weights.items()}
        for name in capped:
            targets[name] = 3 * sizes[name]
            del weights[name]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    sources = (
        ["web"] * 700
        + ["books"] * 200
        + [None] * 70
        + ["tiny"] * 10
        + ["unlisted"] * 20
    )
    return [
        (doc_id, random_text(rng, 10), source) for doc_id, source in enumerate(sources)
    ]


def test_redistributes_excess_target_of_exhausted_source(spark, corpus):
    weights = make_weights_df(
        spark, {"web": 1, "books": 3, None: 1, "tiny": 5, "absent": 9}
    )
    grouped = group_by_source(
        plan_mix(documents(spark, corpus), weights, block_words=50).usage()
    )
    targets = {source: group[0].target for source, group in grouped.items()}
    assert targets == {
        "web": 1940,
        "books": 5820,
        None: 1940,
        "tiny": 300,
        "unlisted": 0,
    }
    assert_targets_are_met(grouped)


def test_mix_is_balanced_shuffled_and_independent_of_partitioning(spark, corpus):
    weights = make_weights_df(spark, {"web": 1, "books": 1})

    def collect_shards(docs, seed):
        shards = defaultdict(list)
        for row in (
            plan_mix(docs, weights, shards=5, block_words=20, seed=seed)
            .apply(docs)
            .collect()
        ):
            shards[row.shard].append((row.doc_id, row.epoch, row.source))
        return shards

    mix = collect_shards(documents(spark, corpus), seed=0)
    assert mix == collect_shards(
        with_clashing_columns(documents(spark, corpus[::-1], 7)), seed=0
    )
    assert mix != collect_shards(documents(spark, corpus), seed=1)
    assert len({row for shard in mix.values() for row in shard}) == 1000
    for shard in mix.values():
        sources = [source for _, _, source in shard]
        assert len(shard) == 200 and 70 < sources.count("web") < 130
        assert sum(a != b for a, b in zip(sources, sources[1:])) > 70


def test_quota_split_is_exact_and_matches_random_shuffle_variance(spark):
    quotas = {"a": 20_000, None: 39_999, "c": 4}
    quotas_df = spark.createDataFrame(list(quotas.items()), "source string, quota long")
    ranges = split_quotas(quotas_df, 600, seed=3).collect()
    totals = Counter()
    for source, quota in quotas.items():
        source_ranges = sorted(
            (r.shard, r["first"], r["count"]) for r in ranges if r.source == source
        )
        draws = [
            draw
            for _, first, count in source_ranges
            for draw in range(first, first + count)
        ]
        assert draws == [*range(quota)]
        totals.update({shard: count for shard, _, count in source_ranges})
    assert sorted(totals) == [*range(600)] and set(totals.values()) == {100, 101}
    variance = statistics.variance(row["count"] for row in ranges if row.source == "a")
    assert variance == pytest.approx(100 * 1 / 3 * 2 / 3, rel=0.2)


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_cases = [(1, None, "a"), (2, " ", "b"), (3, "x y", "a"), (3, "x y", "a")]
    docs = documents(spark, [*edge_cases, (None, "w " * 100_000, "c")])
    usage_df = plan_mix(docs, queries.build_cyclic_source_weights(docs)).usage()
    assert rows(
        usage_df.select("doc_id", "size", "source_size", "target", "taken")
    ) == [
        (None, 100_000, 100_000, 99_992, 100_000),
        (1, 0, 4, 12, 0),
        (2, 0, 0, 0, 0),
        (3, 2, 4, 12, 6),
        (3, 2, 4, 12, 6),
    ]
    empty_df = documents(spark, [])
    plan = plan_mix(empty_df, queries.build_cyclic_source_weights(empty_df))
    assert plan.usage().isEmpty() and plan.apply(empty_df).isEmpty()


def test_weights_cycle_in_code_point_order(spark):
    names = ["B", "a", "\uffff", "😀", None]
    docs = documents(spark, [(1, "x", name) for name in names * 2])
    assert dict(rows(queries.build_cyclic_source_weights(docs))) == dict(
        zip(names, [1, 2, 3, 1, 2])
    )


def test_query_meets_all_source_targets(spark, small_dir):
    grouped = group_by_source(queries.source_mix(spark, small_dir))
    texts = read_sample_rows(small_dir, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode().split()) for doc_id, text in texts}
    assert {
        row.doc_id: row.size for group in grouped.values() for row in group
    } == sizes
    assert sum(group[0].target for group in grouped.values()) == pytest.approx(
        sum(sizes.values())
    )
    expected = redistribute_targets(
        {source: group[0].source_size for source, group in grouped.items()}
    )
    assert {
        source: group[0].target for source, group in grouped.items()
    } == pytest.approx(expected)
    assert_targets_are_met(grouped)
