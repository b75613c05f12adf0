"""Tests comparing the generic operators with brute-force results on data with one hot key."""

import random
from itertools import pairwise

import numpy as np
import pytest

from rosterhouse.functions.times import OPEN_END_DATE
from rosterhouse.operators import graph, ordering
from rosterhouse.operators.dedup import keep_first
from rosterhouse.operators.ids import with_surrogate_ids
from rosterhouse.operators.intervals import join_overlapping, min_active_value
from rosterhouse.operators.ranges import explode_range
from tests.builders import ts_at, make_df, settings
from tests.compare import assert_same_rows, rows

SKEWED_KEYS = ["hot"] * 6 + ["a", "b", None]


@pytest.fixture
def draw() -> random.Random:
    return random.Random(5)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span partitions even on tiny inputs."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_keep_first_preserves_whole_rows_and_groups_null_keys(spark):
    input_rows = [(None, 2, "x"), (None, 1, None), ("a", 1, "y"), ("a", 1, "y")]
    deduplicated = keep_first(
        make_df(spark, "k string, place int, v string", input_rows), ["k"], ["place"]
    )
    assert rows(deduplicated) == [(None, 1, None), ("a", 1, "y")]


def test_lag_and_lead_within_and_across_hours(spark, draw):
    input_rows = [
        (draw.choice(SKEWED_KEYS), ts_at(n / 10), n)
        for n in draw.sample(range(-50, 250), 150)
    ]
    actual = ordering.with_neighbours(
        make_df(spark, "k string, t timestamp, n int", input_rows), ["k"], "t", ["n"]
    )
    expected = []
    for key in set(SKEWED_KEYS):
        numbers = sorted(n for k, _, n in input_rows if k == key)
        expected += zip(numbers, [None, *numbers], [*numbers[1:], None])
    assert_same_rows(
        rows(actual.selectExpr("n", "previous.n AS p", "following.n AS f")), expected
    )


@pytest.mark.parametrize("keys", [["k"], []])
def test_rank_matches_brute_force(spark, draw, many_partitions, keys):
    input_rows = [
        (draw.choice(SKEWED_KEYS), draw.choice([None, 0, 0, 0, *range(-9, 40)]))
        for _ in range(300)
    ]

    def compute_rank(key: str | None, value: int) -> int:
        return 1 + sum(
            v is not None and v > value for k, v in input_rows if k == key or not keys
        )

    ranked = ordering.with_rank(
        make_df(spark, "k string, v int", input_rows), keys, "v", "rank"
    )
    assert_same_rows(
        rows(ranked),
        [(k, v, None if v is None else compute_rank(k, v)) for k, v in input_rows],
    )


def test_exact_quantiles_match_numpy(spark, draw, many_partitions):
    input_rows = [
        (draw.choice(SKEWED_KEYS), draw.choice([None, 1.0, draw.gauss(0, 9)]))
        for _ in range(500)
    ]
    input_rows.append(("single", 4.0))
    probabilities = {"low": 0.0, "third": 1 / 3, "p99": 0.99, "high": 1.0}
    df = make_df(spark, "k string, v double", input_rows)
    actual = ordering.exact_quantiles(df, ["k"], "v", probabilities)
    expected = []
    for key in {k for k, _ in input_rows}:
        values = [v for k, v in input_rows if k == key and v is not None]
        expected.append(
            (key, len(values), *np.quantile(values, list(probabilities.values())))
        )
    assert_same_rows(rows(actual), expected)


def test_min_active_value_matches_brute_force(spark, draw):
    timestamps = [
        ts_at(hours)
        for hours in (-900, 0, 0.1, 0.2, 0.3, 1, 2, 2.5, 7, 8, 9, 64, 65, 300)
    ]
    input_rows = []
    for _ in range(60):
        start_index = draw.randrange(len(timestamps))
        end = draw.choice([*timestamps, None][start_index + 1 : start_index + 5])
        input_rows.append(
            (
                draw.choice(SKEWED_KEYS),
                timestamps[start_index],
                end,
                draw.randrange(100),
            )
        )
    intervals = make_df(
        spark, "k string, since timestamp, until timestamp, v int", input_rows
    )

    expected = []
    for key, t in {(k, t) for k, *bounds, _ in input_rows for t in bounds if t}:
        if active_values := [
            v for k, a, b, v in input_rows if k == key and a <= t < (b or OPEN_END_DATE)
        ]:
            expected.append((key, t, min(active_values)))
    assert_same_rows(
        rows(min_active_value(intervals, ["k"], "v", "since", "until")), expected
    )


def test_overlapping_intervals_of_any_length_join_exactly_once(spark, draw):
    bounds = [ts_at(sign * 7.0**power) for power in range(-10, 7) for sign in (1, -1)]

    def make_intervals() -> list[tuple]:
        ends = [*bounds, OPEN_END_DATE, None]
        return [
            (draw.choice(SKEWED_KEYS), n, draw.choice(bounds), draw.choice(ends))
            for n in range(150)
        ]

    left, right = make_intervals(), make_intervals()
    interval_schema = "start_date timestamp, end_date timestamp"
    actual = join_overlapping(
        make_df(spark, f"k string, l int, {interval_schema}", left),
        make_df(spark, f"k string, r int, {interval_schema}", right),
        ["k"],
    )
    expected = [
        (l_id, r_id, max(l_start, r_start), min(l_end, r_end))
        for l_key, l_id, l_start, l_end in left
        for r_key, r_id, r_start, r_end in right
        if l_key
        and l_key == r_key
        and l_end
        and r_end
        and max(l_start, r_start) < min(l_end, r_end)
    ]
    assert_same_rows(rows(actual.select("l", "r", "start_date", "end_date")), expected)


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    input_dfs = (
        spark.range(0, 5000, 1, num_partitions).toDF("n") for num_partitions in (1, 7)
    )
    single_partition, multi_partition = (
        rows(with_surrogate_ids(df, ["n"], after=40)) for df in input_dfs
    )
    assert single_partition == multi_partition
    assert (
        len({row[0] for row in single_partition}) == 5000
        and single_partition[0][0] > 40
    )


def test_connected_components_of_long_chain_and_star(spark, draw):
    chain = draw.sample(range(100), 100)
    edges = [*pairwise(chain), *((500, leaf) for leaf in range(200, 260)), (900, 900)]
    actual = graph.connected_components(make_df(spark, "src int, dst int", edges))
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in [*range(201, 260), 500]
    ]
    assert_same_rows(rows(actual), expected)


def test_explode_range_across_block_boundaries(spark):
    bounds = [(3, 200_000), (7, 7), (5, 4), (None, 1), (2**31 - 2, 2**31 - 1)]
    df = make_df(spark, "a int, b int", bounds)
    numbers = explode_range(df, df.a, df.b, "n").select("n")
    assert rows(numbers) == [
        (n,) for n in sorted([*range(3, 200_001), 7, 2**31 - 2, 2**31 - 1])
    ]
