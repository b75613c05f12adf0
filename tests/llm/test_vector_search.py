"""Tests for bit-sliced arithmetic and vector search against plain integer arithmetic."""

import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rosterhouse.llm import queries, queries_sql, vector_search
from rosterhouse.llm.bit_slices import add, read, to_bitmap, to_bit_slices, top_k_mask
from rosterhouse.llm.vector_search import build_index, quantise, search
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import assert_matches_sql, with_clashing_columns


def make_quantised_vectors(spark, embeddings):
    df = spark.createDataFrame(embeddings, "vec_id long, embedding array<double>")
    return quantise(with_clashing_columns(df))


def brute_force_top_k(embeddings, k):
    quantised = [
        (n, [math.floor(1024 * x) for x in vector]) for n, vector in embeddings
    ]
    for query_id, query in dict(quantised).items():
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in quantised
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@given(
    st.lists(st.tuples(st.integers(0, 999), st.integers(0, 9)), min_size=1),
    st.integers(0, 12),
)
def test_bit_sliced_sum_and_top_k_match_numpy(pairs, shift):
    left, right = np.array(pairs).T[:, None]
    total = add(to_bit_slices(left), to_bit_slices(right), shift)
    indices = np.arange(len(pairs))
    expected = (left + (right << shift))[0]
    assert read(total, 0 * indices, indices).tolist() == expected.tolist()
    top_indices = np.flatnonzero(top_k_mask(total, to_bitmap(left >= 0), 3)[0])
    assert top_indices.tolist() == sorted(np.argsort(-expected, kind="stable")[:3])


@pytest.mark.parametrize(
    ("values", "k"), [((-0.001, 0.0, 0.002), 5), ((-9e5, 0.3, 7.0, 8e5), 200)]
)
def test_search_matches_brute_force_with_ties_and_invalid_rows(
    spark, monkeypatch, values, k
):
    monkeypatch.setattr(vector_search, "_QUERIES_PER_BLOCK", 64)
    rng = random.Random(k)
    valid_rows = [
        (n, rng.choices(values, k=rng.choice([5, 5, 5, 2, 9]))) for n in range(-5, 150)
    ]
    valid_rows += [(200, []), (201, [1.0] * 5), (201, [1.0] * 5)]
    rng.shuffle(valid_rows)
    invalid_rows = [(None, [1.0]), (300, None), (301, [None, 1.0]), (302, [math.nan])]
    vectors_df = make_quantised_vectors(
        spark, [*valid_rows, *invalid_rows, (303, [-math.inf])]
    )
    result = search(build_index(vectors_df, block_rows=40), vectors_df, k)
    assert_same_rows(rows(result), brute_force_top_k(valid_rows, k))


def test_searches_all_finite_vectors_and_raises_only_if_returned_score_overflows(spark):
    embeddings = [
        (1, [0.5, 0.5]),
        (2, [3e6, 0.0]),
        (3, [1e30, -1e30]),
        (4, [-1e30, 1.0]),
        (5, [-0.1]),
    ]
    vectors_df = make_quantised_vectors(spark, embeddings)
    index = build_index(vectors_df)
    query_df = vectors_df.where("vec_id = 1")
    expected = [row for row in brute_force_top_k(embeddings, 3) if row[0] == 1]
    assert rows(search(index, query_df, 3)) == expected and expected[0] == (
        1,
        1,
        2,
        1_572_864_000_000,
    )
    with pytest.raises(Exception, match="does not fit a long"):
        search(index, query_df, 4).collect()


def test_handles_empty_inputs_and_self_matches(spark):
    single_df = make_quantised_vectors(spark, [(1, [0.5])])
    empty_df = make_quantised_vectors(spark, [])
    assert (
        search(build_index(empty_df), single_df).isEmpty()
        and search(build_index(single_df), empty_df).isEmpty()
    )
    assert search(build_index(single_df), single_df).isEmpty()
    assert rows(search(build_index(single_df), single_df, skip_own=False)) == [
        (1, 1, 1, 512 * 512)
    ]


def test_query_matches_sql(spark, small_dir):
    result = queries.nearest_vectors(spark, small_dir)
    assert_matches_sql(result, small_dir, "embeddings", queries_sql.NEAREST_VECTORS)
