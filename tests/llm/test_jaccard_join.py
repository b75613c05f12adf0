"""Tests for the Chosen Path Jaccard similarity join against brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rosterhouse.llm import cluster_links, queries
from rosterhouse.llm.chosen_path import ChosenPath
from rosterhouse.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from rosterhouse.llm.shingles import (
    NUM_MINHASHES,
    compute_minhashes,
    build_shingle_sets,
)
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)


def brute_force_clusters(docs):
    docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0))
    tokenized = [(text or "").lower().split() for _, text in docs]
    shingle_sets = [
        {tuple(w[pos : pos + 5]) for pos in range(max(len(w) - 4, 1))}
        for w in tokenized
    ]
    degrees, labels = [0] * len(docs), list(range(len(docs)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
                low, high = sorted([labels[i], labels[j]])
                labels = [low if label == high else label for label in labels]
    ids = [doc_id for doc_id, _ in docs]
    return [
        (ids[i], ids[n], labels.count(n), degrees[i], n == i)
        for i, n in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)

    def replace_words(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = random_text(rng, 1)
        return " ".join(words)

    base = random_text(rng, 150)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 20_000)
    chain_words = random_text(rng, 300).split()
    threshold_words = random_text(rng, 14).split()
    texts = [
        *(replace_words(base, rng.randrange(4)) for _ in range(120)),
        *(f"{passage} {random_text(rng, rng.randrange(2, 60))}" for _ in range(150)),
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 190, 9)),
        *(" ".join(threshold_words[:length]) for length in (14, 12, 10)),
        *(
            long_text,
            replace_words(long_text, 200),
            long_text[:50_000],
            base.upper().replace(" ", "\n "),
        ),
        *(None, "", " \n", "two words", "Two  words", "two words more"),
    ]
    return [
        *enumerate(texts),
        (3, texts[3]),
        (3, "another text"),
        (None, base),
        (None, "no id"),
    ]


SMALL_LIMIT_OPTIONS = dict(
    search=ChosenPath(small_bucket=4, max_depth=3), task_bucket=60, tile_shingles=9000
)


@pytest.mark.parametrize(
    "options", [{}, SMALL_LIMIT_OPTIONS], ids=["in tasks", "split by Spark"]
)
def test_clusters_and_link_counts_match_brute_force(spark, corpus, options):
    result = find_near_duplicates(
        with_clashing_columns(documents(spark, corpus)), **options
    )
    assert_same_rows(rows(result.drop("doc")), brute_force_clusters(corpus))


@pytest.fixture
def tiled(monkeypatch) -> list:
    """Spy on ``cluster_links._tiles`` to capture the texts each join replicates across tiles."""
    captured = []
    original_tiles = cluster_links._tiles

    def capture_tiles(members):
        captured.append(original_tiles(members))
        return captured[-1]

    monkeypatch.setattr(cluster_links, "_tiles", capture_tiles)
    return captured


@pytest.mark.parametrize("with_bare_template", [False, True])
def test_pages_sharing_a_template_skip_pairwise_comparison(
    spark, tiled, with_bare_template
):
    rng = random.Random(11)
    template = random_text(rng, 174)
    pages = [f"{template} {random_text(rng, 30)}" for _ in range(600)]
    docs = list(
        enumerate([*pages, f"{pages[0]} more", *[template] * with_bare_template])
    )
    result = find_near_duplicates(documents(spark, docs), tile_shingles=10_000)
    assert_same_rows(rows(result.drop("doc")), brute_force_clusters(docs))
    # Out of about 30 blocks, a page is compared with at most those containing the near-duplicates
    # and the template.
    assert tiled[0].count() <= (2.5 * len(pages) if with_bare_template else 2)


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, tiled
):
    base = random_text(random.Random(9), 100)
    docs = documents(spark, [(doc_id, f"{base} {doc_id}") for doc_id in range(6000)])
    result = find_near_duplicates(docs, task_bucket=1000).select(
        "class_id", "class_size", "n_links"
    )
    assert rows(result) == [(0, 6000, 5999)] * 6000 and tiled[0].isEmpty()


def test_pairs_at_threshold_meet_target_recall_at_max_depth():
    rng = random.Random(6)
    search = ChosenPath(recall=0.9)
    word_lists = [random_text(rng, 204).split() for _ in range(1500)]
    texts = [" ".join(words[:length]) for words in word_lists for length in (204, 164)]
    signatures = np.stack(
        [
            compute_minhashes(shingles)
            for shingles in build_shingle_sets(pa.array(texts), 5)
        ]
    )
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() / NUM_MINHASHES == pytest.approx(0.8, abs=0.01)

    roots = search.roots(signatures)
    paths = roots.ravel()
    members = np.repeat(np.arange(len(texts)), roots.shape[1])
    for _ in range(search.max_depth - 1):
        parent_indices, paths = search.split(paths, members, signatures)
        members = members[parent_indices]
    candidates = members[members % 2 == 0][
        np.isin(paths[members % 2 == 0], paths[members % 2 == 1])
    ]
    is_match = match_counts[np.unique(candidates) // 2] >= search.least_agreement
    assert is_match.sum() / len(word_lists) >= 0.88


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    input_rows = [
        (2, "a b", "x"),
        (1, "A B", "z"),
        (1, "A B", "y"),
        (None, "c", None),
        (4, None, "z"),
    ]
    docs = with_clashing_columns(documents(spark, input_rows + input_rows))
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(rows(deduped.select("doc_id", "text", "source")), input_rows[2:])


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_clusters(
        read_sample_rows(small_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(rows(queries.near_duplicate_documents(spark, small_dir)), expected)
