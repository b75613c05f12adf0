"""Group spelling variants by mapping each word to a much more frequent one at edit distance 1.

Two distinct words are one edit apart if and only if their common prefix and suffix lengths sum to
at least the longer word's length minus one. Tasks check this for a whole tile (one block of words
against another) at once, using padded matrices of code points.

Bucketing avoids comparing all pairs of blocks. If the edit falls within a window of the longer
word, both words are identical outside that window, so only such words share a bucket. The windows
start as the two halves of a word and are halved repeatedly while a bucket is oversized.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from rosterhouse.llm.columns import ascii_lower
from rosterhouse.llm.tasks import configure_task_session
from rosterhouse.operators.conform import union_all
from rosterhouse.operators.joins import join_summary
from rosterhouse.runtime import materialize

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

_BUCKET_KEY = ["longer", "low", "high", "outside"]
_MAX_BLOCKS = 4
# Maximum code point comparisons per tile. Blocks of long words have fewer rows to stay within it.
_TILE_CELLS = 1 << 22
# A lone surrogate, which cannot occur in valid text.
_PADDING = "\ud800"
_EDIT_PAIR_SCHEMA = pa.schema(
    {"word": pa.string(), "n": pa.int64(), "other": pa.string(), "other_n": pa.int64()}
)


def extract_words(
    docs: DataFrame, min_length: int = 6, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only ASCII letters are lowercased. Texts are scanned in full, null texts yield no words,
    duplicate rows yield duplicate words, and other columns are ignored.
    """
    matches = regexp_extract_all("text", lit(f"{letter_pattern}{{{min_length},}}+"), 0)
    occurrences = docs.select("doc_id", explode(matches).alias("word"))
    return occurrences.withColumn("word", ascii_lower(col("word")))


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``."""
    grouped = occurrences.where(F.length("word") >= min_length).groupBy("word")
    return grouped.agg(count("*").alias("n")).where(col("n") >= min_count)


def group_variants(
    counts: DataFrame, ratio: float = 5, block_words: int = 256
) -> DataFrame:
    """Return each ``word`` with its count ``n``, ``n_near``, ``form``, ``form_n`` and ``root``.

    ``n_near`` is the number of words at edit distance 1. ``form`` is the most frequent of them,
    with ties broken by ascending code point order, or null unless it occurs at least ``ratio``
    times as often as the word. ``root`` is the canonical spelling at the end of the ``form`` chain.

    Rows with a null ``word`` or ``n`` are dropped, counts of duplicate words are summed, and other
    columns are ignored. Words may have any length. Empty input produces empty output.
    """
    if ratio <= 1:
        raise ValueError("the ratio must be above 1, or forms could lead in a circle")
    valid_counts = counts.where(col("word").isNotNull() & (col("n") > 0))
    words = materialize(valid_counts.groupBy("word").agg(F.sum("n").alias("n")))
    symmetric_pairs_expr = (
        "stack(2, word, other, other_n, other, word, n) AS (word, form, form_n)"
    )
    neighbour_stats = (
        find_single_edit_pairs(words, block_words)
        .selectExpr(symmetric_pairs_expr)
        .groupBy("word")
        .agg(
            count("*").alias("n_near"),
            expr("min(struct(-form_n AS rarity, form)) AS best"),
        )
    )
    meets_ratio = -col("best.rarity") >= ratio * col("n")
    forms = words.join(neighbour_stats, "word", "left").select(
        "word",
        when(meets_ratio, col("best.form")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(meets_ratio, -col("best.rarity")).alias("form_n"),
    )
    forms = materialize(forms)
    return forms.join(_resolve_roots(forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_single_edit_pairs(words: DataFrame, block_words: int = 256) -> DataFrame:
    """Return ``word``, ``n``, ``other`` and ``other_n`` once per pair of words at edit distance 1.

    ``words`` must contain distinct words with their counts. An edit inserts, deletes or replaces
    a code point.
    """
    configure_task_session(words.sparkSession)
    block_size = least(lit(block_words), ceil(sqrt(_TILE_CELLS / col("longer"))))
    blocks = (
        _assign_buckets(words, block_words * _MAX_BLOCKS)
        .withColumn("blocks", ceil(col("members") / block_size))
        .withColumn("block", pmod(xxhash64("word"), "blocks"))
        .withColumn("partner", expr("explode(sequence(0, blocks - 1))"))
    )
    tiles = blocks.groupBy(
        *_BUCKET_KEY, sort_array(array("block", "partner")).alias("tile")
    ).agg(
        expr("collect_list(struct(word, n)) FILTER (WHERE block <= partner) AS rows"),
        expr(
            "collect_list(struct(word, n)) FILTER (WHERE block >= partner) AS columns"
        ),
    )
    return tiles.mapInArrow(
        _compare_tiles, "word string, n long, other string, other_n long"
    )


def _assign_buckets(words: DataFrame, crowd: int) -> DataFrame:
    """Assign each word to its candidate buckets, with the bucket size in ``members``.

    A bucket holds words of length ``longer`` or ``longer - 1`` that match ``outside`` the window
    ``[low, high)``. Buckets with more than ``crowd`` words are split until the window has width 1,
    at which point any two members are one edit apart.
    """
    length = F.length("word")
    pending = words.select(
        "word", "n", explode(array(length, length + 1)).alias("longer")
    )
    pending = pending.withColumns({"low": lit(0), "high": col("longer")})
    bisect_expr = "stack(2, low, int((low + high) DIV 2), int((low + high) DIV 2), high) AS (low, high)"
    affix_hash = expr("xxhash64(left(word, low), right(word, longer - high))")
    needs_split = (col("members") > crowd) & expr("high - low > 1")
    completed = []
    while not completed or not pending.isEmpty():
        bucketed = pending.selectExpr("word", "n", "longer", bisect_expr).where(
            "low < high"
        )
        bucketed = bucketed.withColumn("outside", affix_hash)
        bucket_stats = bucketed.groupBy(_BUCKET_KEY).agg(
            count("*").alias("members"), F.max(length).alias("longest")
        )
        candidate_buckets = bucket_stats.where("members > 1 AND longest = longer").drop(
            "longest"
        )
        candidates = materialize(
            join_summary(bucketed, candidate_buckets, _BUCKET_KEY, "inner")
        )
        completed.append(candidates.where(~needs_split))
        pending = candidates.where(needs_split)
    return union_all(completed)


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, columns = batch["rows"], batch["columns"]
        row_words, column_words = (
            side.values.field(0).to_pylist() for side in (rows, columns)
        )
        row_offsets = rows.offsets.to_pylist()
        column_offsets = columns.offsets.to_pylist()
        matches = [np.empty((2, 0), np.int64)]
        for i, tile in enumerate(
            batch.select(["longer", "low", "high", "tile"]).to_pylist()
        ):
            prefix_len, suffix_len = common_affix_lengths(
                row_words[row_offsets[i] : row_offsets[i + 1]],
                column_words[column_offsets[i] : column_offsets[i + 1]],
                tile["longer"],
            )
            # A pair can share several buckets. Emit it only where the window has its first mismatch.
            in_window = (tile["low"] <= prefix_len) & (prefix_len < tile["high"])
            within_one_edit = prefix_len + suffix_len >= tile["longer"] - 1
            row_indices, col_indices = pairs = np.array(
                np.nonzero(in_window & within_one_edit)
            )
            if tile["tile"][0] == tile["tile"][1]:
                pairs = pairs[:, row_indices < col_indices]
            matches.append(pairs + [[row_offsets[i]], [column_offsets[i]]])
        row_indices, col_indices = np.concatenate(matches, axis=1)
        arrays = [
            *rows.values.take(row_indices).flatten(),
            *columns.values.take(col_indices).flatten(),
        ]
        yield pa.record_batch(arrays, _EDIT_PAIR_SCHEMA)


def common_affix_lengths(
    rows: list[str], columns: list[str], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise common prefix and suffix lengths between ``rows`` and ``columns``.

    Words must be no longer than ``width``. For identical words, both lengths equal ``width``.
    """

    def compute_prefix_lengths(words: list[str]) -> np.ndarray:
        padded = "".join(word.ljust(width + 1, _PADDING) for word in words)
        code_points = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), "<u4")
        matrix = code_points.reshape(-1, width + 1)
        mismatches = matrix[: len(rows), None] != matrix[None, len(rows) :]
        mismatches[..., width] = True
        return mismatches.argmax(axis=-1)

    return compute_prefix_lengths(rows + columns), compute_prefix_lengths(
        [word[::-1] for word in rows + columns]
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return ``word`` and ``root`` for each word with a non-null ``form``.

    Uses pointer jumping, so each iteration doubles the number of links followed.
    """
    roots = forms.where("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not roots.where("moved").isEmpty():
        next_hops = roots.selectExpr("word AS root", "root AS further")
        roots = materialize(
            roots.join(next_hops, "root", "left").selectExpr(
                "word",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
    return roots.drop("moved")
