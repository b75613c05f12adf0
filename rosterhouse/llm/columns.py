"""Shared helpers for corpus operators: join keys and pass-through of rows with any schema."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from rosterhouse.operators.ranges import explode_range

WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def document_key(*extra_columns: str) -> Column:
    """Build a join key that distinguishes documents even if ``doc_id`` is null or duplicated.

    The key depends only on the row's values, so it is stable across task retries. Rows with the
    same id, text and ``extra_columns`` share a key.
    """
    return struct(
        col("doc_id").alias("doc_id"), xxhash64("text", *extra_columns).alias("mark")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z in ``text``, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``temp_columns``."""
    return rows.select(struct("*").alias("row"), *_alias_columns(temp_columns))


def unpack_columns(packed: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by ``pack_columns`` and add ``results``, replacing same-named ones."""
    names = packed.schema["row"].dataType.names
    input_columns = {
        name.lower() if name.lower() in results else name: col("row")[name]
        for name in names
    }
    return packed.select(*_alias_columns(input_columns | results))


def select_one_row_per_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``document_key`` in ``selected_keys.doc``.

    Ties are broken by taking the row whose non-text columns sort first when serialized as JSON.
    """
    candidates = pack_columns(docs, doc=document_key()).join(
        selected_keys.select("doc"), "doc"
    )
    tiebreaker = to_json(col("row").dropFields("text"))
    return unpack_columns(
        candidates.groupBy("doc").agg(min_by("row", tiebreaker).alias("row"))
    )


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by its ``count_column`` value, numbering the copies from 1 in ``copy``."""
    return explode_range(rows, lit(1), col(count_column), "copy").drop(count_column)


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
