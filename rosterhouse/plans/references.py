"""Foreign key ledger: tracks missing parent keys and the number of rows that reference each.

For each foreign key, the ledger has one ``child_rows`` count per ``missing_key`` (cast to string),
plus one row with a null key for all child rows whose parent exists. Its size therefore depends on
the number of missing keys rather than on table size, and it can be updated incrementally.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from rosterhouse.model import BIGINT, FOREIGN_KEYS, STRING, struct_type
from rosterhouse.operators.conform import union_all
from rosterhouse.runtime import create_literal_df

LEDGER_SCHEMA = struct_type(
    child_table=STRING, child_column=STRING, missing_key=STRING, child_rows=BIGINT
)

_REFERENCE_KEY = ["child_table", "child_column"]


def count_references(children: DataFrame, column: str) -> DataFrame:
    """Count the ``child_rows`` for each non-null ``key`` in the foreign key ``column``."""
    keys = children.select(col(column).alias("key")).dropna()
    return keys.groupBy("key").agg(count("*").alias("child_rows"))


def reconcile_references(
    reference_counts: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    """Build one foreign key's ledger entries from ``count_references`` and a parent key column.

    Both inputs may contain duplicate keys. A null key marks child rows that were already matched.
    """
    parents = parent_keys.toDF("key").distinct().withColumn("is_known", lit(True))
    missing_key = expr("if(is_known, NULL, string(key)) AS missing_key")
    joined = reference_counts.join(parents, "key", "left")
    return joined.groupBy(missing_key).agg(F.sum("child_rows").alias("child_rows"))


def ledger(entries_by_foreign_key: Mapping[tuple[str, ...], DataFrame]) -> DataFrame:
    """Union the entries for each of ``FOREIGN_KEYS`` into a single ledger table."""
    return union_all(
        entries.select(lit(child), lit(column), "*").toDF(*LEDGER_SCHEMA.names)
        for (child, column, *_), entries in entries_by_foreign_key.items()
    )


def missing_parents(entries: DataFrame) -> DataFrame:
    """Return each ``missing_key`` per foreign key, with the count of its ``orphan_rows``."""
    return entries.where("missing_key IS NOT NULL").withColumnRenamed(
        "child_rows", "orphan_rows"
    )


def orphan_summary(entries: DataFrame) -> DataFrame:
    """Compute the same counts as ``quality.orphans`` from the ledger, without scanning tables."""
    zero_rows = [(child, column, None, 0) for child, column, *_ in FOREIGN_KEYS]
    all_entries = entries.unionByName(
        create_literal_df(entries.sparkSession, zero_rows, LEDGER_SCHEMA)
    )
    return all_entries.groupBy(_REFERENCE_KEY).agg(
        expr("sum(child_rows) AS checked_rows"),
        expr("sum(if(missing_key IS NULL, 0, child_rows)) AS orphan_rows"),
        expr("count(missing_key) AS missing_keys"),
    )
