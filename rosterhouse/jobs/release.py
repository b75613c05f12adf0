"""Release quarantined rows once their missing clan, league, player or item has been loaded.

A later merge only restores rows that are still on a latest roster. Closed versions, and the camps
of players who are no longer crawled, exist only in the quarantine.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from rosterhouse.jobs.constrained import RULES
from rosterhouse.model import TABLES
from rosterhouse.operators import readmission
from rosterhouse.operators.conform import union_all, union_named
from rosterhouse.operators.integrity import ForeignKey, topological_levels
from rosterhouse.operators.joins import broadcast_if_small
from rosterhouse.runtime import map_concurrently, materialize
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.warehouse import Warehouse

_REFERENCE_RULES = {
    name: references
    for name, rules in RULES.items()
    if (references := [rule for rule in rules if isinstance(rule, ForeignKey)])
}


def missing_parents(warehouse: Warehouse) -> DataFrame:
    """Return each ``parent_table`` and ``parent_key`` to fetch, with its ``waiting`` row count.

    A row with several missing parents is counted under the first. Results are as of the last
    constrained merge or release.
    """
    missing_keys = union_all(
        warehouse.quarantine(name)
        .read()
        .where(col("rule") == rule.name)
        .selectExpr(
            f"'{rule.parent}' AS parent_table", f"string({rule.column}) AS parent_key"
        )
        for name, foreign_keys in _REFERENCE_RULES.items()
        for rule in foreign_keys
    )
    return missing_keys.groupBy(missing_keys.columns).agg(count("*").alias("waiting"))


def release_quarantined(lake: Lake) -> DataFrame:
    """Revalidate rows rejected for a missing parent and publish those that now pass.

    Returns the ``quarantine_release`` report, with one row per revalidated row: the ``outcome``
    from ``readmission.classify_orphans`` and the ``rule`` that keeps it quarantined, if any.

    Writes are insert-only and parents go first, so constraints hold throughout and a player's camp
    is released in the same run as the player. Versions are appended, and only the buckets of the
    released players are rewritten. An interrupted job is safe to rerun: rows it already published
    are classified as redundant.
    """
    reports = {}
    for level in topological_levels(RULES):
        names = [name for name in level if name in _REFERENCE_RULES]
        reports |= zip(
            names,
            map_concurrently(
                lake.spark, lambda n: _release_table_rows(n, lake.warehouse), names
            ),
        )
    return lake.report("quarantine_release").replace(union_named(reports))


def _release_table_rows(name: str, warehouse: Warehouse) -> DataFrame:
    spec = TABLES[name]
    foreign_keys = _REFERENCE_RULES[name]
    quarantine = warehouse.quarantine(name)
    quarantined = quarantine.read()
    is_orphan = col("rule").isin([rule.name for rule in foreign_keys])
    orphans = quarantined.where(is_orphan).drop("rule")
    if orphans.isEmpty():
        return _build_report_rows(
            name, quarantined.limit(0).withColumn("outcome", lit(readmission.WAITING))
        )

    published = materialize(_read_published_player_rows(orphans, name, warehouse))
    classified = materialize(
        readmission.classify_orphans(
            orphans, published, spec, foreign_keys, warehouse.read
        )
    )
    released = classified.where(col("outcome") == readmission.RELEASED)
    if spec.keeps_history:
        released = released.withColumn("end_date", col("ends_at"))
    if not released.isEmpty():
        warehouse.add(name, released)
    still_invalid = classified.where("rule IS NOT NULL").select(quarantined.columns)
    quarantine.replace(quarantined.where(~is_orphan).unionByName(still_invalid))
    return _build_report_rows(name, classified)


def _read_published_player_rows(
    orphans: DataFrame, name: str, warehouse: Warehouse
) -> DataFrame:
    """Read all of the table's rows for the players in ``orphans``, including closed versions."""
    players = orphans.select(TABLES[name].keys[0]).distinct()
    if TABLES[name].keeps_history:
        return warehouse.read(name).join(
            broadcast_if_small(players), players.columns, "left_semi"
        )
    return warehouse.read_within(name, players)


def _build_report_rows(name: str, classified: DataFrame) -> DataFrame:
    entity_key, *detail_keys = TABLES[name].keys
    return classified.selectExpr(
        f"{entity_key} AS entity",
        f"{'start_date' if TABLES[name].keeps_history else 'timestamp(NULL)'} AS start_date",
        f"{detail_keys[0] if detail_keys else 'string(NULL)'} AS detail_id",
        "outcome",
        "rule",
    )
