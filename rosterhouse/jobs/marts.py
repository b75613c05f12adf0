"""Rebuild the marts and run SQL queries against them and the warehouse."""

from collections.abc import Callable, Mapping
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rosterhouse.model import TABLES
from rosterhouse.operators.conform import identifier
from rosterhouse.plans import marts
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.tables import StoredTable

# Temp view names are shared across a session, so hold the lock until a statement resolves them.
_TEMP_VIEW_LOCK = Lock()


class MartSpec(NamedTuple):
    """A mart's build function, source warehouse tables and sort order."""

    build: Callable[..., DataFrame]
    sources: tuple[str, ...]
    order: tuple[str, ...]


MARTS = {
    "clan_activity": MartSpec(
        marts.clan_activity, ("clan",), ("start_date", "clan_tag")
    ),
    "clan_stats": MartSpec(
        marts.clan_stats,
        ("player_camp", "item", "player", "clan"),
        ("clan_tag", "troop_name"),
    ),
    "player_activity": MartSpec(
        marts.player_activity,
        ("player_achievement", "achievement", "player"),
        ("start_date", "player_tag", "achievement_name"),
    ),
}


def publish_mart(name: str, rows: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite a mart with ``rows`` and return it. Rows are sorted to enable data skipping."""
    return lake.mart(name).replace(rows.orderBy(*MARTS[name].order))


def get_published_tables(lake: Lake) -> dict[str, StoredTable]:
    """Return the existing warehouse tables, keyed by name, and marts, keyed by ``mart_{name}``."""
    tables = {name: lake.warehouse.stored(name) for name in TABLES}
    tables |= {f"mart_{name}": lake.mart(name) for name in MARTS}
    return {name: table for name, table in tables.items() if table.exists()}


def register_views(lake: Lake, database: str) -> None:
    """Register a view over each published table's current files in the session catalog.

    Tools that share the catalog can then query the tables by name. Run this after every refresh.
    """
    lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(database)}")
    for name, table in get_published_tables(lake).items():
        null_columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in table.schema()
        )
        # The first SELECT returns no rows. It defines the schema even if the table has no files.
        selects = [f"SELECT {', '.join(null_columns)} WHERE false"]
        if folders := ",".join(table.versions.latest().folders):
            selects.append(
                f"SELECT * FROM parquet.{identifier(f'{table.path}/{{{folders}}}')}"
            )
        view = f"{identifier(database)}.{name}"
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {' UNION ALL '.join(selects)}"
        )


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views in the session and run a SQL statement against them.

    The statement's ``:name`` parameter markers are bound from ``params``.
    """
    with _TEMP_VIEW_LOCK:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(statement, dict(params or {}))
