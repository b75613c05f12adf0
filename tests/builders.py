"""Helpers for building test input rows. All names, tags and payloads are synthetic."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterhouse.model import INPUT_SCHEMAS, Snapshots
from rosterhouse.runtime import create_literal_df


def ts_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2025-12-09 00:00 UTC."""
    return datetime(2025, 12, 9, tzinfo=UTC) + timedelta(hours=hours)


def make_df(spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(schema_ddl))


def make_input_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows), INPUT_SCHEMAS[name])


def make_snapshots(spark: SparkSession, rows: list[dict]) -> Snapshots:
    """Split rows built by ``clan`` and ``member`` into clan and player snapshot DataFrames."""
    return Snapshots(
        make_input_df(
            spark, "clan_snapshots", [row for row in rows if "tag" not in row]
        ),
        make_input_df(spark, "player_snapshots", [row for row in rows if "tag" in row]),
    )


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write input tables to ``data_dir`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        write_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_file(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)


def local_path(uri: str, *segments: str) -> Path:
    return Path(uri.removeprefix("file:"), *segments)


def clan(clan_tag: str, hours: float, **values: object) -> dict:
    return {
        "clan_tag": clan_tag,
        "snapshot_ts": ts_at(hours),
        "landed_at": ts_at(hours),
        **values,
    }


def member(clan_tag: str, hours: float, tag: str, **values: object) -> dict:
    return clan(clan_tag, hours, tag=tag, **values)


def item(
    name: str, level: int | None, max_level: int = 10, village: str = "home"
) -> dict:
    return {"name": name, "level": level, "max_level": max_level, "village": village}


def stars(**stars_by_achievement: int | None) -> list[dict]:
    return [
        {"name": name, "stars": count} for name, count in stars_by_achievement.items()
    ]


def make_crawl(
    hours: float, rosters: dict[str, dict[str, dict]], first_id: int = 1
) -> list[dict]:
    """Build the API responses for a full crawl. ``rosters`` maps clan tags to player payloads."""
    country = {"id": 7, "name": "Xanadu", "isCountry": True, "countryCode": "XA"}
    bodies = [
        ("locations", "XA", {"items": [country]}),
        ("ranking", "7", {"items": [{"tag": tag} for tag in rosters]}),
    ]
    for clan_tag, players in rosters.items():
        member_list = [{"tag": tag} for tag in players]
        record = {
            "name": f"Clan {clan_tag}",
            "members": len(players),
            "memberList": member_list,
        }
        bodies.append(("clan", clan_tag, {**record, "labels": [], "badgeUrls": {}}))
        for tag, payload in players.items():
            bodies.append(
                ("player", tag, {"tag": tag, "clan": {}, "labels": [], **payload})
            )
    return [
        make_response(first_id + i, hours, endpoint, key, json.dumps(body))
        for i, (endpoint, key, body) in enumerate(bodies)
    ]


def make_response(
    response_id: int,
    hours: float,
    endpoint: str,
    key: str,
    body: str | None,
    status: int | None = 200,
) -> dict:
    return {
        "response_id": response_id,
        "run_ts": ts_at(hours),
        "fetched_at": ts_at(hours + 0.01),
        "endpoint": endpoint,
        "request_key": key,
        "status": status,
        "body": body,
    }


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config within a ``with`` block."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name]))
