"""Schemas of the landed inputs and specifications of the seven warehouse tables."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()
VARIANT = VariantType()


def struct_type(**fields: DataType) -> StructType:
    """Build a struct type of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# These three lists make up a player's camp. For duplicate item names, the earlier list has priority.
ITEM_LISTS = ("troops", "heroes", "spells")
HOME_VILLAGE = "home"
BUILDER_VILLAGE = "builderBase"

LEAGUE_VALUE = struct_type(id=BIGINT, name=STRING)
ACHIEVEMENT_LIST = ArrayType(struct_type(name=STRING, stars=INT))
ITEM_LIST = ArrayType(
    struct_type(name=STRING, level=INT, max_level=INT, village=STRING)
)

CLAN_SNAPSHOT = struct_type(
    clan_tag=STRING,
    snapshot_ts=TIMESTAMP,
    landed_at=TIMESTAMP,
    name=STRING,
    members=INT,
    war_wins=INT,
    clan_level=INT,
    clan_points=INT,
    description=STRING,
)
PLAYER_SNAPSHOT = struct_type(
    clan_tag=STRING,
    snapshot_ts=TIMESTAMP,
    tag=STRING,
    landed_at=TIMESTAMP,
    name=STRING,
    town_hall_level=INT,
    trophies=INT,
    exp_level=INT,
    clan_role=STRING,
    donations=INT,
    league=LEAGUE_VALUE,
    achievements=ACHIEVEMENT_LIST,
    troops=ITEM_LIST,
    heroes=ITEM_LIST,
    spells=ITEM_LIST,
)
# Identifies the clan and run that a snapshot row belongs to.
SNAPSHOT_KEY = ["clan_tag", "snapshot_ts"]
# Deduplication key for member rows.
MEMBER_KEY = [*SNAPSHOT_KEY, "tag"]

API_RESPONSE = struct_type(
    response_id=BIGINT,
    run_ts=TIMESTAMP,
    fetched_at=TIMESTAMP,
    endpoint=STRING,
    request_key=STRING,
    status=INT,
    body=STRING,
)
DOCUMENT = struct_type(write_seq=BIGINT, path=STRING, data=STRING)
SIZE_BASELINE = struct_type(table_name=STRING, size_mib=DOUBLE)
TASK_INSTANCE = struct_type(
    dag_id=STRING,
    dag_run_id=STRING,
    task_id=STRING,
    state=STRING,
    start_date=STRING,
    end_date=STRING,
    duration=DOUBLE,
)
TASK_LOG_PAGE = struct_type(
    page_id=BIGINT, fetched_at=TIMESTAMP, task_instances=ArrayType(TASK_INSTANCE)
)


class Snapshots(NamedTuple):
    """Crawled clan records and member rows. Either may contain duplicates.

    A snapshot is valid only once its clan record exists; until then its member rows are excluded.
    """

    clans: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table's business columns and key, and whether it tracks history (SCD Type 2).

    Large tables are bucketed by ``bucket_key``, which is one of the key columns.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...]
    keeps_history: bool = False
    nullable_keys: tuple[str, ...] = ()
    bucket_key: str | None = None

    @property
    def values(self) -> list[str]:
        """The non-key columns, which are compared for change detection."""
        return [name for name in self.schema.names if name not in self.keys]

    @property
    def stored_schema(self) -> StructType:
        """The storage schema. History tables add a version id and a validity interval."""
        if not self.keeps_history:
            return self.schema
        columns = {field.name: field.dataType for field in self.schema}
        return struct_type(
            id=BIGINT, **columns, start_date=TIMESTAMP, end_date=TIMESTAMP
        )


CLAN = TableSpec(
    "clan",
    struct_type(
        tag=STRING,
        name=STRING,
        members_count=INT,
        war_wins=INT,
        clan_level=INT,
        clan_points=INT,
    ),
    keys=("tag",),
    keeps_history=True,
)
PLAYER = TableSpec(
    "player",
    struct_type(
        tag=STRING, name=STRING, townhall_level=INT, clan_id=STRING, league_id=BIGINT
    ),
    keys=("tag",),
    keeps_history=True,
)
LEAGUE = TableSpec("league", LEAGUE_VALUE, keys=("id", "name"), nullable_keys=("name",))
ACHIEVEMENT = TableSpec(
    "achievement", struct_type(id=STRING, name=STRING, max_progress=INT), keys=("id",)
)
PLAYER_ACHIEVEMENT = TableSpec(
    "player_achievement",
    struct_type(achievement_id=STRING, player_id=STRING, progress=INT),
    keys=("player_id", "achievement_id"),
    bucket_key="player_id",
)
PLAYER_CAMP = TableSpec(
    "player_camp",
    struct_type(player_id=STRING, item_id=STRING, level=INT, icon_link=STRING),
    keys=("player_id", "item_id"),
    bucket_key="player_id",
)
ITEM = TableSpec(
    "item",
    struct_type(id=STRING, name=STRING, type=STRING, village=STRING, max_level=INT),
    keys=("id",),
)

TABLES = {
    spec.name: spec
    for spec in (
        CLAN,
        PLAYER,
        LEAGUE,
        ACHIEVEMENT,
        PLAYER_ACHIEVEMENT,
        PLAYER_CAMP,
        ITEM,
    )
}

# (child table, child column, parent table, parent column). Clans and players are referenced by
# tag rather than version id, so references stay valid when the parent gets a new version.
FOREIGN_KEYS = (
    ("player", "clan_id", "clan", "tag"),
    ("player", "league_id", "league", "id"),
    ("player_achievement", "achievement_id", "achievement", "id"),
    ("player_achievement", "player_id", "player", "tag"),
    ("player_camp", "player_id", "player", "tag"),
    ("player_camp", "item_id", "item", "id"),
)

INPUT_SCHEMAS = {
    "api_responses": API_RESPONSE,
    "clan_snapshots": CLAN_SNAPSHOT,
    "player_snapshots": PLAYER_SNAPSHOT,
    "raw_documents": DOCUMENT,
    "stored_clans": CLAN.stored_schema,
    "stored_players": PLAYER.stored_schema,
    "store_objects": struct_type(path=STRING, length=BIGINT),
    "size_baseline": SIZE_BASELINE,
    "task_log_pages": TASK_LOG_PAGE,
    "wiki_categories": struct_type(
        listing_id=BIGINT,
        category=STRING,
        categorymembers=ArrayType(struct_type(title=STRING)),
    ),
    "wiki_pages": struct_type(title=STRING, html=STRING),
    "wiki_images": struct_type(url=STRING, content=BINARY),
}
