"""SQL fragments shared by the reference queries."""

OPEN_END = "TIMESTAMPTZ '9999-12-31 00:00:00+00'"

_LISTS = ("troops", "heroes", "spells")


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def format_utc_timestamp(timestamp: str) -> str:
    return f"strftime(make_timestamp(epoch_us({timestamp})), '%Y-%m-%d %H:%M:%S')"


def json_object(text: str) -> str:
    """Build an expression that casts ``text`` to JSON if it is an object, and is null otherwise."""
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN {text}::JSON END"


def json_string(value: str, path: str) -> str:
    return f"CASE WHEN json_type({value}, '$.{path}') = 'VARCHAR' THEN {value} ->> '$.{path}' END"


def json_integer(
    value: str, path: str, sql_type: str = "INT", or_digits: bool = False
) -> str:
    is_integer = f"json_type({value}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    if or_digits:
        is_integer += f" OR regexp_full_match({json_string(value, path)}, '[0-9]+')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({value} ->> '$.{path}' AS {sql_type}) END"


def json_array(value: str, path: str) -> str:
    return f"CASE WHEN json_type({value}, '$.{path}') = 'ARRAY' THEN {value} -> '$.{path}[*]' END"


def item_entries(members: str) -> str:
    """Build a subquery that unnests ``members`` into one row per named troop, hero and spell."""
    union_sql = " UNION ALL ".join(
        f"""SELECT * EXCLUDE (name, achievements, troops, heroes, spells), '{name}' AS type,
                   {index} AS list_number, generate_subscripts({name}, 1) AS place,
                   unnest({name}, recursive := true)
            FROM {members}"""
        for index, name in enumerate(_LISTS)
    )
    return f"(SELECT * FROM ({union_sql}) WHERE name IS NOT NULL)"


def achievement_entries(members: str) -> str:
    """Build a subquery that unnests ``members`` into one row per named achievement."""
    return f"""(
        SELECT * FROM (
            SELECT * EXCLUDE (name, achievements, troops, heroes, spells),
                   generate_subscripts(achievements, 1) AS place,
                   unnest(achievements, recursive := true)
            FROM {members})
        WHERE name IS NOT NULL)"""


def snapshot_inventory(entities: str) -> str:
    """Build a query with one row per ``payload`` in ``entities``, where a null ``tag`` is a clan."""
    array_lengths = (
        f"coalesce(len({json_array('payload', name)}), 0)" for name in _LISTS
    )
    return f"""
        SELECT snapshot_ts, clan_tag, if(e.tag IS NULL, 'clan', 'member') AS kind,
               coalesce(e.tag, clan_tag) AS tag, {json_string("payload", "name")} AS name,
               if(kind = 'clan', {json_integer("payload", "clanPoints")},
                  {json_integer("payload", "trophies")}) AS points,
               if(kind = 'clan', NULL, {" + ".join(array_lengths)})::INT AS item_count
        FROM {entities} e"""


LATEST_RUN_TS = "(SELECT max(snapshot_ts) FROM clan_snapshots)"

LATEST_MEMBER_SNAPSHOTS = """(
    SELECT DISTINCT p.* FROM player_snapshots p
    WHERE snapshot_ts = (
        SELECT max(snapshot_ts) FROM clan_snapshots c WHERE c.clan_tag = p.clan_tag))"""

# Each clan's full roster as of every run timestamp (run_ts).
MEMBERS_AT_EACH_RUN = """(
    SELECT run_ts, p.*
    FROM (SELECT r.snapshot_ts AS run_ts, c.clan_tag, max(c.snapshot_ts) AS snapshot_ts
          FROM (SELECT DISTINCT snapshot_ts FROM clan_snapshots) r
          JOIN clan_snapshots c ON c.snapshot_ts <= r.snapshot_ts
          GROUP BY ALL)
    JOIN player_snapshots p USING (clan_tag, snapshot_ts))"""
