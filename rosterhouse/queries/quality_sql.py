"""Reference SQL for the queries in ``queries.quality``."""

from rosterhouse.model import FOREIGN_KEYS, TABLES, TableSpec
from rosterhouse.queries import normalized_sql as norm
from rosterhouse.queries.common_sql import LATEST_RUN_TS, OPEN_END
from rosterhouse.queries.history_sql import MERGED_HISTORIES, merge_outcomes

_VERSIONS = """(
    SELECT 'clan' AS table_name, * FROM stored_clans
    UNION ALL BY NAME SELECT 'player' AS table_name, * FROM stored_players)"""

# Dividing by a power of two is exact in floating point, so half-even rounding sees exact ties.
_SIZE_MIB_EXPR = "round_even(sum(length)::DOUBLE * 1000 / 1048576, 0) / 1000"

DQ_ANOMALIES = f"""
    SELECT table_name, id, tag, column_name, bad_value
    FROM {_VERSIONS}
    UNPIVOT (bad_value FOR column_name IN (members_count, war_wins, townhall_level))
    WHERE bad_value < 0"""

DQ_SCD2_INTERVALS = f"""
    WITH ordered AS (
        SELECT *, lead(start_date) OVER (PARTITION BY table_name, tag ORDER BY start_date, id)
                      AS next_start
        FROM {_VERSIONS})
    FROM (SELECT table_name, id, tag, unnest([
              if(end_date IS NULL, 'null_end', NULL),
              if(end_date <= start_date, 'bad_dates', NULL),
              if(end_date < next_start, 'gap', NULL),
              if(end_date > next_start, 'overlap', NULL),
              if(next_start IS NULL AND end_date <> {OPEN_END}, 'last_not_open', NULL)]) AS problem
          FROM ordered)
    WHERE problem IS NOT NULL"""

DQ_KEY_CONSTRAINTS = " UNION ALL ".join(
    f"""SELECT table_name, 'unique_tag_{bound}' AS rule, tag, min(id) AS first_id,
               max(id) AS last_id, count(*) AS row_count
        FROM {_VERSIONS} WHERE {bound}_date IS NOT NULL
        GROUP BY table_name, tag, {bound}_date HAVING count(*) > 1"""
    for bound in ("start", "end")
)

DQ_DELTA_CHECK = f"""
    WITH {MERGED_HISTORIES}
    SELECT table_name, tag, problem, count(*) AS findings
    FROM (WITH stored_clans AS (FROM clan), stored_players AS (FROM player)
          SELECT table_name, tag, problem FROM ({DQ_SCD2_INTERVALS})
          UNION ALL SELECT table_name, tag, 'negative_' || column_name FROM ({DQ_ANOMALIES})
          UNION ALL SELECT table_name, tag, rule FROM ({DQ_KEY_CONSTRAINTS}))
    GROUP BY ALL"""

_SCD1_TABLE_CTES = f"""
    league AS ({norm.NORM_LEAGUE}), achievement AS ({norm.NORM_ACHIEVEMENT}),
    item AS ({norm.NORM_ITEM}), player_camp AS ({norm.NORM_PLAYER_CAMP}),
    player_achievement AS ({norm.NORM_PLAYER_ACHIEVEMENT})"""

_WAREHOUSE_CTES = f"WITH clan AS (FROM stored_clans), player AS (FROM stored_players),{_SCD1_TABLE_CTES}"

DQ_MISSING_PARENTS = f"WITH {MERGED_HISTORIES}, {_SCD1_TABLE_CTES}" + " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column,
               c.{column}::VARCHAR AS missing_key, count(*) AS orphan_rows
        FROM {child} c ANTI JOIN {parent} p ON p.{key} = c.{column}
        WHERE c.{column} IS NOT NULL GROUP BY ALL"""
    for child, column, parent, key in FOREIGN_KEYS
)


def _validated_changes_sql(spec: TableSpec) -> str:
    """Build SQL that labels each change to a table with the ``rule`` it violates, if any.

    Only the SCD2 tables have existing rows.
    """
    source_sql = getattr(norm, f"NORM_{spec.name.upper()}")
    if spec.keeps_history:
        target_table = f"stored_{spec.name}s"
        changes_sql = f"""SELECT *, replace(outcome, 'inserted', 'new') AS change_type
            FROM ({merge_outcomes(target_table, source_sql, ",".join(spec.values))})
            WHERE outcome != 'unchanged'"""
        rules = f"""WHEN change_type = 'rejected' THEN NULL
            WHEN tag IN (SELECT tag FROM {target_table} WHERE start_date = {LATEST_RUN_TS})
                THEN 'unique_tag_start'
            WHEN change_type = 'changed' AND tag IN (
                SELECT tag FROM {target_table} WHERE end_date IN ({LATEST_RUN_TS}, {OPEN_END})
                GROUP BY tag HAVING count(*) > 1) THEN 'unique_tag_end'"""
    else:
        changes_sql = f"SELECT *, 'new' AS change_type FROM ({source_sql})"
        required_columns = (
            name for name in spec.schema.names if name in (*spec.keys, "name")
        )
        rules = " ".join(
            f"WHEN {name} IS NULL THEN 'not_null'" for name in required_columns
        )
    foreign_key_rules = " ".join(
        f"""WHEN c.{column} IS NOT NULL AND NOT EXISTS (
            FROM ({_known(parent, key)}) p WHERE p.{key} = c.{column}) THEN 'unknown_{parent}'"""
        for child, column, parent, key in FOREIGN_KEYS
        if child == spec.name
    )
    return (
        f"SELECT *, CASE {rules} {foreign_key_rules} END AS rule FROM ({changes_sql}) c"
    )


def _known(parent: str, key: str) -> str:
    stored_keys_sql = (
        f"UNION ALL SELECT tag FROM stored_{parent}s"
        if TABLES[parent].keeps_history
        else ""
    )
    return f"SELECT {key} FROM judged_{parent} WHERE rule IS NULL {stored_keys_sql}"


_TABLE_LOAD_ORDER = (
    "clan league achievement item player player_achievement player_camp".split()
)
_VALIDATED_CTES = ", ".join(
    f"judged_{name} AS MATERIALIZED ({_validated_changes_sql(TABLES[name])})"
    for name in _TABLE_LOAD_ORDER
)

SCREENED_MERGE = f"WITH {_VALIDATED_CTES}" + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, concat_ws('/', {", ".join(spec.keys)}) AS row_key,
               change_type, rule
        FROM judged_{name}"""
    for name, spec in TABLES.items()
)

DQ_FOREIGN_KEYS = _WAREHOUSE_CTES + " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, count(key) AS checked_rows,
               count(orphan) AS orphan_rows, count(DISTINCT orphan) AS missing_keys
        FROM (SELECT {column} AS key,
                     if(EXISTS (FROM {parent} p WHERE p.{key} = c.{column}), NULL, key) AS orphan
              FROM {child} c)"""
    for child, column, parent, key in (
        ("player", "clan_id", "clan", "tag"),
        ("player", "league_id", "league", "id"),
        ("player_achievement", "achievement_id", "achievement", "id"),
        ("player_achievement", "player_id", "player", "tag"),
        ("player_camp", "player_id", "player", "tag"),
        ("player_camp", "item_id", "item", "id"),
    )
)

DQ_ROSTER_COUNTS = """
    SELECT clan_tag, snapshot_ts, members AS declared, coalesce(tags, 0) AS landed,
           CASE WHEN c.clan_tag IS NULL THEN 'no_clan_record' WHEN members IS NULL THEN 'no_count'
                WHEN landed < members THEN 'too_few' WHEN landed > members THEN 'too_many' END
               AS problem
    FROM (SELECT DISTINCT clan_tag, snapshot_ts, members FROM clan_snapshots) c
    FULL JOIN (SELECT clan_tag, snapshot_ts, count(DISTINCT tag) AS tags
               FROM player_snapshots GROUP BY ALL) USING (clan_tag, snapshot_ts)
    WHERE problem IS NOT NULL"""

SNAPSHOT_SIZES = f"""
    SELECT stamp, count(*) AS clan_count, sum(objects)::BIGINT AS object_count,
           sum(bytes)::BIGINT AS total_bytes, round(sum(mib), 3) AS size_mib
    FROM (SELECT split_part(path, '/', 3) AS stamp, count(*) AS objects, sum(length) AS bytes,
                 {_SIZE_MIB_EXPR} AS mib
          FROM store_objects WHERE path LIKE 'raw-data/%/%/%'
          GROUP BY stamp, split_part(path, '/', 2))
    GROUP BY stamp"""

DQ_SIZE_COMPARE = f"""
    SELECT max(stamp) AS stamp, coalesce(arg_max(size_mib, stamp), 0) AS before_norm,
           (SELECT coalesce(sum(mib - coalesce(size_mib, 0)), 0)
            FROM (SELECT split_part(path, '/', 2) AS table_name, {_SIZE_MIB_EXPR} AS mib
                  FROM store_objects WHERE path LIKE 'warehouse/%/%' GROUP BY ALL)
            LEFT JOIN size_baseline USING (table_name)) AS after_norm
    FROM ({SNAPSHOT_SIZES})"""

DATA_QUALITY_REPORT = f"""
    WITH findings AS (
        SELECT 'negative_' || column_name AS finding FROM ({DQ_ANOMALIES})
        UNION ALL SELECT table_name || '_bad_dates' FROM {_VERSIONS} WHERE end_date <= start_date
        UNION ALL SELECT table_name || '_duplicate_starts' FROM ({DQ_KEY_CONSTRAINTS})
                  WHERE rule = 'unique_tag_start')
    SELECT check_name, count(finding)::DOUBLE AS measure, count(finding) = 0 AS passed
    FROM unnest(['negative_members_count', 'negative_war_wins', 'negative_townhall_level',
                 'clan_duplicate_starts', 'player_duplicate_starts',
                 'clan_bad_dates', 'player_bad_dates']) checks(check_name)
    LEFT JOIN findings ON finding = check_name GROUP BY check_name
    UNION ALL
    SELECT unnest(['before_norm', 'after_norm']), unnest([before_norm, after_norm]), true
    FROM ({DQ_SIZE_COMPARE})"""

OBJECT_PREFIXES = """
    WITH split AS (SELECT length, string_split(path, '/') AS segments FROM store_objects),
    placed AS (
        SELECT length, depth, array_to_string(segments[:depth], '/') AS folder,
               if(depth + 1 < len(segments), segments[depth + 1], NULL) AS child
        FROM (SELECT *, unnest(range(1, len(segments))) AS depth FROM split))
    SELECT folder, depth::INT AS depth, count(DISTINCT child) AS child_folders,
           max(child) AS last_child, count(*) AS object_count, sum(length)::BIGINT AS total_bytes
    FROM placed GROUP BY ALL"""
