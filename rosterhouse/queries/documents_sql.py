"""Reference SQL for ``queries.documents``."""

from rosterhouse.queries.common_sql import (
    snapshot_inventory,
    json_integer,
    json_object,
    json_string,
)

_PARSED_CTE = f"""parsed AS (
    SELECT *, string_split(path, '/') AS segments, {json_object("data")} AS doc
    FROM raw_documents)"""

DOCUMENT_LATEST_MEMBERS = f"""
    WITH {_PARSED_CTE}
    SELECT path, segments[1] AS clan_tag, {json_string("doc", "tag")} AS tag,
           {json_string("doc", "name")} AS name,
           {json_integer("doc", "townHallLevel", or_digits=True)} AS town_hall_level,
           {json_integer("doc", "trophies", or_digits=True)} AS trophies,
           {json_integer("doc", "league.id", "BIGINT", or_digits=True)} AS league_id,
           CASE WHEN json_type(doc, '$.raidOptIn') = 'BOOLEAN'
                THEN (doc ->> '$.raidOptIn')::BOOLEAN END AS raid_opt_in,
           CASE WHEN json_type(doc, '$.winRate') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> '$.winRate')::DOUBLE END AS win_rate
    FROM parsed WHERE len(segments) = 3
    QUALIFY segments[2] = max(segments[2]) OVER (PARTITION BY segments[1])
        AND write_seq = min(write_seq) OVER (PARTITION BY path)
        AND starts_with(segments[3], 'member')"""

TOP_PLAYER_FROM_DOCUMENTS = f"""
    SELECT clan_tag, name, trophies FROM ({DOCUMENT_LATEST_MEMBERS})
    QUALIFY row_number() OVER (PARTITION BY clan_tag ORDER BY trophies DESC NULLS LAST, path) = 1"""

DOCUMENT_FIND = f"""
    WITH {_PARSED_CTE}
    SELECT write_seq::VARCHAR AS document_id, path, {json_string("doc", "tag")} AS tag,
           {json_string("doc", "name")} AS name, {json_string("doc", "league.name")} AS league_name
    FROM parsed WHERE starts_with(path, '#') AND {json_string("doc", "role")} = 'deputy'"""

DOCUMENT_DELETE = f"""
    WITH {_PARSED_CTE},
    marked AS (
        SELECT *, (doc -> '$.raidOptIn')::VARCHAR IS DISTINCT FROM 'false' AS stays FROM parsed)
    SELECT segments[1] AS prefix, count(*) FILTER (WHERE NOT stays) AS deleted_count,
           count(*) FILTER (WHERE stays) AS remaining_count,
           max(write_seq) FILTER (WHERE stays) AS last_write_seq
    FROM marked GROUP BY ALL"""

WIDE_SCHEMA_INFERENCE = rf"""
    WITH {_PARSED_CTE},
    typed AS (
        SELECT write_seq,
               CASE WHEN starts_with(segments[-1], 'clan_info') THEN 'clan'
                    WHEN starts_with(segments[-1], 'member') THEN 'member' END AS kind,
               lower(regexp_replace(e.key, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS column_name,
               nullif(e.type, 'NULL') AS value_type
        FROM parsed, json_each(doc) e)
    SELECT kind, column_name,
           CASE WHEN bool_and(value_type = 'BOOLEAN') THEN 'BOOLEAN'
                WHEN bool_and(value_type IN ('BIGINT', 'UBIGINT')) THEN 'INTEGER'
                WHEN bool_and(value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'FLOAT'
                WHEN bool_and(value_type IN ('OBJECT', 'ARRAY')) THEN 'JSONB'
                ELSE 'TEXT' END AS sql_type,
           count(DISTINCT write_seq) FILTER (WHERE value_type IS NOT NULL) AS filled
    FROM typed WHERE kind IS NOT NULL GROUP BY kind, column_name"""

_DEDUPED_DOCUMENTS_CTES = rf"""{_PARSED_CTE},
    addressed AS (
        SELECT segments[1] AS clan_tag, TRY_CAST(segments[2] AS TIMESTAMPTZ) AS snapshot_ts,
               if(segments[3] = 'clan_info.json', NULL, segments[3][8:-11]) AS tag, doc
        FROM parsed
        WHERE len(segments) = 3 AND regexp_full_match(segments[3], '(clan|member_.*)_info\.json')
          AND regexp_full_match(segments[2], '[\d-]{{10}} [\d:]{{8}}(\.\d{{6}})?\+00:00')
          AND snapshot_ts IS NOT NULL
        QUALIFY write_seq = min(write_seq) OVER (PARTITION BY clan_tag, snapshot_ts, tag))"""

SNAPSHOTS_FROM_DOCUMENTS = f"""
    WITH {_DEDUPED_DOCUMENTS_CTES}
    {snapshot_inventory("(SELECT *, doc AS payload FROM addressed WHERE doc IS NOT NULL)")}"""

STORE_RECONCILIATION = f"""
    WITH {_DEDUPED_DOCUMENTS_CTES},
    copies AS (
        SELECT *, {json_integer("doc", "trophies", or_digits=True)} AS trophies
        FROM addressed WHERE tag IS NOT NULL),
    originals AS (
        SELECT DISTINCT clan_tag, snapshot_ts, tag, trophies
        FROM player_snapshots SEMI JOIN copies USING (clan_tag, snapshot_ts))
    SELECT clan_tag, snapshot_ts, tag,
           CASE WHEN o.tag IS NULL THEN 'only_in_documents'
                WHEN c.tag IS NULL THEN 'only_in_snapshots' ELSE 'trophies_differ' END AS problem,
           c.trophies AS document_trophies, o.trophies AS snapshot_trophies
    FROM copies c FULL JOIN originals o USING (clan_tag, snapshot_ts, tag)
    WHERE c.tag IS NULL OR o.tag IS NULL OR c.trophies IS DISTINCT FROM o.trophies"""
