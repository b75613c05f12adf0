"""SQL equivalents of the queries in ``queries.ingest``."""

from rosterhouse.queries.common_sql import (
    snapshot_inventory,
    json_integer,
    json_array,
    json_object,
    json_string,
    utc_date,
    format_utc_timestamp,
)

_RESPONSE_CTES = f"""
    parsed AS (SELECT *, {json_object("body")} AS payload FROM api_responses),
    listed AS (
        SELECT *, CASE WHEN endpoint = 'clan' THEN {json_array("payload", "memberList")}
                       WHEN endpoint <> 'player' THEN {json_array("payload", "items")} END AS entries
        FROM parsed),
    marked AS (
        SELECT *,
            CASE WHEN status IS DISTINCT FROM 200 THEN 'http_error'
                 WHEN payload IS NULL THEN 'not_object'
                 WHEN endpoint NOT IN ('locations', 'ranking', 'clan', 'player')
                     THEN 'unknown_endpoint'
                 WHEN endpoint <> 'player' AND entries IS NULL
                   OR endpoint = 'clan' AND NOT json_keys(payload) @> ['labels', 'badgeUrls']
                   OR endpoint = 'player' AND NOT json_keys(payload) @> ['labels', 'clan']
                     THEN 'missing_field'
                 ELSE 'ok' END AS verdict,
            response_id IS NOT DISTINCT FROM max(response_id) FILTER (WHERE status = 200)
                OVER (PARTITION BY run_ts, endpoint, request_key) AS is_answer
        FROM listed),
    answers AS (SELECT * FROM marked WHERE is_answer),
    entries AS (
        SELECT *, {json_string("entry", "tag")} AS tag
        FROM (SELECT run_ts, endpoint, request_key, unnest(entries) AS entry,
                     generate_subscripts(entries, 1) AS place
              FROM answers)
        WHERE endpoint <> 'ranking' OR place <= 25),
    countries AS (
        SELECT run_ts, request_key, {json_integer("entry", "id", "BIGINT")} AS id,
               {json_string("entry", "name")} AS name
        FROM entries
        WHERE endpoint = 'locations' AND (entry -> '$.isCountry')::VARCHAR = 'true'
          AND {json_string("entry", "countryCode")} = request_key
        QUALIFY row_number() OVER (PARTITION BY run_ts, request_key ORDER BY place) = 1)"""

CRAWL_CTES = f"""{_RESPONSE_CTES},
    lookups AS (
        SELECT run_ts, 'locations' AS endpoint,
               min(request_key) FILTER (WHERE is_answer AND endpoint = 'locations') AS request_key
        FROM marked GROUP BY run_ts),
    rankings AS (
        SELECT run_ts, 'ranking' AS endpoint, id::VARCHAR AS request_key
        FROM lookups JOIN countries USING (run_ts, request_key) WHERE id IS NOT NULL),
    clans AS (
        SELECT DISTINCT run_ts, 'clan' AS endpoint, tag AS request_key, tag AS clan_tag
        FROM rankings JOIN entries USING (run_ts, endpoint, request_key) WHERE tag IS NOT NULL),
    players AS (
        SELECT DISTINCT run_ts, 'player' AS endpoint, tag AS request_key, clan_tag
        FROM clans JOIN entries USING (run_ts, endpoint, request_key) WHERE tag IS NOT NULL),
    needed AS (
        SELECT n.*, a.payload,
            CASE WHEN a.verdict IS NULL THEN 'no_answer'
                 WHEN a.verdict <> 'ok' THEN a.verdict
                 WHEN n.endpoint = 'locations'
                     THEN if(n.run_ts IN (SELECT run_ts FROM rankings), NULL, 'unknown_country')
                 WHEN EXISTS (FROM entries e WHERE e.tag IS NULL AND e.run_ts = n.run_ts
                              AND e.endpoint = n.endpoint AND e.request_key = n.request_key)
                     THEN 'null_tag' END AS reason
        FROM (FROM lookups UNION ALL BY NAME FROM rankings
              UNION ALL BY NAME FROM clans UNION ALL BY NAME FROM players) n
        LEFT JOIN answers a USING (run_ts, endpoint, request_key)),
    stored AS (
        SELECT * FROM needed
        WHERE clan_tag IS NOT NULL
          AND run_ts NOT IN (SELECT run_ts FROM needed WHERE reason IS NOT NULL))"""

RESPONSE_VALIDATION = f"""
    WITH {_RESPONSE_CTES}
    SELECT response_id, endpoint, verdict,
           if(verdict = 'ok', len(entries), NULL)::INT AS entry_count, is_answer
    FROM marked"""

LOCATION_LOOKUP = f"""
    WITH {_RESPONSE_CTES}
    SELECT run_ts, request_key AS country_code, c.run_ts IS NOT NULL AS found,
           id AS location_id, name AS location_name
    FROM (SELECT DISTINCT run_ts, request_key FROM api_responses WHERE endpoint = 'locations')
    LEFT JOIN countries c USING (run_ts, request_key)"""

TOP_RANKED_CLANS = f"""
    WITH {_RESPONSE_CTES}
    SELECT run_ts, request_key AS location_key, place::INT AS position, tag AS clan_tag,
           {json_string("entry", "name")} AS clan_name,
           {json_integer("entry", "clanPoints")} AS clan_points
    FROM entries WHERE endpoint = 'ranking'"""

REFETCH_REQUESTS = f"""
    WITH {_RESPONSE_CTES},
    clans AS (SELECT run_ts, 'clan' AS endpoint, tag AS request_key
              FROM entries e WHERE e.endpoint = 'ranking'),
    wanted AS (
        FROM clans UNION
        SELECT run_ts, 'player', tag FROM clans JOIN entries USING (run_ts, endpoint, request_key))
    SELECT run_ts, endpoint, request_key AS tag, count(response_id) AS attempts,
           'https://api.example/v1/' || endpoint || 's/' || replace(request_key, '#', '%23') AS url
    FROM wanted LEFT JOIN marked USING (run_ts, endpoint, request_key)
    WHERE request_key IS NOT NULL
    GROUP BY run_ts, endpoint, request_key
    HAVING count(payload) FILTER (WHERE is_answer) = 0"""

FAILED_CRAWLS = f"""
    WITH {CRAWL_CTES}
    SELECT run_ts, endpoint, request_key, reason FROM needed WHERE reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_ts ORDER BY
        list_position(['locations', 'ranking', 'clan', 'player'], endpoint), request_key) = 1"""

INGEST_RAW_SNAPSHOTS = f"""
    WITH {CRAWL_CTES},
    entities AS (
        SELECT run_ts AS snapshot_ts, clan_tag, if(endpoint = 'player', request_key, NULL) AS tag,
               payload
        FROM stored)
    {snapshot_inventory("entities")}"""

# Omits document_id, whose only requirement is uniqueness.
INGESTED_DOCUMENTS = f"""
    WITH {CRAWL_CTES}
    SELECT clan_tag || '/' || {format_utc_timestamp("run_ts")}
               || replace(printf('.%06d', epoch_us(run_ts) % 1000000), '.000000', '') || '+00:00/'
               || if(endpoint = 'clan', 'clan', 'member_' || request_key) || '_info.json' AS path,
           coalesce((SELECT string_agg(DISTINCT key, ',' ORDER BY key)
                     FROM unnest(json_keys(payload)) keys(key)
                     WHERE NOT list_contains(if(endpoint = 'clan',
                         ['labels', 'badgeUrls', 'memberList'], ['clan', 'labels']), key)), '')
               AS field_names,
           {json_string("payload", "name")} AS name
    FROM stored"""

INGEST_WIDE_TABLES = f"""
    WITH {CRAWL_CTES}
    SELECT clan_tag, request_key AS member_tag, {utc_date("run_ts")} AS run_date,
           {json_string("payload", "name")} AS name,
           {json_integer("payload", "townHallLevel")} AS townhalllevel,
           {json_integer("payload", "trophies")} AS trophies,
           {json_integer("payload", "league.id", "BIGINT")} AS league_id,
           len({json_array("payload", "troops")})::INT AS troop_count
    FROM stored
    QUALIFY run_ts = max(run_ts) OVER (PARTITION BY clan_tag, run_date) AND endpoint = 'player'"""
