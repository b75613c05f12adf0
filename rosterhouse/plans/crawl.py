"""Extract the clans and members of complete crawls from landed API responses.

A crawl (one ``run_ts``) follows links from a country code to a location, its ranking, the
top-ranked clans, and their players. Requests are retried, and a request's *answer* is its last
response with status 200. A crawl is all or nothing, because players missing from a partial roster
would be mistaken for departures.

Response bodies are much larger than their links, so each body is parsed once to derive ``verdict``
and ``links``. Crawls are traversed using only those columns, and only required payloads are read.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from rosterhouse.functions import json_values as js
from rosterhouse.functions.paths import build_document_path
from rosterhouse.functions.text import build_tag_url
from rosterhouse.model import CLAN_SNAPSHOT, PLAYER_SNAPSHOT, Snapshots
from rosterhouse.operators.dedup import keep_first, keep_last
from rosterhouse.operators.joins import broadcast_if_small
from rosterhouse.runtime import checkpoint, materialize

TOP_CLANS = 25
API_URL = "https://api.example/v1/"

# Endpoints in crawl order.
ENDPOINTS = ("locations", "ranking", "clan", "player")
# Keys that are required in each endpoint's payload but dropped before storage.
PRUNED_KEYS = {
    "clan": ["labels", "badgeUrls", "memberList"],
    "player": ["clan", "labels"],
}
# Maps snapshot column and field names to API keys where they differ.
PAYLOAD_KEYS = {
    "war_wins": "warWins",
    "clan_level": "clanLevel",
    "clan_points": "clanPoints",
    "town_hall_level": "townHallLevel",
    "exp_level": "expLevel",
    "clan_role": "role",
    "max_level": "maxLevel",
}

_REQUEST_KEY = ["run_ts", "endpoint", "request_key"]


def inspect_responses(responses: DataFrame, top_clans: int = TOP_CLANS) -> DataFrame:
    """Validate responses, adding ``verdict``, ``entry_count`` and ``links`` (linked request keys).

    ``body`` is kept only for responses that are not ``ok``. Valid responses have a losslessly
    parsed ``payload`` and an ``is_fragile`` flag; see ``json_values.has_lossy_numbers``.
    """
    endpoint = col("endpoint")
    entries = col("entries")
    is_missing_field = (endpoint != "player") & entries.isNull()
    for name, keys in PRUNED_KEYS.items():
        for key in keys:
            is_missing_field |= (endpoint == name) & js.field("payload", key).isNull()
    verdict = (
        when(~col("status").eqNullSafe(200), "http_error")
        .when(~js.is_object("payload"), "not_object")
        .when(~endpoint.isin(*ENDPOINTS), "unknown_endpoint")
        .when(is_missing_field, "missing_field")
        .otherwise("ok")
    )
    entries_to_follow = when(
        endpoint == "ranking", F.slice(entries, 1, top_clans)
    ).otherwise(entries)
    links = when(
        endpoint == "locations",
        transform(
            F.slice(_matching_countries(), 1, 1),
            lambda entry: _location_id(entry).cast("string"),
        ),
    ).otherwise(
        transform(entries_to_follow, lambda entry: js.as_string(js.field(entry, "tag")))
    )
    summary_columns = {
        "entry_count": expr("if(verdict = 'ok', array_size(entries), NULL)"),
        "body": expr("if(verdict = 'ok', NULL, body)"),
    }
    validated = _parse_responses(responses).withColumns(
        {"verdict": verdict, "links": links}
    )
    return validated.withColumns(summary_columns).drop("entries")


def rejected(inspected: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their raw columns and ``verdict``."""
    return inspected.where("verdict != 'ok'").drop(
        "links", "entry_count", "payload", "is_fragile"
    )


def with_answer_flag(inspected: DataFrame) -> DataFrame:
    """Add ``is_answer``, which is true for each request's last response with status 200."""
    answers = _summarize_requests(inspected).where("response_id IS NOT NULL")
    flags = answers.select("response_id", lit(True).alias("is_answer"))
    return inspected.join(flags, "response_id", "left").fillna({"is_answer": False})


def locations(responses: DataFrame) -> DataFrame:
    """Resolve each crawl's country code to a location; ``found`` is false if none matches."""
    country = col("country")
    return (
        _select_responses(responses, "locations")
        .withColumn("country", get(_matching_countries(), 0))
        .select(
            "run_ts",
            col("request_key").alias("country_code"),
            country.isNotNull().alias("found"),
            _location_id(country).alias("location_id"),
            js.as_string(js.field(country, "name")).alias("location_name"),
        )
    )


def ranked_clans(responses: DataFrame, top_clans: int = TOP_CLANS) -> DataFrame:
    """Return the first ``top_clans`` entries of each ranking, numbered in API response order."""
    exploded_entries = posexplode(F.slice("entries", 1, top_clans)).alias(
        "index", "entry"
    )
    return (
        _select_responses(responses, "ranking")
        .select("run_ts", "request_key", exploded_entries)
        .select(
            "run_ts",
            col("request_key").alias("location_key"),
            (col("index") + 1).alias("position"),
            js.as_string(js.field("entry", "tag")).alias("clan_tag"),
            js.as_string(js.field("entry", "name")).alias("clan_name"),
            js.as_integer(js.field("entry", "clanPoints")).alias("clan_points"),
        )
    )


def find_missing_details(inspected: DataFrame, api_url: str = API_URL) -> DataFrame:
    """Return linked clans and players with no JSON object response in a crawl, and their ``url``."""
    requests = checkpoint(_summarize_requests(inspected))
    clans = _linked_requests(requests.where("endpoint = 'ranking'"), "clan", requests)
    players = _linked_requests(clans, "player", requests)
    base_url = concat(lit(api_url), "endpoint", lit("s/"))
    return (
        clans.unionByName(players)
        .where("response_id IS NULL OR verdict = 'not_object'")
        .selectExpr(
            "run_ts",
            "endpoint",
            "request_key AS tag",
            "coalesce(attempts, 0) AS attempts",
        )
        .withColumn("url", build_tag_url(base_url, "tag"))
    )


def build_crawl_routes(inspected: DataFrame) -> DataFrame:
    """Build one row per crawl route, from the country to a player or the last endpoint reached.

    A route has a response id in ``{endpoint}_answer`` for each endpoint, and a request key in
    ``{endpoint}_key`` for all but the first. ``branch`` is the zero-based index of a player's route
    within its clan. If a route ended early, ``failure`` holds the cause.

    ``inspected`` should be materialized, because its links are read once per endpoint.
    """
    requests = _summarize_requests(inspected)
    # Select one country per crawl. Keep crawls with no successful lookup so they can be reported.
    lookup_expr = """min_by(struct(request_key, response_id AS locations_answer, verdict, links),
        if(endpoint = 'locations' AND status = 200, struct(request_key, ~response_id), NULL))"""
    routes = (
        inspected.groupBy("run_ts")
        .agg(expr(lookup_expr).alias("lookup"))
        .select("run_ts", "lookup.*")
        .select(
            "run_ts",
            "locations_answer",
            "links",
            _failure_reason("locations").alias("failure"),
        )
    )
    next_key = expr(
        "posexplode_outer(if(failure IS NULL, array_distinct(links), NULL))"
    )
    for endpoint in ENDPOINTS[1:]:
        answers = requests.where(col("endpoint") == endpoint).drop(
            "endpoint", "attempts"
        )
        failure = when(isnull("request_key"), col("failure")).otherwise(
            _failure_reason(endpoint)
        )
        column_renames = {
            "request_key": f"{endpoint}_key",
            "response_id": f"{endpoint}_answer",
        }
        routes = (
            routes.drop("branch")
            .select("*", next_key.alias("branch", "request_key"))
            .drop("links")
            .join(answers, ["run_ts", "request_key"], "left")
            .withColumn("failure", failure)
            .withColumnsRenamed(column_renames)
            .drop("verdict")
        )
    return materialize(routes.drop("links"))


def find_failed_crawls(routes: DataFrame) -> DataFrame:
    """Return the first failed request and its ``reason`` for each discarded crawl."""
    failures = routes.where("failure IS NOT NULL").select("run_ts", "failure.*")
    endpoint_order = array_position(lit(list(ENDPOINTS)), col("endpoint"))
    return keep_first(failures, ["run_ts"], [endpoint_order, "request_key"])


def required_response_ids(
    routes: DataFrame, endpoints: Iterable[str] = ENDPOINTS
) -> DataFrame:
    """Return each ``response_id`` on the routes of complete crawls, once per ``clan_tag``."""
    failed_runs = routes.where("failure IS NOT NULL").select("run_ts")
    # A clan's routes differ only by player, so take the shared response ids from the first route.
    response_id_exprs = ", ".join(
        "player_answer" if name == "player" else f"if(branch > 0, NULL, {name}_answer)"
        for name in endpoints
    )
    return (
        routes.join(failed_runs, "run_ts", "left_anti")
        .selectExpr(
            "clan_key AS clan_tag",
            f"explode(array({response_id_exprs})) AS response_id",
        )
        .where("response_id IS NOT NULL")
    )


def entities(inspected: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the clans and members of crawls with no failed routes.

    The columns are ``kind`` (``clan`` or ``member``), ``clan_tag``, ``snapshot_ts``, ``tag``,
    ``landed_at``, ``fields`` (the pruned payload as a map) and ``is_fragile``.
    """
    required_ids = broadcast_if_small(required_response_ids(routes, PRUNED_KEYS))
    is_clan_key, is_player_key = (
        f"key IN {tuple(keys)}" for keys in PRUNED_KEYS.values()
    )
    is_pruned = f"if(endpoint = 'clan', {is_clan_key}, {is_player_key})"
    answers = inspected.join(required_ids, "response_id").withColumn(
        "fields", js.fields("payload")
    )
    return answers.selectExpr(
        "if(endpoint = 'clan', 'clan', 'member') AS kind",
        "clan_tag",
        "run_ts AS snapshot_ts",
        "request_key AS tag",
        "fetched_at AS landed_at",
        f"map_filter(fields, (key, value) -> NOT {is_pruned}) AS fields",
        "is_fragile",
    )


def to_snapshots(entities_df: DataFrame) -> Snapshots:
    """Convert entities to typed snapshots, keeping the raw data in ``payload`` or ``document``."""
    existing_columns = entities_df.columns

    def extract_column(field: StructField) -> Column:
        if field.name in existing_columns:
            return col(field.name)
        raw_value = col("fields")[PAYLOAD_KEYS.get(field.name, field.name)]
        return js.as_type(
            raw_value, field.dataType, PAYLOAD_KEYS, col("is_fragile")
        ).alias(field.name)

    def conform_to_schema(kind: str, schema: StructType) -> DataFrame:
        rows = entities_df.where(col("kind") == kind)
        return rows.select(
            *map(extract_column, schema), *_full_payload_columns("payload")
        )

    return Snapshots(
        conform_to_schema("clan", CLAN_SNAPSHOT),
        conform_to_schema("member", PLAYER_SNAPSHOT),
    )


def to_documents(entities_df: DataFrame) -> DataFrame:
    """Convert entities to rows with a ``path`` and either JSON ``data`` or a parsed ``document``."""
    path = build_document_path(
        "clan_tag", "snapshot_ts", expr("if(kind = 'member', tag, NULL)")
    )
    return entities_df.select(path.alias("path"), *_full_payload_columns("data"))


def _full_payload_columns(text_column: str) -> tuple[Column, Column]:
    """Encode ``fields`` as the variant ``document``, or as text if that would reformat a number."""
    json_text = when(col("is_fragile"), js.encode("fields")).alias(text_column)
    return json_text, expr(
        "if(is_fragile, NULL, to_variant_object(fields)) AS document"
    )


def _parse_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed ``payload`` and its ``entries`` array for successful responses."""
    endpoint = col("endpoint")
    entries = when(endpoint == "clan", js.field("payload", "memberList")).when(
        endpoint.isin("locations", "ranking"), js.field("payload", "items")
    )
    payload = js.parse_variant_once(
        expr("if(status = 200, body, NULL)"), col("is_fragile")
    )
    flagged = responses.withColumn("is_fragile", js.has_lossy_numbers("body"))
    return flagged.withColumn("payload", payload).withColumn(
        "entries", js.as_array(entries)
    )


def _select_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Parse one response per request to ``endpoint``: the last success, else the last failure."""
    attempts = responses.where(col("endpoint") == endpoint)
    order_by = [col("status").eqNullSafe(200), "response_id"]
    return _parse_responses(
        keep_last(attempts, _REQUEST_KEY, order_by, keep=["status", "body"])
    )


def _matching_countries() -> Column:
    """Filter ``entries`` to countries with the requested code, since regions can share a code."""
    return F.filter(
        "entries",
        lambda entry: js.equals(js.field(entry, "isCountry"), True)
        & (js.as_string(js.field(entry, "countryCode")) == col("request_key")),
    )


def _location_id(entry: Column) -> Column:
    return js.as_integer(js.field(entry, "id"), "bigint")


def _summarize_requests(inspected: DataFrame) -> DataFrame:
    """Return each request's ``attempts`` and the id, verdict and links of its answer, if any."""
    answer = expr(
        "max_by(struct(response_id, verdict, links), if(status = 200, response_id, NULL)) AS answer"
    )
    grouped = inspected.groupBy(*_REQUEST_KEY).agg(count("*").alias("attempts"), answer)
    return grouped.select(*_REQUEST_KEY, "attempts", "answer.*")


def _linked_requests(
    answers: DataFrame, endpoint: str, requests: DataFrame
) -> DataFrame:
    """Return the requests to ``endpoint`` that ``answers`` link to, including any never made."""
    expected_requests = answers.select(
        "run_ts",
        lit(endpoint).alias("endpoint"),
        explode(array_compact("links")).alias("request_key"),
    )
    return expected_requests.distinct().join(
        requests.where(col("endpoint") == endpoint), _REQUEST_KEY, "left"
    )


def _failure_reason(endpoint: str) -> Column:
    """Build a required request's failure struct from ``verdict`` and ``links``; null on success."""
    is_unknown_country = (
        "array_size(array_compact(links)) = 0" if endpoint == "locations" else "false"
    )
    reason = f"""CASE
        WHEN verdict IS NULL THEN 'no_answer'
        WHEN verdict != 'ok' THEN verdict
        WHEN {is_unknown_country} THEN 'unknown_country'
        WHEN exists(links, tag -> tag IS NULL) THEN 'null_tag' END"""
    failure = f"struct('{endpoint}' AS endpoint, request_key, {reason} AS reason)"
    return expr(f"if({reason} IS NULL, NULL, {failure})")
