"""Incremental assembly of crawls from a stream of API responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import ArrayType, StructType

from rosterhouse.functions import json_values
from rosterhouse.model import (
    API_RESPONSE,
    BIGINT,
    BOOLEAN,
    STRING,
    TIMESTAMP,
    VARIANT,
    struct_type,
)
from rosterhouse.operators.dedup import min_timestamp
from rosterhouse.operators.joins import broadcast_if_small
from rosterhouse.plans import crawl
from rosterhouse.runtime import checkpoint
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.tables import UpsertTable
from rosterhouse.streaming.job import InboxJob

_VALIDATION_FIELDS = struct_type(
    payload=VARIANT, is_fragile=BOOLEAN, verdict=STRING, links=ArrayType(STRING)
)
_RESPONSE_LOG_SCHEMA = StructType([*API_RESPONSE, *_VALIDATION_FIELDS]).add(
    "trophies", "integer"
)
_STATUS_SCHEMA = struct_type(
    run_ts=TIMESTAMP,
    response_count=BIGINT,
    complete=BOOLEAN,
    clan_count=BIGINT,
    member_count=BIGINT,
    trophy_sum=BIGINT,
    completed_at=TIMESTAMP,
    answers_digest=BIGINT,
)


class CrawlAssembly(InboxJob):
    """Keeps the raw store equivalent to a batch ingest of all responses received so far.

    Responses can arrive out of order and arbitrarily late, and each can complete, change or
    invalidate a crawl. Every response is therefore parsed and logged with its validation result and
    links, and a batch re-traverses only the affected crawls, using just those links. A crawl is
    rewritten only if its required responses changed, in a single load that also retracts its
    previous rows. Data already merged from such a crawl stays in the warehouse.
    """

    name = "crawl_assembly"
    reads = {"api_responses": API_RESPONSE.names}

    def __init__(self, lake: Lake, inbox: str) -> None:
        super().__init__(lake, inbox)
        self._log = lake.table(f"state/{self.name}", _RESPONSE_LOG_SCHEMA)
        self._status = UpsertTable(
            lake.table(f"live/{self.name}", _STATUS_SCHEMA),
            ["run_ts"],
            [-col("response_count")],
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        affected_runs = broadcast_if_small(
            checkpoint(batch.select("run_ts").distinct())
        )
        min_run_ts = min_timestamp(affected_runs, "run_ts")
        if min_run_ts is None:
            return

        def filter_affected_runs(df: DataFrame) -> DataFrame:
            return df.where(col("run_ts") >= min_run_ts).join(
                affected_runs, "run_ts", "left_semi"
            )

        trophies = json_values.as_integer(json_values.field("payload", "trophies"))
        self._log.append(
            crawl.inspect_responses(batch)
            .withColumn("trophies", trophies)
            .to(_RESPONSE_LOG_SCHEMA),
            label,
        )
        responses = filter_affected_runs(self._log.read())
        routes = crawl.build_crawl_routes(responses)
        stored_digests = filter_affected_runs(self._status.read()).selectExpr(
            "run_ts", "answers_digest AS stored"
        )
        status = checkpoint(
            _status(responses, routes).join(stored_digests, "run_ts", "left")
        )

        changed = status.where("NOT answers_digest <=> stored")
        if self.lake.raw.versions.latest().label != label and not changed.isEmpty():
            entities = crawl.entities(
                responses, routes.join(changed, "run_ts", "left_semi")
            )
            stale_runs = changed.where("stored IS NOT NULL").selectExpr(
                "run_ts AS snapshot_ts"
            )
            retractions = None if stale_runs.isEmpty() else stale_runs
            self.lake.raw.write(crawl.to_snapshots(entities), label, retractions)
        # Write the status last, so that a retry detects the same changed crawls.
        self._status.upsert(status.to(_STATUS_SCHEMA), label)

    def result(self) -> DataFrame:
        """Return each crawl's response count, completion status and time, and output metrics."""
        return self._status.read().drop("answers_digest")


def _status(responses: DataFrame, routes: DataFrame) -> DataFrame:
    required_by_run = responses.join(
        crawl.required_response_ids(routes), "response_id"
    ).groupBy("run_ts")
    metrics = required_by_run.agg(
        expr("count_if(endpoint = 'clan') AS clan_count"),
        expr("count_if(endpoint = 'player') AS member_count"),
        expr("sum(trophies) FILTER (WHERE endpoint = 'player') AS trophy_sum"),
        expr("max(fetched_at) AS completed_at"),
        expr("bit_xor(xxhash64(clan_tag, response_id)) AS answers_digest"),
    )
    response_counts = responses.groupBy("run_ts").agg(
        count("*").alias("response_count")
    )
    status = response_counts.join(metrics, "run_ts", "left").fillna(
        0, ["clan_count", "member_count"]
    )
    return status.withColumn("complete", col("answers_digest").isNotNull())
