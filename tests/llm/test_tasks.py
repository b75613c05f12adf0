"""Tests for materialization, shuffle file cleanup and task session configuration."""

import pytest
from pyspark.sql.functions import col, raise_error

from rosterhouse.llm.tasks import materialize_and_clean_shuffle, configure_task_session
from tests.compare import assert_same_rows, rows


def test_result_and_input_are_readable_after_shuffle_cleanup(spark):
    counts_df = spark.range(9).groupBy((col("id") % 2).alias("odd")).count()
    assert_same_rows(rows(counts_df), [(0, 5), (1, 4)])
    materialized_df = materialize_and_clean_shuffle(counts_df)
    assert_same_rows(rows(materialized_df), [(0, 5), (1, 4)])
    assert_same_rows(rows(counts_df), [(0, 5), (1, 4)])


def test_failed_materialization_restores_cleanup_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    assert spark.conf.get(config_key) == "false"
    with pytest.raises(Exception, match="step failed"):
        materialize_and_clean_shuffle(
            spark.range(1).where(raise_error("step failed").isNull())
        )
    assert spark.conf.get(config_key) == "false"


def test_reconfiguring_session_preserves_arrow_batch_limit(spark):
    configure_task_session(configure_task_session(spark, bulky_results=True))
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == str(
        1024 * 1024
    )
