"""Tests that whole-list and per-value type checks of a JSON list give the same result."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rosterhouse.functions import json_values as js
from rosterhouse.model import ITEM_LIST
from rosterhouse.plans.crawl import PAYLOAD_KEYS
from rosterhouse.runtime import checkpoint
from tests.builders import make_df, item

# These payloads, including the invalid ones, are synthetic test data.
WELL_TYPED = '[{"name": "Hog", "level": 1, "maxLevel": 10, "village": "home", "more": [1]}, null]'
EDGE_CASE_LISTS = [
    *(
        f'[{{"name": {v}}}]'
        for v in ("1", "1.0", "1e2", "true", "null", "[]", '{"name": "a"}')
    ),
    *(
        f'[{{"level": {v}}}]'
        for v in ('"1"', "1.5", "1.0", "true", "3000000000", "9" * 19, "[1]")
    ),
    *(
        f'[{{"maxLevel": 1}}, {{"maxLevel": {v}}}]'
        for v in ('"2"', "2.5", "false", "null")
    ),
    '[{"Name": 1}, {"name": 2}]',
    '[{"NAME": "a"}, {"name": 2}]',
    '[{"name": "a", "Name": 2, "a\\nb": 1, "village": 3}]',
    '[{"name": "a"}, 1, "b", []]',
    *("[]", "[{}]", "[null]", '[[{"name": "a"}]]', '{"name": "a"}', "null", "1", None),
]


def parse_typed_lists(spark, payloads: list[str | None], whole: bool) -> DataFrame:
    input_df = checkpoint(
        make_df(spark, "text string", [(payload,) for payload in payloads])
    )
    extra_args = [js.has_lossy_numbers("text")] if whole else []
    entries = js.as_type(col("value"), ITEM_LIST, PAYLOAD_KEYS, *extra_args).alias(
        "entries"
    )
    return input_df.withColumn(
        "value", js.parse_variant_once("text", as_written=True)
    ).select("text", entries)


def test_mistyped_values_are_null_in_both_modes(spark):
    whole_list, per_value = (
        parse_typed_lists(spark, [WELL_TYPED, *EDGE_CASE_LISTS], whole)
        for whole in (True, False)
    )
    assert (
        whole_list.dtypes == per_value.dtypes
        and whole_list.collect() == per_value.collect()
    )


def test_well_typed_list_skips_per_value_conversion(spark, monkeypatch):
    monkeypatch.setattr(js, "as_string", lambda _: lit("read on its own"))
    (row,) = parse_typed_lists(spark, [WELL_TYPED], whole=True).collect()
    assert row.asDict(recursive=True)["entries"] == [item("Hog", 1), None]
