"""Single-row Parquet objects omit features that only help larger files. Payloads are synthetic."""

import io
import json

from pyarrow import parquet

from rosterhouse.operators.entity_objects import from_parquet, to_parquet
from tests.builders import make_df


def test_parquet_object_has_no_dictionary_page_or_statistics(spark):
    payload = {"name": "Pat", "troops": [{"level": 3}, None], "rate": None}
    documents = make_df(
        spark, "data string", [(json.dumps(payload).replace("null}", "1e999}"),)]
    )
    objects = documents.select(to_parquet("data").alias("content"))
    content, json_text = objects.select("content", from_parquet("content")).first()
    column_metadata = parquet.read_metadata(io.BytesIO(content)).row_group(0).column(0)
    assert not column_metadata.has_dictionary_page and not column_metadata.is_stats_set
    assert json.loads(json_text) == payload
