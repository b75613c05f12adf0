"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, rows

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "doc",
    "row",
    "hash",
    "digest",
    "count",
    "size",
    "keep",
    "score",
    "shard",
    "a.b",
)


def documents(
    spark: SparkSession, docs: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame from ``(doc_id, text[, source])`` tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, doc)) for doc in docs], schema)
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def random_text(
    rng: random.Random, words: int, alphabet: str = "abdeilmnorstuéß"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(words)
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_matches_sql(
    result: DataFrame, data_dir: str, table_name: str, query: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        expected = connection.sql(query).to_arrow_table()
    actual = result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(rows(actual), rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
