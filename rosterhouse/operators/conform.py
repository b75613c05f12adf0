"""Union DataFrames with different schemas, and conform DataFrames to a target schema."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, struct, transform, when
from pyspark.sql.types import ArrayType, AtomicType, DataType, MapType, StructType

from rosterhouse.runtime import create_literal_df


def identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots."""
    return col(identifier(name))


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union ``parts`` by column name, filling missing columns with null."""
    return reduce(
        lambda rows, df: rows.unionByName(df, allowMissingColumns=True), parts
    )


def union_named(
    parts: Mapping[str, DataFrame], column: str = "table_name"
) -> DataFrame:
    """Union ``parts``, prepending a ``column`` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(column), "*") for name, df in parts.items()
    )


def row_counts(**tables_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows in one job, returning a row per ``table_name`` and a count column per argument.

    Each argument maps table names to the DataFrames to count.
    """
    tagged_rows = union_all(
        df.select(lit(name).alias("table_name"), lit(column).alias("of"))
        for column, tables in tables_by_column.items()
        for name, df in tables.items()
    )
    # Add an uncounted placeholder row per table so that empty tables still appear in the result.
    names = sorted({(name,) for tables in tables_by_column.values() for name in tables})
    placeholders = create_literal_df(
        tagged_rows.sparkSession, names, StructType().add("table_name", "string")
    )
    counts = (
        count_if(col("of") == column).alias(column) for column in tables_by_column
    )
    return union_all([tagged_rows, placeholders]).groupBy("table_name").agg(*counts)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``rows`` to the columns, order and types of ``schema``, including nested fields.

    Fields are matched by name. Extra fields are dropped; missing fields and values that cannot be
    cast to the target type become null.
    """
    if rows.schema.toNullable() == schema.toNullable():
        return rows
    source_types = {field.name: field.dataType for field in rows.schema}
    return rows.select(
        *(
            _convert(quoted_col(f.name), source_types.get(f.name), f.dataType).alias(
                f.name, metadata=f.metadata
            )
            for f in schema
        )
    )


def _convert(
    value: Column, source_type: DataType | None, target_type: DataType
) -> Column:
    match source_type, target_type:
        case _ if source_type == target_type:
            return value
        case StructType(), StructType():
            field_types = {field.name: field.dataType for field in source_type}
            fields = (
                _convert(value[f.name], field_types.get(f.name), f.dataType).alias(
                    f.name
                )
                for f in target_type
            )
            return when(value.isNotNull(), struct(*fields))
        case ArrayType(), ArrayType():
            return transform(
                value,
                lambda element: _convert(
                    element, source_type.elementType, target_type.elementType
                ),
            )
        case (AtomicType(), AtomicType()) | (MapType(), MapType()):
            return value.try_cast(target_type)
    return lit(None).cast(target_type)
