"""Flat tables from nested rows and from schemaless payloads.

A column that holds JSON text says so in its metadata. Only such columns are ever decoded, so a
name like ``123`` stays text.
"""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    map_keys,
    map_values,
    parse_json,
    posexplode,
    struct,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rosterhouse.functions import json_values
from rosterhouse.functions.text import column_name
from rosterhouse.operators.conform import identifier, quoted_col

# The column that maps the names of others to the JSON text of values that are not of their type.
TYPE_MISMATCH_COLUMN = "_misfits"

_ENCODED_TYPE = "json_type"
_SCALAR_TYPES = {"BOOLEAN": BooleanType(), "INTEGER": LongType(), "FLOAT": DoubleType()}
# The kind of JSON value that a column of each type holds as it is.
_KINDS = {
    "boolean": "boolean",
    "bigint": "integer",
    "double": "float",
    "string": "string",
}
# SQL that reads a column of each type from a value's kind and its JSON text.
_CAST_TEMPLATES = {
    "boolean": "if({0}.kind = 'boolean', {0}.json = 'true', NULL)",
    "int": "if({0}.kind = 'integer', try_cast({0}.json AS int), NULL)",
    "bigint": "if({0}.kind = 'integer', try_cast({0}.json AS bigint), NULL)",
    "double": "if({0}.kind IN ('integer', 'float'), double({0}.json), NULL)",
    "string": "if({0}.kind = 'string', string(try_parse_json({0}.json)), NULL)",
}


def encode_columns(rows: DataFrame) -> DataFrame:
    """``rows`` with every struct, array and map column as JSON text."""

    def flat(field: StructField) -> Column:
        if not isinstance(field.dataType, StructType | ArrayType | MapType):
            return quoted_col(field.name)
        text = json_values.encode(quoted_col(field.name))
        return text.alias(field.name, metadata={_ENCODED_TYPE: field.dataType.json()})

    return rows.select(*map(flat, rows.schema))


def decode_columns(rows: DataFrame) -> DataFrame:
    """``rows`` with every JSON column in its own type, or as a variant if it never had one."""
    return rows.select(
        *(_decode_column(field).alias(field.name) for field in rows.schema)
    )


def infer_columns(payloads: DataFrame, by: Sequence[str]) -> DataFrame:
    """The columns that all ``payloads`` of each group call for, not just a sample of them.

    ``payloads`` has ``fields``, a map from key to variant. Returns the group, ``column_name``,
    ``sql_type``, whether the values are ``mixed`` in kind, and in how many payloads the column is
    ``filled``.
    """
    spelt = _with_column_arrays(payloads).select(
        *by,
        "_filled",
        posexplode(arrays_zip("_names", "_values")).alias("index", "entry"),
    )
    values = spelt.select(
        *by,
        col("entry._names").alias("column_name"),
        json_values.kind(col("entry._values")).alias("value_kind"),
        # A payload that spells a key in two ways still fills the column once.
        expr("array_position(_filled, entry._names) = index + 1 AS fills"),
    )
    sql_type = """CASE
        WHEN every(value_kind = 'boolean') THEN 'BOOLEAN'
        WHEN every(value_kind = 'integer') THEN 'INTEGER'
        WHEN every(value_kind IN ('integer', 'float')) THEN 'FLOAT'
        WHEN every(value_kind = 'nested') THEN 'JSONB'
        ELSE 'TEXT' END"""
    return values.groupBy(*by, "column_name").agg(
        expr(f"{sql_type} AS sql_type"),
        expr(f"{sql_type} = 'TEXT' AND count_if(value_kind != 'string') > 0 AS mixed"),
        count_if("fills").alias("filled"),
    )


def table_schema(columns: Iterable[Row], own: StructType) -> StructType:
    """A table with the inferred ``columns`` of one group, followed by the loader's ``own``.

    Nested values are kept as JSON text. So are those of a mixed column, which leaves the number
    12 apart from the string "12".
    """
    any_json = {_ENCODED_TYPE: VariantType().json()}
    fields = [
        StructField(
            column.column_name,
            _SCALAR_TYPES.get(column.sql_type, StringType()),
            metadata=any_json if column.mixed or column.sql_type == "JSONB" else None,
        )
        for column in sorted(columns, key=lambda column: column.column_name)
        if column.column_name not in [*own.names, TYPE_MISMATCH_COLUMN]
    ]
    misfits = StructField(TYPE_MISMATCH_COLUMN, MapType(StringType(), StringType()))
    return StructType([*fields, *own.fields, misfits])


def with_cells(payloads: DataFrame) -> DataFrame:
    """Add the kind and JSON text of each value of ``fields``. No schema is needed for that yet."""

    def described(value: Column) -> Column:
        parts = json_values.kind(value), json_values.encode(value)
        return struct(*parts).cast("struct<kind string, json string>")

    return _with_column_arrays(payloads).withColumn(
        "_cells", transform("_values", described)
    )


def payload_rows(cells: DataFrame, schema: StructType, own: Sequence[str]) -> DataFrame:
    """Payloads ``with_cells`` as rows of ``schema``; the ``own`` columns are copied instead.

    Keys that the table lacks are dropped, and a missing key gives null. No value of a known key is
    lost: one of another type than its column, such as 0.5 among integers, goes to ``MISFITS``.
    """
    plain = {
        field.name: field.dataType.simpleString()
        for field in schema
        if field.name not in (*own, TYPE_MISMATCH_COLUMN)
        and _ENCODED_TYPE not in field.metadata
    }

    def cell(field: StructField) -> str:
        if field.name in own or field.name == TYPE_MISMATCH_COLUMN:
            return identifier(field.name)
        value = (
            f"get(_cells, int(array_position(_filled, {_sql_literal(field.name)})) - 1)"
        )
        return _CAST_TEMPLATES.get(plain.get(field.name), "{0}.json").format(value)

    rows = cells.withColumn(TYPE_MISMATCH_COLUMN, _misfits(plain))
    return rows.selectExpr(*(f"{cell(f)} AS {identifier(f.name)}" for f in schema)).to(
        schema
    )


def payload_value(table: DataFrame, name: str) -> Column:
    """A column made by ``payload_rows`` as a variant again, of the type it was written in."""
    if name not in table.columns:
        return lit(None).cast("variant")
    typed = _decode_column(table.schema[name]).cast("variant")
    if TYPE_MISMATCH_COLUMN not in table.columns:
        return typed
    return coalesce(parse_json(quoted_col(TYPE_MISMATCH_COLUMN)[name]), typed)


def _misfits(types: Mapping[str, str]) -> Column:
    kinds = {name: _KINDS.get(own) for name, own in types.items()}
    expected = f"from_json({_sql_literal(json.dumps(kinds))}, 'map<string,string>')[entry._filled]"
    as_integer = _CAST_TEMPLATES["bigint"].format("entry._cells")
    unfit = f"if({expected} = 'integer', {as_integer} IS NULL, {expected} != entry._cells.kind)"
    is_misfit = f"(entry, index) -> {unfit} AND array_position(_filled, entry._filled) = index + 1"
    found = f"map_from_entries(filter(arrays_zip(_filled, _cells), {is_misfit}))"
    return expr(f"transform_values({found}, (name, cell) -> cell.json)")


def _sql_literal(text: str) -> str:
    """Any text as SQL, spelt in bytes so that nothing in it needs escaping."""
    return f"string(X'{text.encode().hex()}')"


def _with_column_arrays(payloads: DataFrame) -> DataFrame:
    """Add parallel arrays: column ``_names``, ``_values``, and the names that are ``_filled``."""
    return payloads.withColumns(
        {
            "_names": transform(map_keys("fields"), lambda key: column_name(key)),
            "_values": map_values("fields"),
        }
    ).withColumn(
        "_filled",
        expr("zip_with(_names, _values, (n, v) -> if(is_variant_null(v), NULL, n))"),
    )


def _decode_column(field: StructField) -> Column:
    text = quoted_col(field.name)
    if _ENCODED_TYPE not in field.metadata:
        return text
    described = {"name": field.name, "type": json.loads(field.metadata[_ENCODED_TYPE])}
    return json_values.decode(text, StructField.fromJson(described).dataType)
