"""Strictly typed access to unvalidated JSON.

Spark's JSON readers coerce types: the number 123 can be read as the string "123", and ``true`` as
the number 1. This module parses text into a variant and reads each value only as its original JSON
type. Missing, null and mistyped values all return null.
"""

import re
import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rosterhouse.functions.binding import let

Scalar = str | bool | int | float

# Random sentinel that producers cannot guess, so any occurrence was inserted by this module.
_MARK = secrets.token_hex(12)

# Cheap pre-check for numeric literals that may not round-trip through a variant.
_HAS_FRAGILE_NUMBER = r"[\d.](?:[eE][+-]?\d+(?![^\s,\]}])|[\d.]{18}|(?<=\.)\d*0(?!\d))"
# Group 2 is the next number that is not a short integer; group 1 is the text before it,
# including any string literals.
_NEXT_FRAGILE_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d{1,19}+(?![\d.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+(?:[,\]}]|\z))"
)
# Types whose values a cast leaves unchanged, mapped to their names in a variant schema.
_VARIANT_NAMES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "int": "BIGINT",
    "bigint": "BIGINT",
}


def parse_variant(text: Column | str, as_written: bool | Column = False) -> Column:
    """Parse JSON text into a variant, returning null unless it is exactly one JSON value.

    Spark's parser stops after the first value. To detect trailing content, the text is wrapped in
    an array and followed by a sentinel, which must come back as the second element.

    A variant normalizes 9000.0 to 9000 and rounds long numbers. ``as_written`` preserves these
    literals in an encoding internal to this module; serialize the result with ``encode`` before
    storing it. ``as_written`` also accepts a precomputed ``has_lossy_numbers`` column.
    """
    if as_written is not False:
        is_lossy = has_lossy_numbers(text) if as_written is True else as_written
        escaped = regexp_replace(text, _NEXT_FRAGILE_NUMBER, f'$1"{_MARK}$2"')
        text = coalesce(when(is_lossy, escaped), text)

    def extract_single_value(elements: Column) -> Column:
        is_single_value = try_variant_get(elements, "$[1]", "string") == _MARK
        return when(is_single_value, try_variant_get(elements, "$[0]", "variant"))

    return let(
        try_parse_json(concat(lit("["), text, lit(f',"{_MARK}"]'))),
        extract_single_value,
    )


def has_lossy_numbers(text: Column | str) -> Column:
    """Check whether the text may contain numbers that do not round-trip through a variant.

    If false, parsing with ``as_written`` returns a plain variant.
    """
    return rlike(text, lit(_HAS_FRAGILE_NUMBER))


def parse_variant_once(text: Column | str, as_written: bool | Column = False) -> Column:
    """Parse like ``parse_variant``, but block predicate pushdown. For use in ``withColumn``.

    A pushed-down filter would re-parse the text for every field it references.
    """
    return explode(array(parse_variant(text, as_written)))


def field(value: Column | str, *keys: str) -> Column:
    """Extract the value at nested ``keys``. A JSON null returns a variant null, not SQL null."""
    json_path = "".join(f"['{key}']" if '"' in key else f'["{key}"]' for key in keys)
    return try_variant_get(value, f"${json_path}", "variant")


def fields(value: Column | str) -> Column:
    """Return a JSON object as a map of keys to variants, or null for any other type."""
    return try_variant_get(value, "$", "map<string,variant>")


def as_array(value: Column | str) -> Column:
    """Return a JSON array as an array of variants, or null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


def is_object(value: Column | str) -> Column:
    """Check whether the value is a JSON object. Never returns null."""
    return try_variant_get(value, "$", "struct<_:int>").isNotNull()


def kind(value: Column) -> Column:
    """Classify a value as ``boolean``, ``integer``, ``float``, ``string`` or ``nested``.

    Null values return null. To distinguish long integers from floats, the value must have been
    parsed with ``as_written``.
    """
    type_name = schema_of_variant(value)
    text = value.try_cast("string")
    number_kind = when(text.rlike(rf"^{_MARK}-?\d+\z"), "integer").otherwise("float")
    string_kind = when(text.startswith(_MARK), number_kind).otherwise("string")
    # Checked first, because inferring the schema of a nested value requires a full traversal.
    is_nested = is_object(value) | try_variant_get(value, "$[0]", "variant").isNotNull()
    return (
        when(is_nested, "nested")
        .when(type_name == "STRING", string_kind)
        .when(type_name == "BIGINT", "integer")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name.startswith("ARRAY"), "nested")
        # Integers beyond 64 bits parse as wide decimals; narrow ones come from literals like 10.0.
        .when(type_name.rlike(r"^DECIMAL\((19|[23]\d),0\)"), "integer")
        .when(type_name != "VOID", "float")
    )


def as_string(value: Column) -> Column:
    """Return a JSON string, or null for any other type."""
    string_value = let(
        value.try_cast("string"), lambda text: when(~text.startswith(_MARK), text)
    )
    return when(schema_of_variant(value) == "STRING", string_value)


def as_boolean(value: Column) -> Column:
    """Return a JSON boolean, or null for any other type."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    literal = regexp_extract(value.try_cast("string"), f"^{_MARK}(.+)", 1)
    return when(is_number, value.try_cast("double")).otherwise(
        literal.try_cast("double")
    )


def as_integer(
    value: Column, data_type: DataType | str = "int", or_digits: bool = False
) -> Column:
    """Return a JSON integer (no fraction or exponent) that fits ``data_type``, otherwise null.

    ``or_digits`` also accepts a string of digits, for producers that quote their numbers.
    """
    type_name = schema_of_variant(value)
    int_value = when(type_name == "BIGINT", value.try_cast(data_type))
    if not or_digits:
        return int_value
    text = as_string(value)
    return int_value.when(text.rlike(r"^[0-9]+\z"), text.try_cast(data_type))


def as_type(
    value: Column,
    data_type: DataType,
    field_mapping: Mapping[str, str] | None = None,
    is_fragile: Column | None = None,
) -> Column:
    """Strictly cast a variant to ``data_type``, which may be nested.

    ``field_mapping`` maps struct field names to JSON keys where they differ.

    The value is unpacked in one pass, because every variant lookup copies its result. If
    ``has_lossy_numbers`` is passed as ``is_fragile``, an array of flat objects is type-checked as a
    whole, falling back to per-value casts only if it may contain a mistyped value.
    """
    keys = field_mapping or {}
    per_value_cast = _cast_leaves(
        value.try_cast(_build_variant_schema(data_type, keys)), data_type, keys
    )
    if is_fragile is None or not _is_flat_struct_array(data_type):
        return per_value_cast
    json_fields = [
        StructField(keys.get(f.name, f.name), f.dataType) for f in data_type.elementType
    ]
    bulk_cast = value.try_cast(ArrayType(StructType(json_fields))).cast(
        data_type.toNullable()
    )
    return when(
        ~is_fragile & _is_well_typed_array(value, json_fields), bulk_cast
    ).otherwise(per_value_cast)


def equals(value: Column, expected: Scalar) -> Column:
    """Check whether a variant matches ``expected`` in both type and value. Never returns null."""
    match expected:
        case bool():
            typed = as_boolean(value)
        case int():
            typed = as_integer(value, "bigint")
        case float():
            typed = as_number(value)
        case str():
            typed = as_string(value)
        case _:
            raise TypeError(f"cannot compare a JSON value with {expected!r}")
    return typed.eqNullSafe(expected)


def encode(nested: Column | str) -> Column:
    """Serialize a struct, array, map or variant to JSON, keeping null fields."""
    text = to_json(nested, {"ignoreNullFields": "false"})
    return regexp_replace(text, f'"{_MARK}([^"]+)"', "$1")


def decode(text: Column | str, data_type: DataType) -> Column:
    """Deserialize JSON produced by ``encode``.

    The text is wrapped in an object, because Spark rejects a top-level array containing a null.
    """
    wrapper_schema = StructType([StructField("value", data_type)])
    return from_json(concat(lit('{"value":'), text, lit("}")), wrapper_schema)["value"]


def _is_flat_struct_array(data_type: DataType) -> bool:
    match data_type:
        case ArrayType(elementType=StructType() as element_type):
            return all(
                f.dataType.simpleString() in _VARIANT_NAMES for f in element_type
            )
    return False


def _is_well_typed_array(value: Column, members: list[StructField]) -> Column:
    """Check for an array of objects whose ``members`` are all correctly typed, null or missing.

    The check is conservative: an array's schema may merge keys that differ only in case, so a type
    mismatch under any casing fails it.
    """
    mismatch_pattern = "|".join(
        f"(?iu:{re.escape(f.name)})`?: (?!{_VARIANT_NAMES[f.dataType.simpleString()]}|VOID)"
        for f in members
    )
    return schema_of_variant(value).rlike(
        f"(?s)^ARRAY<OBJECT(?!.*[< `](?:{mismatch_pattern}))"
    )


def _build_variant_schema(data_type: DataType, keys: Mapping[str, str]) -> DataType:
    """Return ``data_type`` with JSON keys as field names and variants as leaf types."""
    match data_type:
        case StructType():
            field_specs = (
                (keys.get(f.name, f.name), _build_variant_schema(f.dataType, keys))
                for f in data_type
            )
            return StructType([StructField(*spec) for spec in field_specs])
        case ArrayType(elementType=element_type):
            return ArrayType(_build_variant_schema(element_type, keys))
    return VariantType()


def _cast_leaves(value: Column, data_type: DataType, keys: Mapping[str, str]) -> Column:
    """Cast each leaf of a value shaped by ``_build_variant_schema`` to its target type."""
    match data_type:
        case StructType():
            columns = [
                _cast_leaves(value[keys.get(f.name, f.name)], f.dataType, keys).alias(
                    f.name
                )
                for f in data_type
            ]
            return when(value.isNotNull(), struct(*columns))
        case ArrayType(elementType=element_type):
            return transform(
                value, lambda element: _cast_leaves(element, element_type, keys)
            )
        case StringType():
            return as_string(value)
        case BooleanType():
            return as_boolean(value)
        case IntegralType():
            return as_integer(value, data_type)
        case DoubleType():
            return as_number(value)
    raise TypeError(f"JSON has no values of type {data_type.simpleString()}")
