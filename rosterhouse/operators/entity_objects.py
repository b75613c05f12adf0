"""Conversion between JSON documents and single-row Parquet objects, each with its own schema.

These schemas can contain conflicting types and untyped empty lists, neither of which Spark can
merge. The executors therefore convert each object independently, so none can affect another.
"""

import json
import math
import sys
from collections.abc import Callable

import pyarrow as pa
from pyarrow import parquet
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CONVERSION_ERRORS = (
    pa.ArrowException,
    OSError,
    ValueError,
    OverflowError,
    RecursionError,
)
# Compression, dictionary encoding and statistics only add overhead for a single row.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "use_dictionary": False,
    "write_statistics": False,
}


def to_parquet(data: Column | str) -> Column:
    """Encode a JSON string as a Parquet object, inferring the schema from that string alone.

    Returns empty bytes if the input is null, malformed, anything but a non-empty JSON object, or
    not representable in Parquet.
    """
    return _make_elementwise_udf(_encode_parquet, "binary")(data)


def from_parquet(content: Column | str) -> Column:
    """Return the first row of a Parquet object as JSON, or null if it is empty or unreadable.

    Non-finite numbers become null, and values with no JSON equivalent become strings.
    """
    return _make_elementwise_udf(_decode_parquet, "string")(content)


def _make_elementwise_udf(
    convert: Callable, result_type: str
) -> Callable[[Column | str], Column]:
    @arrow_udf(result_type)
    def convert_batch(values: pa.Array) -> pa.Array:
        return pa.array(map(convert, values.to_pylist()), result_type)

    return convert_batch


def _encode_parquet(data: str | None) -> bytes:
    try:
        # NaN and Infinity are not valid JSON; parsing them with int raises ValueError.
        payload = json.loads(data or "", parse_constant=int)
        if not isinstance(payload, dict) or not payload:
            return b""
        sink = pa.BufferOutputStream()
        parquet.write_table(
            pa.Table.from_pylist([payload]),
            sink,
            store_schema=False,
            **_PARQUET_WRITE_OPTIONS,
        )
    except _CONVERSION_ERRORS:
        return b""
    return sink.getvalue().to_pybytes()


def _decode_parquet(content: bytes | None) -> str | None:
    try:
        table = parquet.ParquetFile(pa.BufferReader(content or b"")).read(
            use_threads=False
        )
        rows = table.slice(0, 1).to_pylist()
    except _CONVERSION_ERRORS:
        return None
    return _as_json(rows[0]) if rows else None


def _as_json(row: dict) -> str:
    try:
        return json.dumps(row, default=str, allow_nan=False)
    except ValueError:
        return json.dumps(_nullify_non_finite(row), default=str)


def _nullify_non_finite(value: object) -> object:
    match value:
        case dict():
            return {key: _nullify_non_finite(entry) for key, entry in value.items()}
        case list() | tuple():
            return list(map(_nullify_non_finite, value))
        case float() if not math.isfinite(value):
            return None
    return value
