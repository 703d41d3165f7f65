"""In-memory size estimates used to decide whether a table can be broadcast."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from starlift.functions.reuse import built_once

# Per-row hash table overhead: slots, headers and a copy of the key.
_ROW_BYTES = 96

# Conservative per-value overhead for offsets, null flags and padding.
_SLOT_BYTES = 16

# Bytes Spark uses per struct field, and at most per array element.
_WORD_BYTES = 8


def total_bytes(schema: StructType) -> Column:
    """Sum the estimated uncompressed size of all rows, which can far exceed the size on disk."""
    sizes = (_column_bytes(field.name, field.dataType) for field in schema)
    return F.coalesce(F.sum(sum(sizes, F.lit(_ROW_BYTES))), F.lit(0))


def estimate_text_rows_bytes(texts: Iterable[str]) -> int:
    """Return the ``total_bytes`` estimate for a table with one text value per row."""
    return sum(_ROW_BYTES + _SLOT_BYTES + len(text.encode()) for text in texts)


@built_once
def _column_bytes(name: str, data_type: DataType) -> Column:
    payload_bytes = _variable_length_bytes(F.col(name), data_type)
    return F.lit(_SLOT_BYTES) if payload_bytes is None else payload_bytes + _SLOT_BYTES


def _variable_length_bytes(value: Column, data_type: DataType) -> Column | None:
    """Estimate a value's size in bytes beyond its slot, or return None for fixed-width types."""

    def nested_bytes(child: Column, child_type: DataType) -> Column:
        payload_bytes = _variable_length_bytes(child, child_type)
        return (
            F.lit(_WORD_BYTES) if payload_bytes is None else payload_bytes + _WORD_BYTES
        )

    def array_bytes(array: Column, element_type: DataType) -> Column:
        header_bytes = F.lit(_SLOT_BYTES).cast("bigint")
        return F.aggregate(
            array, header_bytes, lambda acc, x: acc + nested_bytes(x, element_type)
        )

    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType):
        payload_bytes = array_bytes(value, data_type.elementType)
    elif isinstance(data_type, MapType):
        key_bytes = array_bytes(F.map_keys(value), data_type.keyType)
        payload_bytes = key_bytes + array_bytes(
            F.map_values(value), data_type.valueType
        )
    elif isinstance(data_type, StructType):
        field_sizes = (
            nested_bytes(value[field.name], field.dataType) for field in data_type
        )
        payload_bytes = sum(field_sizes, F.lit(_WORD_BYTES))
    else:
        return None
    return F.coalesce(payload_bytes, F.lit(0))
