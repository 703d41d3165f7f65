"""Feed configuration: the CSV dialect and column mapping for a source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql.types import DataType, StructField, StructType

from starlift.functions.delimited import FEED_DIALECT, Dialect
from starlift.model import FEED_HEADERS, SALE_SCHEMA


class ColumnMapping(NamedTuple):
    """A mapping from a source header name to a target column name and type."""

    source: str
    target: str
    data_type: DataType


SALES_MAPPING = tuple(
    ColumnMapping(FEED_HEADERS[c.name], c.name, c.dataType) for c in SALE_SCHEMA
)


@dataclass(frozen=True)
class Feed:
    name: str = "sales"
    dialect: Dialect = FEED_DIALECT
    mapping: tuple[ColumnMapping, ...] = SALES_MAPPING

    @classmethod
    def from_document(cls, settings: Mapping[str, Any]) -> Feed:
        """Parse ``{name, delimiter, quote, escape, mapping: [{source, target, type}, ...]}``.

        Omitted settings default to those of the standard sales feed. Types use Spark SQL syntax.
        """
        options = dict(settings)
        name = options.pop("name", cls.name)
        columns = options.pop("mapping", ())
        if unknown_keys := sorted(options.keys() - {"delimiter", "quote", "escape"}):
            raise ValueError(f"unknown feed settings: {', '.join(unknown_keys)}")
        mapping = tuple(
            ColumnMapping(c["source"], c["target"], DataType.fromDDL(c["type"]))
            for c in columns
        )
        return cls(name, replace(FEED_DIALECT, **options), mapping or SALES_MAPPING)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.target, column.data_type) for column in self.mapping]
        )


SALES_FEED = Feed()
