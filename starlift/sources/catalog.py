"""The schema catalog: a JSON document that defines the columns of each headerless dataset."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from starlift.model import DOUBLE, LONG, TEXT
from starlift.session import create_local_df
from starlift.sources import filesystem

CATALOG_FILE = "schemas.json"

# All of a dataset's columns go into a single query plan. The number of datasets is unlimited.
MAX_DATASET_COLUMNS = 10_000

# Declared types that values are validated against. All other types are read as strings.
_CHECKED_TYPES = {"integer": LONG, "float": DOUBLE, "timestamp": TimestampNTZType()}


class CatalogColumn(NamedTuple):
    column_position: int
    column_name: str
    data_type: str | None


@dataclass(frozen=True)
class Catalog:
    """Column definitions for each dataset, in field order."""

    datasets: dict[str, list[CatalogColumn]]

    @classmethod
    def from_document(
        cls, document: dict[str, list[dict]], order_by: str = "column_position"
    ) -> Catalog:
        """Parse ``{dataset: [{column_name, data_type, column_position}, ...]}``, in any order."""
        return cls(
            {
                dataset: [
                    CatalogColumn(
                        c.get("column_position"), c["column_name"], c.get("data_type")
                    )
                    for c in sorted(columns, key=lambda column: column[order_by])
                ]
                for dataset, columns in document.items()
            }
        )

    @classmethod
    def from_table(cls, columns_df: DataFrame) -> Catalog:
        """Build a catalog from a DataFrame with one row per ``dataset`` and column."""
        document: dict[str, list[dict]] = {}
        for row in columns_df.collect():
            document.setdefault(row.dataset, []).append(row.asDict())
        return cls.from_document(dict(sorted(document.items())))

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, order_by: str = "column_position"
    ) -> Catalog:
        """Read the catalog file at the root of an export folder."""
        text = filesystem.read_text(spark, f"{folder}/{CATALOG_FILE}")
        return cls.from_document(json.loads(text), order_by)

    def write(self, spark: SparkSession, folder: str) -> None:
        document = {
            dataset: [column._asdict() for column in columns]
            for dataset, columns in self.datasets.items()
        }
        filesystem.create_text(
            spark, f"{folder}/{CATALOG_FILE}", json.dumps(document, indent=2)
        )

    def only(self, dataset: str) -> Catalog:
        """Return a catalog with only ``dataset``. Raise if it has too many columns to convert."""
        if len(self.datasets[dataset]) > MAX_DATASET_COLUMNS:
            raise ValueError(f"{dataset} has more than {MAX_DATASET_COLUMNS} columns")
        return Catalog({dataset: self.datasets[dataset]})

    def with_types(self, overrides: Mapping[str, Mapping[str, str]]) -> Catalog:
        """Return a copy with declared types overridden by ``{dataset: {column: type}}``."""

        def apply_overrides(dataset: str) -> list[CatalogColumn]:
            types = overrides.get(dataset, {})
            columns = self.datasets[dataset]
            return [
                c._replace(data_type=types.get(c.column_name, c.data_type))
                for c in columns
            ]

        return Catalog({dataset: apply_overrides(dataset) for dataset in self.datasets})

    def schema(self, dataset: str) -> StructType:
        """Build a dataset's Spark schema from its declared types."""
        columns = self.datasets[dataset]
        return StructType(
            [
                StructField(c.column_name, _CHECKED_TYPES.get(c.data_type, TEXT))
                for c in columns
            ]
        )

    @property
    def max_width(self) -> int:
        return max(map(len, self.datasets.values()), default=0)

    def width(self) -> Column:
        """Return the column count for each row's ``dataset``, or null if not in the catalog."""
        return _lookup_by_dataset(
            {name: len(columns) for name, columns in self.datasets.items()}, "int"
        )

    def json_keys(self) -> Column:
        """Return the JSON key prefixes for each row's ``dataset``, e.g. ``"a":``, ``,"b":``."""
        keys = {
            name: [
                f"{',' if index else ''}{json.dumps(column.column_name, ensure_ascii=False)}:"
                for index, column in enumerate(columns)
            ]
            for name, columns in self.datasets.items()
        }
        return _lookup_by_dataset(keys, "array<string>")

    def data_types(self) -> Column:
        """Return the declared column types for each row's ``dataset``."""
        types = {
            name: [c.data_type for c in columns]
            for name, columns in self.datasets.items()
        }
        return _lookup_by_dataset(types, "array<string>")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per column, where ``field`` is its zero-based index in a record."""
        rows = [
            (dataset, field_index, *column)
            for dataset, columns in self.datasets.items()
            for field_index, column in enumerate(columns)
        ]
        return create_local_df(
            spark,
            rows,
            "dataset string, field int, column_position int, column_name string, data_type string",
        )


def _lookup_by_dataset(values: dict, value_type: str) -> Column:
    lookup_map = F.from_json(F.lit(json.dumps(values)), f"map<string, {value_type}>")
    return lookup_map[F.col("dataset")]
