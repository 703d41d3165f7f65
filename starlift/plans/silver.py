"""Silver layer: all bronze rows, enriched with model category and revenue per unit."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starlift.functions.sales import model_category, revenue_per_unit
from starlift.model import SILVER_SCHEMA
from starlift.plans.bronze import Bronze
from starlift.session import get_table_codec
from starlift.sources import filesystem, metastore
from starlift.sources.journal import Journal

SILVER_TABLE = "sales"


def to_silver(sales_df: DataFrame) -> DataFrame:
    """Add ``model_category`` and ``rev_per_unit`` to a batch or streaming DataFrame."""
    return sales_df.withColumns(
        {"model_category": model_category(), "rev_per_unit": revenue_per_unit()}
    )


@dataclass(frozen=True)
class Silver:
    """The silver table: a plain Parquet folder under ``layer`` that analysts can read by path."""

    spark: SparkSession
    layer: str

    @property
    def folder(self) -> str:
        return f"{self.layer}/{SILVER_TABLE}"

    def refresh(self, bronze_df: DataFrame) -> DataFrame:
        """Run a full refresh from all bronze rows and return the rewritten table."""
        self._write(bronze_df, "overwrite")
        return self.read()

    def catch_up(self, bronze: Bronze) -> None:
        """Incrementally append the bronze batches that are missing from silver.

        A journal in the folder tracks the loaded batches and is null while a write is in progress.
        Silver is fully rebuilt if the journal has no batch list (e.g. after an interrupted write)
        or if a loaded batch no longer exists in bronze.
        """
        journal = Journal(self.spark, f"{self.folder}/_batches")
        loaded_batches = journal.last()
        bronze_batches = bronze.batches()
        if loaded_batches == bronze_batches:
            return
        if loaded_batches is None or not set(loaded_batches) <= set(bronze_batches):
            self._write(bronze.read(bronze_batches), "overwrite")
        else:
            journal.append(None)
            self._write(
                bronze.read(sorted(set(bronze_batches) - set(loaded_batches))), "append"
            )
        journal.append(bronze_batches)

    def read(self) -> DataFrame:
        return self.spark.read.schema(SILVER_SCHEMA).parquet(self.folder)

    def register(self, schema: str) -> None:
        """Register the folder as a table in the given catalog schema."""
        table_name = f"{schema}.{SILVER_TABLE}"
        metastore.register(
            self.spark, table_name, self.layer, [SILVER_TABLE], SILVER_SCHEMA
        )

    def sql(self, query: str, **parameters: Any) -> DataFrame:
        """Run a SQL query where ``{silver}`` is this table and ``:name`` is a bound parameter."""
        relation = metastore.parquet_relation(
            filesystem.qualify_path(self.spark, self.folder)
        )
        return self.spark.sql(query.replace("{silver}", relation), args=parameters)

    def _write(self, bronze_df: DataFrame, mode: str) -> None:
        silver_df = to_silver(bronze_df).select(*SILVER_SCHEMA.names)
        silver_df.write.parquet(
            self.folder, mode=mode, compression=get_table_codec(self.spark)
        )
