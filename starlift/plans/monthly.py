"""Monthly tables that are updated incrementally as new batches arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlift.functions.conditions import any_of
from starlift.operators.lookup import materialize_keyed, semi_join
from starlift.session import checkpoint_with_metrics
from starlift.sources.snapshots import SnapshotTable

MONTH_COLUMNS = ("sale_year", "sale_month")

# Up to this many months are selected with a literal filter, which allows partition pruning.
MAX_LISTED_MONTHS = 100


@dataclass(frozen=True)
class MonthlyFact:
    """A Parquet fact table with the given ``schema`` under ``layer``, partitioned by month."""

    spark: SparkSession
    layer: str
    schema: StructType

    @property
    def folder(self) -> str:
        return f"{self.layer}/fact_by_month"

    def replace_months(self, facts_df: DataFrame) -> None:
        """Overwrite only the month partitions present in ``facts_df``.

        Rebalancing coalesces a small month into one file and splits a large one across many tasks.
        """
        writer = (
            facts_df.select(*self.schema.names).hint("rebalance", *MONTH_COLUMNS).write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, mode="overwrite", partitionBy=list(MONTH_COLUMNS)
        )

    def refresh(self, all_facts_df: DataFrame, new_facts_df: DataFrame) -> None:
        """Rebuild the months affected by ``new_facts_df`` from ``all_facts_df``.

        Existing rows are not read, so the refresh is idempotent and safe to retry if interrupted.
        """
        affected_months_df = new_facts_df.select(*MONTH_COLUMNS).distinct()
        months = affected_months_df.take(MAX_LISTED_MONTHS + 1)
        if len(months) <= MAX_LISTED_MONTHS:
            self.replace_months(all_facts_df.where(any_of(map(_is_in_month, months))))
        else:
            self.replace_months(
                semi_join(
                    all_facts_df,
                    materialize_keyed(
                        affected_months_df, *MONTH_COLUMNS, null_safe=True
                    ),
                )
            )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder)


def _is_in_month(month: Row) -> Column:
    in_year, in_month = (F.col(name).eqNullSafe(month[name]) for name in MONTH_COLUMNS)
    return in_year & in_month


@dataclass(frozen=True)
class CategorySummary:
    """Monthly totals by model category.

    Only sums are stored, so new batches can be merged without reprocessing earlier rows. Average
    prices are computed on read.
    """

    table: SnapshotTable

    def fold_in(self, silver_df: DataFrame) -> None:
        """Add unprocessed batches in ``silver_df`` to the totals. They may arrive in any order."""
        base = self.table.current()
        processed_batches = base.notes["deliveries"] if base else []
        silver_df = silver_df.where(~F.col("load_no").isin(processed_batches))

        group_cols = [*MONTH_COLUMNS, "model_category"]
        is_priced = F.isnotnull("revenue") & F.isnotnull("units_sold")
        measures = {
            "row_count": F.lit(1),
            "revenue": F.col("revenue"),
            "units_sold": F.col("units_sold"),
            "priced_revenue": F.when(is_priced, F.col("revenue")),
            "priced_units": F.when(is_priced, F.col("units_sold")),
        }
        increment_df = silver_df.groupBy(*group_cols, "load_no").agg(
            *(F.sum(measure).alias(name) for name, measure in measures.items())
        )
        increment_df, metrics = checkpoint_with_metrics(
            increment_df, deliveries=F.collect_set("load_no")
        )
        if base and not metrics["deliveries"]:
            return
        combined_df = (
            base.read().unionByName(increment_df.drop("load_no"))
            if base
            else increment_df
        )
        totals_df = combined_df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        self.table.publish(
            totals_df,
            base,
            deliveries=sorted([*processed_batches, *metrics["deliveries"]]),
        )

    def read(self) -> DataFrame:
        avg_unit_price = F.try_divide("priced_revenue", "priced_units")
        totals_df = self.table.read().withColumn("avg_unit_price", avg_unit_price)
        return totals_df.drop("priced_revenue", "priced_units")
