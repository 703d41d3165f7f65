"""Tables built directly from the retail exports: current orders and an order item star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlift.model import Dimension
from starlift.operators.dimension import keys_by_id, load_dimension
from starlift.operators.lookup import materialize_keyed, lookup, semi_join
from starlift.operators.merge import merge_into
from starlift.operators.records import (
    RECORD_ORDER,
    filter_data_lines,
    get_latest_records,
    parse_retail_records,
)
from starlift.plans.star import StarVersion
from starlift.session import run_concurrently
from starlift.sources.outputs import read_json_rejects, write_json_outputs
from starlift.sources.snapshots import Snapshot, SnapshotTable

PRODUCT = Dimension("product", "product_id", ("product_name",), RECORD_ORDER)
CUSTOMER = Dimension("customer", "customer_id", ("customer_state",), RECORD_ORDER)


@dataclass(frozen=True)
class CurrentOrders:
    """The latest state of each order, stored under ``folder``.

    Files whose names sort later are treated as newer. Orders are range-partitioned by id, so a
    file of recent orders rewrites only a few partitions.
    """

    spark: SparkSession
    folder: str
    orders_per_section: int = 10_000_000

    @property
    def table(self) -> SnapshotTable:
        partition_expr = f"order_id div {self.orders_per_section}"
        return SnapshotTable(
            self.spark, f"{self.folder}/orders", section_by=partition_expr
        )

    @property
    def _merged_files(self) -> SnapshotTable:
        """The table of merged file names. Each orders snapshot records the matching version."""
        return SnapshotTable(self.spark, f"{self.folder}/merged_files")

    def upsert(self, export_lines_df: DataFrame) -> None:
        """Upsert orders from files that haven't been merged yet. Files may arrive in any order.

        Records that don't match the schema or have no id are quarantined.
        """
        lines_df = filter_data_lines(export_lines_df, "orders")
        snapshot = self.table.current()
        file_names_df = lines_df.select("file_name").distinct()
        if snapshot:
            merged_files_df = self._merged_files.at(
                snapshot.notes["merged_files"]
            ).read()
            new_files = materialize_keyed(
                file_names_df.subtract(merged_files_df), "file_name"
            )
            if not new_files.size:
                return
            lines_df, file_names_df = semi_join(
                lines_df, new_files
            ), merged_files_df.union(new_files.rows)

        reason = F.coalesce("reason", F.when(F.isnull("order_id"), "missing_id"))
        records_df = parse_retail_records(lines_df, "orders").withColumn(
            "reason", reason
        )
        rejected_df = records_df.where(F.isnotnull("reason"))
        state = F.struct(
            *RECORD_ORDER, "order_date", "order_customer_id", "order_status"
        )
        latest_df = (
            records_df.where(F.isnull("reason"))
            .groupBy("order_id")
            .agg(F.max(state).alias("state"), F.count("*").alias("record_count"))
            .select("order_id", "state.*", "record_count")
        )
        source, files_snapshot, _ = run_concurrently(
            self.spark,
            lambda: materialize_keyed(latest_df, "order_id", null_safe=True),
            lambda: self._merged_files.overwrite(file_names_df),
            lambda: write_json_outputs(
                rejected_df, F.lit(None), f"{self.folder}/quarantine"
            ),
        )
        merge_into(
            self.table,
            source,
            _merge_latest_with_count,
            merged_files=files_snapshot.version,
        )

    def read_quarantine(self) -> DataFrame:
        return read_json_rejects(self.spark, f"{self.folder}/quarantine")


def _merge_latest_with_count(stored: Column, incoming: Column) -> Column:
    """Return the newer record with the sum of both record counts.

    Both structs start with the file name and line number, so the greater one is the newer.
    """
    total_count = stored["record_count"] + incoming["record_count"]
    return F.greatest(stored, incoming).withField("record_count", total_count)


def load_order_item_star(export_lines_df: DataFrame, folder: str) -> StarVersion:
    """Upsert the product and customer dimensions under ``folder``, then rebuild the fact table.

    Only the latest record per id is used. Items with unmatched references are kept with null keys.
    """
    spark = export_lines_df.sparkSession

    def upsert_dimension(dimension: Dimension, dataset: str) -> Snapshot:
        table = SnapshotTable(spark, f"{folder}/{dimension.table}")
        return load_dimension(
            table, parse_retail_records(export_lines_df, dataset), dimension
        )

    product_snapshot, customer_snapshot = run_concurrently(
        spark,
        lambda: upsert_dimension(PRODUCT, "products"),
        lambda: upsert_dimension(CUSTOMER, "customers"),
    )
    orders_df = get_latest_records(
        export_lines_df, "orders", "order_date", "order_customer_id"
    )
    orders_df = orders_df.toDF("order_id", "order_date", CUSTOMER.id)
    orders_df = lookup(
        orders_df, keys_by_id(customer_snapshot, CUSTOMER), costly=True
    ).drop(CUSTOMER.id)
    items_df = get_latest_records(
        export_lines_df,
        "order_items",
        "order_item_order_id",
        "order_item_product_id",
        "order_item_quantity",
        "order_item_subtotal",
    ).toDF("order_item_id", "order_id", PRODUCT.id, "quantity", "subtotal")
    facts_df = lookup(
        items_df,
        keys_by_id(product_snapshot, PRODUCT),
        materialize_keyed(orders_df, "order_id"),
        costly=True,
    )
    fact_snapshot = SnapshotTable(spark, f"{folder}/fact_order_items").overwrite(
        facts_df.drop(PRODUCT.id)
    )
    return StarVersion(
        fact_snapshot, {PRODUCT: product_snapshot, CUSTOMER: customer_snapshot}
    )
