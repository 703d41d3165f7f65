"""Reports on source data quality issues and their impact on a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlift.functions.conditions import any_null, any_of, sum_if
from starlift.functions.sales import calendar_date, has_valid_date_id
from starlift.model import DEALER, SALE_IDS
from starlift.operators.lookup import join_on
from starlift.operators.watermark import is_late, is_on_time, with_delivery_watermarks


def get_watermark_status(source_df: DataFrame, watermark: str | None) -> DataFrame:
    """Return a one-row summary of the backlog above ``watermark``.

    Includes a count of rows with malformed date ids that would advance the watermark too far.
    """
    date_id = F.col("date_id")
    last_load = F.lit(watermark).cast("string")
    is_pending = date_id.isNotNull() if watermark is None else date_id > last_load
    date_counts_df = source_df.groupBy("date_id").agg(F.count("*").alias("rows"))
    conditions = {
        "pending_rows": is_pending,
        "covered_rows": date_id <= last_load,
        "undated_rows": date_id.isNull(),
        "misspelt_pending_rows": is_pending & ~has_valid_date_id(),
    }
    return date_counts_df.agg(
        last_load.alias("last_load"),
        F.max(date_id).alias("max_date"),
        F.max(F.when(has_valid_date_id(), date_id)).alias("max_proper_date"),
        *(
            sum_if(condition, F.col("rows")).alias(name)
            for name, condition in conditions.items()
        ),
    )


def check_delivery_quality(source_df: DataFrame) -> DataFrame:
    """Count rows per delivery that would cause null keys, null ratios or an incorrect watermark."""
    id_columns = [F.col(name) for name in SALE_IDS]
    revenue = F.col("revenue")
    units = F.col("units_sold")
    rules = {
        "missing_id": any_of(value.isNull() | (value == "") for value in id_columns),
        "padded_id": any_of(
            value.startswith(" ") | value.endswith(" ") for value in id_columns
        ),
        "missing_measure": revenue.isNull() | units.isNull(),
        "zero_units": units == 0,
        "negative_measure": (revenue < 0) | (units < 0),
        "bad_date_id": ~has_valid_date_id(),
        "bad_calendar": calendar_date().isNull(),
    }
    return source_df.groupBy("load_no").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(is_violation).alias(name) for name, is_violation in rules.items()),
    )


def find_calendar_conflicts(source_df: DataFrame) -> DataFrame:
    """Return each date id's most frequent calendar date and the number of conflicting rows."""
    date_counts_df = (
        source_df.where(F.isnotnull("date_id"))
        .groupBy("date_id", calendar_date().alias("day"))
        .agg(F.count("*").alias("rows"))
    )
    valid_count = F.when(F.isnotnull("day"), F.col("rows")).otherwise(0)
    most_frequent_date = F.min_by("day", F.struct(-valid_count, "day"))
    return date_counts_df.groupBy("date_id").agg(
        most_frequent_date.alias("calendar_date"),
        F.count("day").alias("date_count"),
        F.max(valid_count).alias("agreeing_rows"),
        (F.sum(valid_count) - F.max(valid_count)).alias("conflicting_rows"),
        (F.sum("rows") - F.sum(valid_count)).alias("invalid_rows"),
    )


def find_duplicate_merge_keys(source_df: DataFrame) -> DataFrame:
    """Return duplicate composite keys (the four sale ids), which make a merge ambiguous."""
    return (
        source_df.where(~any_null(SALE_IDS))
        .groupBy(*SALE_IDS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct("revenue", "units_sold")).alias("versions"),
            F.min("load_no").alias("first_load"),
            F.max("load_no").alias("last_load"),
        )
        .where("row_count > 1")
    )


def reconcile_by_dealer(
    source_df: DataFrame, fact_df: DataFrame, dealers_df: DataFrame
) -> DataFrame:
    """Reconcile source and fact row counts and revenue by dealer, with the causes of any gap.

    Dealers found only in the fact table are included. Facts with an unmatched key are grouped under
    a null dealer. Facts are pre-aggregated by key before the dimension join to avoid hot-key skew.
    """
    revenue = F.coalesce("revenue", F.lit(0))
    source_totals_df = (
        with_delivery_watermarks(source_df)
        .groupBy(DEALER.id)
        .agg(
            F.count("*").alias("source_rows"),
            F.count_if(is_late()).alias("late_rows"),
            F.count_if(F.isnull("date_id")).alias("undated_rows"),
            F.sum(revenue).alias("source_revenue"),
            F.sum(F.when(is_on_time(), 0).otherwise(revenue)).alias("missing_revenue"),
        )
    )
    fact_totals_df = (
        fact_df.groupBy(DEALER.key)
        .agg(F.count("*").alias("rows"), F.sum(revenue).alias("revenue"))
        .join(dealers_df.select(DEALER.key, DEALER.id), DEALER.key, "left")
        .groupBy(DEALER.id)
        .agg(F.sum("rows").alias("fact_rows"), F.sum("revenue").alias("fact_revenue"))
    )
    return (
        join_on(source_totals_df, fact_totals_df, [DEALER.id], "full", null_safe=True)
        .fillna(0)
        .select(
            DEALER.id,
            "source_rows",
            "fact_rows",
            "late_rows",
            "undated_rows",
            "source_revenue",
            "fact_revenue",
            "missing_revenue",
        )
    )
