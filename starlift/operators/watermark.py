"""High-watermark filtering for incremental loads.

The *watermark* is the maximum date ID loaded so far. Strings are compared bytewise, so date IDs
must be zero-padded to sort chronologically. Rows arriving at or below the watermark are *late* and
are never picked up by an incremental load.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlift.operators.lookup import materialize_keyed, lookup


def get_max_value(df: DataFrame, column: str) -> Any:
    """Return the maximum value of a column, or None if it has no non-null values."""
    return df.agg(F.max(column)).first()[0]


def filter_range(
    df: DataFrame, lower: Any, upper: Any, column: str = "date_id"
) -> DataFrame:
    """Filter to ``lower < column <= upper``. None means unbounded; nulls are always excluded."""
    value = F.col(column)
    df = df.where(value.isNotNull() if lower is None else value > F.lit(lower))
    return df if upper is None else df.where(value <= F.lit(upper))


def with_delivery_watermarks(
    source: DataFrame, initial_watermark: str | None = None
) -> DataFrame:
    """Add the watermarks before and after each row's delivery, assuming one load per delivery.

    The columns are ``mark_before`` and ``mark_after``. The unpartitioned window processes only one
    row per delivery.
    """
    preceding_window = Window.orderBy("load_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_watermark = F.greatest(
        F.max("top").over(preceding_window), F.lit(initial_watermark).cast("string")
    )
    watermarks = (
        source.groupBy("load_no")
        .agg(F.max("date_id").alias("top"))
        .withColumn("mark_before", previous_watermark)
        .select(
            "load_no",
            "mark_before",
            F.greatest("mark_before", "top").alias("mark_after"),
        )
    )
    return lookup(source, materialize_keyed(watermarks, "load_no"))


def is_late() -> Column:
    """Return a predicate for rows at or below the watermark. Requires delivery watermarks."""
    return F.coalesce(F.col("date_id") <= F.col("mark_before"), F.lit(False))


def is_on_time() -> Column:
    """Return a predicate for dated rows that are not late. Requires delivery watermarks."""
    return F.col("date_id").isNotNull() & ~is_late()


def get_on_time_rows(source: DataFrame) -> DataFrame:
    """Return the source rows ingested when an incremental load runs after every delivery."""
    return with_delivery_watermarks(source).where(is_on_time()).select(*source.columns)


def get_late_rows(source: DataFrame) -> DataFrame:
    """Return dated rows that arrived late, with the watermark (``mark``) that excluded them."""
    watermark = F.col("mark_before")
    lateness = F.when(F.col("date_id") == watermark, "at_mark").otherwise("below_mark")
    late_rows = with_delivery_watermarks(source).where(is_late())
    return late_rows.select(
        *source.columns, watermark.alias("mark"), lateness.alias("lateness")
    )
