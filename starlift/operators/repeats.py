"""Operators for tables with duplicate keys or rows, including heavily skewed ones.

Deduplication uses aggregates rather than windows, so hot groups shrink before the shuffle.
When duplicates must be preserved, they are shuffled as a count and expanded again at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlift.session import get_shuffle_partitions, stage

COPIES_PER_CHUNK = 10_000


def get_max_row_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing ``columns`` in order with nulls lowest."""
    max_struct = F.max(F.struct(*columns)).alias("_greatest")
    return rows.groupBy(*keys).agg(max_struct).select(*keys, "_greatest.*")


def replicate_rows(row_counts: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times. ``row_counts`` is read twice, so materialize it first.

    Large counts are split into chunks and repartitioned to spread the expansion across tasks.
    """
    count = F.col(count_col)
    remaining_count = F.explode(F.sequence(count, F.lit(1), F.lit(-COPIES_PER_CHUNK)))
    chunks = (
        row_counts.where(count > COPIES_PER_CHUNK)
        .withColumn(count_col, remaining_count)
        .repartition(
            get_shuffle_partitions(row_counts.sparkSession), *row_counts.columns
        )
        .withColumn(count_col, F.least(count, F.lit(COPIES_PER_CHUNK)))
    )
    return (
        row_counts.where(count.between(1, COPIES_PER_CHUNK))
        .unionByName(chunks)
        .withColumn(count_col, F.explode(F.sequence(F.lit(1), count)))
        .drop(count_col)
    )


def subtract_multiset(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the multiset difference of ``rows`` minus ``other``, treating nulls as equal.

    Equivalent to ``exceptAll``, but avoids building all copies of a row in one task's memory.
    """
    signed = rows.withColumn("_copies", F.lit(1)).unionByName(
        other.withColumn("_copies", F.lit(-1))
    )
    net_counts = signed.groupBy(*rows.columns).agg(F.sum("_copies").alias("_copies"))
    return replicate_rows(stage(net_counts.where("_copies > 0")), "_copies")


def split_resent_rows(
    rows: DataFrame, columns: Sequence[str], delivery: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into originals from their first delivery and duplicates resent in later ones.

    Duplicates within that first delivery are kept, since they may be separate events. Originals
    get a ``resent_copies`` column; resent rows get ``first_<delivery>``.
    """
    duplicate_window = Window.partitionBy(*columns)
    first_delivery_col = f"first_{delivery}"
    row_counts = stage(
        rows.groupBy(*columns, delivery)
        .agg(F.count("*").alias("_copies"))
        .withColumns(
            {
                first_delivery_col: F.min(delivery).over(duplicate_window),
                "resent_copies": F.sum("_copies").over(duplicate_window)
                - F.col("_copies"),
            }
        )
    )
    is_first = F.col(delivery) == F.col(first_delivery_col)
    return (
        replicate_rows(row_counts.where(is_first).drop(first_delivery_col), "_copies"),
        replicate_rows(row_counts.where(~is_first).drop("resent_copies"), "_copies"),
    )
