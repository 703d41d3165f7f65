"""Exact medians for groups that are too large to fit in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlift.operators.lookup import materialize_keyed, lookup

# Buckets per natural-log unit. Each resolution splits a bucket of the previous one into 2**21. The
# finest buckets hold about 2**22 distinct doubles, which bounds the size of every window below.
_BUCKET_RESOLUTIONS = (2.0**10, 2.0**31)

# Once no group has more candidates than this, a finer resolution isn't worth another pass.
FEW_CANDIDATES = 1_000_000


def exact_medians(rows: DataFrame, group: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of positive ``value_col`` per group, including the null group.

    Spark's built-in ``median`` collects a group's values in one task. This instead builds a
    log-scale histogram, keeps only the buckets containing the middle ranks, and repeats on those
    at a finer resolution. Only counts are shuffled.
    """
    null_total = F.lit(None).cast("bigint")
    candidates = rows.select(
        group, value_col, F.lit(0).alias("below"), null_total.alias("total")
    )
    for resolution in _BUCKET_RESOLUTIONS:
        bucket = F.floor(F.log(value_col) * resolution)
        median_buckets = materialize_keyed(
            _find_median_buckets(candidates, group, bucket), group, null_safe=True
        )
        candidates = lookup(candidates.select(group, value_col), median_buckets).where(
            bucket.between(F.col("low"), F.col("high"))
        )
        if median_buckets.rows.where(F.col("inside") > FEW_CANDIDATES).isEmpty():
            break
    middle_values = _find_median_buckets(candidates, group, F.col(value_col))
    return middle_values.select(
        group, ((F.col("low") + F.col("high")) / 2).alias("median")
    )


def _find_median_buckets(
    candidates: DataFrame, group: str, bucket: Column
) -> DataFrame:
    """Find the ``low`` and ``high`` buckets containing each group's two middle ranks.

    Of the group's ``total`` values, ``inside`` fall in these buckets and ``below`` in lower ones.
    """
    group_window = Window.partitionBy(group)
    histogram = (
        candidates.groupBy(group, "below", "total", bucket.alias("cell"))
        .agg(F.count("*").alias("inside"))
        .withColumns(
            {
                "total": F.coalesce("total", F.sum("inside").over(group_window)),
                "through": F.col("below")
                + F.sum("inside").over(group_window.orderBy("cell")),
            }
        )
        .withColumn("below", F.col("through") - F.col("inside"))
    )
    return (
        histogram.where("2 * below <= total AND 2 * through >= total")
        .groupBy(group, "total")
        .agg(
            F.min("cell").alias("low"),
            F.max("cell").alias("high"),
            F.min("below").alias("below"),
            F.sum("inside").alias("inside"),
        )
    )
