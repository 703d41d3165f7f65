"""Low-cost estimates for load planning: cardinality growth, skew and range partition bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlift.functions.conditions import any_null
from starlift.model import SALE_IDS
from starlift.operators.keys import running_total
from starlift.operators.skew import limit_sketch_partitions, build_hot_key_predicates
from starlift.session import checkpoint_with_metrics

# A HyperLogLog (HLL) sketch with 2**15 buckets has a standard error of about 0.6%.
_SKETCH_BITS = 15

# The rank error of a quantile is at most 1 / accuracy of the row count.
_QUANTILE_ACCURACY = 1000


def estimate_member_growth(source_df: DataFrame) -> DataFrame:
    """Return cumulative row counts and approximate distinct members and fact keys per delivery.

    HLL sketches are built once per delivery and merged to get the cumulative distinct counts.
    """
    id_columns_by_metric = {
        "branches": ["branch_id"],
        "dealers": ["dealer_id"],
        "models": ["model_id"],
        "fact_keys": SALE_IDS,
    }
    # Hash the ids first because HLL sketches ignore the empty string, which is a valid id here.
    sketches_df = (
        limit_sketch_partitions(source_df)
        .groupBy("load_no")
        .agg(
            F.count("*").alias("rows"),
            *(
                F.hll_sketch_agg(
                    F.when(~any_null(ids), F.xxhash64(*ids)), _SKETCH_BITS
                ).alias(name)
                for name, ids in id_columns_by_metric.items()
            ),
        )
    )
    window = Window.orderBy("load_no")
    merged_sketches = {
        name: F.hll_union_agg(name).over(window) for name in id_columns_by_metric
    }
    return sketches_df.select(
        "load_no",
        F.sum("rows").over(window).alias("row_count"),
        *(
            F.hll_sketch_estimate(sketch).alias(name)
            for name, sketch in merged_sketches.items()
        ),
    )


def estimate_price_quantiles(silver_df: DataFrame) -> DataFrame:
    """Estimate the 5%, 50% and 95% quantiles of revenue per unit for each model category."""
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = F.percentile_approx(
        "rev_per_unit", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        limit_sketch_partitions(silver_df.where(F.isnotnull("rev_per_unit")))
        .groupBy("model_category")
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def find_hot_keys(source_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return values of the four id columns that occur in at least ``min_share`` of all rows.

    The first pass finds candidates with a fixed number of counters per column and has no false
    negatives. The second counts only those candidates, so the long tail of ids is never shuffled.
    """
    predicates = build_hot_key_predicates(
        source_df, [[name] for name in SALE_IDS], min_share / 2
    )
    candidates = [
        F.struct(
            F.lit(name).alias("id_column"),
            F.when(predicate, F.col(name)).alias("id_value"),
        )
        for name, predicate in zip(SALE_IDS, predicates, strict=True)
    ]
    row_count = F.col("estimated_rows")
    return (
        source_df.select(F.inline(F.array(*candidates)))
        .groupBy("id_column", "id_value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn(
            "share", row_count / F.sum(row_count).over(Window.partitionBy("id_column"))
        )
        .where(F.isnotnull("id_value") & (F.col("share") >= min_share))
        .drop("share")
    )


def estimate_range_bounds(df: DataFrame, column: str, num_ranges: int) -> DataFrame:
    """Return ranges ``lower_bound < column <= upper_bound`` with roughly equal row counts.

    A range ends at the first value whose cumulative count reaches its quantile. A very frequent
    value may end several ranges, all but the first of which are empty. The window processes only
    one row per range.
    """
    counts_df = (
        df.where(F.isnotnull(column)).groupBy(column).agg(F.count("*").alias("rows"))
    )
    counts_df, metrics = checkpoint_with_metrics(
        counts_df, values=F.count("*"), rows=F.sum("rows")
    )
    total_rows = metrics["rows"] or 1
    bounds_df = (
        running_total(counts_df, metrics["values"], column, F.col("rows"), "reached")
        .withColumn(
            "first", F.expr(f"(reached - rows) * {num_ranges} div {total_rows} + 1")
        )
        .withColumn("last", F.expr(f"reached * {num_ranges} div {total_rows}"))
        .where("first <= last")
        .withColumn("range_no", F.explode(F.sequence("first", "last")))
    )
    window = Window.orderBy("range_no")
    return bounds_df.select(
        F.col("range_no").cast("int"),
        F.lag(column).over(window).alias("lower_bound"),
        F.col(column).alias("upper_bound"),
        (F.col("reached") - F.lag("reached", 1, 0).over(window)).alias("row_count"),
    )
