"""Connected components by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (2014). The number of edges never grows, and a chain of n nodes takes about log n steps.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlift.operators.lookup import materialize_keyed, lookup
from starlift.session import checkpoint, checkpoint_with_metrics


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to ``root``, its component's minimum node. Roots are omitted."""
    edges = checkpoint(
        df.where(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    steps = cycle((_small_star, _large_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated_edges = (
            next(steps)(edges)
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        edges, metrics = checkpoint_with_metrics(
            updated_edges, moves=F.count_if("moved")
        )
        unchanged_steps = 0 if metrics["moves"] else unchanged_steps + 1
    return edges.select("node", "root")


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return (
        edges.groupBy(F.col("node").alias("_node"))
        .agg(F.min("root"))
        .toDF(key_col, "least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = lookup(edges, materialize_keyed(_min_neighbours(edges, "root"), "root"))
    return joined_df.select(
        "node",
        F.coalesce("least", "root").alias("root"),
        F.isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's other smaller neighbours to its minimum neighbour."""
    joined_df = lookup(edges, materialize_keyed(_min_neighbours(edges, "node"), "node"))
    moved = F.col("root") != F.col("least")
    return joined_df.select(
        F.when(moved, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("least").alias("root"),
        moved.alias("moved"),
    )
