"""One output partition per input file, plus a quarantine partition for its rejected records.

They are stored in ``outcome=accepted/file_name=<name>/`` and
``outcome=rejected/file_name=<name>/``. Each output is a folder, so a large file can be written in
parallel. Reprocessing a file overwrites its outputs, which makes the writing jobs idempotent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starlift.session import create_local_df, observe
from starlift.sources import filesystem
from starlift.sources.lines import get_order_column
from starlift.sources.partitions import build_partition_path, parse_partition_value

ACCEPTED, REJECTED = "accepted", "rejected"


def write_outputs(
    lines_df: DataFrame,
    folder: str,
    file_format: str,
    columns: Sequence[Column | str],
    by: Sequence[str] = (),
) -> None:
    """Write ``columns`` for lines flagged ``is_record``, rejecting those with a ``reason``.

    The columns in ``by`` add partition levels above the outcome. Both outcomes are written in one
    pass without a shuffle: each task writes its own lines, in order.
    """
    partition_cols = [*by, "outcome", "file_name"]
    outcome_expr = F.when(
        F.col("is_record"), F.when(F.isnull("reason"), ACCEPTED).otherwise(REJECTED)
    )
    order_col = F.col(get_order_column(lines_df)).alias("_order")
    output_df = lines_df.withColumn("outcome", outcome_expr).select(
        *partition_cols, order_col, *columns
    )
    # This collects only the output partition values, which Spark gathers for the commit anyway.
    observed_df, observation = observe(
        output_df, folders=F.collect_set(F.struct(*partition_cols))
    )
    sorted_df = observed_df.where(F.isnotnull("outcome")).sortWithinPartitions(
        *partition_cols, "_order"
    )
    writer = sorted_df.drop("_order").write.option("partitionOverwriteMode", "dynamic")
    writer.save(
        folder, format=file_format, mode="overwrite", partitionBy=partition_cols
    )

    empty_df = create_local_df(
        lines_df.sparkSession, [], output_df.drop(*partition_cols, "_order").schema
    )
    seen_partitions = set(map(tuple, observation.get["folders"]))
    empty_partitions = defaultdict(set)
    for *parent_values, _, file_name in seen_partitions:
        for outcome in (ACCEPTED, REJECTED):
            if (*parent_values, outcome, file_name) not in seen_partitions:
                empty_partitions[(*parent_values, outcome)].add(file_name)
    for partition_values, file_names in empty_partitions.items():
        outcome_folder = build_partition_path(
            folder, **dict(zip(partition_cols, partition_values, strict=False))
        )
        _clear_stale_outputs(
            empty_df,
            outcome_folder,
            file_names,
            file_format,
            make_missing=partition_values[-1] == ACCEPTED,
        )


def _clear_stale_outputs(
    empty_df: DataFrame,
    outcome_folder: str,
    file_names: set[str],
    file_format: str,
    make_missing: bool,
) -> None:
    """Clear output left by earlier runs for files that now have no records with this outcome.

    A single listing finds the few existing outputs, avoiding a file system call per clean file.
    """
    spark = empty_df.sparkSession
    existing_names = set(list_output_names(spark, outcome_folder))
    for output_path in (
        build_partition_path(outcome_folder, file_name=name)
        for name in file_names & existing_names
    ):
        if any(part.size for part in filesystem.list_folder(spark, output_path)):
            empty_df.write.save(output_path, format=file_format, mode="overwrite")
    if make_missing:
        for name in file_names - existing_names:
            filesystem.create_folder(
                spark, build_partition_path(outcome_folder, file_name=name)
            )


def list_output_names(spark: SparkSession, outcome_folder: str) -> list[str]:
    """List the names of the input files that have an output partition in ``outcome_folder``."""
    entries = filesystem.list_folder(spark, outcome_folder)
    return [parse_partition_value(entry.name, "file_name") for entry in entries]


def read_outputs(
    spark: SparkSession, folder: str, outcome: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read the records with the given outcome, with ``file_name`` as the first column."""
    output_schema = StructType([StructField("file_name", StringType()), *schema.fields])
    path = build_partition_path(folder, outcome=outcome)
    if not filesystem.exists(spark, path):
        return create_local_df(spark, [], output_schema)
    df = spark.read.load(path, format=file_format, schema=output_schema)
    return df.withColumn("file_name", F.coalesce("file_name", F.lit(""))).to(
        output_schema
    )


def write_json_outputs(
    lines_df: DataFrame, json_text: Column, folder: str, by: Sequence[str] = ()
) -> None:
    """Write JSON Lines using ``write_outputs``. Rejected records hold the reason and raw line."""
    line_no_cols = ["line_no"] if "line_no" in lines_df.columns else []
    rejection_json = F.to_json(F.struct(*line_no_cols, "reason", "line_text"))
    output_text = F.when(F.isnull("reason"), json_text).otherwise(rejection_json)
    write_outputs(lines_df, folder, "text", [output_text.alias("value")], by)


def read_json_rejects(spark: SparkSession, folder: str) -> DataFrame:
    schema = StructType.fromDDL("line_no bigint, reason string, line_text string")
    return read_outputs(spark, folder, REJECTED, "json", schema)
