"""Convert headerless CSV exports to JSON Lines, with one output per input file.

An export folder contains the catalog and one folder of ``part-*`` files per dataset. Each file is
written to ``<target>/dataset=<dataset>/outcome=accepted/file_name=<file>/``, so many tasks can
write a large file in parallel. The output part files preserve the input record order when sorted
by name length and then by name, so that ``part-100000`` follows ``part-99999``. Null fields are
included in the output.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlift.functions.delimited import EXPORT_DIALECT
from starlift.model import DATA_FILE_PREFIX
from starlift.operators.lookup import KeyedTable, materialize_keyed_with_metrics, lookup
from starlift.operators.multiline import merge_multiline_records
from starlift.operators.records import (
    FILE_KEY,
    filter_data_lines,
    to_json_lines,
    profile_files,
    with_value_counts,
)
from starlift.plans.typed_conversion import TypedConversion
from starlift.session import create_local_df, map_concurrently, stage, staged
from starlift.sources import filesystem
from starlift.sources.catalog import Catalog
from starlift.sources.lines import (
    TextFile,
    partition_in_file_order,
    list_files,
    numbered_lines,
    scan_lines,
)
from starlift.sources.outputs import (
    ACCEPTED,
    REJECTED,
    list_output_names,
    write_json_outputs,
)
from starlift.sources.partitions import build_partition_path, parse_partition_value

log = logging.getLogger(__name__)


class DatasetReport(NamedTuple):
    """The conversion result for one dataset.

    ``status`` is 'converted', 'unknown_dataset' (not in the catalog), 'no_files', 'malformed' (a
    record has more fields than the catalog has columns) or 'failed' (a read or write error).
    """

    dataset: str
    status: str
    files_in: int = 0
    records_in: int = 0
    detail: str | None = None


def reports_to_df(spark: SparkSession, reports: Sequence[DatasetReport]) -> DataFrame:
    schema = "dataset string, status string, files_in bigint, records_in bigint, detail string"
    return create_local_df(spark, reports, schema)


def list_data_files(spark: SparkSession, source: str, dataset: str) -> list[TextFile]:
    """List a dataset's data files in an export, or return an empty list if it has no folder."""
    for entry in filesystem.list_input(spark, source):
        if entry.is_folder and parse_partition_value(entry.name, "dataset") == dataset:
            return list_files(spark, entry.path, DATA_FILE_PREFIX)
    return []


def convert_datasets(
    spark: SparkSession,
    source: str,
    target: str,
    datasets: Sequence[str] | str | None = None,
    declared_types: bool = False,
    type_overrides: Mapping[str, Mapping[str, str]] | None = None,
    multiline: bool = False,
) -> list[DatasetReport]:
    """Convert datasets concurrently. A failed dataset is reported and doesn't affect the others.

    ``datasets`` is a list of names, optionally JSON-encoded. It defaults to the whole catalog.

    By default, types are inferred per file and each dataset is validated before it is written.
    With ``declared_types``, types come from the catalog: records that don't match the schema are
    quarantined, and files completed by an earlier run in this mode are skipped. ``type_overrides``
    replaces incorrect catalog types, as ``{dataset: {column: type}}``.

    With ``multiline``, quoted fields may contain line breaks, at the cost of two extra shuffles.
    """
    if not source or not target:
        raise ValueError("both a source and a target folder are required")
    if filesystem.qualify_path(spark, source) == filesystem.qualify_path(spark, target):
        raise ValueError("the target folder must differ from the source folder")
    dataset_names = _parse_dataset_names(datasets)
    catalog = Catalog.read(spark, source).with_types(type_overrides or {})
    convert_files = (
        _convert_with_declared_types if declared_types else _convert_with_inferred_types
    )

    def convert_dataset(dataset: str) -> DatasetReport:
        try:
            if dataset not in catalog.datasets:
                report = DatasetReport(dataset, "unknown_dataset")
            elif files := list_data_files(spark, source, dataset):
                report = convert_files(
                    spark, catalog.only(dataset), files, target, multiline
                )
            else:
                report = DatasetReport(dataset, "no_files")
        except Exception as error:
            report = DatasetReport(dataset, "failed", detail=str(error))
        level = logging.INFO if report.status == "converted" else logging.WARNING
        log.log(level, "dataset %s: %s %s", dataset, report.status, report.detail or "")
        return report

    return map_concurrently(
        spark, convert_dataset, dataset_names or list(catalog.datasets)
    )


def _parse_dataset_names(datasets: Sequence[str] | str | None) -> list[str]:
    names = (json.loads(datasets) if isinstance(datasets, str) else datasets) or []
    if not isinstance(names, (list, tuple)) or not all(
        isinstance(name, str) for name in names
    ):
        raise ValueError(f"expected a list of dataset names, got {datasets!r}")
    return list(dict.fromkeys(names))


def _convert_with_declared_types(
    spark: SparkSession,
    catalog: Catalog,
    files: list[TextFile],
    target: str,
    multiline: bool,
) -> DatasetReport:
    (dataset,) = catalog.datasets
    schema = catalog.schema(dataset)
    conversion = TypedConversion(spark, dataset, schema, target, multiline=multiline)
    conversion.resume(files)
    accepted_count, rejected_count = map(conversion.count_records, (ACCEPTED, REJECTED))
    detail = (
        f"{rejected_count} records are in the quarantine" if rejected_count else None
    )
    return DatasetReport(
        dataset, "converted", len(files), accepted_count + rejected_count, detail
    )


def _convert_with_inferred_types(
    spark: SparkSession,
    catalog: Catalog,
    files: list[TextFile],
    target: str,
    multiline: bool,
) -> DatasetReport:
    if not multiline:
        return _infer_and_write(
            partial(scan_lines, spark, files), catalog, files, target
        )
    with numbered_lines(spark, files) as lines_df, staged(
        merge_multiline_records(lines_df, EXPORT_DIALECT)
    ) as records_df:
        return _infer_and_write(
            lambda ordered: (
                partition_in_file_order(records_df) if ordered else records_df
            ),
            catalog,
            files,
            target,
        )


def _infer_and_write(
    reader: Callable[[bool], DataFrame],
    catalog: Catalog,
    files: list[TextFile],
    target: str,
) -> DatasetReport:
    (dataset,) = catalog.datasets

    def read_lines(ordered: bool) -> DataFrame:
        return reader(ordered).withColumn("dataset", F.lit(dataset))

    profile, record_count, malformed_count, first_bad_file = _profile_dataset(
        read_lines(ordered=False), catalog
    )
    if malformed_count:
        detail = f"{malformed_count} records have too many fields, the first of them in {first_bad_file}"
        return DatasetReport(dataset, "malformed", len(files), record_count, detail)

    if profile.fits_broadcast:
        typed_df = lookup(read_lines(ordered=True), profile)
    else:
        typed_df = partition_in_file_order(lookup(read_lines(ordered=False), profile))
    output_path = build_partition_path(target, dataset=dataset)
    write_json_outputs(
        to_json_lines(typed_df, catalog), F.col("json_text"), output_path
    )
    return DatasetReport(dataset, "converted", len(files), record_count)


def _profile_dataset(
    lines_df: DataFrame, catalog: Catalog
) -> tuple[KeyedTable, int, int, str | None]:
    """Return per-file profiles, total and malformed record counts, and the first malformed file."""
    profile, metrics = materialize_keyed_with_metrics(
        profile_files(lines_df, catalog),
        *FILE_KEY,
        records=F.sum("records"),
        too_wide=F.sum("too_wide"),
        example=F.min(F.when(F.col("too_wide") > 0, F.col("file_name"))),
    )
    return profile, metrics["records"], metrics["too_wide"], metrics["example"]


def convert_lines(
    export_lines_df: DataFrame, catalog: Catalog, target: str
) -> DataFrame:
    """Convert numbered export lines, quarantining malformed records instead of failing the dataset.

    Types are inferred per file. Records with too many fields go to their file's quarantine.
    Returns the converted lines with ``json_text``, ``null_fields`` and ``number_fields``.
    """
    lines_df = filter_data_lines(export_lines_df, *catalog.datasets)
    profile, _, malformed_count, _ = _profile_dataset(lines_df, catalog)
    if malformed_count:
        log.warning(
            "setting aside %d records with too many fields below %s",
            malformed_count,
            target,
        )
    typed_df = lookup(lines_df, profile).select(*lines_df.columns, "numeric")
    converted_df = with_value_counts(to_json_lines(typed_df, catalog), catalog).drop(
        "fields", "numeric"
    )
    rejected_line = F.when(F.isnotnull("reason"), F.col("line_text"))
    converted_df = stage(converted_df.withColumn("line_text", rejected_line))
    write_json_outputs(
        partition_in_file_order(converted_df, FILE_KEY),
        F.col("json_text"),
        target,
        by=["dataset"],
    )
    return converted_df.where("is_record AND reason IS NULL").drop(
        "line_text", "is_record", "reason"
    )


def count_output(spark: SparkSession, target: str) -> DataFrame:
    """Read the converted output and return ``records_out`` and ``null_values`` counts per file."""
    schema = "dataset string, outcome string, file_name string, value string"
    placeholder_rows = [
        (parse_partition_value(entry.name, "dataset"), ACCEPTED, name, None)
        for entry in filesystem.list_folder(spark, target)
        for name in list_output_names(
            spark, build_partition_path(entry.path, outcome=ACCEPTED)
        )
    ]
    lines_df = create_local_df(spark, placeholder_rows, schema)
    if placeholder_rows:
        output_df = (
            spark.read.schema(schema).text(target).where(F.col("outcome") == ACCEPTED)
        )
        lines_df = lines_df.unionByName(output_df.fillna({"dataset": ""}))
    values = F.map_values(F.from_json("value", "map<string, string>"))
    null_count = F.when(
        F.col("value").contains(":null"), F.size(F.filter(values, F.isnull))
    )
    return lines_df.groupBy(*FILE_KEY).agg(
        F.count("value").alias("records_out"),
        F.sum(null_count.otherwise(0)).alias("null_values"),
    )
