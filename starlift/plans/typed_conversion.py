"""Restartable conversion of one dataset to JSON Lines with a fixed schema and a quarantine."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StructField, StructType

from starlift.functions.conditions import any_of
from starlift.functions.delimited import EXPORT_DIALECT
from starlift.functions.values import json_number
from starlift.operators.multiline import merge_multiline_records
from starlift.operators.records import parse_typed_lines
from starlift.sources.journal import Journal
from starlift.sources.lines import (
    FinishedFiles,
    TextFile,
    partition_in_file_order,
    numbered_lines,
    scan_lines,
)
from starlift.sources.outputs import (
    ACCEPTED,
    read_json_rejects,
    read_outputs,
    write_json_outputs,
)
from starlift.sources.partitions import build_partition_path

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


@dataclass(frozen=True)
class TypedConversion:
    """Applies ``schema`` to all files of a dataset, using the output layout of ``plans.convert``.

    Valid records go to the output; invalid ones are quarantined with their raw line and rejection
    reason. With ``numbered``, both include the source ``line_no``. With ``multiline``, quoted
    fields may contain line breaks.
    """

    spark: SparkSession
    dataset: str
    schema: StructType
    target: str
    numbered: bool = False
    multiline: bool = False

    @property
    def folder(self) -> str:
        return build_partition_path(self.target, dataset=self.dataset)

    @property
    def _origin(self) -> StructType:
        return StructType([StructField("line_no", LongType())] if self.numbered else [])

    def convert_lines(self, lines: DataFrame) -> None:
        """Convert the lines of complete files, overwriting any existing output for those files."""
        # Parse with positional aliases so a field named "reason" isn't read as a rejection reason.
        fields_by_alias = {
            f"field_{index}": field for index, field in enumerate(self.schema)
        }
        aliased_schema = StructType(
            [StructField(alias, f.dataType) for alias, f in fields_by_alias.items()]
        )
        write_json_outputs(
            parse_typed_lines(lines, aliased_schema),
            self._json_text(fields_by_alias),
            self.folder,
        )

    def _json_text(self, fields_by_alias: dict[str, StructField]) -> Column:
        """Serialize a record to JSON, manually on float overflow, where Spark writes "Infinity"."""
        values = [F.col(name) for name in self._origin.names]
        json_fields = list(map(_format_json_field, values))
        overflows = []
        for index, (alias, field) in enumerate(fields_by_alias.items()):
            values.append(F.col(alias).alias(field.name))
            json_fields.append(_format_json_field(values[-1]))
            if isinstance(field.dataType, (DoubleType, FloatType)):
                overflows.append(F.abs(alias) == float("inf"))
                key = F.lit(f"{json.dumps(field.name, ensure_ascii=False)}:")
                raw_number_field = F.concat(key, json_number(F.get("fields", index)))
                json_fields[-1] = F.when(overflows[-1], raw_number_field).otherwise(
                    json_fields[-1]
                )
        manual_json = F.concat(F.lit("{"), F.concat_ws(",", *json_fields), F.lit("}"))
        default_json = F.to_json(F.struct(*values), _JSON_OPTIONS)
        return (
            F.when(any_of(overflows), manual_json).otherwise(default_json)
            if overflows
            else default_json
        )

    def convert_files(self, files: Sequence[TextFile]) -> None:
        """Convert files from one folder, preserving record order."""
        if self.numbered or self.multiline:
            with numbered_lines(self.spark, files) as lines:
                records = (
                    merge_multiline_records(lines, EXPORT_DIALECT)
                    if self.multiline
                    else lines
                )
                self.convert_lines(partition_in_file_order(records))
        else:
            self.convert_lines(scan_lines(self.spark, files, in_order=True))

    def resume(
        self, files: Sequence[TextFile], batch_size: int = 1000
    ) -> list[TextFile]:
        """Convert and return the ``files`` that have not been processed yet.

        Files are marked as processed only after their batch is fully written, so partial output
        from an interrupted run is overwritten. Modified files are reprocessed, and a schema change
        reprocesses all files.
        """
        config_json = json.dumps(
            [self.schema.jsonValue(), self.numbered, self.multiline]
        )
        fingerprint = (hashlib.sha256(config_json.encode()).hexdigest()[:16],)
        processed = FinishedFiles(
            Journal(self.spark, f"{self.folder}/_finished"), fingerprint
        )
        pending = processed.pending(files)
        for start in range(0, len(pending), batch_size):
            batch = pending[start : start + batch_size]
            self.convert_files(batch)
            processed.add(batch)
        return pending

    def count_records(self, outcome: str) -> int:
        """Count the stored accepted or rejected records without parsing them."""
        text_schema = StructType.fromDDL("value string")
        return read_outputs(
            self.spark, self.folder, outcome, "text", text_schema
        ).count()

    def read_output(self) -> DataFrame:
        """Read the converted records. Adds ``file_name``, so the schema must not use that name."""
        output_schema = StructType([*self._origin, *self.schema])
        return read_outputs(self.spark, self.folder, ACCEPTED, "json", output_schema)

    def read_quarantine(self) -> DataFrame:
        return read_json_rejects(self.spark, self.folder)


def _format_json_field(value: Column) -> Column:
    """Format a column as ``"name":value`` by stripping the braces from a single-field object."""
    return F.regexp_extract(
        F.to_json(F.struct(value), _JSON_OPTIONS), r"(?s)\{(.*)\}", 1
    )
