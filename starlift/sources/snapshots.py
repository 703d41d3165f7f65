"""Versioned Parquet tables with atomic commits.

Plain Parquet can't be overwritten while it is being read, and a failed overwrite loses the old
data. Each write therefore goes to a new folder and is then committed with a journal entry.
Readers get snapshot isolation, and a failed write never becomes visible in the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlift.functions.sizes import total_bytes
from starlift.session import create_local_df, observe, get_table_codec
from starlift.sources import filesystem, metastore
from starlift.sources.journal import Journal

MAX_PARTITIONS = 1024
NULL_PARTITION = -1


@dataclass(frozen=True)
class Snapshot:
    """A single version of a table.

    ``folders`` are relative to the table path. ``size`` is an upper bound on the in-memory size of
    the rows, in bytes. ``notes`` holds arbitrary commit metadata from the job that wrote it.
    """

    table: SnapshotTable
    version: int
    schema: dict[str, Any]
    folders: list[str]
    section_by: str | None
    size: int
    notes: dict[str, Any]

    @property
    def columns(self) -> list[str]:
        return StructType.fromJson(self.schema).names

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the given folders, or the whole snapshot by default."""
        spark = self.table.spark
        schema = StructType.fromJson(self.schema)
        paths = [
            f"{self.table.path}/{f}"
            for f in (self.folders if folders is None else folders)
        ]
        if not paths:
            return create_local_df(spark, [], schema)
        return spark.read.schema(schema).parquet(*paths)

    def folder_of_row(self) -> Column:
        """Return a column with the source folder of each row loaded by ``read``."""
        folder_pattern = "[^/]+" if self.section_by is None else "[^/]+/section=[^/]+"
        return F.regexp_extract("_metadata.file_path", f"/({folder_pattern})/[^/]+$", 1)

    def new_folders(self) -> list[str]:
        """Return the folders added in this version."""
        return [
            folder for folder in self.folders if _parse_version(folder) == self.version
        ]

    def folders_near(self, rows: DataFrame) -> list[str]:
        """Prune the folders to the partitions that ``rows`` belong to.

        Returns all folders if the snapshot is unpartitioned or the partitioning has changed.
        """
        if self.section_by is None or self.section_by != self.table.section_by:
            return self.folders
        partitions = (
            rows.select(_build_partition_column(self.section_by)).distinct().collect()
        )
        suffixes = tuple(f"/section={partition}" for (partition,) in partitions)
        return [folder for folder in self.folders if folder.endswith(suffixes)]

    def is_unique_by(self, keys: Sequence[str]) -> bool:
        """Return whether the ``unique_by`` commit metadata declares ``keys`` as the unique key."""
        return list(self.notes.get("unique_by") or ()) == list(keys)


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table at ``path``, kept registered in the Spark catalog if it has a ``name``.

    ``section_by`` is an integer SQL expression to partition by, so that an update only reads and
    rewrites the affected partitions. ``grows`` indicates that the table will be appended to. If the
    table is appended to or partitioned, a new catalog name is registered as a view.
    """

    spark: SparkSession
    path: str
    name: str | None = None
    section_by: str | None = None
    grows: bool = False

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/_versions")

    def current(self) -> Snapshot | None:
        """Return the latest snapshot, or None if the table doesn't exist yet."""
        version = self._journal.last_number()
        return self.at(version) if version else None

    def existing(self) -> Snapshot:
        """Return the latest snapshot, or raise ``FileNotFoundError`` if there is none."""
        snapshot = self.current()
        if snapshot is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return snapshot

    def at(self, version: int) -> Snapshot:
        return Snapshot(self, version, **self._journal.read(version))

    def read(self) -> DataFrame:
        return self.existing().read()

    def inherited(self) -> DataFrame | None:
        """Read any pre-existing catalog table with this name, if there is no snapshot yet."""
        table_type = (
            self.name
            and not self.current()
            and metastore.get_table_type(self.spark, self.name)
        )
        if table_type == "MANAGED":
            raise ValueError(
                f"{self.name} is already a managed table, which owns its own data"
            )
        return metastore.read(self.spark, self.name) if table_type else None

    def adopt(self, rows: DataFrame, **notes: Any) -> Snapshot:
        """Take over the catalog name with ``rows`` as version 1, leaving the old files in place."""
        return self._commit(rows, None, [], notes)

    def overwrite(self, rows: DataFrame, **notes: Any) -> Snapshot:
        """Create the table or replace all its rows."""
        return self.publish(rows, self.current(), **notes)

    def append(self, rows: DataFrame, **notes: Any) -> Snapshot:
        """Append rows. Existing data is rewritten only if the partitioning has changed."""
        base = self.current()
        if base and base.section_by != self.section_by:
            return self.publish(base.read().unionByName(rows, True), base, **notes)
        if base and base.columns != rows.columns:
            rows = base.read([]).unionByName(rows, allowMissingColumns=True)
        return self.publish(rows, base, replacing=(), **notes)

    def publish(
        self,
        rows: DataFrame,
        base: Snapshot | None,
        replacing: Collection[str] | None = None,
        **notes: Any,
    ) -> Snapshot:
        """Commit the version after ``base``, replacing some or all of its folders with ``rows``.

        Raises ``ConcurrentUpdateError`` if another writer has already committed that version.
        """
        if base is None and self.inherited() is not None:
            raise ValueError(
                f"{self.name} belongs to another loader; adopt it or use another name"
            )
        retained = (
            []
            if not base or replacing is None
            else sorted(set(base.folders) - set(replacing))
        )
        return self._commit(rows, base, retained, notes)

    def _commit(
        self,
        rows: DataFrame,
        base: Snapshot | None,
        retained: list[str],
        notes: dict[str, Any],
    ) -> Snapshot:
        version = base.version + 1 if base else 1
        added, size = self._write(
            rows, f"v{version:08d}-{uuid.uuid4().hex}", needs_file=not retained
        )
        entry = {
            "schema": rows.schema.toNullable().jsonValue(),
            "folders": retained + added,
            "section_by": self.section_by,
            "size": size + (base.size if retained else 0),
            "notes": notes,
        }
        self._journal.write(version, entry)
        snapshot = Snapshot(self, version, **entry)
        self.register(snapshot)
        return snapshot

    def register(self, snapshot: Snapshot) -> None:
        """Point the table's catalog name, if it has one, at ``snapshot``."""
        if self.name:
            schema = StructType.fromJson(snapshot.schema)
            as_view = self.grows or self.section_by is not None
            metastore.register(
                self.spark, self.name, self.path, snapshot.folders, schema, as_view
            )

    def superseded_folders(self, oldest_version: int) -> list[str]:
        """List folders not referenced by ``oldest_version`` or later, for a retention job."""
        referenced = {
            folder.split("/")[0] for folder in self.at(oldest_version).folders
        }
        return [
            entry.path
            for entry in filesystem.list_folder(self.spark, self.path)
            if entry.name not in referenced
            and _parse_version(entry.name) <= oldest_version
        ]

    def _write(
        self, rows: DataFrame, folder: str, needs_file: bool
    ) -> tuple[list[str], int]:
        """Write ``rows`` and return the output folders and the size of the rows in bytes.

        Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        """
        path = f"{self.path}/{folder}"
        size_expr = total_bytes(rows.schema)
        if self.section_by is None:
            observed_df, metrics = observe(rows, size=size_expr)
            observed_df.write.parquet(path, compression=get_table_codec(self.spark))
            return [folder], metrics.get["size"]
        partitioned_df = rows.withColumn(
            "section", _build_partition_column(self.section_by)
        )
        partitioned_df = partitioned_df.hint("rebalance", "section")
        observed_df, metrics = observe(
            partitioned_df, size=size_expr, sections=F.collect_set("section")
        )
        observed_df.write.parquet(
            path, partitionBy="section", compression=get_table_codec(self.spark)
        )
        partitions = sorted(metrics.get["sections"])
        if needs_file and not partitions:
            partitions = [NULL_PARTITION]
            create_local_df(self.spark, [], rows.schema).write.parquet(
                f"{path}/section={NULL_PARTITION}"
            )
        return [
            f"{folder}/section={partition}" for partition in partitions
        ], metrics.get["size"]


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix("v").split("-")[0])


def _build_partition_column(expression: str) -> Column:
    """Build the partition column. The modulo caps the partition count; nulls get their own."""
    return F.coalesce(
        F.pmod(F.expr(expression), F.lit(MAX_PARTITIONS)), F.lit(NULL_PARTITION)
    )
