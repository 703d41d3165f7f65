"""Command-line interface: ``python -m starlift <command>``."""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from starlift.plans.compaction import TARGET_FILE_BYTES, list_compacted_batch_folders
from starlift.plans.convert import convert_datasets
from starlift.plans.ingest import SalesIntake, validate_files
from starlift.plans.warehouse import LAYERS, Warehouse, run_scheduled_load
from starlift.reports.quality import get_watermark_status
from starlift.session import build_session
from starlift.sources import filesystem
from starlift.sources.database import ROW_ID, Database, DatabaseControlTable
from starlift.sources.feeds import SALES_FEED, Feed
from starlift.sources.sales import DatabaseSource, ParquetSource, SalesSource
from starlift.streaming.files import start_ingest_stream

log = logging.getLogger(__name__)

# Read credentials from the environment so they don't appear in the process list.
_CREDENTIAL_ENV_VARS = {
    "user": "STARLIFT_JDBC_USER",
    "password": "STARLIFT_JDBC_PASSWORD",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its result as JSON Lines, and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starlift").setLevel(logging.INFO)
    try:
        return options.run(SparkSession.getActiveSession() or build_session(), options)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest landed sales files and load new source rows into the star schema."""
    feed = _load_feed_config(spark, options)
    batch = run_scheduled_load(
        *_connect(spark, options), options.landing, options.files, feed
    )
    _print_json_lines([batch._asdict()])
    return 0


def _backfill(spark: SparkSession, options: argparse.Namespace) -> int:
    """Backfill late-arriving and undated rows missed by earlier loads, then load new rows."""
    warehouse, source = _connect(spark, options)
    batches = [warehouse.backfill(source.read()), warehouse.load(source.read_after)]
    _print_json_lines(batch._asdict() for batch in batches)
    return 0


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> int:
    """Roll back a bad delivery in all layers. The source must have a load_no column."""
    warehouse, source = _connect(spark, options)
    changed = warehouse.withdraw(options.delivery, source.read())
    _print_json_lines([{"withdrawn": changed, "mark": warehouse.control.read()}])
    return 0


def _compact(spark: SparkSession, options: argparse.Namespace) -> int:
    """Compact small files in bronze (except the latest batch) and, with --merge, the fact table."""
    warehouse, _ = _connect(spark, options)
    jobs = {"bronze": warehouse.compact, "fact": warehouse.compact_fact}
    _print_json_lines(
        {"table": name, **job(options.file_bytes)._asdict()}
        for name, job in jobs.items()
    )
    return 0


def _status(spark: SparkSession, options: argparse.Namespace) -> int:
    """Report the watermark and backlog (read-only)."""
    warehouse, source = _connect(spark, options)
    _print_json_lines(
        [get_watermark_status(source.read(), warehouse.control.read()).first().asDict()]
    )
    return 0


def _validate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Validate landed sales files without loading them. Exit with 1 if any would fail."""
    report_df = validate_files(
        spark, options.landing, options.files, _load_feed_config(spark, options)
    )
    _print_json_lines(
        row.asDict() for row in report_df.orderBy("file_name").toLocalIterator()
    )
    return int(not report_df.where("status <> 'ok'").isEmpty())


def _follow(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest each sales file once as it lands: valid records to a table, the rest to quarantine."""
    ingestor = SalesIntake(spark, options.target, _load_feed_config(spark, options))
    start_ingest_stream(
        ingestor, options.landing, interval=options.interval
    ).awaitTermination()
    return 0


def _superseded(spark: SparkSession, options: argparse.Namespace) -> int:
    """List compacted bronze batches and old gold versions for a retention job to delete."""
    warehouse = Warehouse(spark, options.warehouse, locations=_get_layer_paths(options))
    folders = list_compacted_batch_folders(
        warehouse.bronze
    ) + warehouse.star.superseded_folders(options.keep)
    _print_json_lines({"folder": folder} for folder in folders)
    return 0


def _convert(spark: SparkSession, options: argparse.Namespace) -> int:
    """Convert header-less CSV exports to JSON Lines."""
    reports = convert_datasets(
        spark,
        options.source,
        options.target,
        options.datasets,
        options.declared_types,
        options.type_corrections,
        options.multiline,
    )
    _print_json_lines(report._asdict() for report in reports)
    return int(
        options.strict and any(report.status != "converted" for report in reports)
    )


def _load_feed_config(spark: SparkSession, options: argparse.Namespace) -> Feed:
    if options.feed is None:
        return SALES_FEED
    return Feed.from_document(json.loads(filesystem.read_text(spark, options.feed)))


def _get_layer_paths(options: argparse.Namespace) -> dict[str, str]:
    return {layer: path for layer in LAYERS if (path := getattr(options, layer))}


def _connect(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Warehouse, SalesSource]:
    source = ParquetSource(spark, options.source)
    watermark_store = None
    if options.jdbc_url:
        credentials = {
            key: os.environ[name]
            for key, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        database = Database(
            spark, options.jdbc_url, credentials, options.connections, options.collation
        )
        source = DatabaseSource(database, options.source, options.split_by)
        if options.control_table:
            watermark_store = DatabaseControlTable(database, options.control_table)
    elif options.control_table:
        raise ValueError("--control-table needs --jdbc-url")
    warehouse = Warehouse(
        spark,
        options.warehouse,
        schema_prefix=options.schema_prefix,
        mark_store=watermark_store,
        incremental=not options.rebuild,
        proper_dates_only=options.proper_dates_only,
        merging=options.merge,
        locations=_get_layer_paths(options),
    )
    return warehouse, source


def _print_json_lines(records: Iterable[Mapping]) -> None:
    for record in records:
        print(json.dumps(record))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starlift")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parsers = {}
    warehouse_commands = (_load, _backfill, _withdraw, _compact, _status)
    for handler in (*warehouse_commands, _validate, _follow, _superseded, _convert):
        name = handler.__name__.removeprefix(
            "_"
        )  # Must match the ``parsers`` keys used below.
        parsers[name] = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parsers[name].set_defaults(run=handler)
        if handler in warehouse_commands:
            _add_warehouse_options(parsers[name])

    for name in ("load", "validate", "follow"):
        feed_help = (
            "JSON file with the files' delimiter, quote, escape and column mapping"
        )
        parsers[name].add_argument("--feed", help=feed_help)

    add = parsers["withdraw"].add_argument
    add("--delivery", type=int, required=True, help="the load_no of the delivery")

    add = parsers["compact"].add_argument
    add(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="size to aim at for each file",
    )

    add = parsers["load"].add_argument
    add(
        "--landing",
        help="folder whose new sales CSV files are appended to the source first",
    )
    add("--files", nargs="+", help="names of the files to take from it (default: all)")

    add = parsers["validate"].add_argument
    add("--landing", required=True, help="folder of sales CSV files")
    add("--files", nargs="+", help="names of the files to check (default: all)")

    add = parsers["follow"].add_argument
    add("--landing", required=True, help="folder in which sales CSV files land")
    add(
        "--target",
        required=True,
        help="folder for the sales, the quarantine and the progress",
    )
    add(
        "--interval",
        help="keep running and look this often, such as '1 minute' (default: once)",
    )

    _add_location_options(parsers["superseded"])
    add = parsers["superseded"].add_argument
    add(
        "--keep",
        type=int,
        default=3,
        help="versions of the star that must stay readable",
    )

    add = parsers["convert"].add_argument
    add(
        "--source",
        required=True,
        help="folder with schemas.json and one folder for each dataset",
    )
    add("--target", required=True, help="folder for the JSON Lines")
    add(
        "--declared-types",
        action="store_true",
        help="use the catalog's types; quarantine misfits",
    )
    add("--type-corrections", type=json.loads, help="JSON: {dataset: {column: type}}")
    add("--multiline", action="store_true", help="quoted fields may hold line ends")
    add(
        "--strict",
        action="store_true",
        help="exit with 1 if any dataset was not converted",
    )
    add(
        "datasets",
        nargs="?",
        help="JSON list of dataset names (default: all in the catalog)",
    )
    return parser


def _add_location_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    for layer in LAYERS:
        parser.add_argument(
            f"--{layer}", help=f"folder of {layer} (default: below the root)"
        )


def _add_warehouse_options(parser: argparse.ArgumentParser) -> None:
    _add_location_options(parser)
    add = parser.add_argument
    add(
        "--source",
        required=True,
        help="the sales: a Parquet folder, or a table with --jdbc-url",
    )
    add(
        "--schema-prefix", help="register the tables in <prefix>silver and <prefix>gold"
    )
    add(
        "--proper-dates-only",
        action="store_true",
        help="keep misspelt date ids out of the mark",
    )

    add = parser.add_mutually_exclusive_group().add_argument
    add(
        "--rebuild",
        action="store_true",
        help="rebuild silver and the fact from all of bronze",
    )
    add(
        "--merge",
        action="store_true",
        help="merge new sales into the fact on their four ids",
    )

    add = parser.add_argument_group("a source in a database").add_argument
    add(
        "--jdbc-url",
        help=f"the login is read from {' and '.join(_CREDENTIAL_ENV_VARS.values())}",
    )
    add("--control-table", help="keep the mark in this table of the database")
    add(
        "--split-by",
        default=ROW_ID,
        help="integer column by which readers share the source",
    )
    add(
        "--collation",
        help="the database's binary collation, if its usual one ignores case",
    )
    add(
        "--connections",
        type=int,
        default=8,
        help="most tasks that use the database at a time",
    )
