"""Tests for sales CSV ingestion. Malformed files are synthetic test data."""

import os
from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from starlift import session
from starlift.plans.ingest import (
    SalesIntake,
    ingest_feeds,
    ingest_files,
    validate_files,
)
from starlift.session import create_local_df
from starlift.sources.feeds import Feed
from starlift.sources.lines import list_files, numbered_lines, write_files
from starlift.sources.snapshots import SnapshotTable
from tests.odd_tables import HEADER, RECORD
from tests.support import TINY_SPLITS, collect_rows, settings, write_tree

SALE = ("B1", "D1", "Orb-M1", 100, 2, "DT00900", 1, 2, 2025, "North", "Motors")
VALID_FILE = f"{HEADER}\n{RECORD}\n"


def ingest(spark, folder, *options):
    appended = Counter()
    audit_df = ingest_files(
        spark, folder, lambda df: appended.update(collect_rows(df)), *options
    )
    return appended, dict(audit_df.select("file_name", "status").collect())


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "long.csv": [f"line {n} " + "x" * (n % 50) for n in range(1500)],
        "a b%41+[1].csv": ["first\r", "", "a\rb"],
    }
    write_tree(
        tmp_path, {name: "\n".join(lines) for name, lines in lines_by_file.items()}
    )
    files = list_files(spark, str(tmp_path))
    with settings(spark, TINY_SPLITS), numbered_lines(spark, files) as numbered_df:
        assert collect_rows(numbered_df) == Counter(
            (name, n, line)
            for name, lines in lines_by_file.items()
            for n, line in enumerate(lines, 1)
        )


def test_multipart_files_round_trip(spark, tmp_path):
    rows = [
        (name, n, f"{n * 7919 % 1000}")
        for name in ("007", "a/b")
        for n in range(1, 400)
    ]
    lines_df = create_local_df(
        spark, rows[::-1], "file_name string, line_no bigint, line_text string"
    )
    with settings(spark, TINY_SPLITS):
        write_files(lines_df, str(tmp_path))
    files = list_files(spark, str(tmp_path))
    assert all(file.pieces > 1 for file in files)
    with numbered_lines(spark, files) as numbered_df:
        assert collect_rows(numbered_df) == Counter(rows)


def test_ingestion_is_atomic_per_file(spark, tmp_path, caplog):
    reordered_lines = [
        ",".join(reversed(line.split(","))) for line in (HEADER.upper(), RECORD)
    ]
    folder = write_tree(
        tmp_path,
        {
            "marked.csv": f"\ufeff{HEADER},Product_Name\r\n{RECORD},Coupe\r\n{RECORD},Coupe",
            "backwards.csv": "\n".join(["", *reordered_lines, ""]),
            "cut.csv": f"{HEADER}\n{RECORD}\n\nB1,D1\n",
            "misnamed.csv": f"{HEADER.replace('Revenue', 'Turnover')}\n{RECORD}\n",
            "empty.csv": "",
            "_SUCCESS": "",
        },
    )
    appended, statuses = ingest(spark, folder)
    assert appended == Counter({("marked.csv", *SALE): 2, ("backwards.csv", *SALE): 1})
    assert statuses == {
        "marked.csv": "ok",
        "backwards.csv": "ok",
        "cut.csv": "bad_records",
        "misnamed.csv": "bad_header",
        "empty.csv": "bad_header",
    }
    assert "cut.csv was not loaded: bad_records from line 4" in caplog.text


def test_files_can_be_selected_by_name(spark, tmp_path):
    folder = write_tree(
        tmp_path, dict.fromkeys(["a.csv", "b.csv"], f"{HEADER}\n{RECORD}\n")
    )
    audit_df = validate_files(spark, folder, ["b.csv"])
    assert collect_rows(audit_df) == Counter([("b.csv", "ok", 1, 0, None)])
    with pytest.raises(FileNotFoundError, match="c.csv"):
        ingest(spark, folder, ["a.csv", "c.csv"])
    with pytest.raises(FileNotFoundError, match="no landing folder"):
        ingest(spark, f"{folder}/elsewhere")


def test_hidden_files_skipped_by_spark_are_reported(spark, tmp_path, caplog):
    names = ["a.csv", "_b.csv", ".c.csv", ".other.csv.crc"]
    appended, statuses = ingest(
        spark, write_tree(tmp_path, dict.fromkeys(names, VALID_FILE))
    )
    assert statuses == {"a.csv": "ok", "_b.csv": "hidden_name", ".c.csv": "hidden_name"}
    assert len(appended) == 1 and "_b.csv was not loaded" in caplog.text


def test_feeds_with_different_dialects_and_mappings_load_into_one_table(
    spark, tmp_path
):
    mapping = [{"source": "Amount", "target": "revenue", "type": "bigint"}]
    mapping += [{"source": "Remark", "target": "note", "type": "string"}]
    dialect = {"delimiter": "|", "quote": "'", "escape": "'"}
    pipe_feed = Feed.from_document({"name": "piped", **dialect, "mapping": mapping})
    files = {
        "x.csv": "REMARK|Amount\n'it''s a|b \\'|7\n'plain'|8\n",
        "y.csv": "Amount\n1\n",
    }
    feeds = {
        write_tree(tmp_path / "usual", {"a.csv": VALID_FILE}): Feed(),
        write_tree(tmp_path / "piped", files): pipe_feed,
    }
    table = SnapshotTable(spark, str(tmp_path / "table"))
    audit_df = ingest_feeds(spark, feeds, table.append)
    assert collect_rows(table.read(), "feed", "revenue", "note") == Counter(
        [("sales", 100, None), ("piped", 7, "it's a|b \\"), ("piped", 8, "plain")]
    )
    failed = collect_rows(
        audit_df.where("status <> 'ok'"), "feed", "file_name", "status"
    )
    assert failed == Counter([("piped", "y.csv", "bad_header")])


def test_feeds_are_staged_with_zstd_and_without_hash_columns(
    spark, tmp_path, monkeypatch
):
    def capture_metadata(*args):
        df = through_parquet(*args)
        footers.extend(
            pq.read_metadata(urlparse(file).path) for file in df.inputFiles()
        )
        return df

    through_parquet = session._through_parquet
    footers = []
    appended = Counter()
    monkeypatch.setattr(session, "_through_parquet", capture_metadata)
    feeds = {write_tree(tmp_path, {"a.csv": VALID_FILE}): Feed()}
    ingest_feeds(spark, feeds, lambda df: appended.update(collect_rows(df)))
    assert appended == Counter([("sales", "a.csv", *SALE)])
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    assert not [
        name for footer in footers for name in footer.schema.names if "hash" in name
    ]


def test_corrected_file_replaces_loaded_and_quarantined_rows(spark, tmp_path):
    ingestor = SalesIntake(spark, str(tmp_path / "intake"))
    landing = tmp_path / "landing"
    bad_record = RECORD.replace(",2025,", ",25th,")
    folder = write_tree(landing, {"a.csv": f"{HEADER}\n{RECORD}\n{bad_record}\n"})
    ingestor.take_files(list_files(spark, folder))
    assert collect_rows(ingestor.read_sales()) == Counter([("a.csv", *SALE)])
    assert collect_rows(ingestor.read_quarantine()) == Counter(
        [("a.csv", 3, "number", "sale_year", bad_record)]
    )

    write_tree(landing, {"a.csv": f"{HEADER}\n{RECORD}\n{RECORD}\n"})
    ingestor.take_files(list_files(spark, folder))
    assert collect_rows(ingestor.read_sales()) == Counter({("a.csv", *SALE): 2})
    assert ingestor.read_quarantine().isEmpty()
