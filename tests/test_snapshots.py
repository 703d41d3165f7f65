"""Tests for snapshot tables, catalog registration, the control table and leases."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from starlift.plans.lease import Lease, LeaseTimeoutError
from starlift.sources.control import ControlTable
from starlift.sources.journal import ConcurrentUpdateError, Journal
from starlift.sources.snapshots import SnapshotTable
from tests.support import collect_rows


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    return SnapshotTable(spark, str(tmp_path))


@pytest.fixture
def journal(spark, tmp_path):
    return Journal(spark, str(tmp_path))


def test_reading_missing_table_raises(table):
    assert table.current() is None
    with pytest.raises(FileNotFoundError):
        table.read()


def test_self_overwrite_preserves_snapshot_isolation(spark, table):
    original_df = table.overwrite(spark.range(3)).read()
    table.overwrite(original_df.selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert ids(original_df) == [0, 1, 2]
    assert ids(table.read()) == [0, 10, 11, 12]


def test_commit_on_stale_version_is_rejected(spark, table):
    base = table.overwrite(spark.range(1))
    table.publish(spark.range(2), base)
    with pytest.raises(ConcurrentUpdateError):
        table.publish(spark.range(3), base)
    assert ids(table.read()) == [0, 1]


def test_only_folders_unreferenced_by_retained_versions_are_superseded(spark, table):
    initial = table.overwrite(spark.range(1))
    table.overwrite(spark.range(2))
    table.append(spark.range(3))
    assert table.superseded_folders(oldest_version=1) == []
    assert [
        path.rsplit("/", 1)[1] for path in table.superseded_folders(3)
    ] == initial.folders


def test_changing_partitioning_preserves_rows(spark, table):
    table.overwrite(spark.range(4))
    partitioned_table = SnapshotTable(spark, table.path, section_by="id div 2")
    snapshot = partitioned_table.append(spark.range(4, 6))
    assert ids(snapshot.read()) == [0, 1, 2, 3, 4, 5]
    assert ids(snapshot.read(snapshot.folders_near(spark.range(3, 4)))) == [2, 3]


def test_catalog_entry_tracks_latest_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "it's here"), "default.numbers")
    writes = [
        (table.overwrite, 1),
        (table.overwrite, 2),
        (table.append, 3),
        (table.overwrite, 4),
    ]
    for write, count in writes:
        snapshot = write(spark.range(count))
        assert ids(spark.table("default.numbers")) == ids(snapshot.read())
    assert spark.catalog.getTable("default.numbers").tableType == "EXTERNAL"


@pytest.mark.parametrize("grows", [False, True], ids=["table", "view"])
def test_catalog_entry_is_readable_after_every_statement(
    spark, tmp_path, monkeypatch, grows
):
    table = SnapshotTable(spark, str(tmp_path), f"default.watched_{grows}", grows=grows)
    table.overwrite(spark.range(1))
    original_sql = spark.sql
    statements = []
    row_counts = []

    def run_and_read(statement):
        result = original_sql(statement)
        statements.append(statement.split()[0])
        row_counts.append(spark.table(table.name).count())
        return result

    monkeypatch.setattr(spark, "sql", run_and_read)
    table.append(spark.range(2))
    table.append(spark.range(3))
    table.overwrite(spark.range(4).selectExpr("id", "'new' AS note"))
    assert set(statements) == {"ALTER"} and set(row_counts) == {3, 6, 4}
    assert spark.table(table.name).columns == ["id", "note"]


def test_table_owned_by_another_loader_is_not_replaced_without_adoption(
    spark, tmp_path
):
    spark.range(2).write.saveAsTable("default.theirs", path=str(tmp_path / "theirs"))
    with pytest.raises(ValueError, match="another loader"):
        SnapshotTable(spark, str(tmp_path / "ours"), "default.theirs").overwrite(
            spark.range(1)
        )
    assert ids(spark.table("default.theirs")) == [0, 1]


def test_managed_table_is_not_replaced(spark, tmp_path):
    spark.range(2).write.saveAsTable("default.owned")
    with pytest.raises(ValueError, match="managed"):
        SnapshotTable(spark, str(tmp_path), "default.owned").overwrite(spark.range(1))
    assert ids(spark.table("default.owned")) == [0, 1]


def test_watermark_never_decreases_or_becomes_null(table):
    control = ControlTable(table)
    control.create()
    assert control.read() is None
    for watermark in ("DT01000", "DT00999", None):
        control.advance(watermark)
    control.create()
    assert control.read() == "DT01000"
    assert collect_rows(table.read()) == Counter([("DT01000",)])


def test_lease_enforces_mutual_exclusion(journal):
    events = []

    def hold_lease(_):
        with Lease(journal):
            events.append("in")
            time.sleep(0.05)
            events.append("out")

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(hold_lease, range(4)))
    assert events == ["in", "out"] * 4


def test_lease_is_renewed_while_held(journal):
    with Lease(journal, term=2.0) as lease:
        with pytest.raises(LeaseTimeoutError), Lease(journal, patience=2.5):
            pass
        lease.confirm()


def test_lease_from_crashed_run_expires(journal):
    journal.append({"until": time.time() + 0.3})
    with Lease(journal, patience=30) as lease:
        lease.confirm()


def test_stalled_run_detects_lost_lease(journal):
    with Lease(journal) as lease:
        journal.append({"until": time.time() + 60})
        with pytest.raises(ConcurrentUpdateError):
            lease.confirm()
    assert journal.last()["until"] > time.time()
