"""Tests that streaming results are independent of arrival order and idempotent on batch replay."""

import os
import time
from collections import Counter
from pathlib import Path

import pytest

from starlift.model import DEALER, RETAIL_SCHEMAS, SALE_COLUMNS
from starlift.plans.ingest import SalesIntake
from starlift.plans.silver import Silver
from starlift.plans.star import StarSchema
from starlift.plans.typed_conversion import TypedConversion
from starlift.session import map_concurrently
from starlift.sources.snapshots import SnapshotTable
from starlift.streaming import totals
from starlift.streaming.files import start_conversion_stream, start_ingest_stream
from starlift.streaming.runner import read_sales_stream
from starlift.streaming.sales import append_to_silver, maintain_star, upsert_dimension
from tests.odd_tables import HEADER, RECORD
from tests.support import collect_rows, make_sale, sales, write_tree

EARLY_SALES = [
    make_sale(revenue=9),
    make_sale(revenue=9),
    make_sale(branch_id=None, revenue=5),
]
LATE_SALES = [
    make_sale(revenue=1, load_no=2),
    make_sale(branch_id=None, revenue=5, load_no=2),
    make_sale(date_id="DT00700", dealer_name="Cars", revenue=None, load_no=2),
]


def remove_last_commit(target_dir):
    """Delete the latest checkpoint commit to simulate a crash before the last batch committed."""
    commits_dir = Path(target_dir, "_progress", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def in_both_orders(spark, tmp_path):
    """Run a streaming job on two batches in both arrival orders, replaying the last batch each time.

    The second file's modification time is backdated by 30 days.
    """

    def run(start_query, read_output):
        def run_in_order(order):
            landing_dir = str(tmp_path / f"landing{order}")
            target_dir = str(tmp_path / f"target{order}")
            for days_old, batch in zip(
                (0, 30), (EARLY_SALES, LATE_SALES)[::order], strict=True
            ):
                existing_files = set(Path(landing_dir).glob("part-*"))
                sales(spark, *batch).coalesce(1).write.parquet(
                    landing_dir, mode="append"
                )
                (new_file,) = set(Path(landing_dir).glob("part-*")) - existing_files
                os.utime(new_file, (time.time() - days_old * 86_400,) * 2)
                start_query(
                    read_sales_stream(spark, landing_dir, files_per_batch=1), target_dir
                ).awaitTermination()
            before_replay = collect_rows(read_output(target_dir))
            remove_last_commit(target_dir)
            start_query(
                read_sales_stream(spark, landing_dir), target_dir
            ).awaitTermination()
            assert collect_rows(read_output(target_dir)) == before_replay
            return before_replay

        forward_rows, reverse_rows = map_concurrently(spark, run_in_order, (1, -1))
        assert forward_rows == reverse_rows
        return forward_rows

    return run


def test_silver_appends_each_row_exactly_once(spark, in_both_orders):
    actual = in_both_orders(
        lambda stream_df, target_dir: append_to_silver(
            stream_df, Silver(spark, target_dir)
        ),
        lambda target_dir: Silver(spark, target_dir).read().select(*SALE_COLUMNS),
    )
    assert actual == Counter(row[:-1] for row in EARLY_SALES + LATE_SALES)


def test_dimension_upsert_keeps_latest_name(spark, in_both_orders):
    actual = in_both_orders(
        lambda stream_df, target_dir: upsert_dimension(
            stream_df, SnapshotTable(spark, target_dir), DEALER
        ),
        lambda target_dir: SnapshotTable(spark, target_dir)
        .read()
        .select(DEALER.key, "dealer_name"),
    )
    assert actual == Counter([(1, "Cars")])


def test_fact_keeps_latest_correction(spark, in_both_orders):
    actual = in_both_orders(
        lambda stream_df, target_dir: maintain_star(
            stream_df, StarSchema(spark, target_dir, dates_per_section=1)
        ),
        lambda target_dir: StarSchema(spark, target_dir)
        .read()
        .sales()
        .select("branch_id", "load_no", "revenue"),
    )
    assert actual == Counter([("B1", 2, 1), (None, 2, 5), ("B1", 2, None)])


def test_totals_deduplicate_redelivered_sales(spark, in_both_orders):
    actual = in_both_orders(
        lambda stream_df, target_dir: totals.DailyTotals(spark, target_dir).follow(
            stream_df
        ),
        lambda target_dir: totals.DailyTotals(spark, target_dir).totals.read(),
    )
    assert actual == Counter(
        [("DT00001", "Orb", 3, 15, 3), ("DT00700", "Orb", 1, None, 1)]
    )


def test_totals_recover_from_failure_between_table_writes(spark, tmp_path, monkeypatch):
    def raise_error(*args):
        raise RuntimeError("stopped")

    daily_totals = totals.DailyTotals(spark, str(tmp_path))
    daily_totals.add_batch(sales(spark, *EARLY_SALES), 0)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(totals, "_add", raise_error)
        daily_totals.add_batch(sales(spark, *LATE_SALES), 1)
    daily_totals.add_batch(sales(spark, *LATE_SALES), 1)
    assert collect_rows(daily_totals.totals.read(), "sale_count") == Counter(
        [(3,), (1,)]
    )


def test_totals_compaction_preserves_deduplication_state(spark, tmp_path):
    daily_totals = totals.DailyTotals(spark, str(tmp_path), compact_every=2)
    for batch_id, revenue in [(0, 1), (1, 2), (1, 2)]:
        daily_totals.add_batch(sales(spark, make_sale(revenue=revenue)), batch_id)
        assert len(daily_totals.seen.existing().folders) == 1
    daily_totals.add_batch(sales(spark, make_sale(revenue=1), make_sale(revenue=4)), 2)
    assert collect_rows(daily_totals.totals.read(), "sale_count", "revenue") == Counter(
        [(3, 7)]
    )


def test_star_stream_compacts_fact_table(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    star = StarSchema(spark, str(tmp_path / "gold"), None, 16)
    for branch_id in ("B1", "B2"):
        sales(spark, make_sale(branch_id=branch_id)).coalesce(1).write.parquet(
            landing_dir, mode="append"
        )
    for _ in range(2):
        maintain_star(
            read_sales_stream(spark, landing_dir, 1), star, compact_every=2
        ).awaitTermination()
        assert len(star.fact.existing().folders) == 1
        assert collect_rows(star.read().sales(), "branch_id") == Counter(
            [("B1",), ("B2",)]
        )
        remove_last_commit(star.folder)


def test_ingest_stream_processes_each_file_exactly_once(spark, tmp_path):
    ingestor = SalesIntake(spark, str(tmp_path / "intake"))
    landing_dir = tmp_path / "landing"
    valid_csv = f"{HEADER}\n{RECORD}\n"
    # The truncated record is synthetic test data.
    write_tree(
        landing_dir,
        {
            "a +%41.csv": valid_csv,
            "b.csv": valid_csv + "B1,D1\n",
            "archive/old.csv": valid_csv,
        },
    )
    start_ingest_stream(
        ingestor, str(landing_dir), files_per_batch=2
    ).awaitTermination()
    remove_last_commit(ingestor.folder)
    write_tree(landing_dir, {"c.csv": valid_csv})
    start_ingest_stream(ingestor, str(landing_dir)).awaitTermination()

    expected_files = [("a +%41.csv",), ("b.csv",), ("c.csv",)]
    assert collect_rows(ingestor.read_sales(), "file_name") == Counter(expected_files)
    assert collect_rows(ingestor.read_quarantine(), "file_name", "line_no") == Counter(
        [("b.csv", 3)]
    )


def test_running_conversion_stream_processes_only_new_data_files(spark, tmp_path):
    schema = RETAIL_SCHEMAS["departments"]
    landing_dir = tmp_path / "landing"
    conversion = TypedConversion(spark, "departments", schema, str(tmp_path / "json"))
    write_tree(landing_dir, {"part-0": "1,Yard\n", "notes.txt": "2,Stray\n"})
    query = start_conversion_stream(
        conversion, str(landing_dir), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_tree(tmp_path, {"part-1": "3,Tools\n"})
        (tmp_path / "part-1").rename(landing_dir / "part-1")
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [("part-0", 1, "Yard"), ("part-1", 3, "Tools")]
    assert collect_rows(conversion.read_output()) == Counter(expected)


def test_stream_logs_skipped_files(spark, tmp_path, caplog):
    read_sales_stream(
        spark, write_tree(tmp_path, {"_late.parquet": "", "_SUCCESS": ""})
    )
    assert (
        "_late.parquet was not loaded" in caplog.text and "_SUCCESS" not in caplog.text
    )


def test_stream_logs_hidden_file_added_after_start(spark, tmp_path, caplog):
    ingestor = SalesIntake(spark, str(tmp_path / "intake"))
    valid_csv = f"{HEADER}\n{RECORD}\n"
    landing_dir = Path(write_tree(tmp_path / "landing", {"_SUCCESS": ""}))
    query = start_ingest_stream(ingestor, str(landing_dir), interval="100 milliseconds")
    try:
        write_tree(tmp_path, {"landing/.b.csv": valid_csv, "c.csv": valid_csv})
        (tmp_path / "c.csv").rename(landing_dir / "c.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert ".b.csv was not loaded" in caplog.text
    assert collect_rows(ingestor.read_sales(), "file_name") == Counter([("c.csv",)])
