"""End-to-end CLI tests, from landing files to printed output. Malformed lines are synthetic."""

import json

import pytest

from starlift.cli import main
from starlift.plans.ingest import SalesIntake
from tests.odd_tables import HEADER, RECORD
from tests.support import sales, write_tree


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        exit_code = main(list(map(str, args)))
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def make_sales_csv(*date_ids):
    return "\n".join(
        [HEADER, *(RECORD.replace("DT00900", date_id) for date_id in date_ids)]
    )


def test_load_ingests_new_files_and_backfill_adds_late_rows(spark, run, tmp_path):
    path_args = ["--warehouse", tmp_path / "warehouse", "--source", tmp_path / "source"]
    load_args = ["load", *path_args, "--landing", tmp_path / "landing"]

    write_tree(tmp_path, {"landing/1.csv": make_sales_csv("DT00001", "DT00002")})
    exit_code, (batch,) = run(*load_args)
    assert (exit_code, batch["upper"], batch["rows"]) == (0, "DT00002", 2)

    write_tree(tmp_path, {"landing/2.csv": make_sales_csv("DT00001", "DT00003")})
    _, (batch,) = run(*load_args, "--rebuild")
    assert (batch["lower"], batch["upper"], batch["rows"]) == ("DT00002", "DT00003", 1)
    _, (status,) = run("status", *path_args)
    assert (status["covered_rows"], status["pending_rows"]) == (4, 0)

    _, batches = run("backfill", *path_args, "--schema-prefix", "cli_")
    assert [batch["rows"] for batch in batches] == [1, 0]
    assert (
        spark.table("cli_gold.factsales").count()
        == spark.table("cli_silver.sales").count()
        == 4
    )

    _, superseded = run("superseded", *path_args[:2], "--keep", 2)
    assert len(superseded) == 5
    assert all("/v00000001-" in entry["folder"] for entry in superseded)


def test_malformed_file_fails_validation_but_follow_ingests_valid_rows(
    spark, run, tmp_path
):
    files = {
        "good.csv": make_sales_csv("DT00001"),
        "cut.csv": make_sales_csv("DT00002") + "\nB1",
    }
    landing_dir = write_tree(tmp_path / "landing", files)
    exit_code, reports = run("validate", "--landing", landing_dir)
    assert (exit_code, [report["status"] for report in reports]) == (
        1,
        ["bad_records", "ok"],
    )

    assert run("follow", "--landing", landing_dir, "--target", tmp_path / "intake") == (
        0,
        [],
    )
    assert SalesIntake(spark, str(tmp_path / "intake")).read_sales().count() == 2


def test_failed_dataset_changes_exit_code_only_in_strict_mode(run, tmp_path):
    convert_args = [
        "convert",
        "--source",
        tmp_path / "in",
        "--target",
        tmp_path / "out",
    ]
    assert run(*convert_args) == (1, [])

    columns = [{"column_name": "id", "column_position": 1}]
    catalog = json.dumps({"goods": columns, "absent": columns})
    write_tree(tmp_path / "in", {"schemas.json": catalog, "goods/part-0": "1\n"})
    exit_code, reports = run(*convert_args, "[]")
    assert (exit_code, [report["status"] for report in reports]) == (
        0,
        ["converted", "no_files"],
    )
    assert run(*convert_args, "--strict", '["absent"]')[0] == 1


def test_declared_types_quarantine_invalid_records_without_failing_dataset(
    run, tmp_path
):
    catalog = {
        "goods": [{"column_name": "id", "data_type": "integer", "column_position": 1}]
    }
    files = {"schemas.json": json.dumps(catalog), "goods/part-0": "1\nx\n2,3\n"}
    path_args = [
        "--source",
        write_tree(tmp_path / "in", files),
        "--target",
        tmp_path / "out",
    ]
    exit_code, (report,) = run("convert", *path_args, "--declared-types", "--strict")
    assert (exit_code, report["records_in"]) == (0, 3)
    assert report["detail"] == "2 records are in the quarantine"
