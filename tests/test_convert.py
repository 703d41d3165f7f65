"""Tests for CSV to JSON Lines conversion and its output files. Malformed lines are synthetic."""

import csv
import json
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from starlift.functions.delimited import EXPORT_DIALECT, EXPORT_NULL_MARKERS
from starlift.model import RETAIL_SCHEMAS
from starlift.operators.multiline import merge_multiline_records
from starlift.plans.convert import convert_datasets, convert_lines, count_output
from starlift.plans.typed_conversion import TypedConversion
from starlift.queries.conversion import convert_files_to_json
from starlift.queries.inputs import read_export_catalog, export_lines
from starlift.session import create_local_df
from starlift.sources import filesystem
from starlift.sources.catalog import Catalog
from starlift.sources.lines import list_files
from starlift.sources.partitions import build_partition_path
from tests.support import (
    TINY_SPLITS,
    collect_rows,
    settings,
    read_table_rows,
    write_tree,
)

COLUMNS = [
    {"column_name": "name", "data_type": "", "column_position": 2},
    {"column_name": "id", "data_type": "timestamp", "column_position": 1},
    {"column_name": "code", "data_type": "integer", "column_position": 3},
]
NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def write_exports(folder, files, columns=COLUMNS):
    catalog = dict.fromkeys(["goods", "wide", "absent", "blocked"], columns)
    return write_tree(folder, {"schemas.json": json.dumps(catalog), **files})


def read_output_lines(target, dataset, file_name):
    folder = build_partition_path(
        str(target), dataset=dataset, outcome="accepted", file_name=file_name
    )
    part_files = sorted(
        path for path in Path(folder).iterdir() if path.name.startswith("part-")
    )
    return "".join(path.read_bytes().decode() for path in part_files).split("\n")[:-1]


def expected_converted_records(data_dir):
    """Return each file's accepted records by line number, as lists of (column, value) pairs."""
    column_names = defaultdict(list)
    records = defaultdict(dict)
    for column in sorted(
        read_table_rows(data_dir, "schema_catalog"), key=lambda c: c.column_position
    ):
        column_names[column.dataset].append(column.column_name)
    for dataset, file_name, line_no, text in sorted(
        read_table_rows(data_dir, "export_lines")
    ):
        if (
            dataset in column_names
            and file_name.startswith("part-")
            and text not in ("", "\r")
        ):
            fields = next(csv.reader([text.removesuffix("\r")]))
            if (missing_count := len(column_names[dataset]) - len(fields)) >= 0:
                values = [
                    None if field in EXPORT_NULL_MARKERS else field for field in fields
                ]
                records[dataset, file_name][line_no] = values + [None] * missing_count

    def cast_if_numeric(column):
        is_numeric = all(
            value is None or NUMBER_PATTERN.fullmatch(value) for value in column
        )
        return [Decimal(value) if is_numeric and value else value for value in column]

    converted = {}
    for (dataset, file_name), file_records in records.items():
        rows = zip(
            *map(cast_if_numeric, zip(*file_records.values(), strict=True)), strict=True
        )
        objects = (list(zip(column_names[dataset], row, strict=True)) for row in rows)
        converted[dataset, file_name] = dict(zip(file_records, objects, strict=True))
    return converted


def members(json_text):
    return json.loads(
        json_text, object_pairs_hook=list, parse_float=Decimal, parse_int=Decimal
    )


def test_converted_records_match_reference_implementation(spark, any_tables):
    expected = {
        (*file_key, line_no): record
        for file_key, records in expected_converted_records(any_tables).items()
        for line_no, record in records.items()
    }
    rows = convert_files_to_json(spark, any_tables).collect()
    assert len(rows) == len(expected)
    assert {row[:3]: members(row.json_text) for row in rows} == expected
    for row in rows:
        type_counts = Counter(type(value) for _, value in expected[row[:3]])
        assert (row.null_fields, row.number_fields) == (
            type_counts[type(None)],
            type_counts[Decimal],
        )


def test_output_files_contain_expected_records_in_order(
    spark, odd_tables, tmp_path, caplog
):
    with settings(spark, TINY_SPLITS):
        lines = export_lines(spark, odd_tables)
        catalog = read_export_catalog(spark, odd_tables)
        convert_lines(lines, catalog, str(tmp_path))
    for file_key, records in expected_converted_records(odd_tables).items():
        assert list(map(members, read_output_lines(tmp_path, *file_key))) == list(
            records.values()
        )
    assert read_output_lines(tmp_path, "products", "part-blank") == []
    assert "setting aside 2 records" in caplog.text


def test_infers_types_per_file_and_isolates_dataset_failures(spark, tmp_path):
    source = write_exports(
        tmp_path / "in",
        {
            "goods/part-0": '1,"Pot 3"" wide, é",007\r\n\r\n2,NA\r\n',
            "goods/part-1": "3,4,007\n4,5,A1",
            "goods/part-2": "",
            "goods/notes.txt": "a,b,c,d,e",
            "wide/part-0": "1,a,1\n",
            "wide/part-1": "2,b,c,2\n",
            "blocked/part-0": "1,a,1\n",
        },
    )
    target = tmp_path / "out"
    write_tree(target, {"dataset=blocked": "a file where the output folder should be"})

    reports = convert_datasets(spark, source, str(target))
    assert [report[:4] for report in reports] == [
        ("goods", "converted", 3, 4),
        ("wide", "malformed", 2, 2),
        ("absent", "no_files", 0, 0),
        ("blocked", "failed", 0, 0),
    ]
    assert read_output_lines(target, "goods", "part-0") == [
        '{"id":1,"name":"Pot 3\\" wide, é","code":7}',
        '{"id":2,"name":null,"code":null}',
    ]
    assert read_output_lines(target, "goods", "part-1") == [
        '{"id":3,"name":4,"code":"007"}',
        '{"id":4,"name":5,"code":"A1"}',
    ]
    assert read_output_lines(target, "goods", "part-2") == []
    assert sorted(path.name for path in target.iterdir()) == [
        "dataset=blocked",
        "dataset=goods",
    ]


def test_large_file_is_split_across_tasks_and_preserves_order(
    spark, tmp_path, either_join
):
    ids = [n * 7919 % 5000 for n in range(5000)]
    source = write_exports(
        tmp_path / "in", {"goods/part-0": "".join(f"{n},item,1\n" for n in ids)}
    )
    with settings(spark, TINY_SPLITS):
        reports = convert_datasets(
            spark, source, str(tmp_path / "out"), '["goods", "other"]'
        )
    assert [report.status for report in reports] == ["converted", "unknown_dataset"]
    assert [
        json.loads(line)["id"]
        for line in read_output_lines(tmp_path / "out", "goods", "part-0")
    ] == ids
    assert len(list((tmp_path / "out").rglob("part-*.txt"))) > 4


def test_converts_record_with_many_columns(spark, tmp_path):
    columns = [{"column_name": f"c{n}", "column_position": n} for n in range(150)]
    record = {f"c{n}": n if n % 2 else f"text {n}" for n in range(150)}
    files = {"goods/part-0": ",".join(map(str, record.values()))}
    convert_datasets(
        spark, write_exports(tmp_path / "in", files, columns), str(tmp_path / "out")
    )
    assert list(
        map(json.loads, read_output_lines(tmp_path / "out", "goods", "part-0"))
    ) == [record]


def test_column_names_do_not_collide_with_internal_parser_columns(spark, tmp_path):
    schema = StructType.fromDDL("`refund.id` bigint, reason string, fields double")
    conversion = TypedConversion(spark, "refunds", schema, str(tmp_path / "out"))
    conversion.convert_files(
        list_files(spark, write_tree(tmp_path / "in", {"a": "1,Too big,2"}))
    )
    (line,) = read_output_lines(tmp_path / "out", "refunds", "a")
    assert json.loads(line) == {"refund.id": 1, "reason": "Too big", "fields": 2.0}
    assert collect_rows(conversion.read_output()) == Counter([("a", 1, "Too big", 2.0)])


@pytest.mark.parametrize(
    ("source", "target", "datasets"),
    [
        ("", "out", None),
        ("in", "", None),
        ("in", "in/", None),
        ("in", "out", '"goods"'),
    ],
)
def test_rejects_invalid_arguments(spark, source, target, datasets):
    with pytest.raises(ValueError):
        convert_datasets(spark, source, target, datasets)


def test_catalog_orders_columns_by_custom_key():
    catalog = Catalog.from_document({"goods": COLUMNS}, order_by="column_name")
    assert [column.column_name for column in catalog.datasets["goods"]] == [
        "code",
        "id",
        "name",
    ]


def test_resume_skips_completed_files_and_overwrites_partial_output(spark, tmp_path):
    folder = write_tree(
        tmp_path / "in", {"part-0": "1,Yard\n", "part-1": "2,Tools\nx,Lost\n3\n"}
    )
    files = list_files(spark, folder)
    schema = RETAIL_SCHEMAS["departments"]
    conversion = TypedConversion(
        spark, "departments", schema, str(tmp_path / "out"), numbered=True
    )
    conversion.resume(files[:1])
    output_dir = Path(conversion.folder, "outcome=accepted")
    completed_files = set(output_dir.rglob("part-*"))
    write_tree(
        output_dir,
        {"file_name=part-1/part-0.txt": '{"line_no":1,"department_id":2}\n{"li'},
    )

    assert conversion.resume(files) == files[1:]
    assert conversion.resume(files) == []
    assert completed_files < set(output_dir.rglob("part-*"))
    assert collect_rows(conversion.read_output()) == Counter(
        [("part-0", 1, 1, "Yard"), ("part-1", 1, 2, "Tools"), ("part-1", 3, 3, None)]
    )
    assert collect_rows(conversion.read_quarantine()) == Counter(
        [("part-1", 2, "bad_type", "x,Lost")]
    )
    assert read_output_lines(tmp_path / "out", "departments", "part-1")[1].endswith(
        '_name":null}'
    )


def test_validates_declared_types_and_reconverts_on_schema_change(spark, tmp_path):
    column_types = {"at": "timestamp", "size": "float", "code": "string"}
    columns = [
        {"column_name": name, "data_type": data_type, "column_position": position}
        for position, (name, data_type) in enumerate(column_types.items())
    ]
    lines = (
        "2024-02-29 23:59:59,-1e999,007\ngarbage,1,1\n2023-02-29 00:00:00,1,1\n,2.5,8\n"
    )
    source = write_exports(tmp_path / "in", {"goods/part-0": lines}, columns)
    target = tmp_path / "out"

    def run_conversion(type_overrides):
        (report,) = convert_datasets(
            spark, source, str(target), ["goods"], True, type_overrides
        )
        assert report.detail == "2 records are in the quarantine"
        return read_output_lines(target, "goods", "part-0")

    assert run_conversion(None) == [
        '{"at":"2024-02-29 23:59:59","size":-1e999,"code":"007"}',
        '{"at":null,"size":2.5,"code":"8"}',
    ]
    reconverted_lines = run_conversion({"goods": {"code": "integer"}})
    assert [json.loads(line)["code"] for line in reconverted_lines] == [7, 8]


def test_listing_calls_do_not_grow_with_valid_file_count(spark, tmp_path, monkeypatch):
    calls, list_input = [], filesystem.list_input
    monkeypatch.setattr(
        filesystem, "list_input", lambda *args: calls.append(args) or list_input(*args)
    )

    def count_listing_calls(num_files):
        calls.clear()
        files = {f"goods/part-{n}": "1,a,1\n" for n in range(num_files)}
        target = str(tmp_path / f"out{num_files}")
        convert_datasets(
            spark, write_exports(tmp_path / f"in{num_files}", files), target, ["goods"]
        )
        assert count_output(spark, target).count() == num_files
        return len(calls)

    assert count_listing_calls(2) == count_listing_calls(30)


def test_dataset_over_column_limit_fails_without_affecting_others(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("starlift.sources.catalog.MAX_DATASET_COLUMNS", 2)
    catalog = json.dumps({"wide": COLUMNS, "_narrow": COLUMNS[:2]})
    files = {"schemas.json": catalog, "wide/part-0": "1\n", "_narrow/part-0": "1\n"}
    reports = convert_datasets(
        spark, write_tree(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert [report[1:4] for report in reports] == [
        ("failed", 0, 0),
        ("converted", 1, 1),
    ]


@pytest.mark.parametrize("lines_per_block", [1, 7, 10_000])
def test_merges_multiline_records_using_csv_quoting_rules(spark, lines_per_block):
    rng = random.Random(3)
    fields = [
        "",
        "plain",
        '3" pot',
        '"a,b"',
        '"x\n\n,y"',
        '"""\r\n"""',
        '"\n"',
        '"\n,""\n1,2\n"',
    ]
    files = {
        name: [",".join(rng.choices(fields, k=3)) for _ in range(60)]
        for name in ("one", "two")
    }
    rows = [
        (name, n, line)
        for name, records in files.items()
        for n, line in enumerate("\n".join(records).split("\n"), 1)
    ]
    lines_df = create_local_df(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )
    merged_rows = sorted(
        merge_multiline_records(lines_df, EXPORT_DIALECT, lines_per_block).collect()
    )
    assert [row.line_text for row in merged_rows] == [*files["one"], *files["two"]]


def test_multiline_conversion_preserves_line_endings_and_order(spark, tmp_path):
    source = write_exports(
        tmp_path / "in", {"goods/part-0": '2,"a\r\n\r\nb",7\r\n\r\n1,"""\n",8\r\n'}
    )
    convert_datasets(spark, source, str(tmp_path / "out"), ["goods"], multiline=True)
    assert list(
        map(json.loads, read_output_lines(tmp_path / "out", "goods", "part-0"))
    ) == [
        {"id": 2, "name": "a\r\n\r\nb", "code": 7},
        {"id": 1, "name": '"\n', "code": 8},
    ]
