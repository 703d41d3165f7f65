"""Tests for field splitting and value parsing against Python's csv, decimal and json modules."""

import csv
import io
import json
import random
from decimal import Decimal

import pytest

from starlift.functions import values
from starlift.functions.delimited import (
    EXPORT_DIALECT,
    EXPORT_NULL_MARKERS,
    FEED_DIALECT,
)
from starlift.model import DOUBLE, INT, LONG
from tests.support import evaluate_column_function

WRITER_OPTIONS = {
    FEED_DIALECT: {"doublequote": False, "escapechar": "\\"},
    EXPORT_DIALECT: {},
}


def random_records(count):
    rng = random.Random(3)
    alphabet = ['"', ",", "\\", " ", "\t", "a", "b", "$1", "é", "😀"]

    def generate_field():
        return "".join(rng.choices(alphabet[rng.randrange(4) :], k=rng.randrange(5)))

    return [
        [generate_field() for _ in range(rng.randrange(1, 6))] for _ in range(count)
    ]


def serialize_record(record, dialect, rng):
    def serialize_field(field):
        if not field.startswith('"') and "," not in field and rng.random() < 0.5:
            return field
        buffer = io.StringIO()
        options = {
            "quoting": csv.QUOTE_ALL,
            "lineterminator": "\n",
            **WRITER_OPTIONS[dialect],
        }
        csv.writer(buffer, **options).writerow([field])
        return buffer.getvalue().removesuffix("\n")

    return ",".join(map(serialize_field, record)) + rng.choice(["", "\r"])


@pytest.mark.parametrize(
    "dialect", [FEED_DIALECT, EXPORT_DIALECT], ids=["feed", "export"]
)
def test_split_round_trips_serialized_records(spark, dialect):
    records = random_records(3000)
    rng = random.Random(5)
    lines = [serialize_record(record, dialect, rng) for record in records]
    assert evaluate_column_function(spark, dialect.split, lines) == records


@pytest.mark.parametrize(
    "dialect", [FEED_DIALECT, EXPORT_DIALECT], ids=["feed", "export"]
)
def test_split_preserves_text_with_irregular_quoting(spark, dialect):
    cases = {
        'a,"never closed, at all': ["a", "never closed, at all"],
        '"closed" early,b': ["closed early", "b"],
        '3" pot,"a,b"': ['3" pot', "a,b"],
        'a,"': ["a", ""],
        'a\r,"b"\r\r': ["a\r", "b\r"],
        '"two\nlines",b': ["two\nlines", "b"],
    }
    assert evaluate_column_function(spark, dialect.split, cases) == list(cases.values())


def test_split_does_not_truncate_long_quoted_field(spark):
    text = 'wide " text, ' * 100_000
    line = '1,"' + text.replace('"', '""') + '",2'
    assert evaluate_column_function(spark, EXPORT_DIALECT.split, [line]) == [
        ["1", text, "2"]
    ]


def test_null_markers_apply_only_to_export_dialect(spark):
    assert not any(
        evaluate_column_function(spark, EXPORT_DIALECT.has_value, EXPORT_NULL_MARKERS)
    )
    assert all(
        evaluate_column_function(
            spark, EXPORT_DIALECT.has_value, ["na", " NA", "Null", "0", " "]
        )
    )
    assert evaluate_column_function(
        spark, FEED_DIALECT.has_value, ["", "NA", "null"]
    ) == [False, True, True]


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (
            INT,
            {" +07 ": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", "\t1", "1 1", "-", "١"],
        ),
        (
            LONG,
            {"9223372036854775807": 2**63 - 1, "0" * 30 + "1": 1},
            [str(2**63), "1L", "1e3"],
        ),
        (
            DOUBLE,
            {"5.": 5.0, " -.5": -0.5, "1E+2": 100.0},
            ["1d", "Infinity", ".", "0x1p3", "1e"],
        ),
    ],
    ids=["int", "long", "double"],
)
def test_parse_as_accepts_only_plain_in_range_numbers(spark, data_type, fitting, unfit):
    parsed = evaluate_column_function(
        spark, lambda text: values.parse_as(text, data_type), [*fitting, *unfit]
    )
    assert parsed == [*fitting.values(), *[None] * len(unfit)]


def test_is_timestamp_rejects_invalid_values_and_formats(spark):
    cases = {
        "2024-02-29 23:59:59": True,
        "2023-02-29 00:00:00": False,
        "0000-01-01 00:00:00": False,
        "2024-01-01 24:00:00": False,
        "2024-01-01T00:00:00": False,
        "2024-1-01 00:00:00": False,
    }
    assert evaluate_column_function(spark, values.is_timestamp, cases) == list(
        cases.values()
    )


def test_json_numbers_preserve_precision(spark):
    numbers = [
        "007",
        "+.5",
        "-00.10",
        " 5. ",
        "1.e3",
        "-0",
        "1e999",
        "0e00",
        "1" * 60 + ".25",
    ]
    serialized = evaluate_column_function(spark, values.json_number, numbers)
    assert [json.loads(text, parse_float=Decimal) for text in serialized] == list(
        map(Decimal, numbers)
    )


def test_json_strings_round_trip(spark):
    texts = ["plain", 'a "b"', "\\", "[\t]", "]\x00[", "é😀\u2028", "a/b", " "]
    assert (
        list(
            map(json.loads, evaluate_column_function(spark, values.json_string, texts))
        )
        == texts
    )
