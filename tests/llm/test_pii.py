"""All addresses, numbers and secrets in this module are synthetic or published test values."""

import re
from collections import Counter
from datetime import date, datetime
from ipaddress import IPv4Address
from itertools import cycle, product

import pytest
from pyspark.sql import functions as F

from starlift.llm import queries
from starlift.llm.feistel import permute
from starlift.llm.pii import pseudonymize
from starlift.llm.pii_formats import DAY_FIRST_FORMATS
from starlift.session import checkpoint, create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    with_clashing_columns,
    make_corpus,
    read_document_texts,
)
from tests.support import get_executed_plan, collect_rows

VALID_PII = {
    "email": ["Jo.Doe+42@mail.example.com", "a_b7@example.org"],
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
    ],
    "iban": [
        "GB82WEST12345698765432",
        "DE89 3704 0044 0532 0130 00",
        "BE68 5390 0754 7034",
    ],
    "ssn": ["078-05-1120", "899-99-9999", "667-01-0001"],
    "phone": [
        "+1 (013) 555-0142",
        "013-555-0142",
        "1-800-555-0199",
        "+44 20 7946 0958",
    ],
    "ip": ["192.0.2.17", "255.255.100.99"],
    "ipv6": [
        "2001:db8::8a2e:370:7334",
        "2001:0DB8:0:0:0:FF00:42:8329",
        "fe80::1ff:fe23:4567",
    ],
    "mac": ["00:00:5e:00:53:af", "00-00-5E-00-53-AF"],
    "date": ["2024-02-29", "02/29/2024", "29.02.2024", "1900-01-01", "2099-12-31"],
}
INVALID_PII = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "666-05-1120",
    "256.1.1.1",
    "1.2.3.4.5",
    "2023-02-29",
    "13/01/2024",
    "x4111111111111111",
    "0.4111111111111111",
    "version 2.0 of 1234567",
    "nobody@localhost",
    "1700000000004",
    "2001:1:2:3:4::5:6:7",
    "face::add",
    "03-11-19-27-35-43",
    "30 February 2024",
    "May 2024",
]


def pseudonyms(spark, texts, secret="first secret", **options):
    docs = checkpoint(make_corpus(spark, enumerate(texts)))
    return [row.text for row in sorted(pseudonymize(docs, secret, **options).collect())]


def layout(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text)))


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


def test_feistel_network_is_an_invertible_permutation(spark):
    radices = [3, 10, 1, 7, 4]
    values = [list(digits) for digits in product(*map(range, radices))]
    df = checkpoint(
        create_local_df(spark, [(value,) for value in values], "digits array<int>")
    )
    permuted = permute(F.col("digits"), F.lit(radices), F.lit("key"))
    restored = permute(permuted, F.lit(radices), F.lit("key"), inverse=True)
    rows = df.select("digits", permuted, restored).collect()
    assert sorted(row[1] for row in rows) == values
    assert (
        all(row[0] == row[2] for row in rows)
        and sum(row[0] == row[1] for row in rows) < 8
    )


def test_pseudonyms_are_valid_consistent_and_reversible(spark):
    values = [value for examples in VALID_PII.values() for value in examples]
    mapping = dict(zip(values, pseudonyms(spark, values), strict=True))
    assert all(
        mapping[value] != value and layout(mapping[value]) == layout(value)
        for value in values
    )
    assert pseudonyms(spark, mapping.values(), restore=True) == values
    assert not set(pseudonyms(spark, values, "second secret")) & set(mapping.values())

    assert all(
        passes_luhn(mapping[card]) and mapping[card][0] == card[0]
        for card in VALID_PII["card"]
    )
    assert (
        mapping["4111 1111 1111 1111"].replace(" ", "") == mapping["4111111111111111"]
    )
    assert re.sub(r"\D", "", mapping["+1 (013) 555-0142"]) == "1" + mapping[
        "013-555-0142"
    ].replace("-", "")
    assert all(IPv4Address(mapping[address]) for address in VALID_PII["ip"])
    expected_date = date.fromisoformat(mapping["2024-02-29"])
    assert datetime.strptime(mapping["02/29/2024"], "%m/%d/%Y").date() == expected_date
    assert datetime.strptime(mapping["29.02.2024"], "%d.%m.%Y").date() == expected_date
    for account in (mapping[iban].replace(" ", "") for iban in VALID_PII["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97
            == 1
        )

    def build_text(pii_values):
        return f"{' '.join(pii_values)}, not {' or '.join(INVALID_PII)}. {LONG_TEXT} ({pii_values[0]})"

    (row,) = pseudonymize(
        make_corpus(spark, [(1, build_text(values))]), "first secret"
    ).collect()
    kinds = [kind for kind, examples in VALID_PII.items() for _ in examples]
    assert [pseudonym.kind for pseudonym in row.pseudonyms] == [*kinds, kinds[0]]
    assert (
        row.text == build_text(list(mapping.values())) and row.n_pii == len(values) + 1
    )


def test_detects_cards_of_any_network_and_after_a_year_number(spark):
    prefixes = [f"{first}79200000000123" for first in range(10)]
    cards = [
        prefix + digit
        for prefix in prefixes
        for digit in "0123456789"
        if passes_luhn(prefix + digit)
    ]
    texts = [
        *cards,
        "3056 930902 5904",
        "4111 1111 1111 1111",
        "in 2024 4111 1111 1111 1111",
    ]
    *pseudonymized, with_year = pseudonyms(spark, texts)
    for card, pseudonym in zip(texts, pseudonymized, strict=False):
        assert (
            pseudonym != card and pseudonym[:2] == card[:2] and passes_luhn(pseudonym)
        )
    assert with_year == f"in 2024 {pseudonymized[-1]}"


def test_date_pseudonyms_are_consistent_across_formats(spark):
    date_formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%d/%m/%Y",
        "%d %B %Y",
        "%B %d, %Y",
        "%d %b %Y",
        "%b %d, %Y",
    ]

    def parse_dates(texts):
        abbreviated = (re.sub("(?<=[A-Za-z]{3})[a-z]+", "", text) for text in texts)
        patterns = cycle(fmt.replace("%B", "%b") for fmt in date_formats)
        return [
            parsed.date() for parsed in map(datetime.strptime, abbreviated, patterns)
        ]

    days = [date(1990 + month, month, day) for month in range(1, 13) for day in (5, 28)]
    texts = [day.strftime(fmt) for day in days for fmt in date_formats]
    pseudonymized = pseudonyms(spark, texts, formats=DAY_FIRST_FORMATS)
    pairs = set(zip(parse_dates(texts), parse_dates(pseudonymized), strict=True))
    assert len(pairs) == len(set(parse_dates(pseudonymized))) == len(days) and all(
        a != b for a, b in pairs
    )
    assert parse_dates(
        pseudonyms(spark, pseudonymized, formats=DAY_FIRST_FORMATS, restore=True)
    ) == parse_dates(texts)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_without_pii_are_unchanged(spark, rows):
    result = pseudonymize(
        with_clashing_columns(checkpoint(make_corpus(spark, rows))), "secret"
    )
    assert collect_rows(result, "doc_id", "text", "n_pii") == Counter(
        (*row, 0) for row in rows
    )


def test_query_changes_only_pii(spark, larger_tables):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\.com|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|(?:\d+\.){3}\d+"
    )
    result = queries.pseudonymized_texts(spark, larger_tables)
    pseudonymized = {row.doc_id: row.text for row in result.collect()}
    for doc_id, text in read_document_texts(larger_tables):
        assert pii_pattern.split(text) == pii_pattern.split(pseudonymized[doc_id])
        for original, pseudonym in zip(
            *map(pii_pattern.findall, (text, pseudonymized[doc_id])), strict=True
        ):
            assert (original == pseudonym) == (
                original.isdigit() and not passes_luhn(original)
            )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))
    restored = pseudonymize(result, queries.DEMO_SECRET, restore=True)
    assert collect_rows(restored, "doc_id", "text") == Counter(
        read_document_texts(larger_tables)
    )
