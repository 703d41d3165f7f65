"""PII formats: how each is matched, validated, and converted to and from mixed-radix digits.

A format's digits and radices encode exactly its valid values. Any permutation of that domain
therefore yields another valid value, which can be detected and restored in the same way.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR EG UA",
    31: "MT",
}

# English month names. Abbreviations are the first three letters.
_MONTHS = (
    "January February March April May June July August September October November December"
).split()

_YEAR = r"(?:19|20)\d\d"
_HEX = r"[\dA-Fa-f]"


class PiiFormat(NamedTuple):
    """A PII format. ``pattern`` matches candidates, and ``is_valid`` checks what a regex can't.

    ``digits`` and ``radices`` encode a valid value as a mixed-radix number. ``write`` takes the
    original value and new digits, and renders those digits in the original's layout.
    """

    kind: str
    pattern: str
    digits: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = F.isnotnull


def interleave(separators: Column, values: Column) -> Column:
    """Concatenate separators and values alternately, starting with the first separator."""
    return F.array_join(
        F.zip_with(separators, values, lambda sep, value: F.concat_ws("", sep, value)),
        "",
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _extract_numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]+"), 0).cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return interleave(F.split(value, "[0-9]"), digits)


def _decimal_format(
    kind: str,
    pattern: str,
    to_digits: Callable[[Column], Column],
    from_digits: Callable[[Column, Column], Column],
    is_valid: Callable[[Column], Column] = F.isnotnull,
) -> PiiFormat:
    def get_radices(value: Column) -> Column:
        return F.array_repeat(F.lit(10), F.size(to_digits(value)))

    return PiiFormat(kind, pattern, to_digits, get_radices, from_digits, is_valid)


def _card_format() -> PiiFormat:
    """Build the format for Luhn-valid card numbers, preserving the two-digit network prefix."""

    def to_digits(value: Column) -> Column:
        return F.slice(_extract_digits(value), 3, F.size(_extract_digits(value)) - 3)

    def from_digits(value: Column, digits: Column) -> Column:
        payload = F.concat(F.slice(_extract_digits(value), 1, 2), digits)
        terms = F.transform(
            F.reverse(payload),
            lambda d, i: F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d),
        )
        check_digit = F.pmod(
            -F.aggregate(terms, F.lit(0), lambda acc, term: acc + term), 10
        )
        return _replace_digits(value, F.array_append(payload, check_digit))

    # Exclude 13- and 19-digit Unix timestamps, which start with 1, and avoid matching a preceding
    # year as the first group of a card number.
    groups = r"(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5}"
    layouts = rf"[2-9]\d{{12,18}}|\d{{16}}|(?!20)[2-9]\d{{3}}(?:{groups})"
    pattern = rf"(?<!\d\.)(?:{layouts})(?!\.\d)"
    return _decimal_format(
        "card",
        pattern,
        to_digits,
        from_digits,
        lambda v: from_digits(v, to_digits(v)) == v,
    )


def _iban_format() -> PiiFormat:
    """Build the format for mod-97-valid IBANs, preserving letters and recomputing check digits."""

    def extract_bban(value: Column) -> Column:
        return F.substr(value, F.lit(5))

    def to_digits(value: Column) -> Column:
        return _extract_digits(extract_bban(value))

    def from_digits(value: Column, digits: Column) -> Column:
        country = F.substring(value, 1, 2)
        bban = _replace_digits(extract_bban(value), digits)
        symbols = F.regexp_extract_all(
            F.concat(bban, country, F.lit("00")), F.lit(r"\w"), 0
        )
        values = F.transform(symbols, lambda symbol: F.conv(symbol, 36, 10).cast("int"))
        remainder = F.aggregate(
            values,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return F.concat(country, F.format_string("%02d", 98 - remainder), bban)

    country_patterns = "|".join(
        rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    pattern = rf"(?=[A-Z]{{2}}\d)(?:{country_patterns})"
    return _decimal_format(
        "iban",
        pattern,
        to_digits,
        from_digits,
        lambda v: from_digits(v, to_digits(v)) == v,
    )


def _phone_format() -> PiiFormat:
    """Build the phone number format.

    Matches North American numbers with separators, and any number of plausible length with a
    leading plus sign. The country code is preserved, so a number gets the same pseudonym with or
    without it.
    """
    # One- and two-digit calling codes are listed explicitly. All others have three digits.
    calling_code = (
        r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d"
    )
    prefix = rf"^(?:\+(?:{calling_code})|1(?=[ .(-]))?"

    def to_digits(value: Column) -> Column:
        return _extract_digits(F.regexp_replace(value, prefix, ""))

    def from_digits(value: Column, digits: Column) -> Column:
        national_number = _replace_digits(F.regexp_replace(value, prefix, ""), digits)
        return F.concat(F.regexp_extract(value, prefix, 0), national_number)

    exchange = r"\(\d{3}\) ?\d{3}[ .-]|\d{3}-\d{3}-|\d{3}\.\d{3}\."
    north_american = rf"(?:\+1[ .-]?|1[.-])?(?:{exchange})\d{{4}}"
    international = (
        r"\+1(?:[ .-]?\d){10}|\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){7,12}"
    )
    return _decimal_format(
        "phone", f"{north_american}|{international}", to_digits, from_digits
    )


def _ssn_format() -> PiiFormat:
    """Build the SSN format: areas 1-899 excluding 666, groups 1-99 and serials 1-9999."""

    def to_digits(value: Column) -> Column:
        area, group, serial = (_extract_numbers(value)[i] for i in range(3))
        return F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def from_digits(_: Column, digits: Column) -> Column:
        area = digits[0] + F.when(digits[0] >= 665, 2).otherwise(1)
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    pattern = r"(?<!\d-)(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?!-\d)"
    return PiiFormat(
        "ssn", pattern, to_digits, lambda _: F.lit([898, 99, 9999]), from_digits
    )


def _ipv4_format() -> PiiFormat:
    """Build the IPv4 address format, preserving the number of digits in each octet."""

    def select_by_width(
        number: Column, one_digit: int, two_digits: int, three_digits: int
    ) -> Column:
        return (
            F.when(number < 10, one_digit)
            .when(number < 100, two_digits)
            .otherwise(three_digits)
        )

    def to_digits(value: Column) -> Column:
        return F.transform(
            _extract_numbers(value), lambda n: n - select_by_width(n, 0, 10, 100)
        )

    def get_radices(value: Column) -> Column:
        return F.transform(
            _extract_numbers(value), lambda n: select_by_width(n, 10, 90, 156)
        )

    def from_digits(value: Column, digits: Column) -> Column:
        octets = F.zip_with(
            _extract_numbers(value),
            digits,
            lambda n, d: d + select_by_width(n, 0, 10, 100),
        )
        return F.array_join(octets.cast("array<string>"), ".")

    octet = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    return PiiFormat(
        "ip",
        rf"(?<!\d\.){octet}(?:\.{octet}){{3}}(?!\.\d)",
        to_digits,
        get_radices,
        from_digits,
    )


def _date_format(
    pattern: str,
    parse_date: Callable[[Column], Iterable[Column]],
    format_date: Callable[[Column, Column], Column],
) -> PiiFormat:
    """Build a format for dates from 1900 to 2099, a domain of 17 * 4,297 days.

    ``parse_date`` extracts a value's year, month and day. ``format_date`` renders a date in the
    layout of that value.
    """
    epoch = "1900-01-01"

    def days_since_epoch(value: Column) -> Column:
        return F.datediff(
            F.concat_ws("-", *parse_date(value)).try_cast("date"), F.lit(epoch)
        )

    def to_digits(value: Column) -> Column:
        return F.array(
            days_since_epoch(value) % 17,
            F.floor(days_since_epoch(value) / 17).cast("int"),
        )

    def from_digits(value: Column, digits: Column) -> Column:
        return format_date(value, F.date_add(F.lit(epoch), digits[0] + 17 * digits[1]))

    def is_valid(value: Column) -> Column:
        return F.isnotnull(days_since_epoch(value))

    return PiiFormat(
        "date", pattern, to_digits, lambda _: F.lit([17, 4297]), from_digits, is_valid
    )


def _numeric_date_format(layout: str) -> PiiFormat:
    """Build a date format from a layout of ``yyyy``, ``MM``, ``dd`` and separators."""

    def parse_date(value: Column) -> Iterable[Column]:
        return (
            F.substring(value, layout.index(p) + 1, len(p))
            for p in ("yyyy", "MM", "dd")
        )

    def format_date(_: Column, date: Column) -> Column:
        replacement = (
            layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        )
        return F.regexp_replace(date.cast("string"), r"(\d+)-(\d+)-(\d+)", replacement)

    pattern = re.sub("MM|dd", "[0-9]{2}", re.escape(layout)).replace("yyyy", _YEAR)
    return _date_format(pattern, parse_date, format_date)


def _written_date_format() -> PiiFormat:
    """Build the format for dates like 9 March 2024 or Mar 9, 2024.

    Leading zeros are dropped from days, and May is treated as a full month name.
    """
    abbreviations = [month[:3] for month in _MONTHS]

    def extract_month_name(value: Column) -> Column:
        return F.regexp_extract(value, "[A-Za-z]+", 0)

    def parse_date(value: Column) -> Iterable[Column]:
        month = F.array_position(
            F.lit(abbreviations), F.substring(extract_month_name(value), 1, 3)
        )
        return _extract_numbers(value)[1], month, _extract_numbers(value)[0]

    def format_date(value: Column, date: Column) -> Column:
        full_name = F.element_at(F.lit(_MONTHS), F.month(date))
        name = F.when(extract_month_name(value).isin(_MONTHS), full_name).otherwise(
            F.substring(full_name, 1, 3)
        )
        separators = F.split(
            F.regexp_replace(value, F.lit("[A-Za-z]+"), name), "[0-9]+"
        )
        return interleave(separators, F.array(F.day(date), F.year(date)))

    month = f"(?=[A-S])(?:{'|'.join(_MONTHS + abbreviations)})"
    return _date_format(
        rf"(?:\d\d? {month}|{month} \d\d?,) {_YEAR}", parse_date, format_date
    )


def _character_format(
    kind: str, pattern: str, group_pattern: str, ranges: Sequence[str]
) -> PiiFormat:
    """Build a format that keeps each character within its range, such as 'az'.

    Characters outside ``ranges`` are unchanged. ``group_pattern`` splits a value into three
    capture groups, of which only the second is rewritten.
    """

    def extract_codes(value: Column) -> Column:
        characters = F.regexp_extract_all(
            F.regexp_extract(value, group_pattern, 2), F.lit("."), 0
        )
        return F.transform(characters, lambda character: F.ascii(character))

    def select_by_range(
        code: Column, func: Callable[[int, int], int], default: Column
    ) -> Column:
        bounds = [(ord(low), ord(high)) for low, high in ranges]
        return F.coalesce(
            *(F.when(code.between(*b), func(*b)) for b in bounds), default
        )

    def get_range_start(code: Column) -> Column:
        return select_by_range(code, lambda low, _: low, code)

    def get_radix(code: Column) -> Column:
        return select_by_range(code, lambda low, high: high - low + 1, F.lit(1))

    def from_digits(value: Column, digits: Column) -> Column:
        new_chars = F.zip_with(
            extract_codes(value),
            digits,
            lambda code, d: F.char(get_range_start(code) + d),
        )
        prefix, suffix = (
            F.regexp_extract(value, group_pattern, group) for group in (1, 3)
        )
        return F.concat(prefix, F.array_join(new_chars, ""), suffix)

    return PiiFormat(
        kind,
        pattern,
        lambda value: F.transform(
            extract_codes(value), lambda code: code - get_range_start(code)
        ),
        lambda value: F.transform(extract_codes(value), lambda code: get_radix(code)),
        from_digits,
    )


def _email_format() -> PiiFormat:
    """Build the email format. In the local part, letters map to letters and digits to digits."""
    pattern = r"\w[\w.%+-]{0,63}+@(?:[A-Za-z\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
    return _character_format("email", pattern, "()([^@]+)(.+)", ("09", "AZ", "az"))


def _ipv6_format() -> PiiFormat:
    """Build the format for global and local unicast IPv6 addresses.

    The first group identifies the address type and is preserved.
    """
    first_group = f"(?:[23]{_HEX}|[Ff][C-Ec-e]){_HEX}{{2}}"
    group = f"(?::{_HEX}{{1,4}})"
    pattern = (
        rf"{first_group}(?:{group}{{7}}|{group}{{0,5}}:{group}{{1,6}})(?!:[\w:]|\.\d)"
    )
    base_format = _character_format("ipv6", pattern, "(.{4})(.+)()", ("09", "AF", "af"))
    return base_format._replace(is_valid=lambda value: F.size(F.split(value, ":")) <= 8)


def _mac_address_format() -> PiiFormat:
    """Build the MAC address format.

    Dash-separated addresses must contain a letter to distinguish them from a list of numbers.
    """
    octet = f"{_HEX}{{2}}"
    pattern = rf"{octet}(?::{octet}){{5}}|(?![\d-]{{17}}){octet}(?:-{octet}){{5}}"
    return _character_format("mac", pattern, "()(.+)()", ("09", "AF", "af"))


def _build_formats(slash_date_layout: str) -> tuple[PiiFormat, ...]:
    """Return all formats. If several match at the same position, the first takes precedence."""
    return (
        _email_format(),
        _iban_format(),
        _card_format(),
        _ssn_format(),
        _phone_format(),
        _ipv4_format(),
        _ipv6_format(),
        _mac_address_format(),
        *map(
            _numeric_date_format,
            ("yyyy-MM-dd", "yyyy/MM/dd", slash_date_layout, "dd.MM.yyyy"),
        ),
        _written_date_format(),
    )


STANDARD_FORMATS = _build_formats("MM/dd/yyyy")
DAY_FIRST_FORMATS = _build_formats("dd/MM/yyyy")
