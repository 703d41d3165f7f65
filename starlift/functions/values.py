"""Strict parsing of numbers and timestamps, and serialization of text as JSON values.

Spark's casts are more lenient than the file formats allow (they accept '1d' and 'Infinity' as
doubles, or a tab before an integer), so values are validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
)

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_TIMESTAMP = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_PLAIN_JSON_NUMBER = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?\z"
_PLAIN_JSON_TEXT = r'\A[^"\\\x00-\x1f]*+\z'


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as the given type, returning null if it is invalid."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(is_number(text), text.try_cast(data_type))
    if isinstance(data_type, TimestampNTZType):
        return F.when(text.rlike(_TIMESTAMP), text.try_cast(data_type))
    return text.try_cast(data_type)


def is_integer(text: Column) -> Column:
    """Return whether ``text`` is an integer that fits in 64 bits."""
    return parse_as(text, LongType()).isNotNull()


def is_number(text: Column) -> Column:
    """Return whether ``text`` is a decimal number of any size, or null for null input."""
    return text.rlike(_NUMBER)


def is_timestamp(text: Column) -> Column:
    """Return whether ``text`` is a valid timestamp in YYYY-MM-DD HH:MM:SS format."""
    return text.rlike(_TIMESTAMP) & text.try_cast("date").isNotNull()


def json_number(number: Column) -> Column:
    """Normalize a numeric string of any size to JSON ('+007.' to 7) without losing precision."""
    stripped = F.regexp_replace(number, r"\A *\+?| +\z|\.(?![0-9])", "")
    with_integer_part = F.regexp_replace(stripped, r"(?<![0-9])\.", "0.")
    normalized = F.regexp_replace(with_integer_part, r"\A(-?)0+(?=[0-9])", "$1")
    return F.coalesce(plain_json_number(number), normalized)


def plain_json_number(number: Column) -> Column:
    """Return ``number`` if it is already a valid JSON number with no exponent, otherwise null."""
    return F.when(number.rlike(_PLAIN_JSON_NUMBER), number)


def json_string(text: Column) -> Column:
    """Serialize ``text`` as a quoted JSON string."""
    return F.coalesce(
        plain_json_string(text), F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    )


def plain_json_string(text: Column) -> Column:
    """Return ``text`` in quotes if it needs no JSON escaping, otherwise null."""
    quote = F.lit('"')
    return F.when(text.rlike(_PLAIN_JSON_TEXT), F.concat(quote, text, quote))
