"""Expressions that split CSV lines into fields.

Spark's CSV reader requires the same column order in all files, and pads or truncates ragged records
without reporting their field count. These loads must follow each file's own header and account for
every line, so they read lines as text and split them with these expressions.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null in the exports. These match the default NA values in pandas.
EXPORT_NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Placeholder for field delimiters when splitting a quoted line that doesn't already contain it.
_SEPARATOR = "\n"


@dataclass(frozen=True)
class Dialect:
    """A source's CSV dialect: delimiter, quote, escape and whole-field null markers.

    Inside quotes, ``escape`` escapes a quote or itself. If it equals ``quote``, quotes are doubled
    and no other character is special. Null markers must not contain commas.
    """

    delimiter: str = ","
    quote: str = '"'
    escape: str = '"'
    null_markers: tuple[str, ...] = ("",)

    def __post_init__(self) -> None:
        chars = (self.delimiter, self.quote, self.escape)
        if (
            any(len(char) != 1 or char in "\r\n" for char in chars)
            or self.delimiter in chars[1:]
        ):
            raise ValueError(
                "quote and escape must be single signs, and the delimiter another"
            )

    def split(self, line: Column) -> Column:
        """Split a line into unquoted, untrimmed fields. An unclosed quote runs to end of line.

        Unquoting field by field is several times slower than the other two paths, so it is only
        used for lines with an escape sequence.
        """
        body = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
            line
        )
        prefixed_line = F.concat(F.lit(self.delimiter), body)
        escape_start = self.escape * 2 if self.escape == self.quote else self.escape
        has_escape = line.contains(escape_start) | line.contains(_SEPARATOR)
        return (
            F.when(
                ~line.contains(self.quote),
                F.split(body, _escape_regex_char(self.delimiter)),
            )
            .when(~has_escape, self._split_and_unquote(prefixed_line))
            .otherwise(self._split_and_unescape(prefixed_line))
        )

    def has_value(self, field: Column) -> Column:
        """Return whether a field is not a null marker, or null if the field is missing."""
        return F.find_in_set(field, F.lit(",".join(self.null_markers))) == 0

    def ends_in_quotes(self, line: Column) -> Column:
        """Return whether the first line of a record ends inside a quoted field."""
        delimiter, quote, content = self._patterns()
        field_pattern = f"(?:{quote}{content}{quote}|(?!{quote}))[^{delimiter}]*+"
        return line.rlike(rf"(?s)\A(?:{field_pattern}{delimiter})*+{quote}{content}\z")

    def _patterns(self) -> tuple[str, str, str]:
        """Return regex patterns for the delimiter, the quote and the content of a quoted field.

        The quantifiers are possessive so that a field of any length is matched without recursion.
        """
        delimiter, quote, escape = map(
            _escape_regex_char, (self.delimiter, self.quote, self.escape)
        )
        escape_sequence = quote * 2 if escape == quote else f"{escape}.?"
        return delimiter, quote, f"(?:[^{quote}{escape}]++|{escape_sequence})*+"

    def _split_and_unquote(self, prefixed_line: Column) -> Column:
        """Strip quotes and replace unquoted delimiters with separators in one pass, then split."""
        delimiter, quote, _ = self._patterns()
        field_start_pattern = f"{delimiter}(?:{quote}([^{quote}]*+){quote}?)?+"
        separated = F.regexp_replace(
            prefixed_line, field_start_pattern, _SEPARATOR + "$1"
        )
        return F.split(F.substr(separated, F.lit(2)), _SEPARATOR)

    def _split_and_unescape(self, prefixed_line: Column) -> Column:
        (delimiter, quote, content), escape = self._patterns(), _escape_regex_char(
            self.escape
        )

        def unescape(raw_field: Column) -> Column:
            unquoted = F.regexp_replace(
                raw_field, rf"(?s)\A{quote}({content}){quote}?", "$1"
            )
            unescaped = F.regexp_replace(unquoted, f"{escape}([{quote}{escape}])", "$1")
            return F.when(raw_field.startswith(self.quote), unescaped).otherwise(
                raw_field
            )

        field_pattern = (
            f"(?s){delimiter}({quote}{content}[^{delimiter}]*+|[^{delimiter}]*+)"
        )
        return F.transform(
            F.regexp_extract_all(prefixed_line, F.lit(field_pattern), 1), unescape
        )


def _escape_regex_char(char: str) -> str:
    return f"\\{char}" if char in string.punctuation else char


# The sales feed escapes with a backslash; the exports double their quotes.
FEED_DIALECT = Dialect(escape="\\")
EXPORT_DIALECT = Dialect(null_markers=EXPORT_NULL_MARKERS)


def is_empty_line(line: Column) -> Column:
    """Return whether a line has only a line terminator, and so is neither header nor record."""
    return line.isin("", "\r")
