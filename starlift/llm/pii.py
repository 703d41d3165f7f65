"""Format-preserving pseudonymization of PII using only native Spark expressions."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlift.llm.documents import ID, TEXT, let
from starlift.llm.feistel import permute
from starlift.llm.pii_formats import STANDARD_FORMATS, PiiFormat, interleave


def pseudonymize(
    docs: DataFrame,
    secret: str,
    formats: Sequence[PiiFormat] = STANDARD_FORMATS,
    restore: bool = False,
) -> DataFrame:
    """Replace PII with pseudonyms, returning ``doc_id``, ``text``, ``n_pii`` and ``pseudonyms``.

    Card, account, phone and social security numbers, email, IP and MAC addresses and dates are
    validated, then permuted among the valid values of their format, keyed by ``secret``. The
    mapping is one-to-one and deterministic across documents and runs. Values that fail validation,
    such as 30 February, are left unchanged. Set ``restore`` to reverse the mapping with the same
    secret. No shuffle or lookup table is needed.

    Supported date formats are 2024-12-31, 2024/12/31, 31.12.2024, 31 December 2024, Dec 31, 2024
    and 12/31/2024; ``DAY_FIRST_FORMATS`` replaces the last with 31/12/2024. Separators and lengths
    are preserved, except in dates with a month name: those restore to the same date, but may lose
    a leading zero or have an abbreviated month expanded.

    Null and empty texts are unchanged, and long texts are scanned in full. Each input row yields
    one output row, regardless of id, and other columns are ignored. Query plans contain a key
    derived from the secret, so treat event logs as being as sensitive as the secret itself.
    """
    result = pseudonymize_column(F.col(TEXT).cast("string"), secret, formats, restore)
    return docs.select(ID, F.inline_outer(F.array(result)))


def pseudonymize_column(
    text: Column,
    secret: str,
    formats: Sequence[PiiFormat] = STANDARD_FORMATS,
    restore: bool = False,
) -> Column:
    """Return the three ``pseudonymize`` outputs as a struct, for a batch or streaming text column."""
    if not secret or not formats:
        raise ValueError("a secret and at least one format are needed")
    key = hashlib.sha256(secret.encode()).hexdigest()
    # A match must not be adjacent to a word character, except for the T in an ISO 8601 timestamp.
    pattern = (
        rf"(?<!\w)(?:{'|'.join(fmt.pattern for fmt in formats)})(?:(?!\w)|(?=T\d\d:))"
    )

    def build_result(replacements: Column) -> Column:
        pseudonyms = F.filter(replacements, lambda x: F.isnotnull(x["kind"]))
        new_text = interleave(F.split(text, pattern), replacements["value"])
        return F.struct(
            F.when(F.size(pseudonyms) > 0, new_text).otherwise(text).alias(TEXT),
            F.size(pseudonyms).cast("bigint").alias("n_pii"),
            pseudonyms.alias("pseudonyms"),
        )

    matches = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)
    replacements = F.transform(
        matches, lambda value: _pseudonymize_match(value, formats, key, restore)
    )
    return let(replacements, build_result)


def _pseudonymize_match(
    value: Column, formats: Sequence[PiiFormat], key: str, inverse: bool
) -> Column:
    """Return a match's ``kind`` and new ``value``, or a null kind and the original if invalid."""
    format_idx = F.lit(None)
    for index, fmt in reversed(list(enumerate(formats))):
        index_if_valid = F.when(fmt.is_valid(value), index)
        format_idx = F.when(
            value.rlike(f"^(?:{fmt.pattern})$"), index_if_valid
        ).otherwise(format_idx)

    def build_replacement(format_idx: Column) -> Column:
        def dispatch(get_expr: Callable[[PiiFormat], Column]) -> Column:
            return F.coalesce(
                *(
                    F.when(format_idx == i, get_expr(fmt))
                    for i, fmt in enumerate(formats)
                )
            )

        kind = dispatch(lambda fmt: F.lit(fmt.kind))
        digits = dispatch(lambda fmt: fmt.digits(value))
        permuted = let(
            dispatch(lambda fmt: fmt.radices(value)),
            lambda radices: permute(
                digits, radices, F.concat(F.lit(key), kind), inverse
            ),
        )
        formatted = let(
            permuted,
            lambda new_digits: dispatch(lambda fmt: fmt.write(value, new_digits)),
        )
        return F.struct(kind.alias("kind"), F.coalesce(formatted, value).alias("value"))

    return let(format_idx, build_replacement)
