"""Column expressions and join helpers shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlift.operators.lookup import materialize_keyed

ID = "doc_id"
TEXT = "text"
KEY = "row_key"


def text_or_empty() -> Column:
    return F.coalesce(F.col(TEXT).cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 sequences replaced so it can be decoded safely."""
    return F.make_valid_utf8(text_or_empty())


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def row_key() -> Column:
    """Return a 16-byte join key that identifies a document even if its id is null or duplicated.

    The coalesce marks the key as non-nullable. Otherwise Spark adds a null filter to inner joins,
    which prevents them from sharing a shuffle with other joins.
    """
    digest = F.unhex(F.md5(F.concat_ws(":", ID, F.xxhash64(text_or_empty()))))
    return F.coalesce(digest, F.lit(b"")).alias(KEY)


def row_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def join_on_row_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results``, which must have one row per ``row_key``, to their documents.

    The results are materialized and sized, then broadcast if small to avoid shuffling the texts.
    """
    table = materialize_keyed(results, KEY)
    right = (
        F.broadcast(table.rows) if table.fits_broadcast else table.rows.hint("merge")
    )
    return docs.join(right, KEY, how)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``row_key``, leaving the columns unchanged."""
    keyed_docs = docs.select(row_struct(), row_key())
    return join_on_row_key(
        keyed_docs, excluded.select(KEY).distinct(), "left_anti"
    ).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` reads it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def merge_spans(start: Column | str, end: Column | str) -> Column:
    """Aggregate half-open spans into sorted (start, end) structs, merging any that overlap or abut.

    Starts and ends are sorted independently. A merged span closes where the next start exceeds
    the current end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: F.coalesce(pos > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: F.coalesce(pos < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    starts = F.sort_array(F.collect_list(start)).alias("starts")
    ends = F.sort_array(F.collect_list(end)).alias("ends")
    return let(F.struct(starts, ends), merge)
