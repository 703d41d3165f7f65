"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last return the columns of
``docs`` unchanged, regardless of column names or nulls. In every stage, text is never truncated,
null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from starlift.llm import queries
from starlift.llm.decontamination import drop_contaminated
from starlift.llm.exact_dedup import drop_exact_duplicates
from starlift.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from starlift.llm.quality import drop_low_quality
from starlift.llm.simhash import drop_near_duplicates
from starlift.queries.inputs import read_table
from starlift.session import build_session, stage, staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects or whose text is null or blank.

    Duplicate rows get the same result. Rows with a null id or null metadata are scored on their
    remaining fields.
    """
    labels = read_table(spark, sf_dir, "labels")
    return drop_low_quality(docs, labels, queries.read_document_pages(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id. Null text counts as empty.

    Duplicate rows collapse to one. A null id is kept only if its text has no non-null id.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Texts without words form one group.

    Ties on id are broken by a hash. A null id is kept only if its group has no non-null id.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Rows with null text are kept.

    Only the text is checked, so duplicate rows get the same result and ids may be null or
    non-unique.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), queries.CONTAMINATION_OVERLAP
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's pieces into 1,024-token sequences. Null text yields only the end token.

    Duplicate rows and null ids are packed like any other row. ``doc_id`` is the only input column
    passed through.
    """
    return queries.packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory."""
    return _run_stages(spark, STAGES, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, target: str) -> None:
    """Like ``run``, but write the padded token ids of every sequence to a new directory."""
    capacity = queries.SEQUENCE_TOKENS
    end_id = queries.END_ID
    docs = _run_stages(spark, STAGES[:-1], sf_dir)
    packed = pack_pieces(
        split_into_pieces(docs, queries.TOKENIZER_FILE, capacity, end_id), capacity
    )
    assemble_sequences(packed, capacity, pad_id=end_id).write.parquet(target)


def _run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Callable]], sf_dir: str
) -> DataFrame:
    """Run the stages in order.

    Each staged output is released once the next is written, so at most two are stored at a time.
    """
    *upstream_stages, (_, last_stage) = stages
    docs = queries.read_documents(spark, sf_dir)
    with ExitStack() as staged_outputs:
        for _, apply_stage in upstream_stages:
            with staged_outputs.pop_all():
                docs = staged_outputs.enter_context(
                    staged(apply_stage(spark, docs, sf_dir))
                )
        return stage(last_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter a corpus and pack it into sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels, pages and benchmark"
    )
    parser.add_argument("target", help="new folder for the sequences")
    options = parser.parse_args()
    write_sequences(build_session(), options.tables, options.target)
