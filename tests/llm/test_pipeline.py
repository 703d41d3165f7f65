import zlib
from collections import Counter

import pytest

import corpus_pipeline
from starlift.llm import queries
from starlift.session import stage
from starlift.sources import filesystem
from tests.llm import test_decontamination, test_simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_clashing_columns,
    make_corpus,
    read_document_texts,
)
from tests.llm.test_packing import expected_pieces, validate_and_count_sequences
from tests.support import collect_rows, read_table_rows


def run_stages(spark, docs, data_dir):
    """Run all stages and return the (doc_id, text) rows after each filter and the packed pieces."""
    *filters, (_, pack) = corpus_pipeline.STAGES
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, apply_stage in filters:
        docs = stage(apply_stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(list(collect_rows(docs, "doc_id", "text").elements()))
    return stage_outputs, pack(spark, docs, data_dir).collect()


def test_each_stage_processes_previous_stage_output(spark, larger_tables):
    longest = max(
        (text for _, text in read_document_texts(larger_tables)),
        key=lambda t: t.count(". "),
    )
    near_duplicates = make_corpus(
        spark, [(-i, f"{longest} Ending {i}.") for i in (1, 2, 3)]
    )
    docs = queries.read_documents(spark, larger_tables).unionByName(
        near_duplicates, True
    )
    (high_quality, exact_deduped, near_deduped, decontaminated), packed = run_stages(
        spark, docs, larger_tables
    )
    assert (
        docs.count()
        > len(high_quality)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )

    labels = read_table_rows(larger_tables, "labels")
    assert sum(
        (row.doc_id in dict(high_quality)) == row.quality for row in labels
    ) > 0.98 * len(labels)
    assert set(exact_deduped) == {
        (i, text) for text, i in {t: i for i, t in sorted(high_quality)}.items()
    }
    assert dict(near_deduped).keys() == {
        min_id for _, _, min_id, _ in test_simhash.brute_force_clusters(exact_deduped)
    }
    hits = test_decontamination.brute_force_hits(
        near_deduped, read_table_rows(larger_tables, "benchmark"), 10
    )
    assert dict(decontaminated).keys() == {
        doc_id for doc_id, _, hit, _ in hits if not hit
    }
    assert Counter(row[:5] for row in packed) == Counter(
        expected_pieces(decontaminated, 1024)
    )
    assert validate_and_count_sequences(packed, 1024) > 0


def test_run_applies_all_stages_and_checksums_match_written_ids(
    spark, sample_tables, tmp_path
):
    _, packed = run_stages(
        spark, queries.read_documents(spark, sample_tables), sample_tables
    )
    assert collect_rows(corpus_pipeline.run(spark, sample_tables)) == Counter(
        map(tuple, packed)
    )

    corpus_pipeline.write_sequences(
        spark, sample_tables, output_path := str(tmp_path / "sequences")
    )
    ids_by_sequence = dict(
        spark.read.parquet(output_path).select("sequence_id", "ids").collect()
    )
    for piece in packed:
        written_ids = ids_by_sequence[piece.sequence_id][4 * piece.offset :][
            : 4 * piece.length
        ]
        assert zlib.crc32(written_ids) == piece.ids_crc32


def test_run_retains_only_the_staged_output_needed_by_next_stage(
    spark, sample_tables, monkeypatch
):
    input_paths, staged_counts = [], []

    def count_staged_outputs():
        return sum(filesystem.exists(spark, path) for path in input_paths[1:])

    def passthrough(spark, docs, data_dir):
        input_paths.append(docs.inputFiles()[0])
        staged_counts.append(count_staged_outputs())
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("pass_on", passthrough)] * 4)
    result = corpus_pipeline.run(spark, sample_tables)
    assert staged_counts == [0, 1, 1, 1] and count_staged_outputs() == 0
    assert collect_rows(result, "doc_id", "text") == Counter(
        read_document_texts(sample_tables)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_all_stages_handle_edge_case_rows(spark, sample_tables, rows):
    (*_, decontaminated), packed = run_stages(
        spark, with_clashing_columns(make_corpus(spark, rows)), sample_tables
    )
    expected_ids = [4, 5, 6, None, -7, 2**62] if rows else []
    assert Counter(doc_id for doc_id, _ in decontaminated) == Counter(expected_ids)
    assert Counter(row[:5] for row in packed) == Counter(
        expected_pieces(decontaminated, 1024)
    )
