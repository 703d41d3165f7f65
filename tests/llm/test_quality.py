from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlift.llm import queries
from starlift.llm.logistic import TrainingSet, fit_calibrated, sigmoid
from starlift.llm.quality import (
    CoTrainingConfig,
    co_train,
    build_feature_views,
    drop_low_quality,
    score_quality,
)
from starlift.queries.inputs import read_table
from starlift.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_clashing_columns,
    make_corpus,
    generate_prose,
)
from tests.support import collect_rows


def make_labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


def generate_junk_text(seed):
    """Generate synthetic low-quality text."""
    return generate_prose(seed, 80).upper().replace(" ", "!! ")


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, larger_tables):
    labels = read_table(spark, larger_tables, "labels")
    is_held_out = F.col("doc_id") % 3 == 0
    docs = queries.read_documents(spark, larger_tables)
    pages = queries.read_document_pages(spark, larger_tables)
    scored = score_quality(docs, labels.where(~is_held_out), pages)
    rows = scored.join(labels.where(is_held_out), "doc_id").collect()
    assert np.mean([row.keep == row.quality for row in rows]) >= 0.97
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) <= 0.03
    assert scored.count() == docs.count()


def test_only_confident_view_produces_pseudo_labels(spark):
    docs = make_corpus(
        spark,
        [
            (i, generate_junk_text(i) if i % 2 else generate_prose(i, 80))
            for i in range(600)
        ],
    )
    labels = make_labels(spark, [(i, 1 - i % 2) for i in range(60)])
    model = co_train(
        build_feature_views(docs, labels, None, []),
        CoTrainingConfig(exchanges=2, growth=10),
    )
    assert model.pseudo_labels == (0, 40)


def test_content_view_learns_unseen_junk_from_source_pseudo_labels(spark):
    def generate_unseen_junk(seed):
        return generate_prose(seed, 80).replace(" ", " | ")

    rows = [(i, generate_junk_text(i), "farm") for i in range(60)]
    rows += [(i, generate_prose(i, 80), "press") for i in range(60, 200)]
    rows += [(i, generate_unseen_junk(i), "farm") for i in range(200, 260)] + [
        (999, generate_unseen_junk(999), "unknown")
    ]
    docs = create_local_df(spark, rows, "doc_id bigint, text string, source string")
    labels = make_labels(spark, [(i, int(i >= 60)) for i in range(120)])

    def is_kept(exchanges):
        scored = score_quality(
            docs, labels, training=CoTrainingConfig(exchanges=exchanges)
        )
        return scored.where("doc_id = 999").first().keep

    assert is_kept(0) and not is_kept(1)


def test_uninformative_view_predicts_class_prior():
    rng = np.random.default_rng(1)
    labels = (rng.random(2000) < 0.8).astype(int)
    noise = TrainingSet(rng.random((2000, 20), np.float32), labels, np.ones(2000))
    model = fit_calibrated(noise, noise.where(labels < 0), 0.1)
    assert sigmoid(model.log_odds(noise.features)) == pytest.approx(0.8, abs=0.1)


def test_training_on_capped_sample_is_independent_of_partitioning(spark, larger_tables):
    labels, docs = (
        read_table(spark, larger_tables, name) for name in ("labels", "documents")
    )
    config = CoTrainingConfig(max_labelled=100, exchanges=1)
    baseline, repartitioned = (
        score_quality(df, labels, training=config) for df in (docs, docs.repartition(5))
    )
    assert collect_rows(baseline) == collect_rows(repartitioned)


def test_handles_edge_case_rows_and_labels(spark):
    training_rows = [
        (i, generate_junk_text(i) if i % 2 else generate_prose(i, 20 * i - 1900))
        for i in range(100, 160)
    ]
    label_rows = [(i, 1 - i % 2) for i in range(100, 160)]
    labels = make_labels(
        spark,
        [*label_rows, *label_rows[:5], (None, 0), (6, None), (4, 0), (4, 1), (1, 1)],
    )
    urls = [(4, None), (5, "a"), (5, "b"), (None, "c")]
    pages = create_local_df(spark, urls, "doc_id long, url string")
    rows = [row for row in EDGE_CASE_ROWS if row[0] != -7] + [
        (5, generate_junk_text(5)),
        (None, generate_junk_text(6)),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows + training_rows))
    filtered = drop_low_quality(
        docs, labels, pages, training=CoTrainingConfig(exchanges=1)
    )
    assert filtered.dtypes == docs.dtypes
    assert collect_rows(filtered, "doc_id", "text") == Counter(
        row
        for row in rows + training_rows
        if (row[1] or "").strip() and "!!" not in row[1]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_drops_only_blank_texts_when_a_label_class_is_missing(spark, rows):
    scored = score_quality(
        with_clashing_columns(make_corpus(spark, rows)), make_labels(spark, [(4, 0)])
    )
    assert collect_rows(scored, "doc_id", "score", "keep") == Counter(
        (doc_id, None, True) if (text or "").strip() else (doc_id, 0, False)
        for doc_id, text in rows
    )
