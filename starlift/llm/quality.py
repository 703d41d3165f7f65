"""A document quality classifier, co-trained on text content and page metadata.

See Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training" (1998). Each view has
its own classifier. In each round, both score all unlabelled documents, and the most confident
predictions of one become pseudo-labels for the other. The calibrated views are then combined
as independent evidence.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlift.llm.batches import map_texts
from starlift.llm.documents import ID, KEY, row_key, text_or_empty, exclude_documents
from starlift.llm.logistic import FOLDS, TrainingSet, LinearModel, fit_calibrated
from starlift.llm.quality_views import (
    content_view,
    metadata_view,
    build_feature_matrices,
)
from starlift.session import stage

VIEWS = ("content", "metadata")

# The dense content view needs little regularization; per-host and per-source features need more.
_PENALTIES = (0.03, 3.0)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings, which also bound driver memory usage.

    The classifiers are fitted on at most ``max_labelled`` labelled documents, sampled by hash.
    In each of the ``exchanges`` rounds, a view pseudo-labels up to ``growth`` more documents per
    class, each with a predicted probability of at least ``confidence``. Per class, the total
    pseudo-label weight is capped at ``guess_share`` times the weight of the true labels.
    """

    max_labelled: int = 10_000
    exchanges: int = 3
    growth: int = 200
    confidence: float = 0.9
    guess_share: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """One calibrated classifier per view, with the number of pseudo-labels each was trained on."""

    views: tuple[LinearModel, LinearModel]
    prior_log_odds: float
    pseudo_labels: tuple[int, int] = (0, 0)

    def log_odds(self) -> Column:
        """Return each view's log odds of high quality, for the output of ``build_feature_views``."""

        def predict_log_odds(content: pa.Array, metadata: pa.Array) -> pa.Array:
            matrices = build_feature_matrices(content, metadata)
            logits = np.column_stack(
                list(map(LinearModel.log_odds, self.views, matrices))
            )
            return pa.ListArray.from_arrays(
                np.arange(0, logits.size + 1, len(VIEWS)), logits.ravel()
            )

        return F.arrow_udf(predict_log_odds, "array<double>")(*VIEWS)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    pages: DataFrame | None = None,
    metadata_cols: Sequence[str] = ("source", "lang"),
    training: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Score the quality of each document.

    Returns ``doc_id``, ``content_score``, ``metadata_score``, ``score`` and ``keep``.

    ``labels`` maps ``doc_id`` to a ``quality`` of 0 or 1, and ``pages`` maps it to a ``url``.
    Both may cover only a few documents. The metadata view uses the URL and any ``metadata_cols``
    present in ``docs``. A document is kept if its combined score is at least ``threshold``.

    Null, empty or blank text scores 0, and long texts are read in full. Null metadata is skipped.
    Null ids match no label or page, and null or conflicting labels are ignored. If a document has
    several URLs, the lexicographically smallest is used. If either class has fewer than four
    labelled texts, no model is trained: texts get null scores and are kept. Each input row yields
    one output row, and other columns are ignored.
    """
    return _train_and_score(
        build_feature_views(docs, labels, pages, metadata_cols), training, threshold
    ).drop(KEY)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    pages: DataFrame | None = None,
    metadata_cols: Sequence[str] = ("source", "lang"),
    training: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` keeps, leaving columns unchanged."""
    scored_df = _train_and_score(
        build_feature_views(docs, labels, pages, metadata_cols), training, threshold
    )
    return exclude_documents(docs, scored_df.where(~F.col("keep")))


def build_feature_views(
    docs: DataFrame,
    labels: DataFrame,
    pages: DataFrame | None,
    metadata_cols: Sequence[str],
) -> DataFrame:
    """Materialize both feature views and the ``label`` per document, so text is read only once."""
    fields = [
        F.col(name).cast("string") for name in metadata_cols if name in docs.columns
    ]
    df = docs.select(
        ID,
        row_key(),
        text_or_empty().rlike(r"\S").alias("has_words"),
        map_texts(docs.sparkSession, text_or_empty(), content_view, "binary").alias(
            "content"
        ),
        F.array(*fields).cast("array<string>").alias("fields"),
    )
    valid_labels = labels.select(ID, F.col("quality").try_cast("int")).where(
        "quality IN (0, 1)"
    )
    consensus_label = F.when(
        F.min("quality") == F.max("quality"), F.min("quality")
    ).alias("label")
    df = df.join(valid_labels.groupBy(ID).agg(consensus_label), ID, "left")
    url = F.lit(None).cast("string")
    if pages is not None:
        df = df.join(pages.groupBy(ID).agg(F.min("url").alias("url")), ID, "left")
        url = F.col("url")
    metadata_features = metadata_view(
        [F.col("fields")[i] for i in range(len(fields))], url
    )
    return stage(
        df.select(
            ID,
            KEY,
            "has_words",
            "content",
            metadata_features.alias("metadata"),
            "label",
        )
    )


def co_train(
    features_df: DataFrame, training: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel | None:
    """Train on the output of ``build_feature_views``. Return None if a class has too few labels."""
    features_df = features_df.where("has_words")
    sample = _sample(features_df.where(F.isnotnull("label")), training.max_labelled)
    labelled_sets = _build_training_sets(sample, np.ones(len(sample)))
    class_sizes = np.bincount(labelled_sets[0].labels, minlength=2)
    if class_sizes.min() < FOLDS:
        return None

    def fit_model(pseudo_labelled: pa.Table) -> QualityModel:
        classifiers, counts = [], []
        for view_idx, penalty in enumerate(_PENALTIES):
            examples = pseudo_labelled.filter(
                pseudo_labelled["teacher"].to_numpy() != view_idx
            )
            pseudo_labels = examples["label"].to_numpy()
            max_weights = (
                training.guess_share
                * class_sizes[pseudo_labels]
                / np.bincount(pseudo_labels)[pseudo_labels]
            )
            pseudo_labelled_set = _build_training_sets(
                examples, np.minimum(max_weights, 1)
            )[view_idx]
            classifiers.append(
                fit_calibrated(labelled_sets[view_idx], pseudo_labelled_set, penalty)
            )
            counts.append(len(examples))
        prior = math.log(class_sizes[1] / class_sizes[0])
        return QualityModel(tuple(classifiers), prior, tuple(counts))

    model = fit_model(
        sample.slice(0, 0).append_column("teacher", pa.array([], pa.int32()))
    )
    unlabelled_df = features_df.where(F.isnull("label")).select(KEY, *VIEWS)
    for round_num in range(1, training.exchanges + 1):
        model = fit_model(
            _select_pseudo_labels(
                unlabelled_df, model, training, round_num * training.growth
            )
        )
    return model


def _train_and_score(
    features_df: DataFrame, training: CoTrainingConfig, threshold: float
) -> DataFrame:
    model = co_train(features_df, training)
    log_odds = model.log_odds() if model else F.lit(None).cast("array<double>")
    content_logit = F.col("log_odds")[0]
    metadata_logit = F.col("log_odds")[1]
    combined_logit = (
        content_logit + metadata_logit - (model.prior_log_odds if model else 0)
    )
    score = F.when(F.col("has_words"), _sigmoid(combined_logit)).otherwise(0.0)
    return features_df.withColumn("log_odds", log_odds).select(
        ID,
        KEY,
        _sigmoid(content_logit).alias("content_score"),
        _sigmoid(metadata_logit).alias("metadata_score"),
        score.alias("score"),
        F.coalesce(score >= threshold, F.lit(True)).alias("keep"),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _sample(labelled_df: DataFrame, size: int) -> pa.Table:
    """Collect the ``size`` rows with the smallest keys.

    Keys are hashes, so a range filter can discard most other rows before the sort.
    """
    fraction = (2 * size + 100) / max(labelled_df.count(), 1)
    if fraction < 1:
        labelled_df = labelled_df.where(
            F.col(KEY) < F.lit(int(fraction * 2**64).to_bytes(8, "big"))
        )
    return (
        labelled_df.orderBy(KEY, "metadata")
        .limit(size)
        .select(*VIEWS, "label")
        .toArrow()
    )


def _build_training_sets(examples: pa.Table, weights: np.ndarray) -> list[TrainingSet]:
    matrices = build_feature_matrices(
        *(examples[view].combine_chunks() for view in VIEWS)
    )
    return [
        TrainingSet(matrix, examples["label"].to_numpy(), weights)
        for matrix in matrices
    ]


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    model: QualityModel,
    training: CoTrainingConfig,
    count: int,
) -> pa.Table:
    """Select up to ``count`` high-confidence documents per ``teacher`` view and ``label``.

    Documents are hashed into ``count`` buckets, and the most confident prediction in each is
    selected. Partial aggregation reduces each task's rows to these before the shuffle.
    """
    predictions = F.posexplode_outer(model.log_odds()).alias("teacher", "log_odds")
    margin = F.abs("log_odds")
    candidates_df = unlabelled_df.select("*", predictions)
    candidates_df = candidates_df.where(
        margin >= math.log(training.confidence / (1 - training.confidence))
    )
    label = (F.col("log_odds") > 0).cast("int")
    bucket = F.pmod(F.hash(KEY), count)
    grouped = candidates_df.groupBy(
        "teacher", label.alias("label"), bucket.alias("part")
    )
    most_confident_df = grouped.agg(
        F.max_by(F.struct(*VIEWS), F.struct(margin, KEY)).alias("views")
    )
    selected = most_confident_df.select("teacher", "label", "part", "views.*").toArrow()
    return selected.sort_by(
        [(name, "ascending") for name in ("teacher", "label", "part")]
    )
