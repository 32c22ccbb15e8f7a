"""Score documents for quality and toxicity with co-trained classifiers (Blum and Mitchell 1998).

For each label there is one classifier for each of the two views in `quality_views`.

1. A bounded sample of the labelled documents is split into a training set and a held-out calibration set.
   Spark counts the terms in the training set and selects the most informative ones for each label.
2. In each co-training round, both classifiers score all unlabelled documents. Each classifier's most confident
   predictions, in either class, become pseudo-labels for the other, and both are refitted.
3. Each classifier is calibrated on the held-out set. The ensemble weights are learned on the same set, so a
   view that is uninformative for a label doesn't affect its score.

The corpus is never shuffled. Co-training reads a feature table of about a hundred bytes per document, and only
a bounded number of fixed-size examples are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemere.functions.names import column
from tidemere.llm.arrays import matrix_to_binary, binary_to_matrix, struct_array
from tidemere.llm.frames import (
    KEY_COLUMNS,
    unique_column_name,
    key_columns,
    checkpoint_small_step,
    checkpoint_step,
    with_struct_fields,
)
from tidemere.llm.logistic import LogisticModel, fit_logistic, sigmoid
from tidemere.llm.quality_views import (
    N_METADATA_BUCKETS,
    N_SHAPE_FEATURES,
    FeatureViews,
    build_page_view,
)
from tidemere.llm.texts import Texts, make_text_udf

LABELS = ("quality", "toxic")
VIEWS = ("content", "page")

_DEFAULT_SCORES = {"quality": 1.0, "toxic": 0.0}
_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. The limits bound how much data is collected to the driver and broadcast.

    At most `max_labelled` labelled documents are sampled, and `n_terms` terms are selected for each label. In each
    of `n_exchanges` rounds, a view pseudo-labels up to `labels_per_exchange` more documents per label and class,
    if their calibrated probability is at least `confidence`. `metadata` lists the columns that the page view reads.
    """

    metadata: Sequence[str] = ("source", "lang")
    max_labelled: int = 20_000
    n_terms: int = 256
    n_exchanges: int = 3
    labels_per_exchange: int = 200
    confidence: float = 0.95


@dataclass(frozen=True)
class LabelModel:
    """The calibrated classifiers for one label, in the order of `VIEWS`, and the ensemble that combines them."""

    terms: np.ndarray  # Indices into the vocabulary
    classifiers: tuple[LogisticModel, ...]
    combination: LogisticModel
    n_pseudo_labels: tuple[
        int, ...
    ]  # Number of pseudo-labels each classifier received from the other

    def log_odds_by_view(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        views = (content[:, self.terms], page)
        return np.column_stack(
            [
                classifier.log_odds(view)
                for classifier, view in zip(self.classifiers, views)
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """The model fitted by `train_quality_model`. Labels with no examples are omitted from `by_label`."""

    metadata: Sequence[str]
    vocabulary: np.ndarray
    by_label: dict[str, LabelModel]


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train a model on `labels` (`doc_id`, and `quality` and `toxic` as 0 or 1) and on the unlabelled documents.

    Null labels, conflicting labels for the same id, and labels with a null or unknown id are ignored. Duplicate
    rows count once. Null metadata is treated as its own category. Documents without words are excluded.
    Ties are broken by hashes and ids, so training is deterministic. Either input may be empty.
    """
    resolved_labels = _resolve_labels(labels)
    sample = checkpoint_small_step(
        resolved_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            config.max_labelled
        ),
        "label-sample",
    )
    texts = docs.select(
        "doc_id",
        *key_columns(),
        "text",
        _metadata_buckets(config.metadata).alias("buckets"),
    )
    terms = _select_informative_terms(
        texts.join(F.broadcast(sample), "doc_id").filter(~_is_held_out()),
        config.n_terms,
    )
    vocabulary = np.unique(np.concatenate(list(terms.values())))

    features = checkpoint_step(_extract_features(texts, vocabulary), "quality-features")
    labelled_df = features.join(F.broadcast(sample), "doc_id").distinct()
    examples = (
        labelled_df.withColumn("held_out", _is_held_out())
        .orderBy(*KEY_COLUMNS)
        .limit(config.max_labelled)
        .toArrow()
    )
    unlabelled_df = checkpoint_step(
        features.join(resolved_labels, "doc_id", "left").filter(_has_missing_label()),
        "unlabelled",
    )

    def fit(pseudo_labels: pa.Table | None) -> QualityModel:
        by_label = {
            label: _fit_label_model(
                label, terms[label], vocabulary, examples, pseudo_labels
            )
            for label in LABELS
            if examples[label].null_count < len(examples)
        }
        return QualityModel(tuple(config.metadata), vocabulary, by_label)

    model = fit(None)
    for round_no in range(1, config.n_exchanges + 1):
        model = fit(
            _select_pseudo_labels(
                unlabelled_df,
                model,
                round_no * config.labels_per_exchange,
                config.confidence,
            )
        )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the calibrated probabilities `quality_score` and `toxic_score` for each full text, and a `keep` flag.

    A document is kept if `quality_score` >= 0.5 and `toxic_score` <= 0.5. A text that is null or has no words
    scores 0 on both and isn't kept. For a label with no training examples, all other texts default to high
    quality or non-toxic. Rows are scored independently, so ids may be null or duplicated.
    """
    return with_struct_fields(docs, _predict_quality(model))


def drop_rejected(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the documents that `score_quality` flags as `keep`, with their columns unchanged."""
    prediction_col = unique_column_name(docs, "verdict")
    return (
        docs.withColumn(prediction_col, _predict_quality(model))
        .filter(F.col(prediction_col)["keep"])
        .drop(prediction_col)
    )


def _predict_quality(model: QualityModel) -> Column:
    def predict_batch(texts: Texts, buckets: pa.ListArray) -> pa.StructArray:
        views = FeatureViews(texts)
        content = views.content(model.vocabulary)
        page = build_page_view(views.shape(), buckets)
        scores = dict(_DEFAULT_SCORES)
        for label, label_model in model.by_label.items():
            scores[label] = sigmoid(
                label_model.combination.log_odds(
                    label_model.log_odds_by_view(content, page)
                )
            )
        quality, toxic = (scores[label] * views.has_words for label in LABELS)
        return struct_array(
            quality_score=quality,
            toxic_score=toxic,
            keep=(quality >= 0.5) & (toxic <= 0.5),
        )

    predict_udf = make_text_udf(
        "judge_quality",
        predict_batch,
        "quality_score double, toxic_score double, keep boolean",
    )
    return predict_udf("text", _metadata_buckets(model.metadata))


def _metadata_buckets(column_names: Sequence[str]) -> Column:
    buckets = (
        F.pmod(F.hash(F.lit(name), column(name)), F.lit(N_METADATA_BUCKETS))
        for name in column_names
    )
    return F.array(*buckets).cast("array<int>")


def _is_held_out() -> Column:
    """Flag held-out rows by text key, so that their duplicates can't leak into the training set."""
    return F.pmod("key_text", F.lit(_HOLDOUT_MODULUS)) == 0


def _has_missing_label() -> Column:
    return F.exists(F.array(*LABELS), lambda value: value.isNull())


def _resolve_labels(labels: DataFrame) -> DataFrame:
    def resolve_label(label: str) -> Column:
        value = (F.col(label).cast("int") != 0).cast("int")
        return F.when(F.min(value) == F.max(value), F.min(value)).alias(label)

    resolved_labels = (
        labels.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(*map(resolve_label, LABELS))
    )
    return resolved_labels.filter(F.coalesce(*LABELS).isNotNull())


def _select_informative_terms(
    labelled_df: DataFrame, n_terms: int
) -> dict[str, np.ndarray]:
    """Return, for each label, the hashes of the terms whose presence has the highest mutual information with it."""
    label_classes = [(label, value) for label in LABELS for value in (0, 1)]
    terms_udf = make_text_udf(
        "list_terms", lambda texts: FeatureViews(texts).distinct_terms(), "array<long>"
    )
    distinct_df = checkpoint_step(
        labelled_df.select("text", *LABELS).distinct(), "labelled-texts"
    )
    count_exprs = [
        F.count_if(F.col(label) == value).alias(f"{label}_{value}")
        for label, value in label_classes
    ]
    totals = distinct_df.agg(*count_exprs).first()
    occurrences = distinct_df.select(
        *LABELS, terms_udf("text").alias("terms")
    ).withColumn("term", F.explode("terms"))

    def conditional_entropy(label: str) -> Column:
        def entropy(*class_counts: Column) -> Column:
            total = class_counts[0] + class_counts[1]
            return sum(
                F.when(count > 0, count * F.log(total / count)).otherwise(0.0)
                for count in class_counts
            )

        with_term = [F.col(f"{label}_{value}") for value in (0, 1)]
        without_term = [
            totals[f"{label}_{value}"] - count for value, count in enumerate(with_term)
        ]
        return F.struct(
            F.lit(label).alias("label"),
            (entropy(*with_term) + entropy(*without_term)).alias("entropy_left"),
        )

    term_counts = (
        occurrences.groupBy("term")
        .agg(F.count("*").alias("n_texts"), *count_exprs)
        .filter(F.col("n_texts") > 1)
    )
    term_scores = term_counts.select(
        "term", F.inline(F.array(*map(conditional_entropy, LABELS)))
    )
    top_terms = _top_n_per_group(
        term_scores, ["label"], ["entropy_left", "term"], n_terms
    ).toArrow()
    term_hashes = (
        top_terms.filter(pc.field("label") == label)["term"].to_numpy()
        for label in LABELS
    )
    return {
        label: np.sort(hashes.view(np.uint64))
        for label, hashes in zip(LABELS, term_hashes)
    }


def _top_n_per_group(
    df: DataFrame, group_cols: list[str], order_cols: list[str | Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each of a few groups. For `n` up to 1,000, Spark prefilters them in each task."""
    ranked_df = df.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
    )
    return ranked_df.filter(F.col("place") <= n)


def _extract_features(texts: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    def extract_batch(batch: Texts) -> pa.StructArray:
        views = FeatureViews(batch)
        bits = np.packbits(
            np.pad(views.content(vocabulary), ((0, 0), (0, 1))), axis=1
        )  # Pad so an empty vocabulary yields a byte
        return struct_array(
            has_words=views.has_words,
            content=matrix_to_binary(bits),
            shape=matrix_to_binary(views.shape()),
        )

    views_col = make_text_udf(
        "describe_views",
        extract_batch,
        "has_words boolean, content binary, shape binary",
    )("text")
    docs_with_words = texts.withColumn("views", views_col).filter("views.has_words")
    return docs_with_words.select(
        "doc_id", *KEY_COLUMNS, "buckets", "views.content", "views.shape"
    )


def _build_view_matrices(
    features: pa.Table, n_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the content and page feature matrices from the output of `_extract_features`."""
    content = np.unpackbits(
        binary_to_matrix(features["content"], np.uint8, n_terms // 8 + 1),
        axis=1,
        count=n_terms,
    )
    shape = binary_to_matrix(features["shape"], np.float32, N_SHAPE_FEATURES)
    return content, build_page_view(shape, features["buckets"].combine_chunks())


def _fit_label_model(
    label: str,
    term_hashes: np.ndarray,
    vocabulary: np.ndarray,
    examples: pa.Table,
    pseudo_labels: pa.Table | None,
) -> LabelModel:
    term_indices = np.searchsorted(vocabulary, term_hashes)

    def get_view_features(view: int, table: pa.Table) -> np.ndarray:
        content, page = _build_view_matrices(table, len(vocabulary))
        return (content[:, term_indices], page)[view]

    examples = examples.filter(pc.field(label).is_valid())
    targets = examples[label].to_numpy()
    held_out = examples["held_out"].to_numpy()
    classifiers = []
    held_out_log_odds = []
    n_pseudo_labels = []
    for view in range(len(VIEWS)):
        features = get_view_features(view, examples)
        x_train = features[~held_out]
        y_train = targets[~held_out]
        if pseudo_labels is not None:
            pseudo_examples = pseudo_labels.filter(
                (pc.field("label") == label) & (pc.field("teacher") != view)
            )
            x_train = np.vstack([x_train, get_view_features(view, pseudo_examples)])
            y_train = np.append(y_train, pseudo_examples["value"].to_numpy())
        base_model = fit_logistic(x_train, y_train)
        calibrator = fit_logistic(
            base_model.log_odds(features[held_out])[:, None],
            targets[held_out],
            prior_weight=1.0,
        )
        slope = calibrator.weights[0]
        classifiers.append(
            LogisticModel(
                slope * base_model.weights,
                slope * base_model.intercept + calibrator.intercept,
            )
        )
        held_out_log_odds.append(classifiers[-1].log_odds(features[held_out]))
        n_pseudo_labels.append(len(y_train) - int((~held_out).sum()))
    ensemble = fit_logistic(
        np.column_stack(held_out_log_odds),
        targets[held_out],
        prior_weight=1 / len(VIEWS),
    )
    return LabelModel(
        term_indices, tuple(classifiers), ensemble, tuple(n_pseudo_labels)
    )


def _select_pseudo_labels(
    unlabelled_df: DataFrame, model: QualityModel, n: int, min_confidence: float
) -> pa.Table:
    """Collect the features of the `n` most confident predictions per `label`, view (`teacher`) and class (`value`)."""
    min_log_odds = math.log(min_confidence / (1 - min_confidence))
    passthrough_cols = [*KEY_COLUMNS, "buckets", "content", "shape"]

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = _build_view_matrices(pa.table(batch), len(model.vocabulary))
            for label, label_model in model.by_label.items():
                log_odds = label_model.log_odds_by_view(*views)
                is_unlabelled = batch[label].is_null().to_numpy(zero_copy_only=False)
                for teacher, value in np.ndindex(len(VIEWS), 2):
                    class_log_odds = (2 * value - 1) * log_odds[:, teacher]
                    order = np.lexsort(
                        (
                            *(batch[name].to_numpy() for name in reversed(KEY_COLUMNS)),
                            -class_log_odds,
                        )
                    )
                    indices = order[
                        (is_unlabelled & (class_log_odds >= min_log_odds))[order]
                    ][:n]
                    candidates = {
                        name: batch[name].take(indices) for name in passthrough_cols
                    }
                    for name, constant in (
                        ("label", label),
                        ("teacher", teacher),
                        ("value", value),
                    ):
                        candidates[name] = pa.repeat(constant, len(indices))
                    yield pa.RecordBatch.from_pydict(
                        {**candidates, "sureness": class_log_odds[indices]}
                    )

    schema = f"{unlabelled_df.select(passthrough_cols).schema.toDDL()}, label string, teacher long, value long, sureness double"
    group_cols = ["label", "teacher", "value"]
    pseudo_labels = _top_n_per_group(
        unlabelled_df.mapInArrow(select_candidates, schema),
        group_cols,
        [F.desc("sureness"), *KEY_COLUMNS],
        n,
    ).toArrow()
    return pseudo_labels.sort_by(
        [(name, "ascending") for name in (*group_cols, "place")]
    )
