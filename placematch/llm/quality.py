"""Semi-supervised document classification by co-training (Blum and Mitchell, 1998).

Each label has two logistic classifiers: one uses content features and the other only page metadata
(see ``document_views``). Both are first fitted on the labelled documents. In every round, each one
scores *all* remaining documents, and its confident predictions become pseudo-labels for the other
view; tasks return only summed gradients and curvatures. Held-out labels are used to calibrate each
view, so that an uninformative view is never confident, and to weight the two in the final score.

Only the bounded labelled sample has its text shuffled or its features collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, struct, when, xxhash64

from placematch.llm.arrays import lists_to_matrix, matrix_to_lists
from placematch.llm.character_grams import telling_grams
from placematch.llm.document_views import (
    NUMERIC_FEATURE_COUNTS,
    VIEWS,
    LabelIndicators,
    extract_features,
    row_key,
    isolate_document_columns,
)
from placematch.llm.frames import with_block_columns, join_on_keys, map_blocks
from placematch.llm.lexicons import telling_stems
from placematch.session import run_in_parallel, materialize, create_literal_df

# Maps each label column to the value a document must have to be kept.
DESIRED_LABEL_VALUES = {"quality": 1, "toxic": 0}

_FEATURE_SCHEMA = "doc_id bigint, key struct<id: bigint, page: bigint>, content array<float>, page array<float>"
_KNOT_QUANTILES = (0.1, 0.5, 0.9, 0.97)
_HOLDOUT_CONDITION = "pmod(xxhash64(doc_id, 'calibration'), 4) = 0"
_L2_PENALTY = 0.3
_FIT_STEPS = 100
_STEPS_PER_ROUND = 2
# Caps the total weight of the pseudo-labels, as a fraction of the weight of the true labels.
_PSEUDO_LABEL_SHARE = 0.5


@dataclass(frozen=True)
class ViewClassifier:
    """Logistic model of one view, with linear splines at ``knots`` and Platt calibration."""

    knots: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    calibration: np.ndarray | None = None

    def design(self, features: np.ndarray) -> np.ndarray:
        numeric, indicators = np.hsplit(features.astype(float), [len(self.scale)])
        offsets = [(numeric - knot) / self.scale for knot in self.knots]
        return _with_intercept(offsets[0], *np.maximum(offsets, 0), indicators)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return _with_intercept(self.design(features) @ self.weights) @ self.calibration


@dataclass(frozen=True)
class LabelModel:
    """Per-view classifiers for one label, and the weights that combine their log odds."""

    views: dict[str, ViewClassifier]
    blend: np.ndarray | None = None

    def evidence(self, features: Mapping[str, np.ndarray]) -> np.ndarray:
        return _with_intercept(
            *(self.views[view].log_odds(features[view]) for view in VIEWS)
        )


@dataclass(frozen=True)
class QualityModel:
    """Co-trained classifiers. ``models`` holds only the labels that could be fitted. ``exchanged``
    holds, per round, the number of pseudo-labels that each (label, view) received."""

    wanted: dict[str, int]
    cues: tuple[LabelIndicators, ...]
    models: dict[str, LabelModel]
    exchanged: tuple[dict[tuple[str, str], int], ...] = ()

    @property
    def score_columns(self) -> list[str]:
        return [name for label in self.wanted for name in _score_column_names(label)]

    @property
    def verdict_schema(self) -> str:
        return ", ".join(
            ["keep boolean", *(f"{name} double" for name in self.score_columns)]
        )

    def verdicts(self, features: Mapping[str, np.ndarray]) -> dict:
        """Predict the ``verdict_schema`` columns from a batch of per-view features."""
        keep = np.ones(len(features["page"]), bool)
        scores = dict.fromkeys(self.score_columns, pa.nulls(len(keep), pa.float64()))
        for label, label_model in self.models.items():
            view_logits = label_model.evidence(features)
            logits = view_logits @ label_model.blend
            keep &= logits >= 0 if self.wanted[label] else logits <= 0
            scores.update(
                zip(
                    _score_column_names(label),
                    map(_sigmoid, (logits, *view_logits.T[1:])),
                )
            )
        return {"keep": keep, **scores}


@dataclass(frozen=True)
class FittedCorpus:
    """A fitted model together with the materialized features of its training corpus.

    The corpus is classified from these features, which avoids extracting them a second time.
    """

    docs: DataFrame
    described: DataFrame
    model: QualityModel

    def verdicts(self) -> DataFrame:
        """Return each row's ``doc_id`` and the columns that ``classify_documents`` adds."""
        return self._judged("doc_id")

    def kept(self) -> DataFrame:
        """Return the rows that ``drop_rejected`` would keep."""
        rows, restore = isolate_document_columns(self.docs)
        rejected_keys = materialize(
            self._judged("key").filter("NOT keep").select("key").distinct()
        )
        keyed_df = rows.withColumn("key", row_key(rows))
        return restore(join_on_keys(keyed_df, rejected_keys, "left_anti").drop("key"))

    def _judged(self, id_col: str) -> DataFrame:
        model = self.model

        def classify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                predictions = model.verdicts(
                    {view: lists_to_matrix(batch[view]) for view in VIEWS}
                )
                yield pa.record_batch({id_col: batch[id_col], **predictions})

        features_df = self.described.select(id_col, *VIEWS)
        return features_df.mapInArrow(
            classify_batches,
            f"{id_col} {features_df.dtypes[0][1]}, {model.verdict_schema}",
        )


def fit_corpus(
    docs: DataFrame,
    labels: DataFrame,
    wanted: Mapping[str, int] = DESIRED_LABEL_VALUES,
    rounds: int = 2,
    confidence: float = 0.98,
    max_labelled: int = 20_000,
    max_labelled_bytes: int = 64 << 20,
) -> FittedCorpus:
    """Fit classifiers for the binary ``labels`` columns named in ``wanted``, joined on ``doc_id``.

    At most ``max_labelled`` labelled documents are sampled by hash; all other rows form the
    unlabelled pool. Stems and n-grams are selected from as many whole labelled texts as fit in
    ``max_labelled_bytes``. These two limits bound all data collected to the driver.

    A view emits a pseudo-label when its calibrated probability reaches ``confidence``. Null labels
    are ignored, and duplicates are resolved by majority vote (ties count as unlabelled). A label
    without examples of both classes is not fitted and rejects no documents.
    """
    rows = isolate_document_columns(docs)[0]
    rows = rows.drop(*(name for name in rows.columns if name.startswith("_")))
    label_cols = {label: f"label_{i}" for i, label in enumerate(wanted)}
    sample = broadcast(materialize(_labelled_sample(labels, label_cols, max_labelled)))
    texts = rows.select("doc_id", "text").join(sample.filter("NOT held_out"), "doc_id")
    texts = texts.groupBy(*sample.columns).agg(F.min("text").alias("text"))
    # Deduplicate, or copies of one flagged text would make all of its words look predictive.
    texts = _sample_within_byte_budget(
        materialize(texts.drop("doc_id").distinct()), max_labelled_bytes
    )
    indicators = _fit_cues(
        texts, [f"{label_cols[label]} != {value}" for label, value in wanted.items()]
    )

    def featurize_block(block: pa.RecordBatch) -> dict:
        views = {
            view: matrix_to_lists(values)
            for view, values in extract_features(block, indicators).items()
        }
        return {"doc_id": block["doc_id"], "key": block["key"], **views}

    features_df = materialize(
        map_blocks(
            rows.withColumn("key", row_key(rows)), featurize_block, _FEATURE_SCHEMA
        )
    )
    grouped_by_id = features_df.join(sample, "doc_id").groupBy(*sample.columns)
    labelled = grouped_by_id.agg(F.min(struct(*VIEWS)).alias("both")).select(
        *sample.columns, "both.*"
    )
    labelled = labelled.toArrow().sort_by("doc_id")
    examples = {
        label: LabelledExamples(labelled, column)
        for label, column in label_cols.items()
    }
    examples = {
        label: dataset
        for label, dataset in examples.items()
        if dataset.has_both_classes()
    }
    models = {label: dataset.first_model() for label, dataset in examples.items()}

    unlabelled_df = features_df.join(sample, "doc_id", "left_anti").select(*VIEWS)
    pseudo_label_counts = []
    pseudo_weight = min(
        1, _PSEUDO_LABEL_SHARE * labelled.num_rows / max(unlabelled_df.count(), 1)
    )
    for _ in range(rounds if models else 0):
        models, round_counts = _run_cotraining_round(
            unlabelled_df, examples, models, confidence, pseudo_weight
        )
        pseudo_label_counts.append(round_counts)
    return FittedCorpus(
        docs,
        features_df,
        QualityModel(dict(wanted), indicators, models, tuple(pseudo_label_counts)),
    )


def co_train(docs: DataFrame, labels: DataFrame, *args, **kwargs) -> QualityModel:
    """Run ``fit_corpus`` and return only the model, for classifying other documents."""
    return fit_corpus(docs, labels, *args, **kwargs).model


def classify_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``keep`` and, for each label, ``<label>_score`` and ``<label>_<view>_score``.

    Scores are calibrated probabilities that the label is 1, or null if the label was not fitted. A
    document is kept unless the undesired value is the more likely one for some label. ``lang``,
    ``source`` and ``n_chars`` are optional, nullable input columns.
    """
    rows, restore = isolate_document_columns(docs)

    def classify_block(block: pa.RecordBatch) -> dict:
        return model.verdicts(extract_features(block, model.cues))

    return restore(with_block_columns(rows, classify_block, model.verdict_schema))


def drop_rejected(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that ``classify_documents`` marks as ``keep``, unchanged."""
    rows, restore = isolate_document_columns(docs)
    return restore(classify_documents(rows, model).filter("keep").select(*rows.columns))


def _score_column_names(label: str) -> list[str]:
    return [f"{label}_score", *(f"{label}_{view}_score" for view in VIEWS)]


def _sample_within_byte_budget(texts: DataFrame, byte_budget: int) -> DataFrame:
    """Greedily select rows in hash order within ``byte_budget``. The row count must be bounded."""
    hashed_df = texts.withColumn("lot", xxhash64(*texts.columns))
    sizes = (
        hashed_df.groupBy("lot").agg(expr("sum(nvl(octet_length(text), 0))")).collect()
    )
    excluded = []
    for row_hash, size in sorted(sizes):
        if size > byte_budget:
            excluded.append((row_hash,))
        else:
            byte_budget -= size
    if not excluded:
        return texts
    excluded = broadcast(create_literal_df(texts.sparkSession, excluded, "lot bigint"))
    return hashed_df.join(excluded, "lot", "left_anti").drop("lot")


def _fit_cues(texts: DataFrame, flag_exprs: list[str]) -> tuple[LabelIndicators, ...]:
    flagged_dfs = (
        texts.selectExpr("text", f"{flag_expr} AS flagged") for flag_expr in flag_exprs
    )
    jobs = (
        partial(fit, df.dropna(subset="flagged"))
        for df in flagged_dfs
        for fit in (telling_stems, telling_grams)
    )
    results = run_in_parallel(texts.sparkSession, *jobs)
    return tuple(map(LabelIndicators, results[0::2], results[1::2]))


def _labelled_sample(
    labels: DataFrame, label_cols: dict[str, str], max_rows: int
) -> DataFrame:
    def majority_vote(label: str):
        positive_rate = avg((col(label).cast("double") > 0).cast("int"))
        return when(positive_rate != 0.5, F.round(positive_rate)).alias(
            label_cols[label]
        )

    voted_df = labels.groupBy(expr("bigint(doc_id) AS doc_id")).agg(
        *map(majority_vote, label_cols)
    )
    valid_df = voted_df.dropna(subset=["doc_id"]).dropna(
        how="all", subset=list(label_cols.values())
    )
    sample = valid_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    return sample.withColumn("held_out", expr(_HOLDOUT_CONDITION))


class LabelledExamples:
    """Sampled documents with a value for one label, split into training and calibration sets."""

    def __init__(self, table: pa.Table, label_col: str):
        table = table.filter(table[label_col].is_valid())
        held_out = table["held_out"].to_numpy()
        y_true = table[label_col].to_numpy()
        self.truth = y_true[~held_out]
        self.held_out_truth = y_true[held_out]
        self.views = {view: lists_to_matrix(table[view])[~held_out] for view in VIEWS}
        self.held_out_views = {
            view: lists_to_matrix(table[view])[held_out] for view in VIEWS
        }

    def has_both_classes(self) -> bool:
        return 0 < self.truth.sum() < len(self.truth)

    def first_model(self) -> LabelModel:
        classifiers = {}
        for view, features in self.views.items():
            numeric = features[:, : NUMERIC_FEATURE_COUNTS[view]].astype(float)
            knots = np.quantile(numeric, _KNOT_QUANTILES, axis=0)
            unfitted = ViewClassifier(knots, np.maximum(numeric.std(axis=0), 0.01))
            design = unfitted.design(features)
            weights = _fit_logistic_regression(
                design, self.truth, np.zeros(design.shape[1])
            )
            classifiers[view] = replace(unfitted, weights=weights)
        return self.calibrated(classifiers)

    def calibrated(self, classifiers: dict[str, ViewClassifier]) -> LabelModel:
        y_true, views = self.held_out_truth, {}
        for view, classifier in classifiers.items():
            margins = classifier.design(self.held_out_views[view]) @ classifier.weights
            calibration = _fit_logistic_regression(
                _with_intercept(margins), y_true, np.array([0.0, 1.0])
            )
            views[view] = replace(classifier, calibration=calibration)
        view_logits = LabelModel(views).evidence(self.held_out_views)
        return LabelModel(
            views,
            _fit_logistic_regression(view_logits, y_true, np.array([0.0, 0.5, 0.5])),
        )

    def improved(
        self, view: str, classifier: ViewClassifier, pseudo_derivatives: np.ndarray
    ) -> ViewClassifier:
        """Take one Newton step using the derivatives of both the true labels and pseudo-labels."""
        derivatives = _gradient_and_curvature(
            classifier.design(self.views[view]), self.truth, classifier.weights
        )
        step = _newton_step(
            derivatives + pseudo_derivatives.reshape(derivatives.shape),
            classifier.weights,
        )
        return replace(classifier, weights=classifier.weights + step)


def _run_cotraining_round(
    unlabelled_df: DataFrame,
    examples: dict[str, LabelledExamples],
    teachers: dict[str, LabelModel],
    confidence: float,
    pseudo_weight: float,
) -> tuple[dict[str, LabelModel], dict]:
    """Train each view on the other view's confident predictions, then recalibrate."""
    students = {
        (label, view): teachers[label].views[view]
        for label in teachers
        for view in VIEWS
    }
    for _ in range(_STEPS_PER_ROUND):
        sums = _aggregate_pseudo_label_derivatives(
            unlabelled_df, teachers, students, confidence
        )
        students = {
            (label, view): examples[label].improved(
                view, student, pseudo_weight * sums[label, view][1:]
            )
            for (label, view), student in students.items()
        }
    models = {
        label: dataset.calibrated({view: students[label, view] for view in VIEWS})
        for label, dataset in examples.items()
    }
    return models, {key: int(values[0]) for key, values in sums.items()}


def _aggregate_pseudo_label_derivatives(
    unlabelled_df: DataFrame, teachers: dict, students: dict, confidence: float
) -> dict:
    """Return each student's pseudo-label count, followed by the summed gradient and curvature."""
    sizes = [
        1 + len(student.weights) * (len(student.weights) + 1)
        for student in students.values()
    ]
    other_views = dict(zip(VIEWS, reversed(VIEWS)))

    def compute_student_stats(label: str, view: str, features: dict) -> np.ndarray:
        student = students[label, view]
        other_view = other_views[view]
        probs = _sigmoid(
            teachers[label].views[other_view].log_odds(features[other_view])
        )
        is_confident = np.maximum(probs, 1 - probs) >= confidence
        design = student.design(features[view][is_confident])
        return np.append(
            is_confident.sum(),
            _gradient_and_curvature(design, probs[is_confident] > 0.5, student.weights),
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(sizes))
        for batch in batches:
            features = {view: lists_to_matrix(batch[view]) for view in VIEWS}
            total += np.concatenate(
                [compute_student_stats(*key, features) for key in students]
            )
        yield pa.record_batch(
            {"slot": np.flatnonzero(total), "value": total[total != 0]}
        )

    partial_sums = unlabelled_df.mapInArrow(
        aggregate_partition, "slot bigint, value double"
    )
    summed = partial_sums.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(sum(sizes))
    total[summed["slot"].to_numpy()] = summed["value"].to_numpy()
    return dict(zip(students, np.split(total, np.cumsum(sizes)[:-1])))


def _fit_logistic_regression(
    design: np.ndarray, y_true: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps, L2-regularized towards ``prior``."""

    def loss(weights: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * y_true) * (design @ weights))
        return log_losses.sum() + _L2_PENALTY / 2 * np.square(weights - prior).sum()

    weights = prior
    for _ in range(_FIT_STEPS):
        step = _newton_step(
            _gradient_and_curvature(design, y_true, weights, cautious=False),
            weights - prior,
        )
        previous_loss = loss(weights)
        while loss(weights + step) > previous_loss:
            step /= 2
        weights = weights + step
        if previous_loss - loss(weights) < 1e-6:
            break
    return weights


def _gradient_and_curvature(
    design: np.ndarray, y_true: np.ndarray, weights: np.ndarray, cautious: bool = True
):
    """Return the log-likelihood gradient stacked on top of its curvature matrix.

    With ``cautious``, the curvature is the Jaakkola-Jordan bound, so a full step never overshoots.
    """
    margins = design @ weights
    probs = _sigmoid(margins)
    abs_margins = np.abs(margins) + 1e-9
    curvature = (
        np.tanh(abs_margins / 2) / (2 * abs_margins)
        if cautious
        else probs * (1 - probs)
    )
    return np.vstack([(y_true - probs) @ design, (design.T * curvature) @ design])


def _newton_step(derivatives: np.ndarray, prior_offset: np.ndarray) -> np.ndarray:
    curvature = derivatives[1:] + _L2_PENALTY * np.eye(len(prior_offset))
    return np.linalg.solve(curvature, derivatives[0] - _L2_PENALTY * prior_offset)


def _with_intercept(*columns: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(columns[0])), *columns])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
