"""A text quality classifier trained by weak supervision, without manual labels.

Overlapping heuristic labelling functions vote on each text. Expectation-maximisation estimates
their accuracies from their agreement, which converts a text's votes into the probability that it is
good. These soft labels train a logistic regression over hashed features, which also scores texts on
which the labelling functions abstain or disagree.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from logweir.llm.arrays import SparseRows
from logweir.llm.labellers import (
    ABSTAIN,
    BAD,
    FEATURE_BITS,
    GOOD,
    LABELLING_FUNCTIONS,
    extract_hashed_features,
    apply_labelling_functions,
)
from logweir.llm.sampling import (
    MAX_SAMPLE_FEATURES,
    collect_features,
    sample_stratified_keys,
    text_key,
)
from logweir.llm.tasks import share, with_computed_columns
from logweir.workspace import materialize

# Accuracy prior: each labelling function starts with pseudo-counts of nine correct votes out of ten.
_PRIOR_RIGHT, _PRIOR_VOTES = 9, 10
_EM_STEPS = 100
_TRAINING_STEPS = 300
_BATCH_ROWS = 64
_LEARNING_RATE = 2.0
_MOMENTUM = 0.9


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts and each labelling function's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its row of votes."""
        return _sigmoid(_logit(self.good_share) + votes @ _logit(self.accuracies))


@dataclass(frozen=True)
class QualityModel:
    """The linear scorer (1 MiB) and the label model that produced its training labels."""

    weights: np.ndarray
    bias: float
    labels: LabelModel


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by expectation-maximisation over distinct vote patterns and their counts.

    Accuracies are clipped to at least chance level to prevent label switching between good and bad.
    """
    model = LabelModel(0.5, np.full(patterns.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES))
    n_votes = counts @ (patterns != ABSTAIN)
    for _ in range(_EM_STEPS):
        n_good = counts * model.posterior(patterns)
        n_correct = n_good @ (patterns == GOOD) + (counts - n_good) @ (patterns == BAD)
        accuracies = (n_correct + _PRIOR_RIGHT) / (n_votes + _PRIOR_VOTES)
        model = LabelModel(
            (n_good.sum() + 1) / (counts.sum() + 2), accuracies.clip(0.5, 0.999)
        )
    return model


def fit_quality(
    docs: DataFrame, sample_size: int = 6000, sample_features: int = MAX_SAMPLE_FEATURES
) -> QualityModel:
    """Train a quality classifier on the documents' ``text`` column.

    The label model is fitted on the votes for all distinct texts. Only the vote pattern counts are
    collected to the driver, and the labelling functions can produce just a few thousand patterns.
    The scorer is fitted on a sample stratified evenly by vote pattern, with at most ``sample_size``
    texts and ``sample_features`` features in total.
    """

    def compute_packed_votes(texts: list[str]) -> list:
        return [[row.tobytes() for row in apply_labelling_functions(texts)]]

    votes_df = with_computed_columns(
        docs, compute_packed_votes, "stratum binary"
    ).select(text_key(), "stratum")
    votes_df = materialize(votes_df.distinct())
    patterns = votes_df.groupBy("stratum").count().toArrow().sort_by("stratum")
    label_model = fit_label_model(
        _unpack_votes(patterns["stratum"].to_pylist()), patterns["count"].to_numpy()
    )
    votes, features = collect_features(
        docs,
        sample_stratified_keys(votes_df, sample_size),
        extract_hashed_features,
        sample_features,
    )
    return QualityModel(
        *_fit_scorer(features, label_model.posterior(_unpack_votes(votes))), label_model
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score``, the probability that the full ``text`` is good, and a ``keep`` flag.

    ``threshold`` is inclusive. Null, empty and blank texts score 0. All rows are preserved,
    including duplicates, and existing columns with either name are overwritten.
    """
    shared_model = share(docs.sparkSession, model)

    def score_batch(texts: list[str]) -> tuple:
        features = extract_hashed_features(texts)
        scores = _sigmoid(
            features.dot(shared_model.value.weights) + shared_model.value.bias
        ) * (np.diff(features.bounds) > 0)
        return scores, scores >= threshold

    return with_computed_columns(
        docs, score_batch, "quality_score double, keep boolean"
    )


def _fit_scorer(features: SparseRows, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels using stochastic gradient descent with momentum."""
    n_features = 1 << FEATURE_BITS
    parameters, velocity = np.zeros((2, n_features + 1), np.float32)
    rng = np.random.default_rng(0)
    for learning_rate in np.linspace(
        _LEARNING_RATE, 0, _TRAINING_STEPS if len(targets) else 0, dtype=np.float32
    ):
        rows = rng.integers(len(targets), size=_BATCH_ROWS)
        batch = features.take(rows)
        errors = (
            _sigmoid(batch.dot(parameters) + parameters[-1]) - targets[rows]
        ) / _BATCH_ROWS
        velocity *= _MOMENTUM
        velocity[:-1] += batch.weighted_sum(errors, n_features)
        velocity[-1] += errors.sum()
        parameters -= learning_rate * velocity
    return parameters[:-1], float(parameters[-1])


def _unpack_votes(votes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(votes), np.int8).reshape(-1, len(LABELLING_FUNCTIONS))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _logit(probabilities: np.ndarray | float) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
