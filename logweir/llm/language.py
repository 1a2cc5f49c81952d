"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character 1-, 2- and 3-grams.
Texts are clustered per language so that different scripts or registers get their own centroids.
A text is assigned the language of the centroid with the highest cosine similarity. It is rejected
if it is much further from that centroid than similar-length training texts in that language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import (
    SparseRows,
    to_code_points,
    count_features,
    reduce_segments,
    translate,
)
from logweir.llm.corpus import sanitize_text
from logweir.llm.sampling import (
    MAX_SAMPLE_FEATURES,
    collect_features,
    sample_stratified_keys,
    text_key,
)
from logweir.llm.tasks import share, sum_partition_vectors, with_computed_columns

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BITS = 16
_N_GRAMS = 1 << _BITS
_GRAMS_PER_LETTER = 3
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_CLUSTERING_STEPS = 6
# One name or key can dominate a short text, so the similarity threshold is relaxed: it is halved at this many letters.
_SHORT_TEXT_LETTERS = 100


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length centroids, stored as columns of 256 KiB each, and their language labels.

    ``usual_cosines`` maps each language to rows of (text length, median cosine similarity at that length).
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    usual_cosines: dict[str, np.ndarray] = field(default_factory=dict)

    def nearest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest-centroid language, cosine similarity to that centroid and letter count."""
        counts = _count_char_ngrams(texts)
        n_letters = (
            reduce_segments(np.add, counts.values, counts.bounds, np.float64)
            / _GRAMS_PER_LETTER
        )
        if not len(self.languages):
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts)), n_letters
        cosines = _tf_idf(counts, self.idf).dot(self.centroids)
        languages = np.where(
            n_letters > 0, self.languages[cosines.argmax(axis=1)], UNDETERMINED
        )
        return languages, cosines.max(axis=1).clip(0, 1), n_letters

    def radii(
        self, languages: np.ndarray, n_letters: np.ndarray, tolerance: float
    ) -> np.ndarray:
        """Return the maximum accepted cosine distance for texts of the given languages and lengths."""
        median_cosines = np.zeros(len(languages))
        for language in self.usual_cosines.keys() & set(languages):
            mask = languages == language
            median_cosines[mask] = np.interp(
                n_letters[mask], *self.usual_cosines[language].T
            )
        return 1 - (1 - tolerance) * median_cosines * n_letters / (
            n_letters + _SHORT_TEXT_LETTERS
        )


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_size: int = 4000,
    sample_features: int = MAX_SAMPLE_FEATURES,
) -> LanguageModel:
    """Fit a language identifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies and median similarities use all such rows. Centroids are fitted on a sample
    drawn evenly across languages, capped at ``sample_size`` distinct texts and ``sample_features`` total
    features. More than ``MAX_LANGUAGES`` labels raises ValueError; with no labels, the model is empty.
    """
    labelled_docs = docs.filter(
        F.isnotnull("lang") & sanitize_text().rlike(r"\p{L}")
    ).select("lang", "text")
    if labelled_docs.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    idf = _compute_idf(labelled_docs)
    keys = sample_stratified_keys(
        labelled_docs.select(text_key(), F.col("lang").alias("stratum")), sample_size
    )
    labels, counts = collect_features(
        labelled_docs, keys, _count_char_ngrams, sample_features
    )
    labels, vectors = np.array(labels, object), _tf_idf(counts, idf)
    clusters = [
        (language, centroid)
        for language in sorted(set(labels))
        for centroid in _fit_spherical_k_means(
            vectors.take(np.flatnonzero(labels == language)), centroids_per_language
        )
    ]
    centroids = np.array([centroid for _, centroid in clusters], np.float32).reshape(
        -1, _N_GRAMS
    )
    model = LanguageModel(
        idf,
        np.ascontiguousarray(centroids.T),
        np.array([name for name, _ in clusters], object),
    )
    return replace(model, usual_cosines=_compute_median_cosines(labelled_docs, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity ``score`` and ``rejected``, using only the full ``text``.

    ``tolerance`` interpolates the rejection threshold between the median cosine distance and the
    maximum of 1; the threshold is looser for short texts. Rejected texts still report the nearest
    language. Null, empty and letterless texts get ``und``, score 0 and are rejected. A model with no
    languages (e.g. fitted on an empty table) always predicts ``und`` and rejects only those texts.
    Ties go to the first language by name. All rows are preserved, including duplicates, and existing
    output columns are overwritten.
    """
    broadcast_model = share(docs.sparkSession, model)

    def predict_batch(texts: list[str]) -> tuple:
        languages, cosines, n_letters = broadcast_model.value.nearest(texts)
        is_outlier = 1 - cosines > broadcast_model.value.radii(
            languages, n_letters, tolerance
        )
        return languages, cosines, is_outlier | (n_letters == 0)

    return with_computed_columns(
        docs, predict_batch, "lang_pred string, score double, rejected boolean"
    )


def _count_char_ngrams(texts: list[str]) -> SparseRows:
    """Count each letter's hashed unigram, forward bigram and centred trigram. All non-letters map to 0."""
    code_points, bounds = to_code_points(texts)
    letters = translate(
        code_points,
        lambda chars: (ord(char.lower()[0]) * char.isalpha() for char in chars),
        np.uint32,
    )
    positions = np.flatnonzero(letters != 0)
    unigrams = letters[positions] * _HASH_MULTIPLIERS[0]
    bigrams = (unigrams + letters[positions + 1]) * _HASH_MULTIPLIERS[1]
    trigrams = (bigrams + letters[positions - 1]) * _HASH_MULTIPLIERS[2]
    ngrams = [hashes >> (32 - _BITS) for hashes in (unigrams, bigrams, trigrams)]
    return count_features(ngrams, np.searchsorted(positions, bounds), _BITS)


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    return counts._replace(
        values=(1 + np.log(counts.values)) * idf[counts.columns]
    ).normalized()


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_document_frequencies(batches: Iterator[list[str]]) -> np.ndarray:
        frequencies = np.zeros(_N_GRAMS, np.int64)
        n_docs = 0
        for texts in batches:
            frequencies += np.bincount(
                _count_char_ngrams(texts).columns, minlength=_N_GRAMS
            )
            n_docs += len(texts)
        return np.append(frequencies, n_docs)

    totals = sum_partition_vectors(docs, count_document_frequencies, _N_GRAMS + 1)
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _fit_spherical_k_means(vectors: SparseRows, n_clusters: int) -> np.ndarray:
    """Return unit centroids from spherical k-means with round-robin initialization. Empty clusters are dropped."""
    assignments = np.arange(vectors.n_rows) % n_clusters
    for _ in range(_CLUSTERING_STEPS):
        sums = np.array(
            [
                vectors.weighted_sum(assignments == cluster, _N_GRAMS)
                for cluster in np.unique(assignments)
            ]
        )
        centroids = (
            sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-12)
        ).astype(np.float32)
        assignments = vectors.dot(np.ascontiguousarray(centroids.T)).argmax(axis=1)
    return centroids


def _compute_median_cosines(
    labelled_docs: DataFrame, model: LanguageModel
) -> dict[str, np.ndarray]:
    """Compute the median cosine similarity of correctly classified texts per language and log2 length bucket."""
    broadcast_model = share(labelled_docs.sparkSession, model)
    schema = "lang_pred string, cosine double, n_letters double"
    medians = (
        with_computed_columns(
            labelled_docs, lambda texts: broadcast_model.value.nearest(texts), schema
        )
        .groupBy(
            "lang",
            (F.col("lang") == F.col("lang_pred")).alias("is_right"),
            F.floor(F.log2("n_letters")),
        )
        .agg(
            F.avg("n_letters").alias("length"),
            F.percentile_approx("cosine", 0.5).alias("cosine"),
        )
        .collect()
    )
    curves: dict[str, list] = {}
    for row in medians:
        if row.is_right:
            curves.setdefault(row.lang, [(0.0, 0.0)]).append((row.length, row.cosine))
    return {language: np.array(sorted(points)) for language, points in curves.items()}
