"""Tests for the language and quality classifiers on held-out documents and edge-case rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.llm import jobs, labellers, language, quality
from logweir.llm.sampling import (
    MAX_SAMPLE_FEATURES,
    collect_features,
    sample_stratified_keys,
)
from tests.compare import collect_rows, collect_sorted_values
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
)

# Synthetic corruptions that turn a list of words into low-quality text.
TEXT_CORRUPTIONS = (
    lambda words: " ".join(f"{word}~~" for word in words),
    lambda words: " ".join(f"{word.upper()}?!" for word in words),
    lambda words: " > ".join(words),
    lambda words: " ".join(word for word in words[:6] for _ in range(20)),
)


@pytest.fixture(scope="module")
def languages(spark):
    """Fit a language classifier with two labels, one of which covers two scripts."""
    styles = [("north", "north"), ("south", "mixed"), ("east", "mixed")] * 30
    texts = [
        generate_text(seed, 3 + seed * 2, style)
        for seed, (style, _) in enumerate(styles)
    ]
    return language.fit_languages(
        documents(
            spark, [*texts, None, "17"], [*(label for _, label in styles), "a", "b"]
        )
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    corrupted = [
        corrupt(generate_text(seed).split())
        for seed in range(6)
        for corrupt in TEXT_CORRUPTIONS
    ]
    return quality.fit_quality(
        documents(
            spark,
            [
                *(generate_text(seed, 5 + 3 * seed) for seed in range(90)),
                *corrupted,
                None,
            ],
        )
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions = jobs.predict_languages(spark, medium_dir)
    rows = collect_rows(
        predictions.filter("held_out").join(
            spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id"
        )
    )
    assert 200 < len(rows) < 300 and all(0 <= row["score"] <= 1 for row in rows)
    assert np.mean([row["lang_pred"] == row["lang"] for row in rows]) >= 0.99
    assert np.mean([row["rejected"] for row in rows]) <= 0.02


def test_fits_centroid_per_script_and_rejects_unknown_languages(spark, languages):
    texts = [generate_text(999, 80, style) for style in ("north", "south", "east")]
    texts += ["Ένα κείμενο " * 30, "Wyz quux jeh " * 30]
    predictions = language.identify_languages(
        documents(spark, texts, ["mixed"] * 5), languages
    )
    assert collect_by_doc_id(predictions, "lang_pred")[:3] == [
        "north",
        "mixed",
        "mixed",
    ]
    assert min(collect_by_doc_id(predictions, "score")[:3]) > 0.85
    assert collect_by_doc_id(predictions, "rejected") == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert set(languages.languages) == {"north", "mixed"}


def test_rejects_language_excluded_from_training(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    is_unseen = F.col("lang") == "de"
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~is_unseen))
    )
    assert (
        np.mean(collect_sorted_values(predictions.filter(is_unseen), "rejected")) >= 0.9
    )
    assert (
        np.mean(collect_sorted_values(predictions.filter(~is_unseen), "rejected"))
        <= 0.02
    )


def test_short_text_with_one_foreign_name_is_not_rejected(spark, languages):
    predictions = language.identify_languages(
        documents(spark, ["Vik, Wyzquux Jehpxew Qwyzzex."]), languages
    )
    assert (
        collect_by_doc_id(predictions, "lang_pred"),
        collect_by_doc_id(predictions, "rejected"),
    ) == (["north"], [False])


def test_language_is_undetermined_for_texts_without_letters(spark, languages):
    predictions = language.identify_languages(
        make_edge_case_documents(spark, "score", "lang_pred", "rejected"), languages
    )
    labels = collect_by_doc_id(predictions, "lang_pred")
    assert (
        labels[:4] == ["und"] * 4 and "und" not in labels[4:] and labels[7] == "north"
    )
    assert collect_by_doc_id(predictions, "score")[:4] == [0] * 4 and all(
        collect_by_doc_id(predictions, "rejected")[:4]
    )


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(spark, ["same words"] * 2, ["b", "a"]).withColumn(
        "stratum", F.lit(1)
    )
    assert collect_by_doc_id(
        language.identify_languages(docs, language.fit_languages(docs)), "lang_pred"
    ) == ["a", "a"]


def test_model_fit_without_labels_rejects_only_texts_without_letters(spark):
    docs = documents(spark, ["some words", "12"])
    predictions = language.identify_languages(docs, language.fit_languages(docs))
    assert (
        collect_by_doc_id(predictions, "lang_pred"),
        collect_by_doc_id(predictions, "rejected"),
    ) == (["und", "und"], [False, True])


def test_label_model_recovers_labeller_accuracies_from_votes():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.8, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.7)
    model = quality.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.8, abs=0.015)


def test_quality_predictions_match_held_out_labels(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = collect_rows(jobs.classify_quality(spark, medium_dir).join(labels, "doc_id"))
    assert np.mean([row["keep"] for row in rows if row["quality"]]) >= 0.99
    assert np.mean([row["keep"] for row in rows if not row["quality"]]) <= 0.05


def test_quality_model_generalizes_to_unseen_texts_and_languages(spark, quality_model):
    clean = generate_text(500, 150, "south")
    docs = documents(
        spark,
        [
            generate_text(501),
            clean,
            *(corrupt(clean.split()) for corrupt in TEXT_CORRUPTIONS),
        ],
    )
    assert collect_by_doc_id(quality.score_quality(docs, quality_model), "keep") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(spark, [generate_text(seed, 1 + seed * 4) for seed in range(60)])
    assert all(
        collect_by_doc_id(
            quality.score_quality(docs, quality.fit_quality(docs)), "keep"
        )
    )


def test_blank_texts_score_zero_and_very_long_text_is_kept(spark, quality_model):
    docs = make_edge_case_documents(
        spark, "keep", "quality_score", "stratum", "text_key"
    )
    scores = collect_by_doc_id(
        quality.score_quality(docs, quality_model), "quality_score"
    )
    assert scores[:3] == [0, 0, 0] and scores[4] == scores[5] and scores[7] > 0.5
    assert all(
        collect_by_doc_id(
            quality.score_quality(docs, quality.fit_quality(docs), threshold=0), "keep"
        )
    )


def test_votes_and_features_are_independent_of_batching():
    texts = ["one one", "", "one two!! THREE", generate_text(1), "a", generate_text(1)]
    batch_features = labellers.extract_hashed_features(texts)
    for i, text in enumerate(texts):
        assert (
            labellers.apply_labelling_functions([text])[0]
            == labellers.apply_labelling_functions(texts)[i]
        ).all()
        np.testing.assert_allclose(
            labellers.extract_hashed_features([text]).row(0), batch_features.row(i)
        )


def test_sample_is_bounded_stratified_and_deduplicated(spark):
    text_key = F.xxhash64(F.least("id", F.lit(6000))).alias("text_key")
    keys = spark.range(9000).select(
        text_key, F.when(F.col("id") < 10, "rare").otherwise("common").alias("stratum")
    )
    sample = sample_stratified_keys(keys, 100)
    assert collect_sorted_values(sample.groupBy("stratum").count(), "count") == [10, 90]
    assert collect_sorted_values(
        sample_stratified_keys(keys.repartition(3), 100), "text_key"
    ) == collect_sorted_values(sample.distinct(), "text_key")


def test_sample_of_long_texts_respects_feature_limit(spark):
    docs = documents(
        spark, [generate_text(seed, 2000) for seed in range(60)], ["a", "b"] * 30
    )
    keys = sample_stratified_keys(
        docs.select(
            F.xxhash64("text").alias("text_key"), F.col("lang").alias("stratum")
        ),
        50,
    )
    _, all_features = collect_features(
        docs, keys, labellers.extract_hashed_features, MAX_SAMPLE_FEATURES
    )
    strata, features = collect_features(
        docs, keys, labellers.extract_hashed_features, 15_000
    )
    sizes = np.diff(all_features.bounds)
    assert all_features.n_rows == 50 and set(strata) == {"a", "b"}
    assert 15_000 - sizes.max() < len(features.columns) <= 15_000 and set(
        np.diff(features.bounds)
    ) <= set(sizes)
