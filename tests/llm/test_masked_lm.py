"""Tests for the masked language model: normalized probabilities, bidirectional context and full-text scoring."""

import math
import random

import numpy as np
import pytest

from logweir.llm import jobs, masked_lm
from logweir.llm.window_network import N_PARAMETERS, N_TOKENS, PAD_TOKEN, WindowNetwork
from tests.compare import collect_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
)


def generate_phrases(seed, n_phrases=60):
    """Generate synthetic text from fixed word pairs, so that either word in a pair determines the other."""
    return " ".join(
        f"left{number} right{number}"
        for number in random.Random(seed).choices(range(20), k=n_phrases)
    )


@pytest.fixture(scope="module")
def network():
    return WindowNetwork(np.random.default_rng(0).normal(0, 0.3, N_PARAMETERS))


@pytest.fixture(scope="module")
def model(spark):
    return masked_lm.fit_masked_model(
        documents(spark, list(map(generate_phrases, range(4000)))).repartition(2)
    )


def test_token_probabilities_sum_to_one(network):
    windows = np.tile([5, PAD_TOKEN, 77, 4000], (N_TOKENS, 1))
    assert np.exp(
        network.log_probabilities(windows, np.arange(N_TOKENS))
    ).sum() == pytest.approx(1, rel=1e-5)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    windows = rng.integers(50, size=(200, 4))
    tokens = rng.integers(N_TOKENS, size=200)
    for step in rng.normal(0, 1e-3, (5, N_PARAMETERS)):
        plus, minus = (
            WindowNetwork(network.parameters + delta).log_probabilities(windows, tokens)
            for delta in (step, -step)
        )
        assert network.gradient(windows, tokens) @ step == pytest.approx(
            (minus - plus).mean() / 2, rel=0.01, abs=1e-6
        )


def test_context_window_excludes_target_and_pads_at_document_boundaries():
    windows = masked_lm.build_context_windows(
        np.arange(10, 15), np.array([0, 4, 4, 5]), np.array([1, 3, 4])
    )
    assert windows.tolist() == [
        [PAD_TOKEN, 10, 12, 13],
        [11, 12, PAD_TOKEN, PAD_TOKEN],
        [PAD_TOKEN] * 4,
    ]


def test_predicts_held_out_text_from_bidirectional_context(spark, model):
    words = generate_phrases(-1).split()
    texts = [
        " ".join(words),
        " ".join(random.Random(0).sample(words, len(words))),
        "never seen before " * 40,
    ]
    scored = masked_lm.score_pseudo_likelihood(documents(spark, texts), model)
    fluent, shuffled, unknown = collect_by_doc_id(scored, "pseudo_perplexity")
    # With unidirectional context, every second word would have 20 equally likely candidates.
    assert fluent < math.sqrt(20) / 2
    assert 40 < shuffled < unknown


def test_shuffling_rare_word_sentences_increases_perplexity(spark):
    corpus = documents(
        spark,
        [
            generate_text(seed, 200, style)
            for seed in range(400)
            for style in ("north", "south", "east")
        ],
    )
    held_out = [generate_text(-seed, 60, "east").split() for seed in range(1001, 1051)]
    texts = [
        " ".join(order)
        for words in held_out
        for order in (words, random.Random(0).sample(words, len(words)))
    ]
    scored = masked_lm.score_pseudo_likelihood(
        documents(spark, texts), masked_lm.fit_masked_model(corpus.coalesce(2))
    )
    original, shuffled = np.reshape(
        collect_by_doc_id(scored, "pseudo_perplexity"), (-1, 2)
    ).T
    assert (1.5 * original < shuffled).all()


def test_scores_each_word_by_its_frequency_in_large_vocabulary(spark):
    texts = [" ".join(f"w{doc}x{word}" for word in range(2000)) for doc in range(100)]
    untrained = masked_lm.fit_masked_model(
        documents(spark, texts + texts[:10]), epochs=0
    )
    unseen = [f"unseen{number}" for number in range(100)]
    scored = masked_lm.score_pseudo_likelihood(
        documents(spark, [texts[0], texts[-1], *unseen]), untrained
    )
    seen_twice, seen_once, *never_seen = collect_by_doc_id(scored, "pseudo_perplexity")
    total = 220_000 + 180_000
    assert [seen_twice, seen_once] == pytest.approx([total / 2, total], rel=1e-4)
    assert (
        never_seen == pytest.approx([never_seen[0]] * 100, rel=1e-4)
        and never_seen[0] > seen_once
    )


def test_scores_edge_case_rows_without_truncation(spark, model):
    docs = make_edge_case_documents(
        spark, "n_words", "pseudo_log_likelihood", "pseudo_perplexity"
    )
    rows = sorted(
        collect_rows(masked_lm.score_pseudo_likelihood(docs, model).drop("text")),
        key=lambda row: row["doc_id"],
    )
    assert [row["n_words"] for row in rows] == [0, 0, 0, 3, 1, 1, 5, 90_000, 1]
    assert {
        (row["pseudo_log_likelihood"], row["pseudo_perplexity"]) for row in rows[:3]
    } == {(0, None)}
    assert rows[4] == pytest.approx(rows[5])
    for row in rows[3:]:
        assert math.log(row["pseudo_perplexity"]) == pytest.approx(
            -row["pseudo_log_likelihood"] / row["n_words"]
        )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_yields_uniform_distribution(spark, texts):
    empty_model = masked_lm.fit_masked_model(documents(spark, texts))
    scored = masked_lm.score_pseudo_likelihood(
        documents(spark, ["a b", "c"]), empty_model
    )
    assert collect_by_doc_id(scored, "pseudo_perplexity") == pytest.approx(
        [2**21] * 2, rel=1e-4
    )


def test_job_assigns_higher_perplexity_to_low_quality_documents(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = collect_rows(jobs.score_fluency(spark, medium_dir).join(labels, "doc_id"))
    bad_median, good_median = (
        np.median([row["pseudo_perplexity"] for row in rows if row["quality"] == label])
        for label in (0, 1)
    )
    assert 2 * good_median < bad_median
