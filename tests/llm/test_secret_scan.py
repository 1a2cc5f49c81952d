"""Tests comparing secret scanning with reference regexes and statistics. All credentials here are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logweir.llm import jobs, randomness, secret_scan
from tests.compare import physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
)

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    ("assign", ASSIGNMENT, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)
NON_SECRETS = [
    "internationalizations",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "com/articles/2024/how-to-grow-tomatoes",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "test_reading_a_file_that_is_missing_2",
    "123e4567-e89b-12d3-a456-426614174000",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "A1b2A1b2A1b2A1b2A1b2A1b2A1b2A1b2",
    "-" * 40,
]


def reference_spans(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def token(seed, encoding="base62", length=40):
    return "".join(
        random.Random(seed).choices(randomness.ENCODINGS[encoding][0], k=length)
    )


def collect_secret_spans(spark, texts, *kinds):
    spans_by_doc = collect_by_doc_id(
        secret_scan.find_secrets(documents(spark, texts)), "secrets"
    )
    return [
        [tuple(span.values()) for span in spans if span["kind"] in kinds]
        for spans in spans_by_doc
    ]


def test_patterns_match_reference_regexes_and_redaction_covers_all_spans(spark):
    parts = ["token", "API_KEY", "paſsword", "=", ": ", '"', " "]
    parts += ["AKIA", "ABCDEF12", "0123abcd" * 2, "é🙂", "\n", "x"]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*parts, token(0)], k=rng.randint(0, 120)))
        for _ in range(300)
    ]
    texts += [
        'token=token = "abcdefghi"',
        "secret=1234567",
        "AKIA" + "A" * 11,
        "f" * 31,
        f"é {'e' * 32} " * 3000,
    ]
    assert collect_secret_spans(spark, texts, *secret_scan.PATTERN_KINDS) == list(
        map(reference_spans, texts)
    )
    expected = []
    for text, spans in zip(
        texts, collect_secret_spans(spark, texts, *secret_scan.KINDS)
    ):
        intervals = [
            re.compile(ASSIGNMENT).match(text, start).span(2)
            for kind, start, _ in spans
            if kind == "assign"
        ]
        intervals += [(start, end) for kind, start, end in spans if kind != "assign"]
        redacted_positions = {i for interval in intervals for i in range(*interval)}
        expected.append(
            re.sub(
                "\0+",
                "<>",
                "".join(
                    "\0" if i in redacted_positions else char
                    for i, char in enumerate(text)
                ),
            )
        )
    assert (
        collect_by_doc_id(
            secret_scan.redact_secrets(documents(spark, texts), placeholder="<>"),
            "text",
        )
        == expected
    )


def test_infers_smallest_encoding_and_uses_it_for_randomness_statistics(spark):
    tokens = [token(0, name, 200) for name in randomness.ENCODINGS]
    docs = documents(spark, tokens).withColumn(
        "encoding", randomness.infer_encoding(F.col("text"))
    )
    arguments = F.col("text"), F.col("encoding.alphabet")
    outcome = F.struct(
        "encoding.name",
        randomness.compute_z_scores(*arguments),
        randomness.compute_randomness_p_value(*arguments),
    )
    for text, name, actual in zip(
        tokens,
        randomness.ENCODINGS,
        collect_by_doc_id(docs.withColumn("outcome", outcome), "outcome"),
    ):
        alphabet = randomness.ENCODINGS[name][0]
        n, k, counts = len(text), len(alphabet), Counter(text)
        chi_squared = sum(
            (counts[letter] - n / k) ** 2 / (n / k) for letter in alphabet
        )
        values = (
            np.array([alphabet.index(letter) for letter in text]) - np.arange(k).mean()
        ) / np.arange(k).std()
        expected = [
            ((chi_squared / (k - 1)) ** (1 / 3) - 1 + 2 / (9 * k - 9))
            / math.sqrt(2 / (9 * k - 9)),
            (np.diff(values > 0).sum() - (n - 1) / 2) / math.sqrt((n - 1) / 4),
            values[1:] @ values[:-1] / math.sqrt(n - 1),
        ]
        p_values = sorted(math.erfc(abs(z) / math.sqrt(2)) for z in expected)
        simes_p_value = min(
            3 * p_value / rank for rank, p_value in enumerate(p_values, 1)
        )
        assert list(actual.values()) == [
            name,
            pytest.approx(expected),
            pytest.approx(simes_p_value, rel=0.004),
        ]


@pytest.mark.parametrize(
    "encoding", ["upper hex", "base32", "base36", "letters", "base62", "base64"]
)
def test_detects_random_keys_without_keyword_or_prefix(spark, encoding):
    spans_by_doc = collect_secret_spans(
        spark, [f"Ünd {token(seed, encoding)}." for seed in range(200)], "random"
    )
    assert spans_by_doc.count([("random", 4, 44)]) >= 190


@pytest.mark.parametrize(
    ("encoding", "length"),
    [
        ("lower case", 40),
        ("upper case", 40),
        ("decimal", 24),
        ("hex", 16),
        ("base62", 16),
    ],
)
def test_detects_most_short_or_small_alphabet_keys(spark, encoding, length):
    spans_by_doc = collect_secret_spans(
        spark, [token(seed, encoding, length) for seed in range(200)], "random"
    )
    assert spans_by_doc.count([("random", 0, length)]) > 100


def test_long_words_paths_and_identifiers_are_not_flagged(spark):
    assert collect_secret_spans(spark, NON_SECRETS, *secret_scan.KINDS) == [[]] * len(
        NON_SECRETS
    )


def test_multiple_testing_correction_suppresses_short_token_but_not_long_token(spark):
    distractors = " ".join(NON_SECRETS * 10)
    texts = [
        f"{token(3, length=length)} {suffix}"
        for suffix in ("", distractors)
        for length in (22, 60)
    ]
    assert list(map(len, collect_secret_spans(spark, texts, "random"))) == [1, 1, 0, 1]


def test_edge_case_rows_pass_through_unchanged_without_python_udfs_or_shuffle(spark):
    docs = make_edge_case_documents(spark, "secrets")
    scanned_df = secret_scan.find_secrets(docs)
    redacted_df = secret_scan.redact_secrets(docs)
    assert collect_by_doc_id(scanned_df, "secrets") == [[]] * 9
    assert collect_by_doc_id(redacted_df, "text") == [
        *EDGE_CASE_TEXTS[:5],
        *EDGE_CASE_TEXTS[4:],
    ]
    plans = physical_plan(scanned_df) + physical_plan(redacted_df)
    assert not [node for node in ("Python", "Arrow", "Exchange") if node in plans]
    assert collect_rows(secret_scan.find_secrets(documents(spark, []))) == []


def test_job_reports_every_document_without_flagging_clean_ones(spark, medium_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    for row in collect_rows(jobs.report_secrets(spark, medium_dir)):
        spans = reference_spans(texts.pop(row["doc_id"]))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("random")
        ] == serialized_spans
        assert bool(row["spans"]) == bool(spans)
    assert not texts
