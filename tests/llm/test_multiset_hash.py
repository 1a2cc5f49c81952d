"""Tests that multiset fingerprints are order-independent, count duplicates and support incremental updates."""

import hashlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from logweir.llm import multiset_hash
from logweir.llm.multiset_hash import (
    delete,
    fingerprint,
    add_paragraphs,
    estimate_dice_similarity,
)
from tests.builders import make_df
from tests.compare import physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
)


def reference_fingerprint(text):
    lanes = np.zeros(160, np.int64)
    seeds = [
        xxhash.xxh64_intdigest(number.to_bytes(4, "little"), 42) for number in range(10)
    ]
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.sha256(paragraph.encode()).digest()
        hashes = np.array(
            [xxhash.xxh64_intdigest(digest, seed) for seed in seeds], "<u8"
        )
        lanes[:32] += hashes[:8].view("<u2")
        lanes[32:] += (
            2
            * np.unpackbits(hashes[8:].view(np.uint8), bitorder="little").astype(
                np.int64
            )
            - 1
        )
    return (lanes % 2**16).tolist()


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def evaluate_on_pairs(spark, pairs, build_expr):
    df = make_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "doc_id bigint, one string, other string",
    )
    return collect_by_doc_id(
        df.withColumn("value", build_expr(F.col("one"), F.col("other"))), "value"
    )


def test_edge_case_rows_match_reference_without_python_udfs_or_shuffle(spark):
    result_df = multiset_hash.with_fingerprints(
        make_edge_case_documents(spark, "fingerprint")
    )
    assert collect_by_doc_id(result_df, "fingerprint") == [
        reference_fingerprint(text)
        for text in (*EDGE_CASE_TEXTS[:5], *EDGE_CASE_TEXTS[4:])
    ]
    assert not [
        node
        for node in ("Python", "Arrow", "Exchange")
        if node in physical_plan(result_df)
    ]
    assert collect_rows(multiset_hash.with_fingerprints(documents(spark, []))) == []


def test_fingerprint_ignores_order_but_counts_duplicates(spark):
    pairs = [
        ("a\nb\nc", "c\n\na\nb\n"),
        ("a\nb", "a\nb\nb"),
        ("a\na", ""),
        ("a\nb", "ab"),
        (None, "\n"),
    ]
    equal = evaluate_on_pairs(
        spark, pairs, lambda left, right: fingerprint(left) == fingerprint(right)
    )
    assert equal == [True, False, False, False, True]


def test_incremental_insert_and_delete_match_recomputed_fingerprint(spark):
    edited = evaluate_on_pairs(
        spark,
        [(lines(range(9)), lines([2, 7])), (None, None)],
        lambda text, removed: add_paragraphs(
            delete(fingerprint(text), removed), F.lit(lines([0, 50]))
        ),
    )
    assert edited == [
        reference_fingerprint(lines([0, 0, 1, 3, 4, 5, 6, 8, 50])),
        reference_fingerprint(lines([0, 50])),
    ]


def test_dice_similarity_approximates_paragraph_overlap(spark):
    overlaps = (0, 0.25, 0.5, 0.9)
    pairs = [
        (
            lines(range(200)),
            lines(range(round(200 * (1 - overlap)), round(200 * (2 - overlap)))),
        )
        for overlap in overlaps
    ]
    pairs += [("a", "a"), ("", None), ("", "a")]
    similarities = evaluate_on_pairs(
        spark,
        pairs,
        lambda left, right: estimate_dice_similarity(
            fingerprint(left), fingerprint(right)
        ),
    )
    assert (
        similarities[:4] == pytest.approx(overlaps, abs=0.2) and min(similarities) >= 0
    )
    assert similarities[4:] == [1, 1, 0]


def test_aggregated_fingerprint_matches_concatenated_texts(spark):
    docs = documents(
        spark, ["a\nb", "c", None, "c\nb\na"], ["x", "x", "x", None]
    ).withColumn("lane", F.col("lang"))
    groups = {
        row["lane"]: row["fingerprint"]
        for row in collect_rows(multiset_hash.aggregate_fingerprints(docs, ["lane"]))
    }
    assert groups == {
        "x": reference_fingerprint("a\nb\nc"),
        None: reference_fingerprint("a\nb\nc"),
    }
