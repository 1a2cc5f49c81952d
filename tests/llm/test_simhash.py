"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from logweir import workspace
from logweir.llm import jobs, simhash
from logweir.llm.bit_planes import find_hamming_pairs
from logweir.operators import skew
from tests.compare import collect_rows, collect_sorted_values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=3):
    groups = list(range(len(fingerprints)))
    for i, fingerprint in enumerate(fingerprints):
        matched_groups = {
            groups[j]
            for j in range(i + 1)
            if (fingerprint ^ fingerprints[j]).bit_count() <= max_distance
        }
        groups = [
            min(matched_groups) if group in matched_groups else group
            for group in groups
        ]
    return groups


def generate_near_duplicate_chain(n_texts):
    """Yield texts that each differ from the previous text by one word."""
    words = generate_text(1, 300).split()
    rng = random.Random(2)
    for i in range(n_texts):
        words[rng.randrange(len(words))] = f"edit{i}"
        yield " ".join(words)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5, 8])
def test_bit_sliced_scan_finds_exactly_the_candidates_within_hamming_radius(radius):
    rng = random.Random(radius)
    base = rng.getrandbits(64)
    values = [
        base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(400)
    ]
    candidate_starts = np.repeat([0, 1, 70, 128], [1, 69, 58, 272])
    actual = [
        pair
        for batch in find_hamming_pairs(
            np.array(values, np.uint64), candidate_starts, radius
        )
        for pair in zip(*batch)
    ]
    candidate_pairs = [
        (i, j) for i in range(400) for j in range(candidate_starts[i], i)
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in candidate_pairs
        if (values[a] ^ values[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(10, 4), (10**9, 10), (10**11, 20)]
)
def test_fingerprints_differing_in_three_bits_share_a_bucket_at_every_scale(
    n_fingerprints, n_masks
):
    masks = simhash._build_bucket_masks(n_fingerprints, 3)
    rng = random.Random(0)
    assert len(masks) == n_masks
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & flipped_bits == 0 for mask in masks)


@pytest.mark.parametrize("is_large", [False, True])
def test_groups_transitive_near_duplicates_and_skewed_exact_duplicates(
    spark, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", -1)
        monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    texts = [
        *generate_near_duplicate_chain(80),
        *[generate_text(3)] * 60,
        *map(generate_text, range(10, 40)),
    ]
    random.Random(0).shuffle(texts)
    fingerprints = list(map(reference_fingerprint, texts))
    groups = simhash.find_near_duplicate_groups(
        documents(spark, texts), tile_rows=3 if is_large else 8192
    )
    assert collect_by_doc_id(groups, "component_id") == reference_groups(fingerprints)
    assert len(set(reference_groups(fingerprints))) < len(set(fingerprints)) - 20


def test_fingerprints_and_deduplicates_edge_case_rows(spark):
    assert [simhash.simhash(text or "") % 2**64 for text in EDGE_CASE_TEXTS] == list(
        map(reference_fingerprint, EDGE_CASE_TEXTS)
    )
    docs = make_edge_case_documents(
        spark, "fingerprint", "component_id", "node", "rank", "row", "count"
    )
    assert collect_by_doc_id(
        simhash.find_near_duplicate_groups(docs), "component_id"
    ) == [0, 0, 0, 3, 4, 4, 5, 6, 7]
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert (
        collect_sorted_values(deduplicated_df, "doc_id"),
        deduplicated_df.columns,
    ) == ([0, 3, 4, 5, 6, 7], docs.columns)
    assert collect_rows(simhash.find_near_duplicate_groups(documents(spark, []))) == []


def test_job_groups_every_document(spark, small_dir):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    fingerprints = list(map(reference_fingerprint, texts))
    expected = [
        (i, f"{fingerprints[i]:016x}", group)
        for i, group in enumerate(reference_groups(fingerprints))
    ]
    assert (
        sorted(
            tuple(row.values())
            for row in collect_rows(jobs.group_near_duplicates(spark, small_dir))
        )
        == expected
    )
