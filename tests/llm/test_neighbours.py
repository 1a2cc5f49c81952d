"""Tests comparing posting-list nearest-neighbour search with brute-force search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logweir.llm import jobs, neighbours
from logweir.llm.centroid_graph import CentroidGraph
from tests.builders import make_df
from tests.compare import (
    assert_results_equal,
    physical_plan,
    collect_rows,
    collect_sorted_values,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def make_embeddings_df(spark, vectors):
    return make_df(spark, list(enumerate(vectors.tolist())), SCHEMA)


def generate_clustered_vectors(n_rows=4000):
    rng = np.random.default_rng(0)
    return rng.normal(size=(40, 16))[rng.integers(40, size=n_rows)] + rng.normal(
        0, 0.4, (n_rows, 16)
    )


def compute_recall(rows, vectors, query_ids):
    """Return recall@10, asserting that the retrieved neighbours have correct ranks and exact distances."""
    n_hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        retrieved = [row for row in rows if row["query_id"] == query_id]
        retrieved.sort(key=lambda row: (row["score"], row["vec_id"]))
        assert [row["rank"] for row in retrieved] == list(range(1, 11))
        assert [row["score"] for row in retrieved] == pytest.approx(
            [distances[row["vec_id"]] for row in retrieved], rel=1e-12
        )
        n_hits += len({row["vec_id"] for row in retrieved} & set(expected_ids))
    assert len(rows) == 10 * len(query_ids)
    return n_hits / len(rows)


def test_posting_lists_are_balanced_and_graph_search_matches_full_scan():
    vectors = np.random.default_rng(1).normal(size=(12_000, 8))
    graph = CentroidGraph.fit(vectors, 300)
    assert np.bincount(graph.assign(vectors, 1, 1)[1]).max() < 3 * 12_000 / 300
    for query in vectors[:50]:
        distances = np.linalg.norm(graph.centroids - query, axis=1)
        assert set(graph.select(query, 1.5, 1)) == set(
            np.flatnonzero(distances <= 1.5 * distances.min())
        )


def test_finds_clustered_vectors_by_probing_few_posting_lists(spark):
    vectors = generate_clustered_vectors()
    df = make_embeddings_df(spark, vectors)
    index = neighbours.build_index(df)
    replica_counts = collect_sorted_values(
        index.postings.groupBy("vec_id").count(), "count"
    )
    assert (len(replica_counts), replica_counts[0]) == (4000, 1) and 1 < replica_counts[
        -1
    ] <= 4
    assert np.mean(replica_counts) == pytest.approx(1.3, abs=0.05)
    probe_counts = [
        len(index.graph.select(query, index.ratio, neighbours.MIN_LISTS))
        for query in vectors[::20]
    ]
    assert np.mean(probe_counts) < len(index.graph.centroids) / 4
    result_df = neighbours.search(index, df.filter("vec_id % 20 = 0"))
    assert (
        compute_recall(collect_rows(result_df), vectors, range(0, 4000, 20)) >= 0.95
        and index.recall >= 0.95
    )
    assert not [
        node for node in ("Cartesian", "NestedLoop") if node in physical_plan(result_df)
    ]


def test_tiled_search_handles_duplicate_vectors_and_breaks_ties_by_lowest_id(spark):
    vectors = generate_clustered_vectors(900)
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, vectors)
    index = neighbours.build_index(df)
    queries = df.filter("vec_id % 3 = 0")
    tiled = neighbours.search(index, queries, tile_rows=64).toArrow()
    assert compute_recall(collect_rows(tiled), vectors, range(0, 900, 3)) == 1
    assert_results_equal(tiled, neighbours.search(index, queries))


def test_prunes_excess_duplicate_vectors_without_changing_results(spark, monkeypatch):
    vectors = generate_clustered_vectors(900)
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, vectors)
    index = neighbours.build_index(df.union(df.filter("vec_id < 9")))
    queries = df.filter("vec_id % 4 = 0")
    assert index.postings.select("vec_id").distinct().count() == 900
    scanned_ids = set(
        collect_sorted_values(neighbours.contending(index.postings, 10), "vec_id")
    )
    assert set(range(900)) - scanned_ids == set(range(33, 900, 3))
    pruned_result = neighbours.search(index, queries).toArrow()
    monkeypatch.setattr(neighbours, "contending", lambda postings, _: postings)
    assert_results_equal(pruned_result, neighbours.search(index, queries, tile_rows=64))


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [1.0, 2.0]), (2, [1.0, -2.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    df = make_df(
        spark,
        [*valid_rows, *valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0, 0.0])],
        SCHEMA,
    )
    df = df.withColumns({name: F.lit("extra") for name in ("list_no", "score", "rank")})
    rows = collect_rows(neighbours.search(neighbours.build_index(df), df))
    assert sorted(tuple(row.values()) for row in rows) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (1, 1, 0, 2.0),
        (1, 2, 2, 4.0),
        (2, 1, 0, 2.0),
        (2, 2, 1, 4.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(7, [1.0, 2.0])] * 5000])
def test_returns_empty_result_when_no_other_vector_exists(spark, rows):
    df = make_df(spark, rows, SCHEMA)
    result_df = neighbours.search(neighbours.build_index(df), df)
    assert (collect_rows(result_df), result_df.columns) == (
        [],
        ["query_id", "rank", "vec_id", "score"],
    )


def test_job_meets_recall_target(spark, medium_dir):
    vectors = np.array(
        pq.read_table(f"{medium_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        compute_recall(
            collect_rows(jobs.find_neighbours(spark, medium_dir)),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.9
    )
