"""Approximate nearest-neighbour search over balanced posting lists, based on SPANN (Chen et al., 2021).

Each vector is assigned to its nearest centroid; vectors near a boundary are replicated to several.
A query looks up its nearest centroids in an in-memory graph and probes the lists whose centroid
distance is within a pruning ratio of the closest one. The ratio is calibrated against brute-force
search when the index is built. Long lists and large query groups are split into tiles, which limits
each task to one tile at a time without dropping rows. Large groups of duplicate vectors skip the
all-pairs comparison: ties go to smaller ids, so only the first few need to be searched.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.centroid_graph import CentroidGraph, compute_squared_distances
from logweir.llm.tasks import share
from logweir.operators.sequences import top_n_per_group
from logweir.workspace import broadcast_if_small, materialize

MIN_LISTS = 4

_FEWEST_SAMPLED_PER_LIST = 16
_SAMPLED_PER_LIST = 64
_CALIBRATION_QUERIES = 200
_QUERIES_AT_ONCE = 128
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class PostingIndex:
    """A centroid graph, its postings (``list_no``, ``vec_id``, ``embedding``) and the pruning ratio.

    ``recall`` is the fraction of true neighbours that the calibration queries retrieve at that ratio.
    """

    graph: CentroidGraph
    postings: DataFrame
    ratio: float = 1.0
    recall: float = 1.0


def build_index(
    vectors: DataFrame,
    k: int = 10,
    target_recall: float = 0.98,
    replicas: int = 4,
    mean_copies: float = 1.3,
    sample_size: int = 65_536,
) -> PostingIndex | None:
    """Index the valid ``vec_id`` and ``embedding`` rows, calibrated to reach ``target_recall`` at ``k``.

    Centroids are fitted on at most ``sample_size`` vectors. The number of lists is the square root
    of the row count, capped at a sixteenth of ``sample_size``. Vectors closest to a boundary are
    replicated to up to ``replicas`` lists, for an average replication factor of about ``mean_copies``.

    Rows with a null id are skipped, as are vectors that are null or zero, contain a null or
    non-finite value, or differ from the most common dimension. Other columns are ignored. Returns
    None if there are no valid vectors.
    """
    valid_df = _filter_valid_vectors(vectors)
    dimension_mode = (
        valid_df.groupBy(F.size("embedding").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    if dimension_mode is None:
        return None
    dimension, n_rows = dimension_mode
    valid_df = valid_df.filter(F.size("embedding") == dimension)
    n_lists = min(math.isqrt(n_rows), math.ceil(sample_size / _FEWEST_SAMPLED_PER_LIST))
    ids, sample = _sample_vectors(
        valid_df, n_rows, min(n_lists * _SAMPLED_PER_LIST, sample_size)
    )
    graph = CentroidGraph.fit(sample, min(n_lists, len(sample)))
    shared_graph = share(vectors.sparkSession, graph)
    boundary_ratio = graph.boundary_ratio(sample, replicas, mean_copies)

    def assign_to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, list_ids = shared_graph.value.assign(
                _to_numpy(batch)[1], replicas, boundary_ratio
            )
            yield batch.take(rows).append_column("list_no", pa.array(list_ids))

    index = PostingIndex(
        graph,
        materialize(
            valid_df.mapInArrow(assign_to_lists, _schema_with_list_no(valid_df))
        ),
    )
    calibration = slice(_CALIBRATION_QUERIES)
    return _calibrate_pruning_ratio(
        index, valid_df, ids[calibration], sample[calibration], k, target_recall
    )


def search(
    index: PostingIndex | None, queries: DataFrame, k: int = 10, tile_rows: int = 2048
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision Euclidean distance between the original vectors. Ties go to the
    smaller id, and a vector with the query's own id is excluded. Queries that would be invalid for
    indexing return no rows, and duplicate rows on either side count once.
    """
    spark = queries.sparkSession
    if index is None:
        return spark.createDataFrame([], _RESULT_SCHEMA)
    queries = _filter_valid_vectors(queries).filter(
        F.size("embedding") == index.graph.centroids.shape[1]
    )
    shared_graph = share(spark, index.graph)
    ratio = index.ratio

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_AT_ONCE):
                chunk = batch.slice(start, _QUERIES_AT_ONCE)
                list_ids = [
                    shared_graph.value.select(query, ratio, MIN_LISTS)
                    for query in _to_numpy(chunk)[1]
                ]
                rows = np.repeat(np.arange(len(chunk)), list(map(len, list_ids)))
                yield chunk.take(rows).append_column(
                    "list_no", pa.array(np.concatenate(list_ids))
                )

    def scan_tile(probes: pa.Table, postings: pa.Table) -> pa.Table:
        return pa.table(_find_k_nearest(*_to_numpy(probes), *_to_numpy(postings), k))

    probes = materialize(
        queries.mapInArrow(route_queries, _schema_with_list_no(queries))
    )
    postings = contending(index.postings, k)
    # Safe to broadcast: one row per list, and the sample size bounds the number of lists.
    split_counts = _count_splits(probes, tile_rows, "n_blocks").join(
        _count_splits(postings, tile_rows, "n_parts"), "list_no"
    )
    split_counts = F.broadcast(materialize(split_counts))
    probe_tiles = _assign_tiles(
        probes.join(split_counts, "list_no"), "block", "n_blocks", "part", "n_parts"
    )
    posting_tiles = _assign_tiles(
        postings.join(split_counts, "list_no"), "part", "n_parts", "block", "n_blocks"
    )
    tile_keys = ("list_no", "part", "block")
    hits = (
        probe_tiles.groupBy(*tile_keys)
        .cogroup(posting_tiles.groupBy(*tile_keys))
        .applyInArrow(scan_tile, _HIT_SCHEMA)
    )
    return _rank_top_k(hits, k)


def contending(postings: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot be among any query's ``k`` nearest neighbours.

    Of identical vectors in a list, keep the ``k + 1`` with the smallest ids, since one may be the query itself.
    """
    group_keys = ["list_no", "digest"]
    hashed_df = postings.withColumn("digest", F.xxhash64("embedding"))
    large_groups = broadcast_if_small(
        hashed_df.groupBy(*group_keys).count().filter(F.col("count") > k + 1)
    )
    if large_groups.isEmpty():
        return postings
    duplicates_df = hashed_df.join(large_groups, group_keys, "left_semi").distinct()
    retained_df = materialize(
        top_n_per_group(
            duplicates_df, [*group_keys, "embedding"], ["vec_id"], k + 1, "place"
        )
    )
    return (
        hashed_df.join(large_groups, group_keys, "left_anti")
        .unionByName(retained_df.drop("place"))
        .drop("digest")
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.isnotnull(value) & (F.abs(value) < math.inf)
    )
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).select(F.col("vec_id").cast("bigint"), "embedding")


def _schema_with_list_no(vectors: DataFrame) -> str:
    return f"{vectors.schema.toDDL()}, list_no bigint"


def _to_numpy(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and a float64 matrix with one vector per row."""
    values = np.asarray(pc.list_flatten(batch["embedding"]), np.float64)
    return batch["vec_id"].to_numpy(), values.reshape(
        len(batch), len(values) // max(len(batch), 1)
    )


def _sample_vectors(
    vectors: DataFrame, n_rows: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample at most ``size`` vectors by id hash. Most other rows are filtered out before the sort."""
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(n_rows))
    min_bucket = vectors.agg(F.min(bucket)).scalar()
    return _to_numpy(
        vectors.filter(bucket < min_bucket + 2 * size)
        .orderBy(bucket, "vec_id")
        .limit(size)
        .toArrow()
    )


def _find_k_nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Find each query's ``k`` nearest vectors: select candidates by matrix product, then rerank by exact distance."""
    ids, unique_indices = np.unique(ids, return_index=True)
    vectors = vectors[unique_indices]
    hits = [(query_ids[:0], ids[:0], np.empty(0))]
    kth = min(k, len(ids) - 1)
    for start in range(0, len(queries) if len(ids) else 0, _QUERIES_AT_ONCE):
        block = queries[start : start + _QUERIES_AT_ONCE]
        approx_sq_distances = compute_squared_distances(block, vectors)
        tolerance = 1e-12 * ((block**2).sum(axis=1) + (vectors**2).sum(axis=1).max())
        pruned_mask = (
            approx_sq_distances
            > (np.partition(approx_sq_distances, kth, axis=1)[:, kth] + tolerance)[
                :, None
            ]
        )
        for query_id, query, is_pruned in zip(query_ids[start:], block, pruned_mask):
            candidates = np.flatnonzero(~is_pruned & (ids != query_id))
            distances = np.sqrt(((vectors[candidates] - query) ** 2).sum(axis=1))
            top_k = np.argsort(distances, kind="stable")[:k]
            hits.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    distances[top_k],
                )
            )
    return pa.record_batch(
        list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` per query. Tasks emit only their local top hits; replicas tie in rank and are deduplicated."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        hits.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _count_splits(df: DataFrame, tile_rows: int, name: str) -> DataFrame:
    return df.groupBy("list_no").agg(F.ceil(F.count("*") / tile_rows).alias(name))


def _assign_tiles(
    df: DataFrame,
    split_col: str,
    split_count_col: str,
    other: str,
    other_count_col: str,
) -> DataFrame:
    """Hash each row to one split on its own side and replicate it across all splits of the other side."""
    other_splits = F.explode(F.sequence(F.lit(0), F.col(other_count_col) - 1))
    split_id = F.pmod(F.xxhash64("vec_id"), F.col(split_count_col))
    return df.select(
        "list_no",
        "vec_id",
        "embedding",
        split_id.alias(split_col),
        other_splits.alias(other),
    )


def _calibrate_pruning_ratio(
    index: PostingIndex,
    vectors: DataFrame,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    target_recall: float,
) -> PostingIndex:
    """Compute exact neighbours for the sample queries and pick the smallest ratio that reaches ``target_recall``."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _find_k_nearest(query_ids, queries, *_to_numpy(batch), k)

    ground_truth = _rank_top_k(vectors.mapInArrow(search_brute_force, _HIT_SCHEMA), k)
    neighbour_lists = (
        index.postings.join(F.broadcast(ground_truth), "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.collect_set("list_no").alias("lists"))
        .collect()
    )
    if not neighbour_lists:
        return index
    queries_by_id = dict(zip(query_ids.tolist(), queries))
    min_ratios = {
        query_id: _compute_min_pruning_ratios(index.graph, query)
        for query_id, query in queries_by_id.items()
    }
    ratio = np.quantile(
        [min_ratios[row.query_id][row.lists].min() for row in neighbour_lists],
        target_recall,
        method="higher",
    )
    probed_lists = {
        query_id: set(index.graph.select(query, ratio, MIN_LISTS))
        for query_id, query in queries_by_id.items()
    }
    recall = np.mean(
        [
            not probed_lists[row.query_id].isdisjoint(row.lists)
            for row in neighbour_lists
        ]
    )
    return replace(index, ratio=float(ratio), recall=float(recall))


def _compute_min_pruning_ratios(graph: CentroidGraph, query: np.ndarray) -> np.ndarray:
    """Return the minimum pruning ratio at which the query would probe each list."""
    distances = np.linalg.norm(graph.centroids - query, axis=1)
    ratios = distances / max(distances.min(), 1e-30) * (1 + 1e-9)
    ratios[distances.argsort()[:MIN_LISTS]] = 1
    return ratios
