"""All-pairs BM25 retrieval of each document's top-k neighbours.

Each shard is indexed once and then queries every shard with all the terms in its documents. No
terms or pairs are pruned, so the cost is quadratic in the corpus size. The work per shard pair is
bounded regardless of term frequency, and is small when the shards share few terms. Shuffle files are
deleted once the texts are indexed, and the indexes are deleted when the search finishes.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.arrays import (
    SparseRows,
    lengths_to_offsets,
    get_segment_ids,
    split_into_batches,
    concat_ranges,
)
from logweir.llm.bm25 import Postings, TermStatistics, apply_with_idf, postings_of
from logweir.llm.tasks import release_memory, iter_slices
from logweir.workspace import IterationCheckpointer, override_settings

# Terms shared by more than 1 in _DENSE_PAIRS document pairs are cheaper to score with a dense matrix product.
# Those that do not fit within _DENSE_CELLS are scored from their posting lists, like rare terms.
_DENSE_PAIRS, _DENSE_CELLS = 250, 1 << 22
_QUERIES_AT_ONCE = 512
_TERMS_PER_QUERY = 512
_PRODUCTS_AT_ONCE = 1 << 16
# Posting lists are split into fixed-size blocks so that numpy copies whole blocks rather than single entries.
_POSTING_BLOCK_SIZE = 8
_STRIPES_PER_NEIGHBOUR = 16
# A cross join buffers whole partitions of its right side, so use one file per index and one partition per file.
_PARTITION_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": 1 << 30,
    "spark.sql.files.openCostInBytes": 1 << 30,
}
_TASKS_PER_CORE, _LEAST_TASKS_PER_INDEX = 8, 2
# Multi-megabyte rows and buffers inflate executor heap usage, so each index is stored and read in parts.
_PARTS_PER_INDEX = 64
_SMALL_READ_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": 1,
    "parquet.read.allocation.size": 1 << 18,
    "parquet.hadoop.vectored.io.enabled": False,
}
# A file with a single row group is read by one task, so that task receives every part of the index.
_INDEX_WRITE_OPTIONS = {
    "maxRecordsPerFile": _PARTS_PER_INDEX,
    "parquet.block.size": 1 << 30,
    "compression": "none",
}
# Keep Arrow batches small: several off-heap copies of a batch exist while it is sent to Python.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 1 << 20}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

_Edges = tuple[np.ndarray, np.ndarray, np.ndarray]
_IndexParts = tuple[bytes, ...]


class _TopKNeighbours:
    """Running top ``k`` neighbours per document in a shard. ``floors`` holds the minimum scores for new candidates."""

    def __init__(self, doc_ids: np.ndarray, k: int):
        self._doc_ids, self._k = doc_ids.copy(), k
        self._links = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, np.float32),
        )
        self.floors = np.full(len(doc_ids), np.finfo(np.float32).tiny)

    def add(self, candidates: list[_Edges]) -> None:
        rows, neighbour_ids, scores = map(np.concatenate, zip(self._links, *candidates))
        if len(rows) == len(self._links[0]):
            return
        order = np.lexsort((neighbour_ids, -scores, rows))
        ranks = (
            np.arange(1, len(rows) + 1)
            - lengths_to_offsets(np.bincount(rows))[rows[order]]
        )
        top_k = order[ranks <= self._k]
        kth = order[ranks == self._k]
        self._links = rows[top_k], neighbour_ids[top_k], scores[top_k]
        self.floors[rows[kth]] = scores[kth]

    def to_batch(self) -> pa.RecordBatch:
        rows, neighbour_ids, scores = self._links
        return pa.record_batch(
            {
                "doc_id": self._doc_ids[rows],
                "neighbour_id": neighbour_ids,
                "score": scores,
            }
        )


def find_top_k_neighbours(
    texts: DataFrame, statistics: TermStatistics, k: int
) -> DataFrame:
    """Return the top ``k`` other documents for each ``doc_id`` as ``neighbour_id``, ``score`` and ``rank``.

    Neighbours can be in any ``shard`` but must share a term, and ties go to the smaller id. Texts must
    not be null. Each task processes two shard indexes at a time. The result is materialized.
    """
    spark = texts.sparkSession
    mean_length = statistics.mean_length

    def build_shard_index(shard: pa.Table, idf: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        doc_ids = shard["doc_id"].to_numpy()
        postings = postings_of(iter_slices(shard["text"]), mean_length, idf)
        parts = _serialize_index(doc_ids, postings)
        return pa.table(
            {
                "number": np.arange(len(parts)),
                "first_id": doc_ids[:1].repeat(len(parts)),
                "part": parts,
            }
        )

    def search_index_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k_by_shard, cached_query_parts = {}, None
        for query_parts, target_parts in _reassemble_index_pairs(batches):
            if query_parts != cached_query_parts:
                cached_query_parts, (doc_ids, postings) = (
                    query_parts,
                    _deserialize_index(query_parts),
                )
                queries = postings.queries()
                release_memory()
            top_k = top_k_by_shard.setdefault(doc_ids[0], _TopKNeighbours(doc_ids, k))
            target_ids, target_postings = _deserialize_index(target_parts)
            candidates = []
            for start, scores in _score_query_blocks(
                postings, queries, target_postings
            ):
                if doc_ids[0] == target_ids[0]:
                    np.fill_diagonal(scores[:, start:], 0)
                rows, columns = _select_candidates(
                    scores, top_k.floors[start : start + len(scores), None], k
                )
                candidates.append(
                    (start + rows, target_ids[columns], scores[rows, columns])
                )
            top_k.add(candidates)
        yield from (top_k.to_batch() for top_k in top_k_by_shard.values())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from search_index_pairs(batches)
        release_memory()

    checkpointer = IterationCheckpointer(spark)
    indexes = apply_with_idf(
        texts,
        statistics.idf,
        build_shard_index,
        "number bigint, first_id bigint, part binary",
    )
    with override_settings(spark, _SMALL_ARROW_BATCH_CONF | _SHUFFLE_CLEANUP_CONF):
        indexes = checkpointer.save(indexes, **_INDEX_WRITE_OPTIONS)
    edges = _build_index_pairs(indexes).mapInArrow(
        search_partition, "doc_id bigint, neighbour_id bigint, score float"
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("score"), "neighbour_id")
    )
    with override_settings(
        spark,
        _PARTITION_PER_FILE_CONF
        | _SMALL_READ_CONF
        | _SMALL_ARROW_BATCH_CONF
        | _SHUFFLE_CLEANUP_CONF,
    ):
        return checkpointer.save(
            edges.withColumn("rank", rank).filter(F.col("rank") <= k)
        )


def _serialize_index(doc_ids: np.ndarray, postings: Postings) -> list[bytes]:
    arrays = {"doc_ids": doc_ids, **postings._asdict()}
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")
    ) as writer:
        writer.write(batch)
    return [
        part.tobytes()
        for part in np.array_split(
            np.frombuffer(sink.getvalue(), np.uint8), _PARTS_PER_INDEX
        )
    ]


def _build_index_pairs(indexes: DataFrame) -> DataFrame:
    """Pair all indexes part by part. Each task holds one query index and streams a subset of the target indexes.

    The query index column, ``asking``, is null after a task's first pair so that it is sent to Python only once.
    """
    n_tasks = _TASKS_PER_CORE * indexes.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        n_tasks // max(len(indexes.inputFiles()), 1), _LEAST_TASKS_PER_INDEX
    )
    # The low 33 bits of this id are the row number within the partition.
    is_first = F.monotonically_increasing_id() % (1 << 33) < _PARTS_PER_INDEX
    targets = (
        indexes.toDF("number", "asked_id", "asked")
        .coalesce(n_partitions)
        .withColumn("is_first", is_first)
    )
    pairs = targets.join(
        indexes.toDF("number", "asking_id", "asking").hint("shuffle_replicate_nl"),
        "number",
    )
    query_part = F.when(F.col("is_first"), F.col("asking")).alias("asking")
    return pairs.select("number", "asking_id", query_part, "asked_id", "asked")


def _reassemble_index_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_IndexParts, ...]]:
    """Yield the query and target index parts of each pair once all of them have arrived."""
    pending, query_parts = defaultdict(list), {}
    for batch in batches:
        for part_no, query_id, query_part, target_id, target_part in zip(
            *batch.to_pydict().values()
        ):
            if query_part is not None:
                query_parts[query_id, part_no] = query_part
            pending[query_id, target_id].append(
                (part_no, query_parts[query_id, part_no], target_part)
            )
            if len(pending[query_id, target_id]) == _PARTS_PER_INDEX:
                yield tuple(zip(*sorted(pending.pop((query_id, target_id)))))[1:]
    if pending:
        raise RuntimeError("the parts of an index were dealt to several tasks")


def _deserialize_index(parts: _IndexParts) -> tuple[np.ndarray, Postings]:
    batch = pa.ipc.open_stream(b"".join(parts)).read_next_batch()
    doc_ids, *arrays = (column.values.to_numpy() for column in batch.columns)
    return doc_ids, Postings(*arrays)


def _select_candidates(
    scores: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of a small superset of each row's top ``k`` scores that meet its threshold."""
    is_candidate = scores >= thresholds
    candidate_limit = 2 * k * len(scores)
    if np.count_nonzero(is_candidate) > candidate_limit:
        thresholds = np.maximum(thresholds, _estimate_top_k_threshold(scores, k))
        is_candidate = scores >= thresholds
    if np.count_nonzero(is_candidate) > candidate_limit:
        thresholds = np.maximum(thresholds, np.sort(scores, axis=1)[:, [-k]])
        is_candidate = scores >= thresholds
        if np.count_nonzero(is_candidate) > candidate_limit:
            is_candidate &= (scores > thresholds) | (
                np.cumsum(scores == thresholds, axis=1, dtype=np.int32) <= k
            )
    return np.divmod(np.flatnonzero(is_candidate), scores.shape[1])


def _estimate_top_k_threshold(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's ``k``-th highest score, sorting only the maxima of the column stripes."""
    n_stripes = min(_STRIPES_PER_NEIGHBOUR * k, scores.shape[1])
    stripes = scores[:, scores.shape[1] % n_stripes :].reshape(
        len(scores), -1, n_stripes
    )
    return np.sort(stripes.max(axis=1), axis=1)[:, [-k]]


def _score_query_blocks(
    query_index: Postings, queries: SparseRows, target_index: Postings
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start row of each block of ``queries`` and its scores against every target document."""
    target_positions = np.searchsorted(target_index.terms, query_index.terms)
    target_positions = target_positions[target_positions < len(target_index.terms)]
    query_positions = np.flatnonzero(
        target_index.terms[target_positions]
        == query_index.terms[: len(target_positions)]
    )
    target_positions = target_positions[query_positions]
    n_pairs = (
        query_index.list_lengths[query_positions].astype(np.int64)
        * target_index.list_lengths[target_positions]
    )
    dense_terms = np.flatnonzero(
        n_pairs * _DENSE_PAIRS > query_index.n_docs * target_index.n_docs
    )
    dense_terms = dense_terms[
        np.argsort(-n_pairs[dense_terms], kind="stable")[
            : _DENSE_CELLS // max(target_index.n_docs, _QUERIES_AT_ONCE)
        ]
    ]
    term_order = np.concatenate(
        [dense_terms, np.delete(np.arange(len(query_positions)), dense_terms)]
    )
    term_to_column = np.full(len(query_index.terms), -1, np.int32)
    term_to_column[query_positions[term_order]] = np.arange(len(term_order))
    dense_impacts = _to_dense(
        target_index.answers(target_positions[dense_terms]), target_index.n_docs
    )
    docs, impacts, block_offsets = _build_posting_blocks(
        target_index.answers(target_positions[term_order[len(dense_terms) :]]),
        target_index.n_docs,
    )
    blocks_per_list = np.diff(block_offsets)

    # A long query counts as several queries towards the batch size.
    for rows in split_into_batches(
        1 + np.diff(queries.bounds) // _TERMS_PER_QUERY, _QUERIES_AT_ONCE
    ):
        batch = _slice_rows(queries, rows.start, rows.stop)
        batch = batch._replace(columns=term_to_column.take(batch.columns))
        scores = (
            _to_dense(
                _filter_entries(
                    batch, (batch.columns >= 0) & (batch.columns < len(dense_terms))
                ),
                len(dense_terms),
            )
            @ dense_impacts
        )
        sparse_entries = _filter_entries(batch, batch.columns >= len(dense_terms))
        list_ids = sparse_entries.columns - len(dense_terms)
        row_starts = get_segment_ids(sparse_entries.bounds) * target_index.n_docs
        first_blocks = block_offsets.take(list_ids)
        n_blocks = blocks_per_list.take(list_ids)
        lengths = n_blocks * _POSTING_BLOCK_SIZE
        for chunk in split_into_batches(lengths, _PRODUCTS_AT_ONCE):
            block_ids = concat_ranges(first_blocks[chunk], n_blocks[chunk])
            flat_indices = row_starts[chunk].repeat(lengths[chunk])
            contributions = sparse_entries.values[chunk].repeat(lengths[chunk])
            flat_indices += docs.take(block_ids, axis=0).ravel()
            contributions *= impacts.take(block_ids, axis=0).ravel()
            np.add.at(scores.reshape(-1), flat_indices, contributions)
        yield rows.start, scores


def _build_posting_blocks(
    posting_lists: SparseRows, n_docs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return document indices and zero-padded impacts, one block per row, plus each list's block offsets."""
    lengths = np.diff(posting_lists.bounds)
    offsets = lengths_to_offsets(-(-lengths // _POSTING_BLOCK_SIZE))
    # Additions to the same cell run serially, so padding entries point to different documents.
    docs = np.tile(
        (np.arange(_POSTING_BLOCK_SIZE) % n_docs).astype(posting_lists.columns.dtype),
        (offsets[-1], 1),
    )
    impacts = np.zeros(docs.shape, np.float32)
    entries = concat_ranges(offsets[:-1] * _POSTING_BLOCK_SIZE, lengths)
    docs.reshape(-1)[entries], impacts.reshape(-1)[entries] = (
        posting_lists.columns,
        posting_lists.values,
    )
    return docs, impacts, offsets


def _slice_rows(rows: SparseRows, start: int, end: int) -> SparseRows:
    offsets = rows.bounds[start : end + 1]
    entries = slice(offsets[0], offsets[-1])
    return SparseRows(rows.columns[entries], rows.values[entries], offsets - offsets[0])


def _filter_entries(rows: SparseRows, keep_mask: np.ndarray) -> SparseRows:
    entries = np.flatnonzero(keep_mask)
    return SparseRows(
        rows.columns[entries],
        rows.values[entries],
        np.searchsorted(entries, rows.bounds),
    )


def _to_dense(rows: SparseRows, n_columns: int) -> np.ndarray:
    matrix = np.zeros((rows.n_rows, n_columns), np.float32)
    matrix[get_segment_ids(rows.bounds), rows.columns] = rows.values
    return matrix
