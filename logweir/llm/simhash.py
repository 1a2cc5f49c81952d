"""Near-duplicate detection using SimHash with bit-sliced comparison.

Fingerprints are deduplicated, then bucketed by subsets of their bits so that any pair within the
Hamming distance threshold shares a bucket. Each bucket is scanned using bit planes. A scan emits a
spanning forest rather than all matching pairs, and the forests are merged into connected components.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.bit_planes import find_hamming_components
from logweir.llm.corpus import deduplicate_by_doc_id
from logweir.llm.tasks import with_computed_columns
from logweir.operators.components import connected_components
from logweir.operators.skew import join_per_key
from logweir.workspace import broadcast_if_small, materialize

MAX_DISTANCE = 8

_SEED = 42
_BITS = 64
_TARGET_BUCKET_SIZE = 1024


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and near-duplicate group (``component_id``).

    Fingerprints match if at most ``max_distance`` bits differ, with no false negatives. A group's
    id is the smallest ``doc_id`` in its connected component. Buckets with more than ``tile_rows``
    fingerprints are split into tiles and compared across multiple tasks.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Duplicate input
    rows produce duplicate output rows. Rows with a null id are dropped, and other columns are ignored.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"a shingle needs a word, and the distance must be from 0 to {MAX_DISTANCE}"
        )

    def compute_fingerprints(texts: list[str]) -> list:
        return [[simhash(text, shingle_words) for text in texts]]

    fingerprints = with_computed_columns(
        docs.filter(F.isnotnull("doc_id")), compute_fingerprints, "fingerprint bigint"
    )
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").cast("bigint").alias("node"), F.count("*").alias("n_docs")
        )
    )
    tiles = _assign_tiles(
        nodes.drop("n_docs"),
        _build_bucket_masks(nodes.count(), max_distance),
        tile_rows,
    )
    components = connected_components(_find_spanning_edges(tiles, max_distance))
    duplicate_groups = (
        nodes.join(components, "node", "left")
        .filter(F.isnotnull("component") | (F.col("n_docs") > 1))
        .select("fingerprint", F.coalesce("component", "node").alias("component"))
    )
    return join_per_key(
        fingerprints, duplicate_groups, ["fingerprint"], "doc_id", "left"
    ).select(
        "doc_id", "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per near-duplicate group: the document with the smallest id, with all its columns."""
    docs = deduplicate_by_doc_id(docs)
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


def simhash(text: str, shingle_words: int = 3) -> int:
    """Compute the signed fingerprint, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _build_bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` are equal under at least one.

    The bits are split into bands, of which at most ``max_distance`` can differ, so each mask omits
    that many bands. More bands give longer keys but more masks, so this uses the fewest bands that
    meet the target bucket size (Manku et al., 2007).
    """
    key_bits = (n_fingerprints // _TARGET_BUCKET_SIZE).bit_length()
    n_bands = next(
        n
        for n in range(max_distance + 1, _BITS + 1)
        if _BITS * (n - max_distance) >= key_bits * n
    )
    bands = [
        sum(1 << bit for bit in range(band, _BITS, n_bands)) for band in range(n_bands)
    ]
    masks = [
        sum(selected_bands)
        for selected_bands in combinations(bands, n_bands - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(nodes: DataFrame, masks: list[int], tile_rows: int) -> DataFrame:
    """Assign fingerprints to one ``tile`` per bucket, or one per pair of sub-buckets if the bucket is oversized."""
    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed = nodes.withColumn("bucket", F.explode(F.array(*buckets)))
    oversized = (
        bucketed.groupBy("bucket")
        .agg(F.ceil(F.count("*") / tile_rows).alias("n_parts"))
        .filter("n_parts > 1")
    )
    n_parts = F.coalesce("n_parts", F.lit(1))
    part = F.pmod(F.xxhash64("fingerprint"), n_parts)
    tile = F.xxhash64(
        "bucket", F.least(part, "other_part"), F.greatest(part, "other_part")
    )
    return (
        join_per_key(bucketed, oversized, ["bucket"], "fingerprint", "left")
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .filter((n_parts == 1) | (part != F.col("other_part")))
        .select(tile.alias("tile"), "node", "fingerprint")
    )


def _find_spanning_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return spanning forest edges connecting the near-duplicates in each tile, at most one per input row."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, node, fingerprint in _rebatch_by_tile(batches):
            roots = node[
                find_hamming_components(
                    fingerprint.view(np.uint64),
                    np.searchsorted(tile, tile),
                    max_distance,
                )
            ]
            yield pa.record_batch(
                {"node": node[roots != node], "root": roots[roots != node]}
            )

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "node")
    return sorted_tiles.mapInArrow(scan_partition, "node bigint, root bigint")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup batches into column arrays that never split a tile. The input must be sorted by tile."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(
            columns, [np.searchsorted(columns[0], columns[0, -1])]
        )
        yield complete
    yield pending
