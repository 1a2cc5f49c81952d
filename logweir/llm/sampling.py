"""Size-bounded sampling of training data for classifiers."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.arrays import SparseRows, lengths_to_offsets
from logweir.llm.corpus import sanitize_text
from logweir.llm.tasks import with_computed_columns
from logweir.workspace import materialize

# Each feature takes 8 bytes, so this caps a sample at 128 MiB regardless of text length.
MAX_SAMPLE_FEATURES = 1 << 24

_HASH_RANGE = 1 << 52


def text_key() -> Column:
    """Return a content hash of the sanitized text, so identical texts get the same key."""
    return F.xxhash64(sanitize_text()).alias("text_key")


def sample_stratified_keys(keys_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` distinct (``text_key``, ``stratum``) rows, roughly balanced across strata.

    Larger strata make up any shortfall from smaller ones. The sample depends only on the texts, and
    duplicates count once. ``turn`` orders the sample so that every prefix is equally balanced.
    The caller must bound the number of strata.
    """
    keys_df = keys_df.distinct()
    stratum_counts = keys_df.groupBy("stratum").agg(F.count("*").alias("n_texts"))
    approx_rank = (
        F.pmod("text_key", F.lit(_HASH_RANGE)) / _HASH_RANGE * F.col("n_texts")
    )
    return (
        keys_df.join(F.broadcast(stratum_counts), "stratum")
        .filter(approx_rank < 2 * sample_size)
        .orderBy(approx_rank, "text_key", "stratum")
        .limit(sample_size)
        .select("text_key", "stratum", approx_rank.alias("turn"))
    )


def collect_features(
    docs: DataFrame,
    keys_df: DataFrame,
    extract_features: Callable[[list[str]], SparseRows],
    max_features: int,
) -> tuple[list, SparseRows]:
    """Collect the stratum and features of each text selected by ``sample_stratified_keys``, in deterministic order.

    Features are extracted from the full text. The sample is truncated before its total feature count
    exceeds ``max_features``.
    """

    def extract_feature_arrays(texts: list[str]) -> list[pa.Array]:
        features = extract_features(texts)
        return [
            pa.ListArray.from_arrays(features.bounds, array)
            for array in (features.columns, features.values)
        ]

    texts = (
        docs.select(text_key(), sanitize_text().alias("text"))
        .join(F.broadcast(keys_df), "text_key")
        .distinct()
    )
    features_df = with_computed_columns(
        texts, extract_feature_arrays, "columns array<int>, values array<float>"
    ).drop("text")
    features_df = materialize(features_df)
    # The unpartitioned window and the broadcast are safe: both hold one small row per sampled text.
    running_total = (
        F.sum(F.size("columns"))
        .over(Window.orderBy("turn", "text_key", "stratum"))
        .alias("n_so_far")
    )
    within_budget_df = features_df.select("text_key", "stratum", running_total).filter(
        F.col("n_so_far") <= max_features
    )
    features_df = features_df.join(
        F.broadcast(within_budget_df), ["text_key", "stratum"], "left_semi"
    )
    sample = features_df.toArrow().sort_by(
        [("text_key", "ascending"), ("stratum", "ascending")]
    )
    columns, values = (sample[name].combine_chunks() for name in ("columns", "values"))
    offsets = lengths_to_offsets(np.asarray(columns.value_lengths()))
    features = SparseRows(
        np.asarray(columns.flatten()), np.asarray(values.flatten()), offsets
    )
    return sample["stratum"].to_pylist(), features
