"""Helpers for running NumPy code over a text column in Spark tasks, in slices of bounded size.

Spark's default Arrow batch size suits short rows, but uses gigabytes per executor for documents.
These helpers therefore lower the session's byte limit per batch, unless it is already configured.
"""

import ctypes
import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.llm.corpus import sanitize_text

# Small enough that the arrays built from a slice fit in the CPU cache.
SLICE_BYTES = 1 << 18

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 23
_BYTES_PER_ROW = 64
_N_BLOCKS = 512


class _PickleByValue:
    """Unpickles as the wrapped object. Uses cloudpickle to include code that a broadcast would otherwise import."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model whose size is bounded by its parameters, regardless of corpus size."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def release_memory() -> None:
    """Return freed memory to the OS. Arrow and NumPy each retain it, and workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(ctypes.c_size_t(0))


def iter_slices(
    values: pa.Array | pa.ChunkedArray, n_bytes: int = SLICE_BYTES
) -> Iterator[list]:
    """Yield consecutive lists of string or binary values, about ``n_bytes`` per list, without splitting a value."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(values).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // n_bytes)) + 1
    for start, end in pairwise([0, *boundaries, len(values)]):
        yield values[start:end].to_pylist()


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[list], Sequence],
    schema: str,
    source: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of texts.

    Only ``source`` (the text by default) is sent to Python. Existing columns with the same names are replaced.
    """
    _set_default_batch_limit(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @F.arrow_udf(result_type)
    def compute_udf(values: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(list(compute(texts)), schema=arrow_schema)
            for texts in iter_slices(values, slice_bytes)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    result = compute_udf(sanitize_text() if source is None else source)
    return df.withColumns({name: result[name] for name in result_type.names})


def map_text_partitions(
    docs: DataFrame,
    compute: Callable[[Iterator[list[str]]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each partition's texts and return a DataFrame with the given ``schema``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from compute(
            texts for batch in batches for texts in iter_slices(batch.column(0))
        )

    _set_default_batch_limit(docs.sparkSession)
    return docs.select(sanitize_text()).mapInArrow(process_partition, schema)


def sum_partition_vectors(
    docs: DataFrame, compute: Callable[[Iterator[list[str]]], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``compute`` to each partition's texts and sum the resulting vectors of length ``size``.

    The vectors are shuffled in blocks and summed on the executors, so the driver collects only the total.
    """

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = compute(
            texts for batch in batches for texts in iter_slices(batch.column(0))
        )
        yield _to_blocks(vector.astype(np.float64, copy=False))

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_blocks(_from_blocks(batches, size))

    _set_default_batch_limit(docs.sparkSession)
    schema = "start bigint, block binary"
    blocks = (
        docs.select(sanitize_text())
        .mapInArrow(compute_blocks, schema)
        .repartition("start")
        .mapInArrow(sum_blocks, schema)
    )
    return _from_blocks(blocks.toArrow().to_batches(), size)


def _set_default_batch_limit(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)


def _to_blocks(vector: np.ndarray) -> pa.RecordBatch:
    block_size = len(vector) // _N_BLOCKS + 1
    starts = [
        start
        for start in range(0, len(vector), block_size)
        if vector[start : start + block_size].any()
    ]
    blocks = [vector[start : start + block_size].tobytes() for start in starts]
    return pa.record_batch(
        {"start": pa.array(starts, pa.int64()), "block": pa.array(blocks, pa.binary())}
    )


def _from_blocks(batches: Iterator[pa.RecordBatch], size: int) -> np.ndarray:
    vector = np.zeros(size)
    for batch in batches:
        for start, block in zip(batch["start"].to_pylist(), batch["block"]):
            values = np.frombuffer(block.as_buffer())
            vector[start : start + len(values)] += values
    return vector
