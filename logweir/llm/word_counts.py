"""Exact word counts for a corpus, stored in a table that scales with vocabulary size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.tasks import map_text_partitions
from logweir.workspace import materialize_as_table

_WORDS_PER_BATCH = 1 << 21


def count_words(
    docs: DataFrame, hash_words: Callable[[list[str]], np.ndarray]
) -> DataFrame:
    """Return the ``count`` of each ``word``, a signed 64-bit hash produced by applying ``hash_words`` to the texts."""

    def count_hashes(hashes: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(hashes), return_counts=True)),
            ["word", "count"],
        )

    def count_partition(slices: Iterator[list[str]]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for texts in slices:
            buffer.append(hash_words(texts))
            if sum(map(len, buffer)) >= _WORDS_PER_BATCH:
                yield count_hashes(buffer)
                buffer = []
        if buffer:
            yield count_hashes(buffer)

    partial_counts = map_text_partitions(
        docs, count_partition, "word bigint, count bigint"
    )
    return materialize_as_table(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
