"""Running aggregates and rankings that stay parallel on skewed data.

A window partitioned by key sends all rows of a key to one task. This module instead range-partitions
rows over the full sort order into evenly sized partitions (``slice_no``), so a hot key spans many
partitions regardless of how its rows cluster in time. Each partition is processed independently,
then adjusted using one small row that aggregates the preceding partitions.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.workspace import materialize


class RunningAggregate(NamedTuple):
    """A column aggregate whose partial results can be combined across range partitions."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(column: str) -> RunningAggregate:
    """Define a running sum."""
    return RunningAggregate(
        column,
        F.sum,
        lambda current, preceding: F.zeroifnull(current) + F.zeroifnull(preceding),
    )


def running_max(column: str) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(column, F.max, F.greatest)


def running_min(column: str) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(column, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **totals: RunningAggregate
) -> DataFrame:
    """Add each aggregate in ``totals``, computed per key up to and including the current row.

    Keys must not be null. Rows that tie on ``order_by`` share a partition and are aggregated in arbitrary order.
    ``df`` is eagerly read twice, once of which is to sample the partition boundaries.
    """
    partitioned = materialize(_range_partition(df, [*keys, *order_by]))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slice_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first key can have rows in earlier partitions, so both broadcasts have at
    # most one row per partition.
    first_keys = (
        partitioned.groupBy("slice_no")
        .agg(F.min(F.struct(*keys)).alias("key"))
        .select("key.*")
    )
    prefix_aggregates = (
        partitioned.join(F.broadcast(first_keys), list(keys), "left_semi")
        .groupBy(*keys, "slice_no")
        .agg(
            *(spec.aggregate(spec.column).alias(name) for name, spec in totals.items())
        )
        .select(
            *keys,
            "slice_no",
            F.count("*").over(preceding_window).alias("n_earlier"),
            F.struct(
                *(
                    spec.aggregate(name).over(preceding_window).alias(name)
                    for name, spec in totals.items()
                )
            ).alias("carried"),
        )
        .filter(F.col("n_earlier") > 0)
    )
    running_window = (
        Window.partitionBy("slice_no", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = [
        spec.combine(
            spec.aggregate(spec.column).over(running_window), F.col("carried")[name]
        ).alias(name)
        for name, spec in totals.items()
    ]
    return partitioned.join(
        F.broadcast(prefix_aggregates), [*keys, "slice_no"], "left"
    ).select(*df.columns, *running_cols)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order without moving all rows to one partition."""
    partitioned = materialize(
        _range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, F.monotonically_increasing_id())
    )
    preceding_window = Window.orderBy("slice_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per partition, holding the offset that converts its consecutive IDs to global row numbers.
    partition_offsets = (
        partitioned.groupBy("slice_no")
        .agg(F.count("*").alias("n_rows"), F.min(output_col).alias("first_id"))
        .select(
            "slice_no",
            (
                F.zeroifnull(F.sum("n_rows").over(preceding_window))
                + 1
                - F.col("first_id")
            ).alias("shift"),
        )
    )
    return partitioned.join(F.broadcast(partition_offsets), "slice_no").select(
        *df.columns, (F.col(output_col) + F.col("shift")).alias(output_col)
    )


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Up to the window group limit threshold, Spark has each task emit only its local top ``n`` per
    group. For larger ``n``, ranking within each input partition first achieves the same effect.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > threshold:
        local_window = Window.partitionBy(*keys, "task_no").orderBy(*order_by)
        df = (
            df.withColumn("task_no", F.spark_partition_id())
            .withColumn(output_col, F.row_number().over(local_window))
            .filter(F.col(output_col) <= n)
            .drop("task_no")
        )
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(output_col, F.row_number().over(group_window)).filter(
        F.col(output_col) <= n
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Partition boundaries are sampled, so the result must be materialized before it is reused.
    return df.repartitionByRange(*order_by).withColumn(
        "slice_no", F.spark_partition_id()
    )
