"""Tests that iterative algorithms and running aggregates return the same rows after executor data loss."""

import pytest
from pyspark.sql import functions as F

from logweir.operators.components import connected_components
from logweir.operators.sequences import running_sum, with_running_aggregates
from logweir.workspace import materialize, materialize_as_table, override_settings
from tests.compare import collect_rows, collect_sorted_values
from tests.losses import run_with_executor_loss, simulate_executor_loss

# Use more tasks than cores so that some tasks start only after their input is lost.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.mark.parametrize("save", [materialize, materialize_as_table])
def test_materialized_rows_survive_executor_loss_without_recomputation(spark, save):
    materialized = save(
        spark.range(100)
        .repartition(4)
        .select(F.expr("reflect('java.util.UUID', 'randomUUID') AS lot"))
    )
    before = collect_sorted_values(materialized, "lot")
    simulate_executor_loss(spark)
    assert collect_sorted_values(materialized, "lot") == before


def test_running_totals_survive_executor_loss(spark):
    df = spark.range(5000).withColumn("key", F.lit("hot"))
    with override_settings(spark, MANY_PARTITIONS_CONF):
        result = run_with_executor_loss(
            spark,
            lambda: with_running_aggregates(
                df, ["key"], ["id"], total=running_sum("id")
            ),
        )
    assert sorted(result["total"].to_pylist()) == [
        n * (n + 1) // 2 for n in range(5000)
    ]


def test_connected_components_survive_executor_loss(spark):
    edges = (
        spark.range(300)
        .filter("id % 3 > 0")
        .select("id", (F.col("id") - 1).alias("previous"))
    )
    with override_settings(spark, MANY_PARTITIONS_CONF):
        rows = collect_rows(
            run_with_executor_loss(spark, lambda: connected_components(edges))
        )
    assert sorted((row["node"], row["component"]) for row in rows) == [
        (node, node // 3 * 3) for node in range(300)
    ]
