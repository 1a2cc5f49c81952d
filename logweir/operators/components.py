"""Connected components for graphs of any size, including skewed graphs where one node has most of the edges."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators import skew
from logweir.workspace import IterationCheckpointer, fits_broadcast

_Lookup = Callable[[DataFrame, str, str], DataFrame]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node in its connected component.

    The first two columns of ``input_edges`` are the endpoints; self-loops are not allowed. Uses the
    alternating large-star/small-star algorithm of Kiveris et al. (2014). Edges are rewired to smaller
    nodes until each component is a star. The number of iterations grows only logarithmically with
    component size.
    """
    endpoint_cols = input_edges.columns[:2]
    checkpointer = IterationCheckpointer(input_edges.sparkSession)
    edges = checkpointer.save(
        input_edges.select(
            F.greatest(*endpoint_cols).alias("high"),
            F.least(*endpoint_cols).alias("low"),
        )
        .distinct()
        .withColumn("bent", F.lit(True))
    )
    # Neither step increases the edge count, so the broadcast size check only needs to run once.
    can_broadcast = fits_broadcast(edges)

    def join_min_neighbor(
        df: DataFrame, join_key: str, other_endpoint: str
    ) -> DataFrame:
        min_neighbors = (
            df.groupBy(F.col("high").alias("node"))
            .agg(F.min("low"))
            .toDF(join_key, "smallest")
        )
        if can_broadcast:
            return df.join(F.broadcast(min_neighbors), join_key, "left")
        return skew.join_per_key(df, min_neighbors, [join_key], other_endpoint, "left")

    while not edges.filter("bent").isEmpty():
        edges = checkpointer.save(
            _small_star(_large_star(edges, join_min_neighbor), join_min_neighbor)
        )
    roots = edges.select("low", "low").distinct()
    return edges.select("high", "low").union(roots).toDF("node", "component")


def _large_star(edges: DataFrame, join_min_neighbor: _Lookup) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbor, if smaller."""
    return join_min_neighbor(edges, "low", "high").select(
        "high",
        F.coalesce("smallest", "low").alias("low"),
        F.isnotnull("smallest").alias("bent"),
    )


def _small_star(edges: DataFrame, join_min_neighbor: _Lookup) -> DataFrame:
    """Connect each node and its other smaller neighbors to its minimum neighbor."""
    needs_rewiring = F.col("low") != F.col("smallest")
    return (
        join_min_neighbor(edges, "high", "low")
        .select(
            F.when(needs_rewiring, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("smallest").alias("low"),
            (F.col("bent") | needs_rewiring).alias("bent"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("bent").alias("bent"))
    )
