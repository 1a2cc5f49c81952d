"""Graph analysis of allowed requests: connected components, lateral movement and PageRank.

Traversals run until convergence, with no limit on path length. High-degree addresses are only
aggregated and joined, never collected into adjacency lists.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.properties import is_allowed, numeric_prop, prop
from logweir.operators import skew
from logweir.operators.components import connected_components
from logweir.operators.firewall import requests
from logweir.workspace import (
    IterationCheckpointer,
    cached,
    new_temp_path,
    materialize_as_table,
)

# SSH and RDP.
REMOTE_PORTS = (22, 3389)
DAMPING = 0.85

_BASE = "base"
_PRODUCTS_PER_SAVE = 5


def remote_sessions(
    entries: DataFrame, ports: Sequence[int] = REMOTE_PORTS
) -> DataFrame:
    """Return ``src_ip``, ``dst_ip`` and ``event_time`` for allowed remote logins to other hosts."""
    return _allowed_requests(entries.filter(numeric_prop("dstPort").isin(*ports)))


def remote_access_groups(
    entries: DataFrame, ports: Sequence[int] = REMOTE_PORTS
) -> DataFrame:
    """Find the connected components of the remote session graph, labeled by their smallest address."""
    members = connected_components(remote_sessions(entries, ports)).toDF(
        "address", "group_id"
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("n_members"))
    return skew.join_per_key(members, group_sizes, ["group_id"], "address").select(
        "address", "group_id", "n_members"
    )


def intrusion_spread(
    entries: DataFrame, ports: Sequence[int] = REMOTE_PORTS
) -> DataFrame:
    """Compute the earliest time at which an intruder could have reached each address.

    An alarm exposes its address, and a remote session from an exposed address exposes its target.
    Sessions are salted and partitioned once. Each hop follows only sessions from the *frontier*, the
    addresses whose exposure time improved in the previous hop, and writes only the next frontier.
    """
    spark = entries.sparkSession
    timestamped_entries = entries.filter(F.isnotnull("event_time"))
    sessions = materialize_as_table(
        remote_sessions(timestamped_entries, ports)
        .distinct()
        .withColumnRenamed("src_ip", "address")
    )
    salts = skew.HotKeySalts(sessions, ["address"])
    exposures_path = new_temp_path(spark, "exposures")

    def append_exposures(new_exposures: DataFrame, hop: int) -> DataFrame:
        hop_exposures = new_exposures.withColumn("hop", F.lit(hop))
        hop_exposures.write.mode("append").parquet(exposures_path)
        return spark.read.schema(hop_exposures.schema).parquet(exposures_path)

    earliest_exposure = F.min("event_time").alias("exposed_at")
    alarms = timestamped_entries.filter(
        (prop("type") == "intrusion") & prop("srcip").isNotNull()
    )
    exposures, hop = (
        append_exposures(
            alarms.groupBy(prop("srcip").alias("address")).agg(earliest_exposure), 0
        ),
        0,
    )
    with cached(
        _repartition_salted(
            salts.one(sessions, "dst_ip", "event_time"), sessions, "address"
        )
    ) as salted_sessions:
        while not (frontier := exposures.filter(F.col("hop") == hop)).isEmpty():
            outbound_sessions = salted_sessions.join(
                salts.every(frontier), ["address", "salt"]
            ).filter("event_time >= exposed_at")
            candidates = outbound_sessions.groupBy(
                F.col("dst_ip").alias("address")
            ).agg(earliest_exposure)
            known_exposures = exposures.toDF("known", "known_since", "hop")
            is_already_exposed = (F.col("known") == F.col("address")) & (
                F.col("known_since") <= F.col("exposed_at")
            )
            hop += 1
            exposures = append_exposures(
                candidates.join(known_exposures, is_already_exposed, "left_anti"), hop
            )
    has_alarm = (F.min("hop") == 0).alias("has_alarm")
    return exposures.groupBy("address").agg(
        F.min("exposed_at").alias("exposed_at"), has_alarm
    )


def dependency_rank(entries: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each address's PageRank ``score``, in-degree and out-degree over distinct allowed edges.

    A score is a base value shared by all addresses plus contributions from incoming edges. Modeling
    the base as a virtual node makes each iteration a multiplication by a fixed sparse matrix,
    which omits the many addresses that have no incoming edges.
    """
    edges = materialize_as_table(
        _allowed_requests(entries)
        .select(F.col("src_ip").alias("address"), "dst_ip")
        .distinct()
    )
    endpoints = edges.select(
        F.posexplode(F.array("address", "dst_ip")).alias("side", "address")
    )
    nodes = materialize_as_table(
        endpoints.groupBy("address").agg(
            F.count_if(F.col("side") == 1).alias("n_in"),
            F.count_if(F.col("side") == 0).alias("n_out"),
        )
    )
    n_nodes = max(nodes.count(), 1)
    initial_vector = entries.sparkSession.range(0, 1, 1, 1).select(
        F.lit(_BASE).alias("node"), F.lit(1 / n_nodes).alias("value")
    )
    rank_vector = _power_iterate(
        materialize_as_table(_build_transition_matrix(edges, nodes, n_nodes)),
        initial_vector,
        iterations,
    )
    base_score = rank_vector.filter(F.col("node") == _BASE).agg(F.sum("value")).scalar()
    return nodes.join(rank_vector, F.col("node") == _node_id("address"), "left").select(
        *nodes.columns, (base_score + F.zeroifnull("value")).alias("score")
    )


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, n_nodes: int
) -> DataFrame:
    """Build the sparse matrix holding the transition ``weight`` from each ``node`` to each ``target``.

    Rank from teleportation and dangling nodes forms the next base value. An address's outgoing
    weights apply both to the base value and to its own incoming contributions.
    """
    edge_weights = edges.join(nodes, "address").select(
        "address",
        "n_in",
        _node_id("dst_ip").alias("target"),
        (DAMPING / F.col("n_out")).alias("weight"),
    )
    teleport_probability = F.when(F.col("n_out") > 0, 1 - DAMPING).otherwise(1.0)
    base_weights = nodes.select(
        "address", "n_in", F.lit(_BASE), teleport_probability / n_nodes
    )
    source_nodes = F.array(F.lit(_BASE), F.when(F.col("n_in") > 0, _node_id("address")))
    return (
        edge_weights.union(base_weights)
        .withColumn("node", F.explode(source_nodes))
        .dropna(subset=["node"])
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def _power_iterate(matrix: DataFrame, vector: DataFrame, iterations: int) -> DataFrame:
    """Multiply a vector of ``node`` and ``value`` rows by the matrix ``iterations`` times.

    The matrix is partitioned once so that only the vector is shuffled. A hot node's weights are
    salted, and its value is replicated to every salt bucket.
    """
    salts = skew.HotKeySalts(matrix, ["node"])
    checkpointer = IterationCheckpointer(matrix.sparkSession)
    with cached(
        _repartition_salted(salts.one(matrix, "target"), matrix, "node")
    ) as salted_matrix:
        for iteration in range(1, iterations + 1):
            vector = (
                salted_matrix.join(salts.every(vector), ["node", "salt"])
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(F.col("weight") * F.col("value")).alias("value"))
            )
            if iteration % _PRODUCTS_PER_SAVE == 0 or iteration == iterations:
                vector = checkpointer.save(vector)
    return vector


def _repartition_salted(salted_df: DataFrame, like: DataFrame, key: str) -> DataFrame:
    """Repartition by key and salt, matching the partition count of the source table ``like``."""
    return salted_df.repartition(max(like.rdd.getNumPartitions(), 1), key, "salt")


def _node_id(address_col: str) -> Column:
    return F.concat(F.lit("address "), address_col)


def _allowed_requests(entries: DataFrame) -> DataFrame:
    return (
        requests(entries.filter(is_allowed()))
        .filter(F.col("src_ip") != F.col("dst_ip"))
        .select("src_ip", "dst_ip", "event_time")
    )
