"""Peer group analysis: cluster devices by logging profile to detect outliers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.sequences import top_n
from logweir.workspace import materialize

_MAX_ITERATIONS = 300
_MAX_SEEDS = 20


def build_sender_profiles(entries: DataFrame) -> DataFrame:
    """Compute each sender's ``n_entries`` and ``profile``, its relative severity and facility frequencies."""
    features = F.array(
        F.concat(F.lit("severity "), "severity"),
        F.concat(F.lit("facility "), "facility"),
    )
    counts = materialize(
        entries.select("source_ip", F.explode(features).alias("trait"))
        .groupBy("source_ip", "trait")
        .count()
    )
    # The collected set is small: there are only 8 severities and 24 facilities.
    feature_names = counts.agg(F.sort_array(F.collect_set("trait"))).scalar()
    frequencies = F.transform(
        "traits",
        lambda feature: F.zeroifnull(F.col("counts")[feature]) / F.col("n_entries"),
    )
    return (
        counts.groupBy("source_ip")
        .agg(
            (F.sum("count") / 2).cast("bigint").alias("n_entries"),
            F.map_from_entries(F.collect_list(F.struct("trait", "count"))).alias(
                "counts"
            ),
        )
        .withColumn("traits", feature_names)
        .select("source_ip", "n_entries", frequencies.alias("profile"))
    )


def cluster_senders(entries: DataFrame, k: int = 5) -> DataFrame:
    """Return each sender's k-means ``cluster_no`` and its ``distance`` to the cluster centroid.

    Senders are weighted equally. With at most ``k`` distinct profiles, each gets its own cluster.
    """
    # K-means initialization depends on partitioning and row order, so make both deterministic.
    n_partitions = entries.sparkSession.sparkContext.defaultParallelism
    profiles = materialize(
        build_sender_profiles(entries)
        .repartition(n_partitions, "source_ip")
        .sortWithinPartitions("source_ip")
    )
    distinct_profiles = top_n(
        profiles.select("profile").distinct(), ["profile"], k + 1, "number"
    )
    if distinct_profiles.count() <= k:
        assignments = profiles.join(distinct_profiles, "profile").withColumn(
            "cluster_no", F.col("number") - 1
        )
    else:
        assignments = _run_k_means(profiles, k)

    frequencies = assignments.select(
        "*", F.posexplode("profile").alias("trait_no", "share")
    )
    centroids = frequencies.groupBy("cluster_no", "trait_no").agg(
        F.avg("share").alias("centre")
    )
    return (
        frequencies.join(centroids, ["cluster_no", "trait_no"])
        .groupBy("source_ip", "n_entries", "cluster_no")
        .agg(F.sqrt(F.sum((F.col("share") - F.col("centre")) ** 2)).alias("distance"))
    )


def _run_k_means(profiles: DataFrame, k: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    points = profiles.withColumn("features", array_to_vector("profile"))
    for seed in range(_MAX_SEEDS):
        kmeans = KMeans(
            k=k,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=1e-9,
            predictionCol="cluster_no",
        )
        model = kmeans.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(points)
    raise RuntimeError(f"found no {k} clusters that all have members")
