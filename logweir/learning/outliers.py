"""Unsupervised anomaly detection on hourly activity per source IP."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.properties import is_finite, numeric_prop, prop
from logweir.functions.times import HOUR, floor_time
from logweir.operators.firewall import requests
from logweir.operators.graph import REMOTE_PORTS
from logweir.operators.sequences import with_row_number
from logweir.workspace import materialize

METRICS = (
    "n_entries",
    "n_denied",
    "n_servers",
    "n_ports",
    "n_remote",
    "n_failed_logins",
    "n_users",
    "sent_bytes",
)

# Values are bucketed into log-scale levels, two per doubling, so a double has at most 2,048 levels.
_LEVELS_PER_DOUBLING = 2
# Smoothing prior: the number of idle hours added to each source's baseline.
_PRIOR_HOURS = 3


def aggregate_hourly_by_source(entries: DataFrame) -> DataFrame:
    """Compute ``METRICS`` per source IP for each hour in which it is active."""
    sent_bytes = numeric_prop("sentbyte")
    return (
        requests(
            entries,
            F.when(is_finite(sent_bytes) & (sent_bytes > 0), sent_bytes)
            .otherwise(0.0)
            .alias("sent"),
            numeric_prop("dstPort").isin(*REMOTE_PORTS).alias("remote"),
            (prop("result") == "failure").alias("failed"),
            F.lower(prop("user")).alias("user_name"),
        )
        .dropna(subset=["src_ip", "event_time"])
        .groupBy("src_ip", floor_time(F.col("event_time"), HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_entries"),
            F.count_if("denied").alias("n_denied"),
            F.count_distinct("dst_ip").alias("n_servers"),
            F.count_distinct("dst_port").alias("n_ports"),
            F.count_if("remote").alias("n_remote"),
            F.count_if("failed").alias("n_failed_logins"),
            F.count_distinct("user_name").alias("n_users"),
            F.sum("sent").alias("sent_bytes"),
        )
    )


def with_excess_over_baseline(hourly_metrics: DataFrame) -> DataFrame:
    """Add ``excess``, an array of how many levels each metric is above the source's baseline.

    The baseline is the mean level of the source's other hours, shrunk towards zero when there is
    little history. A busy new source is therefore anomalous, but a consistently busy gateway is not.
    """
    # A source has at most one row per hour.
    source_window = Window.partitionBy("src_ip")

    def compute_excess(metric: str) -> Column:
        level = F.floor(F.log2(F.col(metric) + 1) * _LEVELS_PER_DOUBLING)
        baseline = (F.sum(level).over(source_window) - level) / (
            F.count("*").over(source_window) - 1 + _PRIOR_HOURS
        )
        return F.greatest(F.floor(level - baseline), F.lit(0))

    return hourly_metrics.withColumn("excess", F.array(*map(compute_excess, METRICS)))


def fit_surprisal_model(hourly_metrics: DataFrame) -> DataFrame:
    """Compute ``surprise``, the upper-tail surprisal in bits, per ``measure_no`` and excess ``level``."""
    metric_window = Window.partitionBy("measure_no")
    tail_count = F.sum("count").over(metric_window.orderBy(F.desc("level")))
    return (
        hourly_metrics.select(F.posexplode("excess").alias("measure_no", "level"))
        .groupBy("measure_no", "level")
        .count()
        .select(
            "measure_no",
            "level",
            F.log2(F.sum("count").over(metric_window) / tail_count).alias("surprise"),
        )
    )


def score_unusual_sources(entries: DataFrame) -> DataFrame:
    """Return each source-hour's metrics, ranked by ``score``; ``reason`` is its most anomalous metric.

    The score sums the surprisal of each metric's excess across all source-hours. It uses empirical
    tail probabilities as in ECOD (Li et al., 2022) and makes no distributional assumptions.
    """
    hourly_metrics = materialize(
        with_excess_over_baseline(aggregate_hourly_by_source(entries))
    )
    # Safe to broadcast: the model has one row per metric and level, regardless of input size.
    model = F.broadcast(materialize(fit_surprisal_model(hourly_metrics)))
    scored = hourly_metrics
    for index, name in enumerate(METRICS):
        scored = (
            scored.withColumns(
                {"measure_no": F.lit(index), "level": F.col("excess")[index]}
            )
            .join(model, ["measure_no", "level"])
            .withColumnRenamed("surprise", f"{name}_surprise")
        )
    surprisals = {name: F.col(f"{name}_surprise") for name in METRICS}
    top_metric = F.greatest(
        *(
            F.struct(bits.alias("bits"), F.lit(name).alias("name"))
            for name, bits in surprisals.items()
        )
    )
    scored = scored.select(
        "src_ip",
        "hour_start",
        sum(surprisals.values()).alias("score"),
        F.when(top_metric["bits"] > 0, top_metric["name"]).alias("reason"),
        *METRICS,
    )
    ranked = with_row_number(
        scored, [F.desc("score"), "src_ip", "hour_start"], "rank_no"
    )
    return ranked.select("rank_no", *scored.columns)
