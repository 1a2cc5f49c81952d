"""Supervised classification of hostile firewall traffic using analyst labels."""

import json
import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.properties import is_finite, numeric_prop, prop
from logweir.functions.times import DAY, HOUR, MINUTE, floor_time, timestamp_literal
from logweir.operators.firewall import requests
from logweir.operators.skew import join_per_key
from logweir.sources.files import FileSystem
from logweir.workspace import materialize

log = logging.getLogger(__name__)

# Context aggregations: name -> (grouping keys, window duration, distinct-count column).
_CONTEXT_WINDOWS = {
    "source": (["src_ip"], DAY, "dst_ip"),
    "pair": (["src_ip", "dst_ip"], HOUR, "dst_port"),
    "target": (["dst_ip"], 10 * MINUTE, "src_ip"),
}
_CATEGORICAL_FEATURES = [
    "severity",
    "source_net",
    "target_net",
    "service",
    "source_net_verdict",
]
_NUMERIC_FEATURES = [
    "denied",
    "log_bytes",
    *(
        f"{name}_{metric}"
        for name in _CONTEXT_WINDOWS
        for metric in ("volume", "variety", "denied")
    ),
]
_SCORE_DIGITS = 6


class ClassificationMetrics(NamedTuple):
    """Class counts and ROC AUC. The AUC is ``None`` unless both classes are present."""

    n_hostile: int
    n_harmless: int
    area_under_roc: float | None


def build_traffic_features(entries: DataFrame) -> DataFrame:
    """Build row-level and windowed features for each traffic entry that has a timestamp.

    Scans and floods cannot be detected from a single request, so the features include request
    counts, distinct counts and deny rates per source, destination and source-destination pair.
    """
    sent_bytes = numeric_prop("sentbyte")
    port = numeric_prop("dstPort")
    traffic = requests(
        entries.filter((prop("type") == "traffic") & F.isnotnull("event_time")),
        "doc_id",
        "severity",
        F.when(is_finite(sent_bytes) & (sent_bytes > 0), F.log1p(sent_bytes))
        .otherwise(0.0)
        .alias("log_bytes"),
        port.try_cast("int").cast("string").alias("service"),
    ).fillna("", ["src_ip", "dst_ip"])
    traffic = materialize(traffic)
    features, n_rows = traffic, traffic.count()
    for name, (keys, duration, distinct_col) in _CONTEXT_WINDOWS.items():
        period = floor_time(F.col("event_time"), duration)
        window_stats = traffic.groupBy(*keys, period.alias("period")).agg(
            F.log1p(F.count("*")).alias(f"{name}_volume"),
            F.log1p(F.count_distinct(distinct_col)).alias(f"{name}_variety"),
            (F.count_if("denied") / F.count("*")).alias(f"{name}_denied"),
        )
        features = features.withColumn("period", period)
        features = join_per_key(
            features, window_stats, [*keys, "period"], "doc_id", n_rows=n_rows
        )
    source_net = F.substring_index("src_ip", ".", 2)
    return features.withColumns(
        {
            "source_net": source_net,
            "target_net": F.substring_index("dst_ip", ".", 2),
            "source_net_verdict": F.concat_ws(" ", source_net, "denied"),
        }
    ).select("doc_id", "event_time", *_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES)


def train(features: DataFrame, labels: DataFrame, model_path: str) -> bool:
    """Fit a logistic regression and save it to a new directory. Return False if no entry is labelled."""
    examples = features.join(_prepare_labels(labels), "doc_id")
    examples = materialize(
        examples.repartition("doc_id").sortWithinPartitions("doc_id")
    )
    if examples.isEmpty():
        return False
    stages = [
        FeatureHasher(
            inputCols=_CATEGORICAL_FEATURES + _NUMERIC_FEATURES,
            outputCol="features",
            numFeatures=1 << 12,
        ),
        LogisticRegression(regParam=0.002, standardization=False, maxIter=40),
    ]
    Pipeline(stages=stages).fit(examples).save(model_path)
    return True


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Predict each entry's probability of being hostile with a saved model, and flag scores >= 0.5.

    Scores are rounded so that floating-point summation order across tasks does not affect them.
    """
    probability = F.round(vector_to_array(F.col("probability"))[1], _SCORE_DIGITS)
    return _select_scores(
        PipelineModel.load(model_path).transform(features), probability
    )


def evaluate(scores: DataFrame, labels: DataFrame) -> ClassificationMetrics:
    """Compute classification metrics for the scored entries that have labels."""
    labelled = materialize(
        scores.join(_prepare_labels(labels), "doc_id").select("score", "label")
    )
    is_hostile = F.col("label") == 1
    n_hostile, n_harmless = labelled.agg(
        F.count_if(is_hostile), F.count_if(~is_hostile)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(labelled) if n_hostile and n_harmless else None
    return ClassificationMetrics(n_hostile, n_harmless, auc)


def classify_hostile_traffic(
    entries: DataFrame, labels: DataFrame, split_time: datetime, model_path: str
) -> tuple[DataFrame, ClassificationMetrics]:
    """Train on traffic before ``split_time``, then score and evaluate the remaining traffic.

    Return the scores and metrics, and save the metrics with the model as ``quality.json``. If there
    is no labelled training data, no entry is flagged as hostile.
    """
    features = materialize(build_traffic_features(entries))
    is_train = F.col("event_time") < timestamp_literal(split_time)
    if train(features.filter(is_train), labels, model_path):
        scores = score(features.filter(~is_train), model_path)
    else:
        log.warning(
            "no entry before %s has a verdict, so no model was trained", split_time
        )
        scores = _select_scores(features.filter(~is_train), F.lit(0.0))
    metrics = evaluate(scores, labels)
    log.info("on the verdicts from %s on: %s", split_time, metrics)
    report = json.dumps({"since": split_time.isoformat(), **metrics._asdict()})
    FileSystem(entries.sparkSession, model_path).publish_text(
        f"{model_path}/quality.json", report
    )
    return scores, metrics


def _select_scores(features: DataFrame, probability: Column) -> DataFrame:
    flagged = (probability >= 0.5).alias("flagged")
    return features.select("doc_id", "event_time", probability.alias("score"), flagged)


def _prepare_labels(labels: DataFrame) -> DataFrame:
    return labels.select(
        "doc_id", F.col("hostile").cast("double").alias("label")
    ).dropna()
