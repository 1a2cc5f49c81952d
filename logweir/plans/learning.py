"""Machine learning jobs over the stored entries."""

from pyspark.sql import DataFrame, SparkSession

from logweir.learning import forecast, hostile, outliers, peers, templates
from logweir.plans.calendar import FIRST_WEEK, NOW, THIRD_WEEK
from logweir.sources.datasets import read_entries, read_table
from logweir.workspace import new_temp_path


def classify_hostile_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labeled entries from before the third week, and score all traffic from then on.

    The model and its ``quality.json`` are saved to a new ``model-...`` folder under the shared folder.
    """
    scores, _ = hostile.classify_hostile_traffic(
        read_entries(spark, data_dir),
        read_table(spark, data_dir, "entry_labels"),
        THIRD_WEEK,
        new_temp_path(spark, "model"),
    )
    return scores


def forecast_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly volume for the third week, training on the previous two weeks."""
    return forecast.forecast_hourly_volume(
        read_entries(spark, data_dir), FIRST_WEEK, THIRD_WEEK, NOW
    )


def cluster_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group senders into five clusters by logging behavior and report each sender's distance from its cluster."""
    return peers.cluster_senders(read_entries(spark, data_dir), k=5)


def mine_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring templates, with placeholders for variable tokens, from each application's free text."""
    return templates.mine_message_templates(read_entries(spark, data_dir))


def score_unusual_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all (source, hour) pairs by anomaly score."""
    return outliers.score_unusual_sources(read_entries(spark, data_dir))
