"""SparkSession configuration tuned for this library."""

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Skewed joins are usually followed by an aggregation; split skewed partitions even then.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Logs compress well and are expensive to parse, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # The default of 100 is too small to cache a streaming job's generated classes across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "logweir") -> SparkSession.Builder:
    """Return a builder with ``SESSION_DEFAULTS``. These are tuning settings and do not affect results."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)
