"""Committed offsets of each consumer group for each broker partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.records import PARTITION_KEY, latest_positions
from logweir.schema import COMMIT_SCHEMA
from logweir.sources.table import READ_GRACE, ParquetTable


class OffsetStore:
    """A small table of offset commits. Each job overwrites only its own, so jobs can commit concurrently."""

    def __init__(self, spark: SparkSession, path: str):
        self._commits = ParquetTable(
            spark, path, "job", f"job string, {COMMIT_SCHEMA}", READ_GRACE
        )

    def read(self) -> DataFrame:
        """Return the latest commit for each group and partition, across all jobs."""
        return latest_positions(self._commits.read())

    def offsets(self, group: str, topic: str) -> dict[int, int]:
        """Return the group's next offset to read, keyed by partition."""
        group_commits = self.read().filter(
            (F.col("group_name") == group) & (F.col("topic") == topic)
        )
        return dict(group_commits.select("partition_no", "next_offset").collect())

    def append(self, commits: DataFrame) -> None:
        """Import external commits. The latest commit takes precedence even if it rewinds an offset."""
        self._commits.append(
            latest_positions(commits).withColumn("job", F.lit("imported"))
        )

    def commit(self, group: str, new_offsets: DataFrame, job: str) -> None:
        """Advance a group to ``next_offset`` in the given partitions, never moving an offset backwards."""
        previous = (
            self.read()
            .filter(F.col("group_name") == group)
            .withColumnRenamed("next_offset", "offset_before")
        )
        commits = new_offsets.join(previous, PARTITION_KEY, "left").select(
            F.lit(group).alias("group_name"),
            *PARTITION_KEY,
            F.greatest("next_offset", "offset_before").alias("next_offset"),
            F.greatest(F.current_timestamp(), "commit_time").alias("commit_time"),
        )
        self._commits.rewrite(
            [job],
            lambda df: latest_positions(df.drop("job").unionByName(commits)).withColumn(
                "job", F.lit(job)
            ),
        )
