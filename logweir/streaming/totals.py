"""Running totals over all valid lines, including late data. Each micro-batch is merged into a table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.priority import SERIOUS_SEVERITIES
from logweir.functions.properties import is_denied, numeric_prop, prop
from logweir.functions.times import HOUR, floor_time
from logweir.operators.parse import filter_containing, parse_records
from logweir.operators.sequences import top_n
from logweir.schema import RECORD_KEY
from logweir.sources.table import BatchId
from logweir.streaming.monitor import Monitor, day_partition

_SINGLE_PARTITION = "all"


@dataclass
class HourlyTotals(Monitor):
    """Line, denied request and byte totals per hour, facility and severity, updated by late data."""

    columns = (
        "hour_start timestamp, facility string, severity string, n_lines bigint, n_denied bigint,"
        " sent_bytes double"
    )

    def observe(self, records_df: DataFrame) -> DataFrame:
        lines_df = parse_records(records_df, ("action", "sentbyte")).select(
            *RECORD_KEY,
            floor_time(F.col("event_time"), HOUR).alias("hour_start"),
            "facility",
            "severity",
            is_denied().cast("bigint").alias("n_denied"),
            F.zeroifnull(numeric_prop("sentbyte")).alias("sent_bytes"),
        )
        return self.each_once(lines_df).select(
            day_partition("hour_start"), F.lit(1).alias("n_lines"), "*"
        )

    def update(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.table.merge(self._summed(batch_df), self._summed, batch_id)

    @staticmethod
    def _summed(df: DataFrame) -> DataFrame:
        return df.groupBy("part", "hour_start", "facility", "severity").agg(
            *(F.sum(name).alias(name) for name in ("n_lines", "n_denied", "sent_bytes"))
        )


@dataclass
class SenderStatus(Monitor):
    """One row per device with its counts and its latest line by broker time, partition and offset."""

    columns = (
        "source_ip string, n_lines bigint, n_serious bigint, first_seen timestamp,"
        " latest struct<broker_time:timestamp,partition_no:bigint,offset_no:bigint,"
        "host_name:string,severity:string,message:string>"
    )

    def observe(self, records_df: DataFrame) -> DataFrame:
        deduplicated_df = self.each_once(
            records_df.select(*RECORD_KEY, "broker_time", "record_value")
        )
        line_struct = F.struct(
            "broker_time",
            "partition_no",
            "offset_no",
            "host_name",
            "severity",
            "message",
        )
        return parse_records(deduplicated_df).select(
            F.lit(_SINGLE_PARTITION).alias("part"),
            "source_ip",
            F.lit(1).alias("n_lines"),
            F.col("severity").isin(*SERIOUS_SEVERITIES).cast("int").alias("n_serious"),
            F.col("broker_time").alias("first_seen"),
            line_struct.alias("latest"),
        )

    def update(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.table.merge(self._per_sender(batch_df), self._per_sender, batch_id)

    def read(self) -> DataFrame:
        status_df = super().read()
        return status_df.withColumns(
            {
                "last_seen": F.col("latest.broker_time"),
                "last_host": F.col("latest.host_name"),
                "last_severity": F.col("latest.severity"),
                "last_message": F.col("latest.message"),
            }
        ).drop("latest")

    @staticmethod
    def _per_sender(df: DataFrame) -> DataFrame:
        return df.groupBy("part", "source_ip").agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_serious").alias("n_serious"),
            F.min("first_seen").alias("first_seen"),
            F.max("latest").alias("latest"),
        )


@dataclass
class TopDestinations(Monitor):
    """Track the most requested destinations with a Misra-Gries summary of at most ``counters`` rows.

    Estimates never overcount, and undercount by at most ``1 / (counters + 1)`` of the total line
    count, regardless of batching (Agarwal et al., Mergeable Summaries, 2012). Addresses whose
    estimated share is at least ``min_share`` are reported. An extra row with a null address stores
    the exact total.
    """

    counters: int = 2000
    min_share: float = 0.004

    columns = "dst_ip string, n_lines bigint"

    def observe(self, records_df: DataFrame) -> DataFrame:
        entries_df = parse_records(filter_containing(records_df, "dstIp="), ("dstIp",))
        lines_df = entries_df.select(
            *RECORD_KEY, prop("dstIp").alias("dst_ip")
        ).dropna()
        address_and_total = F.explode(F.array("dst_ip", F.lit(None)))
        return self.each_once(lines_df).select(
            address_and_total.alias("dst_ip"), F.lit(1).alias("n_lines")
        )

    def update(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.table.rewrite(
            [_SINGLE_PARTITION],
            lambda stored_df: self._reduced(
                stored_df.drop("part").unionByName(batch_df)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        summary_df = super().read()
        total = summary_df.filter(F.isnull("dst_ip")).agg(F.max("n_lines")).scalar()
        return (
            summary_df.dropna()
            .select(
                "dst_ip",
                F.col("n_lines").alias("estimated_lines"),
                total.alias("n_total"),
            )
            .filter(F.col("estimated_lines") >= F.col("n_total") * self.min_share)
        )

    def _reduced(self, counts_df: DataFrame) -> DataFrame:
        """Keep the total and the top counters, decrementing each counter by the largest evicted count."""
        n_rows = self.counters + 2
        top_counts_df = top_n(
            counts_df.groupBy("dst_ip").agg(F.sum("n_lines").alias("n_lines")),
            [F.desc("n_lines"), F.asc_nulls_first("dst_ip")],
            n_rows,
            "rank_no",
        )
        max_evicted_count = F.max(
            F.when(F.col("rank_no") == n_rows, F.col("n_lines"))
        ).over(Window.partitionBy())
        decrement = F.zeroifnull(F.when(F.isnotnull("dst_ip"), max_evicted_count))
        return top_counts_df.select(
            F.lit(_SINGLE_PARTITION).alias("part"),
            "dst_ip",
            (F.col("n_lines") - decrement).alias("n_lines"),
        ).filter(F.col("n_lines") > 0)
