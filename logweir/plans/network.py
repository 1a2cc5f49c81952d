"""Firewall traffic reports: denied requests, threat detection and connection graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.times import MINUTE
from logweir.operators import firewall, graph, threats, zones
from logweir.sources.datasets import read_entries, read_syslog_records, read_table
from logweir.workspace import ensure_parallelism


def denied_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count denied requests and their distinct sources per day and severity from raw records."""
    return firewall.denied_traffic_in_records(
        ensure_parallelism(read_syslog_records(spark, data_dir))
    )


def unreachable_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination servers and ports with requests denied by a firewall."""
    return firewall.unreachable_servers(read_entries(spark, data_dir))


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten source addresses by bytes sent."""
    return firewall.top_talkers(read_entries(spark, data_dir), 10)


def blocked_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more denials per source, destination and port, and when access was restored."""
    return firewall.blocked_episodes(read_entries(spark, data_dir))


def denials_after_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count denied requests in the hour after each rule change."""
    return firewall.denials_after_change(read_entries(spark, data_dir))


def zone_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count allowed and denied requests for each pair of network zones."""
    network_zones = read_table(spark, data_dir, "network_zones")
    return zones.zone_traffic_matrix(read_entries(spark, data_dir), network_zones)


def detect_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan stored entries for sources with 20 or more requests in a 30-minute sliding window."""
    requests = firewall.requests(read_entries(spark, data_dir)).dropna(
        subset=["dst_ip"]
    )
    return threats.detect_bursts(
        requests, "src_ip", 30 * MINUTE, threshold=20, slide=10 * MINUTE
    )


def port_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that probe ten or more ports on one server within an hour."""
    return threats.port_scans(read_entries(spark, data_dir))


def login_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins with three or more failures for the same account in the preceding ten minutes."""
    return threats.login_guessing(read_entries(spark, data_dir))


def remote_access_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of hosts linked by remote sessions."""
    return graph.remote_access_groups(read_entries(spark, data_dir))


def intrusion_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace possible lateral movement from hosts with intrusion alerts, with each host's earliest exposure time."""
    return graph.intrusion_spread(read_entries(spark, data_dir))


def server_dependency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use PageRank to score how much of the network depends on each address, directly or transitively."""
    return graph.dependency_rank(read_entries(spark, data_dir))
