"""Producer-side operators that format rows of any table as syslog lines."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.priority import encode_priority
from logweir.functions.times import format_utc
from logweir.schema import NAME_FIELDS, NIL


def quoted(value: Column) -> Column:
    """Quote a property value to mark it as text. Only numbers, addresses and clock times parse unquoted."""
    return F.concat(F.lit('"'), value.cast("string"), F.lit('"'))


def format_lines(df: DataFrame, properties: Mapping[str, Column]) -> DataFrame:
    """Add ``line_text``, a plain syslog line containing the given properties in order.

    The header is built from ``source_ip``, ``facility_code``, ``severity_code``, ``event_time`` and
    any ``NAME_FIELDS`` present in ``df``. Rows with a null header field or an unknown code are
    dropped, and null properties are omitted. Values are not escaped.
    """
    space = F.lit(" ")
    header = [
        F.col("source_ip"),
        F.lit("|<"),
        encode_priority(F.col("facility_code"), F.col("severity_code")).cast("string"),
        F.lit(">1 "),
        format_utc(F.col("event_time")),
    ]
    for name in NAME_FIELDS:
        header += [space, F.col(name) if name in df.columns else F.lit(NIL)]
    pairs = [
        F.concat(F.lit(f"{key}="), value.cast("string"))
        for key, value in properties.items()
    ]
    line = F.concat(*header, space, F.concat_ws(" ", F.lit(NIL), *pairs))
    return df.filter(F.concat(*header).isNotNull()).withColumn("line_text", line)


def format_flows(flows: DataFrame) -> DataFrame:
    """Deduplicate flow records and format each as a firewall log line."""
    return flow_lines(flows.distinct())


def flow_lines(flows: DataFrame) -> DataFrame:
    """Format batch or streaming flow records as log lines, returning ``flow_id`` and ``line_text``."""
    properties = {
        "eventtime": F.unix_millis("event_time"),
        "logid": quoted(F.col("log_id")),
        "type": quoted(F.lit("traffic")),
        "subtype": quoted(F.lit("forward")),
        "level": quoted(F.lit("notice")),
        "srcip": F.col("src_ip"),
        "srcport": F.col("src_port"),
        "dstIp": F.col("dst_ip"),
        "dstPort": F.col("dst_port"),
        "action": quoted(F.col("verdict")),
    }
    return format_lines(flows, properties).select("flow_id", "line_text")
