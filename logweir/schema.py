"""Schemas for broker records and log entries."""

DEFAULT_TOPIC = "syslog"

# Topic, partition and offset identify a record; rows with the same key are duplicate deliveries.
RECORD_KEY = ("topic", "partition_no", "offset_no")
RECORD_SCHEMA = (
    "topic string, partition_no bigint, offset_no bigint, broker_time timestamp, time_type int,"
    " record_key binary, record_value binary"
)

# A consumer group's committed offset: ``next_offset`` is the first offset it has not consumed.
COMMIT_SCHEMA = (
    "group_name string, topic string, partition_no bigint, next_offset bigint,"
    " commit_time timestamp"
)

# A firewall flow record for one connection, before it is formatted as a log line.
FLOW_SCHEMA = (
    "flow_id bigint, source_ip string, facility_code int, severity_code int,"
    " event_time timestamp, host_name string, app_name string, log_id string, src_ip string,"
    " src_port int, dst_ip string, dst_port int, verdict string"
)

# ``text`` holds the raw value; ``num`` is also set when the value is numeric.
PROPERTY_VALUE_TYPE = "struct<text:string,num:double>"
PROPERTIES_TYPE = f"map<string,{PROPERTY_VALUE_TYPE}>"

ENTRY_TYPES = {
    "source_ip": "string",
    "facility": "string",
    "severity": "string",
    "properties": PROPERTIES_TYPE,
    "message": "string",
    "event_time": "timestamp",
    "host_name": "string",
    "app_name": "string",
    "proc_id": "string",
    "msg_id": "string",
}
ENTRY_FIELDS = tuple(ENTRY_TYPES)
ENTRY_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ENTRY_TYPES.items()
)

# Identifier fields of the syslog header, in the order they appear in a log line.
NAME_FIELDS = ("host_name", "app_name", "proc_id", "msg_id")
NIL = "-"
