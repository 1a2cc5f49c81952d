"""Convert entries to and from search cluster JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.evaluation import once
from logweir.functions.json_members import parse_json_members, members_to_items
from logweir.functions.properties import is_finite, drop_absent_properties
from logweir.functions.times import format_utc, parse_timestamp
from logweir.schema import ENTRY_FIELDS

# Maps each entry field to its JSON member name.
MEMBER_NAMES = {
    "source_ip": "sourceIp",
    "facility": "facility",
    "severity": "severity",
    "properties": "properties",
    "message": "message",
    "event_time": "timestamp",
    "host_name": "hostName",
    "app_name": "appName",
    "proc_id": "procId",
    "msg_id": "msgId",
}
REQUIRED_FIELDS = ("source_ip", "facility", "severity", "properties")

_DOCUMENT_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{3})?Z\z"


def to_documents(entries: DataFrame) -> DataFrame:
    """Replace the ten entry fields with ``document``, a single-line JSON object with exactly ten members.

    Properties with a finite numeric value are serialized as numbers, all others as strings.
    Null fields are written as explicit nulls.
    """

    def to_json_value(_: Column, value: Column) -> Column:
        number = value["num"]
        return F.when(is_finite(number), number.cast("variant")).otherwise(
            value["text"].cast("variant")
        )

    values = {name: F.col(name) for name in ENTRY_FIELDS} | {
        "properties": F.transform_values(drop_absent_properties(), to_json_value),
        "event_time": format_utc(F.col("event_time"), millis=True),
    }
    members = F.struct(
        *(value.alias(MEMBER_NAMES[name]) for name, value in values.items())
    )
    document = F.to_json(members, {"ignoreNullFields": "false"})
    return entries.withColumn("document", document).drop(*ENTRY_FIELDS)


def from_documents(documents: DataFrame, column: str = "document") -> DataFrame:
    """Validate JSON documents and add their entry fields, plus a ``reason`` for rejected documents.

    A valid document is a single strict JSON object whose required members have the expected types.
    All entry fields of a rejected document are null. An optional member of the wrong type nulls
    only that field. Properties that are neither numbers nor strings are dropped.
    """

    def get_member_text(field: str, kind: str) -> Column:
        member = F.col("members")[MEMBER_NAMES[field]]
        return F.when(member["kind"] == kind, member["text"])

    keyed_members = F.transform(
        parse_json_members(F.col(column)),
        lambda member: F.struct(member["key"], member),
    )
    raw_fields = {name: get_member_text(name, "string") for name in ENTRY_FIELDS}
    properties_json = get_member_text("properties", "nested")
    raw_fields["properties"] = F.when(properties_json.startswith("{"), properties_json)

    reason = F.when(F.col("members").isNull(), "not_an_object")
    for name in REQUIRED_FIELDS:
        reason = reason.when(raw_fields[name].isNull(), f"bad_{name}")

    time_text = raw_fields["event_time"]
    fields = raw_fields | {
        "event_time": parse_timestamp(
            F.when(time_text.rlike(_DOCUMENT_TIME), time_text)
        ),
        "properties": F.map_from_entries(
            members_to_items(
                parse_json_members(raw_fields["properties"]), ("number", "string")
            )
        ),
    }
    return (
        documents.withColumn("members", once(F.map_from_entries(keyed_members)))
        .withColumn("reason", reason)
        .withColumns(
            {name: F.when(F.isnull("reason"), value) for name, value in fields.items()}
        )
        .drop("members")
    )


def describe_documents(documents: DataFrame) -> DataFrame:
    """Parse each serialized ``document`` and add its message, timestamp and property counts by type."""
    values = F.map_values("parsed.properties")
    n_strings = F.size(
        F.filter(values, lambda value: F.schema_of_variant(value) == "STRING")
    ).cast("bigint")
    schema = "message string, timestamp string, properties map<string,variant>"
    return documents.withColumn("parsed", once(F.from_json("document", schema))).select(
        *documents.columns,
        F.col("parsed.timestamp").alias("doc_timestamp"),
        F.col("parsed.message").alias("doc_message"),
        (F.size(values) - n_strings).alias("n_numbers"),
        n_strings.alias("n_strings"),
    )
