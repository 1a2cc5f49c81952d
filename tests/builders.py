"""Short ways to make small inputs. All lines and names are made up for the tests."""

import uuid
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.schema import RECORD_SCHEMA
from logweir.sources.datasets import SCHEMAS

NOON = datetime(2024, 3, 1, 12)


def make_arrow_table(rows: Sequence[tuple | dict], schema_ddl: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema. Timestamps are UTC."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_df(
    spark: SparkSession, rows: Sequence[tuple | dict], schema_ddl: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl))


def make_lines_df(spark: SparkSession, lines: Sequence[str | None]) -> DataFrame:
    """Build a DataFrame of lines with a zero-based ``line_no``."""
    return make_df(spark, list(enumerate(lines)), "line_no bigint, line_text string")


def line(payload: str = "a=1", time: datetime = NOON, sender: str = "10.0.0.1") -> str:
    return f"{sender}|<13>1 {time:%Y-%m-%dT%H:%M:%SZ} h app - - - {payload}"


def record(offset: int, text: str, time: datetime = NOON, partition: int = 0) -> tuple:
    return ("syslog", partition, offset, time, 0, None, text.encode())


def deliver_records(broker_dir: Path, records: Sequence[tuple]) -> None:
    """Atomically write records to a directory that simulates the broker."""
    broker_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(records, RECORD_SCHEMA), broker_dir / ".arriving")
    (broker_dir / ".arriving").rename(broker_dir / f"{uuid.uuid4().hex}.parquet")


def make_entry(
    doc_id: int, properties: dict[str, str | float] | None = None, **overrides
) -> dict:
    """Build a stored log entry with default field values."""
    typed_properties = [
        (
            key,
            {
                "text": str(value),
                "num": None if isinstance(value, str) else float(value),
            },
        )
        for key, value in (properties or {}).items()
    ]
    return {
        "doc_id": doc_id,
        "index_name": "syslog-2024-03-01",
        "source_ip": "10.0.0.1",
        "facility": "Kernel",
        "severity": "Notice",
        "properties": typed_properties,
        "event_time": NOON,
        "app_name": "app",
        **overrides,
    }


def make_entries_df(spark: SparkSession, entries: Sequence[dict]) -> DataFrame:
    return make_df(spark, entries, SCHEMAS["log_entries"])
