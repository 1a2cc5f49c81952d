"""Build and parse daily index names of the form ``<prefix>-<yyyy-MM-dd>``."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions.times import utc_day

DEFAULT_PREFIX = "syslog"
DEFAULT_PATTERN = "syslog*"
UNDATED = "undated"

_DATE_SUFFIX_PATTERN = r"-(\d{4}-\d\d-\d\d)\z"


def validate_prefix(prefix: str) -> str:
    """Return the prefix if a search cluster would accept it; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[a-z0-9_-]+", prefix or ""):
        raise ValueError(
            f"an index prefix has only lower-case letters, digits, - and _: {prefix!r}"
        )
    return prefix


def build_daily_index_name(prefix: Column, timestamp: Column) -> Column:
    """Return the index name for a timestamp's UTC date, or the undated index name if it is null."""
    return F.concat_ws(
        "-", prefix, F.coalesce(utc_day(timestamp).cast("string"), F.lit(UNDATED))
    )


def index_day(index_name: Column) -> Column:
    """Parse the date suffix of an index name, or return null if it is missing or invalid."""
    return F.regexp_extract(index_name, _DATE_SUFFIX_PATTERN, 1).try_cast("date")


def extract_index_prefix(index_name: Column) -> Column:
    """Strip the date suffix from an index name."""
    return F.regexp_replace(index_name, _DATE_SUFFIX_PATTERN, "")


def matches_pattern(index_name: Column, pattern: Column) -> Column:
    """Check whether the entire index name matches a pattern whose only wildcard is ``*``."""
    escaped = F.regexp_replace(pattern, r"[\\%_]", r"\\$0")
    return F.like(index_name, F.translate(escaped, "*", "%"))
