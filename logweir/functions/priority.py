"""Encode and decode the syslog priority: ``facility * 8 + severity``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels for severity codes 0 to 7.
SEVERITIES = (
    "Emergency",
    "Alert",
    "Critical",
    "Error",
    "Warning",
    "Notice",
    "Informational",
    "Debug",
)
# Labels for facility codes 0 to 23.
FACILITIES = (
    "Kernel",
    "UserLevel",
    "MailSystem",
    "SystemDaemons",
    "Authorization",
    "Syslog",
    "Printer",
    "News",
    "Uucp",
    "Clock",
    "SecurityAuth",
    "Ftp",
    "Ntp",
    "LogAudit",
    "LogAlert",
    "ClockDaemon",
    "Local0",
    "Local1",
    "Local2",
    "Local3",
    "Local4",
    "Local5",
    "Local6",
    "Local7",
)
MAX_PRIORITY = len(FACILITIES) * len(SEVERITIES) - 1

HIGHEST_SEVERITIES = ("Emergency", "Alert")
SERIOUS_SEVERITIES = ("Emergency", "Alert", "Critical", "Error")
ROUTINE_SEVERITIES = ("Notice", "Informational", "Debug")


def decode_severity(priority: Column) -> Column:
    """Return the severity label for a priority."""
    return F.get(F.lit(list(SEVERITIES)), priority.bitwiseAND(7))


def decode_facility(priority: Column) -> Column:
    """Return the facility label for a priority, or null if it is out of range."""
    return F.get(F.lit(list(FACILITIES)), F.shiftright(priority, 3))


def encode_priority(facility_code: Column, severity_code: Column) -> Column:
    """Return the priority for a facility and severity code, or null if either is null or out of range."""
    is_valid_facility = facility_code.between(0, len(FACILITIES) - 1)
    is_valid_severity = severity_code.between(0, len(SEVERITIES) - 1)
    return F.when(
        is_valid_facility & is_valid_severity,
        facility_code * len(SEVERITIES) + severity_code,
    )
