"""Convert IPv4 addresses to integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
IPV4_PATTERN = (
    rf"^{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\z"
)


def ipv4_to_long(address: Column) -> Column:
    """Return the 32-bit value of an IPv4 address, or null if it is malformed or an octet exceeds 255."""
    value = F.lit(0)
    for position in range(1, 5):
        octet = F.substring_index(F.substring_index(address, ".", position), ".", -1)
        value = value * 256 + octet.cast("bigint")
    return F.when(address.rlike(IPV4_PATTERN), value)
