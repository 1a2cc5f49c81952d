"""Map IP addresses to network zones by longest prefix match."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.addresses import ipv4_to_long
from logweir.functions.evaluation import once
from logweir.functions.properties import prop
from logweir.operators.firewall import requests
from logweir.workspace import broadcast_if_small

UNKNOWN_ZONE = "unknown"

# Most specific first. Each CIDR range expands to at most 256 prefixes, with its length rounded up to one of these.
_PREFIX_LENGTHS = (32, 24, 16, 8)


def with_zones(
    df: DataFrame, zones: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Add a zone column for each ``{zone column: address column}``; unmatched addresses get ``unknown``.

    Uses the longest matching prefix, breaks ties by the smallest zone name, and skips malformed
    ranges. Each address column takes four equi-joins, which never duplicate rows, even if ranges
    are nested or repeated.
    """
    prefix_lookup = broadcast_if_small(_expand_zone_prefixes(zones))
    for zone_col, address_col in columns.items():
        df = df.withColumn("address_no", once(ipv4_to_long(F.col(address_col))))
        candidate_cols = []
        for prefix_length in _PREFIX_LENGTHS:
            df = df.withColumn(
                "cell", _prefix_key(F.col("address_no"), F.lit(prefix_length))
            )
            df = df.join(prefix_lookup, "cell", "left").withColumnRenamed(
                "zone_name", f"zone_{prefix_length}"
            )
            candidate_cols.append(f"zone_{prefix_length}")
        df = df.withColumn(zone_col, F.coalesce(*candidate_cols, F.lit(UNKNOWN_ZONE)))
        df = df.drop("address_no", "cell", *candidate_cols)
    return df


def zone_traffic_matrix(entries: DataFrame, zones: DataFrame) -> DataFrame:
    """Count total, allowed and denied firewall requests per source and destination zone."""
    traffic = requests(entries.filter(prop("type") == "traffic"))
    return (
        with_zones(traffic, zones, {"src_zone": "src_ip", "dst_zone": "dst_ip"})
        .groupBy("src_zone", "dst_zone")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_if("allowed").alias("n_allowed"),
            F.count_if("denied").alias("n_denied"),
        )
    )


def _expand_zone_prefixes(zones: DataFrame) -> DataFrame:
    """Expand CIDR ranges into the octet-aligned prefixes they fully cover, with one zone per prefix."""
    cidr_pattern = r"^([\d.]++)/(\d\d?)\z"
    prefix_length = F.col("bits")
    address = F.col("address_no")
    ranges = zones.select(
        "zone_name",
        ipv4_to_long(F.regexp_extract("address_range", cidr_pattern, 1)).alias(
            "address_no"
        ),
        F.regexp_extract("address_range", cidr_pattern, 2)
        .try_cast("int")
        .alias("bits"),
    )
    n_addresses = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), 32 - prefix_length
    )
    network_address = address - address % n_addresses
    aligned_length = F.greatest(F.ceil(prefix_length / 8) * 8, F.lit(8)).cast("int")
    prefix_keys = F.sequence(
        _prefix_key(network_address, aligned_length),
        _prefix_key(network_address + n_addresses - 1, aligned_length),
    )
    return (
        ranges.dropna()
        .filter(prefix_length <= 32)
        .withColumn("cell", F.explode(prefix_keys))
        .groupBy("cell")
        .agg(
            F.min_by("zone_name", F.struct(-prefix_length, "zone_name")).alias(
                "zone_name"
            )
        )
    )


def _prefix_key(address: Column, prefix_length: Column) -> Column:
    """Build a join key from an address prefix; a leading 1 bit prevents collisions across prefix lengths."""
    return F.call_function("shiftright", address + (1 << 32), 32 - prefix_length)
