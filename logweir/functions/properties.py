"""Accessors for a log entry's typed property map.

A map entry with a null value or null text is always treated as absent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PROPERTY_PREFIX = "properties."


def prop(key: str) -> Column:
    """Return the text of a numeric or string property, or null if it is absent."""
    return F.col("properties")[key]["text"]


def numeric_prop(key: str) -> Column:
    """Return a property's numeric value, or null if it is absent or a string."""
    return F.when(prop(key).isNotNull(), F.col("properties")[key]["num"])


def resolve_field(name: str, numeric: bool = False) -> Column:
    """Resolve ``properties.<key>`` to a property and any other name to a column."""
    if not name.startswith(PROPERTY_PREFIX):
        return F.col(name)
    key = name.removeprefix(PROPERTY_PREFIX)
    return numeric_prop(key) if numeric else prop(key)


def is_denied() -> Column:
    """Check whether the entry records a denied request."""
    return prop("action").eqNullSafe("Denied")


def is_allowed() -> Column:
    """Check whether the entry records an allowed request."""
    return prop("action").eqNullSafe("Allowed")


def is_finite(number: Column) -> Column:
    """Check whether a double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def drop_absent_properties(properties: Column | str = "properties") -> Column:
    """Remove map entries with a null value or null text."""
    return F.map_filter(properties, lambda _, value: value["text"].isNotNull())


def properties_text(properties: Column | str = "properties") -> Column:
    """Format the map as one line sorted by key: ``key=1`` for numbers, ``key="a"`` for strings."""

    def format_pair(entry: Column) -> Column:
        value = entry["value"]
        quote = F.when(value["num"].isNull(), '"').otherwise("")
        pair = F.concat(entry["key"], F.lit("="), quote, value["text"], quote)
        return F.struct(entry["key"].alias("key"), pair.alias("pair"))

    return F.array_join(
        F.sort_array(F.transform(F.map_entries(properties), format_pair))["pair"], " "
    )


def infer_type(n_values: Column, n_numeric: Column) -> Column:
    """Infer ``absent``, ``number``, ``string`` or ``mixed`` from the total and numeric value counts."""
    return (
        F.when(n_values == 0, "absent")
        .when(n_numeric == n_values, "number")
        .when(n_numeric == 0, "string")
        .otherwise("mixed")
    )
