"""Extract key-value pairs from a payload and build a typed property map.

Each syntax is parsed into *items*: an array of ``struct<key, value: struct<text, num>>`` in input
order. ``build_properties`` converts any such array to a map.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions.evaluation import let

# Matches key=value with a quoted or unquoted value. A key must start at a word boundary or at the
# end of the previous match, which keeps matching linear when a line is one very long word.
PAIR_PATTERN = r'(?:(?<!\w)|\G)\w+=(?:"[\w .:-]+"|[\d.:]+)'
# Matches digits with at most one decimal point.
NUMBER_PATTERN = r"^(?:\d++\.?\d*+|\.\d++)\z"
BRACKET_ITEM_PATTERN = r"\[(\w++ [^\[\]]++)\]"

# RFC 5424 structured data. IDs and names are visible ASCII, excluding =, ] and the double quote.
_SD_NAME_PATTERN = r'[!-~&&[^=\]"]]++'
_SD_PARAMETER_PATTERN = rf'{_SD_NAME_PATTERN}="(?:[^"\\]++|\\(?s:.))*+"'
SD_ELEMENT_PATTERN = rf"\[{_SD_NAME_PATTERN}(?: {_SD_PARAMETER_PATTERN})*+\]"


def build_property_value(text: Column, num: Column | None = None) -> Column:
    """Build a property value struct. Omit ``num`` for a string value."""
    number = F.lit(None).cast("double") if num is None else num
    return F.struct(text.alias("text"), number.alias("num"))


def build_item(key: Column, value: Column) -> Column:
    """Build an item struct from a key and its property value."""
    return F.struct(key.alias("key"), value.alias("value"))


def extract_pairs(payload: Column) -> Column:
    """Extract all raw ``key=value`` strings from a payload, in input order."""
    return F.regexp_extract_all(payload, F.lit(PAIR_PATTERN), 0)


def extract_pair_key(pair: Column) -> Column:
    """Extract the key from a ``key=value`` string."""
    return F.substring_index(pair, "=", 1)


def parse_pair_value(pair: Column) -> Column:
    """Parse a pair's value as a number if it is unquoted and numeric, otherwise as a string."""
    raw_value = F.substring_index(pair, "=", -1)
    return build_property_value(_unquote(raw_value), _parse_unquoted_number(raw_value))


def pairs_to_items(pairs: Column) -> Column:
    """Convert ``key=value`` strings to typed items."""
    return F.transform(
        pairs, lambda pair: build_item(extract_pair_key(pair), parse_pair_value(pair))
    )


def extract_pair_items(payload: Column) -> Column:
    """Extract a payload's ``key=value`` pairs as typed items."""
    return pairs_to_items(extract_pairs(payload))


def extract_bracket_items(payload: Column) -> Column:
    """Extract ``[key Value]`` items from a payload, matching only the innermost of nested brackets."""

    def parse_item(body: Column) -> Column:
        text = F.substr(body, F.instr(body, " ") + 1)
        number = F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))
        return build_item(
            F.substring_index(body, " ", 1), build_property_value(text, number)
        )

    return F.transform(
        F.regexp_extract_all(payload, F.lit(BRACKET_ITEM_PATTERN), 1), parse_item
    )


def extract_structured_data_items(structured_data: Column) -> Column:
    """Extract the parameters of ``[id name="value"]`` elements as string items keyed by ``id.name``."""

    def parse_element(element: Column) -> Column:
        def parse_parameter(parameter: Column) -> Column:
            element_id = F.regexp_extract(element, rf"^\[({_SD_NAME_PATTERN})", 1)
            escaped_value = F.regexp_extract(parameter, r'(?s)"(.*)"', 1)
            return build_item(
                F.concat_ws(".", element_id, F.substring_index(parameter, "=", 1)),
                build_property_value(
                    F.regexp_replace(escaped_value, r'\\(["\\\]])', "$1")
                ),
            )

        return F.transform(
            F.regexp_extract_all(element, F.lit(f" ({_SD_PARAMETER_PATTERN})"), 1),
            parse_parameter,
        )

    elements = F.regexp_extract_all(structured_data, F.lit(SD_ELEMENT_PATTERN), 0)
    return F.flatten(F.transform(elements, parse_element))


def deduplicate_by_key(items: Column) -> Column:
    """Deduplicate an array of structs by ``key``, keeping the last occurrence.

    Most arrays have no duplicate keys and are returned unchanged. The rest are sorted by key and
    position to avoid quadratic time on lines with thousands of pairs.
    """

    def deduplicate(elements: Column) -> Column:
        def keep_last_per_key(key_positions: Column) -> Column:
            last_positions = F.filter(
                key_positions,
                lambda entry, i: ~entry["key"].eqNullSafe(
                    F.get(key_positions, i + 1)["key"]
                ),
            )
            return F.transform(last_positions, lambda entry: elements[entry["at"]])

        key_positions = F.transform(
            elements, lambda item, i: F.struct(item["key"].alias("key"), i.alias("at"))
        )
        has_unique_keys = F.size(F.array_distinct(elements["key"])) == F.size(elements)
        return F.when(has_unique_keys, elements).otherwise(
            let(F.sort_array(key_positions), keep_last_per_key)
        )

    return let(items, deduplicate)


def build_properties(items: Column) -> Column:
    """Build a property map from items, keeping the last value and its type for duplicate keys."""
    return F.map_from_entries(deduplicate_by_key(items))


def serialize_pairs(payload: Column) -> Column:
    """Concatenate a payload's pairs, prefixing each with a semicolon, which cannot occur in a pair."""
    return F.concat(F.lit(";"), F.array_join(extract_pairs(payload), ";"))


def select_properties(serialized_pairs: Column, keys: Sequence[str]) -> Column:
    """Build a property map for only the given keys from the output of ``serialize_pairs``.

    The last value of each key is found by substring search in generated code, which is much
    cheaper than building the full map.
    """
    keys_and_values = []
    for key in keys:
        raw_value = F.substring_index(
            F.substring_index(serialized_pairs, f";{key}=", -1), ";", 1
        )
        text = F.when(raw_value != "", _unquote(raw_value))
        keys_and_values += [
            F.lit(key),
            build_property_value(text, _parse_unquoted_number(raw_value)),
        ]
    return F.create_map(*keys_and_values)


def strip_pairs(payload: Column) -> Column:
    """Remove ``key=value`` pairs from a payload, collapse repeated spaces and trim the result."""
    return F.trim(
        F.regexp_replace(F.regexp_replace(payload, PAIR_PATTERN, ""), "  +", " ")
    )


def _unquote(raw_value: Column) -> Column:
    return F.substring_index(F.substring_index(raw_value, '"', -2), '"', 1)


def _parse_unquoted_number(raw_value: Column) -> Column:
    """Cast an unquoted numeric value to double; return null otherwise.

    The input must be quoted or contain only digits, dots and colons. Excluding non-numeric values
    first avoids the exception that a failed cast would throw for every address.
    """
    has_at_most_one_dot = F.substring_index(raw_value, ".", 2) == raw_value
    is_number = (
        ~raw_value.startswith('"')
        & has_at_most_one_dot
        & ~raw_value.contains(":")
        & ~raw_value.isin("", ".")
    )
    return F.when(is_number, raw_value.cast("double"))
