"""Strict parsing of JSON objects with an unknown schema.

Spark's JSON parsers have limitations that matter here: they ignore trailing text, the variant type
rejects duplicate keys, and a string map cannot distinguish ``"1"`` from ``1``. Before parsing, every
string ``"a"`` is therefore tagged as ``"|a"`` and every number ``1`` as ``"1|"``. The first character
of a parsed value then identifies its type, numbers keep their original formatting, and the input
cannot spoof the untagged end marker appended to it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions.evaluation import let
from logweir.functions.pairs import build_item, deduplicate_by_key, build_property_value

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"(?<!\d)-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_SCALAR_PATTERN = (
    rf'(?<!\\)"({_STRING_BODY_PATTERN})"|({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
)
_TAGGED_SCALAR_PATTERN = rf'(")\|({_STRING_BODY_PATTERN}")|"([^|"]++)\|"'
_END_MARKER = "end"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_members(json_text: Column) -> Column:
    """Parse the top-level members of a JSON object into ``array<struct<key, kind, text, num>>``.

    Returns null unless the input is exactly one strict JSON object. Duplicate keys keep their last
    value. ``kind`` is string, number, boolean, null or nested. ``text`` holds the content of a
    string, null for JSON null, and JSON text for any other value.
    """

    def extract_members(objects: Column) -> Column:
        is_single_object = (F.size(objects) == 2) & F.map_contains_key(
            F.get(objects, 1), _END_MARKER
        )
        return F.when(
            is_single_object,
            deduplicate_by_key(
                F.transform(F.map_entries(F.get(objects, 0)), _parse_member)
            ),
        )

    tagged_json = F.regexp_replace(json_text, _SCALAR_PATTERN, '"$2|$1"')
    wrapped_json = F.concat(
        F.lit("["), tagged_json, F.lit(f',{{"{_END_MARKER}":null}}]')
    )
    objects = F.from_json(
        wrapped_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )
    return F.when(
        F.regexp_extract(json_text, r"^\s*+(.?)", 1) == "{",
        let(objects, extract_members),
    )


def members_to_items(members: Column, kinds: tuple[str, ...]) -> Column:
    """Filter JSON members by ``kind`` and convert them to property items."""
    return F.transform(
        F.filter(members, lambda member: member["kind"].isin(*kinds)),
        lambda member: build_item(
            member["key"], build_property_value(member["text"], member["num"])
        ),
    )


def _parse_member(entry: Column) -> Column:
    value = entry["value"]
    is_string = value.startswith("|")
    is_number = value.endswith("|") & ~is_string
    kind = (
        F.when(value.isNull(), "null")
        .when(is_string, "string")
        .when(is_number, "number")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("nested")
    )
    number_text = F.substring_index(value, "|", 1)
    text = (
        F.when(is_string, F.substr(value, F.lit(2)))
        .when(is_number, number_text)
        .otherwise(F.regexp_replace(value, _TAGGED_SCALAR_PATTERN, "$1$2$3"))
    )
    return F.struct(
        F.substr(entry["key"], F.lit(2)).alias("key"),
        kind.alias("kind"),
        text.alias("text"),
        F.when(is_number, number_text.try_cast("double")).alias("num"),
    )
