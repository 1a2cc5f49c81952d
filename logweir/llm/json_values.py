"""Strict parsing, canonical serialization and schema validation for JSON in tool calls."""

import json
import math
import operator
import re
from collections.abc import Iterator
from itertools import chain, repeat

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each JSON Schema constraint keyword to the type it applies to and its predicate.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "uniqueItems": (
        "array",
        lambda value, unique: not unique
        or len(set(map(to_canonical_json, value))) == len(value),
    ),
}
_SUBSCHEMA_KEYWORDS = ("items", "additionalProperties", "not")
_SUBSCHEMA_LIST_KEYWORDS = ("prefixItems", "allOf", "anyOf", "oneOf")
_DEFINITION_KEYWORDS = ("$defs", "definitions")
_STRUCTURE_KEYWORDS = ("type", "enum", "const", "properties", "required", "$ref")
_ANNOTATION_KEYWORDS = (
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "deprecated",
)
_KEYWORDS = {
    *_LIMIT_KEYWORDS,
    *_SUBSCHEMA_KEYWORDS,
    *_SUBSCHEMA_LIST_KEYWORDS,
    *_DEFINITION_KEYWORDS,
    *_STRUCTURE_KEYWORDS,
    *_ANNOTATION_KEYWORDS,
}


def parse(text: str) -> object:
    """Parse JSON, reading whole numbers as integers. Raise ValueError on duplicate keys, NaN or lone surrogates."""
    try:
        value = json.loads(
            text,
            object_pairs_hook=_build_object,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
        to_canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("the value is nested too deeply") from error
    return value


def to_canonical_json(value: object) -> str:
    """Serialize a value as canonical JSON: keys sorted by code point, no whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def check_schema(schema: dict | bool) -> dict | bool:
    """Return a schema ready for ``iter_violations``, with references inlined and numbers normalized by ``parse``.

    Raise ValueError for unsupported features: unknown keywords or types, and remote or recursive references.
    """
    if isinstance(schema := parse(json.dumps(schema)), bool):
        return schema
    definitions = {
        f"#/{section}/{name}": subschema
        for section in _DEFINITION_KEYWORDS
        for name, subschema in schema.get(section, {}).items()
    }
    return _resolve_schema(schema, definitions)


def iter_violations(
    value: object, schema: dict | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the path and keyword of each violation in a parsed value, given a schema from ``check_schema``."""

    def matches(candidate: dict | bool) -> bool:
        return not any(iter_violations(value, candidate))

    if isinstance(schema, bool):
        yield from () if schema else (f"{path} not allowed",)
        return
    if not any(type(value) in _TYPES[name] for name in _get_schema_types(schema)):
        yield f"{path} type"
    if "enum" in schema and to_canonical_json(value) not in map(
        to_canonical_json, schema["enum"]
    ):
        yield f"{path} enum"
    if "const" in schema and to_canonical_json(value) != to_canonical_json(
        schema["const"]
    ):
        yield f"{path} const"
    if "anyOf" in schema and not any(map(matches, schema["anyOf"])):
        yield f"{path} anyOf"
    if "oneOf" in schema and sum(map(matches, schema["oneOf"])) != 1:
        yield f"{path} oneOf"
    if "not" in schema and matches(schema["not"]):
        yield f"{path} not"
    for subschema in schema.get("allOf", ()):
        yield from iter_violations(value, subschema, path)
    for keyword, (name, predicate) in _LIMIT_KEYWORDS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[name]
            and not predicate(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    if isinstance(value, list):
        item_schemas = chain(
            schema.get("prefixItems", ()), repeat(schema.get("items", True))
        )
        for index, (item, child_schema) in enumerate(zip(value, item_schemas)):
            yield from iter_violations(item, child_schema, f"{path}[{index}]")
    if isinstance(value, dict):
        yield from (
            f"{path}.{name} required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            child_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[name], child_schema, f"{path}.{name}")


def _resolve_schema(
    schema: dict | bool, definitions: dict[str, dict | bool]
) -> dict | bool:
    if isinstance(schema, bool):
        return schema
    if unknown := (schema.keys() - _KEYWORDS) | (
        set(_get_schema_types(schema)) - _TYPES.keys()
    ):
        raise ValueError(f"unsupported schema keywords or types: {sorted(unknown)}")
    resolved = {
        keyword: rule
        for keyword, rule in schema.items()
        if keyword not in ("$ref", *_DEFINITION_KEYWORDS)
    }
    for keyword in schema.keys() & _SUBSCHEMA_KEYWORDS:
        resolved[keyword] = _resolve_schema(schema[keyword], definitions)
    for keyword in schema.keys() & _SUBSCHEMA_LIST_KEYWORDS:
        resolved[keyword] = [
            _resolve_schema(subschema, definitions) for subschema in schema[keyword]
        ]
    resolved["properties"] = {
        name: _resolve_schema(subschema, definitions)
        for name, subschema in schema.get("properties", {}).items()
    }
    if "$ref" in schema:
        remaining_definitions = dict(definitions)
        if (target := remaining_definitions.pop(schema["$ref"], None)) is None:
            raise ValueError(f"unknown or recursive schema reference: {schema['$ref']}")
        resolved["allOf"] = [
            *resolved.get("allOf", ()),
            _resolve_schema(target, remaining_definitions),
        ]
    return resolved


def _get_schema_types(schema: dict) -> list[str]:
    types = schema.get("type", list(_TYPES))
    return [types] if isinstance(types, str) else types


def _build_object(pairs: list[tuple[str, object]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("a member is repeated")
    return members


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError("a number is not finite")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number
