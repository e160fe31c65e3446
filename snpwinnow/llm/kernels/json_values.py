"""Strict parsing, canonical serialization (RFC 8785) and schema validation of JSON values."""

import json
import math
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal
from typing import Any

# Values nested more deeply than this are treated as malformed.
MAX_DEPTH = 100

# Supported JSON Schema keywords. Validation keywords are enforced; annotation keywords are accepted but ignored.
_VALIDATION_KEYWORDS = frozenset(
    "type enum const anyOf properties required additionalProperties items minItems maxItems minLength maxLength "
    "pattern minimum maximum exclusiveMinimum exclusiveMaximum".split()
)
_ANNOTATION_KEYWORDS = frozenset(
    "$schema $id $comment title description default examples format deprecated".split()
)

_JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "number",
    str: "string",
    list: "array",
}


def _build_object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def _parse_number(literal: str) -> int | float:
    value = float(literal)
    if not math.isfinite(value):
        raise ValueError("a number is not finite")
    return (
        int(Decimal(repr(value))) if value.is_integer() and abs(value) < 1e21 else value
    )


def parse_json(source: str) -> Any:
    """Parse a JSON string, raising ``ValueError`` if it is malformed or has no canonical form."""
    try:
        value = json.loads(
            source,
            object_pairs_hook=_build_object,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
    except RecursionError as error:
        raise ValueError("the value is nested too deeply") from error
    canonical(value).encode()
    return value


def canonical(value: Any, depth: int = 0) -> str:
    """Serialize to canonical JSON: sorted keys, no whitespace, shortest number form. Integers keep full precision."""
    if depth > MAX_DEPTH:
        raise ValueError("the value is nested too deeply")
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
        return (
            "{"
            + ",".join(
                f"{canonical(key)}:{canonical(value[key], depth + 1)}" for key in keys
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(canonical(item, depth + 1) for item in value) + "]"
    if isinstance(value, float):
        return format(Decimal(repr(value)), "f" if 1e-6 <= abs(value) < 1e21 else "e")
    return json.dumps(value, ensure_ascii=False)


def check_schema_supported(schema: Mapping[str, Any] | bool) -> None:
    """Raise ``ValueError`` if the schema has unsupported keywords that :func:`iter_violations` would silently skip."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    nested = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [
        *nested,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", []),
    ]:
        check_schema_supported(subschema)


def iter_violations(
    value: Any, schema: Mapping[str, Any] | bool, path: str = "$"
) -> Iterator[str]:
    """Yield ``<path> <keyword>`` for each JSON Schema violation in a value returned by :func:`parse_json`."""
    if isinstance(schema, bool):
        yield from () if schema else (f"{path} forbidden",)
        return
    json_type = _JSON_TYPE_NAMES.get(type(value), "object")
    checks = {}
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        checks["type"] = json_type in allowed_types or (
            json_type == "integer" and "number" in allowed_types
        )
    if "enum" in schema:
        checks["enum"] = canonical(value) in map(
            canonical, parse_json(json.dumps(schema["enum"]))
        )
    if "const" in schema:
        checks["const"] = canonical(value) == canonical(
            parse_json(json.dumps(schema["const"]))
        )
    if "anyOf" in schema:
        checks["anyOf"] = any(
            not any(iter_violations(value, subschema)) for subschema in schema["anyOf"]
        )

    if json_type in ("integer", "number"):
        checks["minimum"] = value >= schema.get(
            "minimum", value
        ) and value > schema.get("exclusiveMinimum", -math.inf)
        checks["maximum"] = value <= schema.get(
            "maximum", value
        ) and value < schema.get("exclusiveMaximum", math.inf)
    elif json_type == "string":
        checks["minLength"] = len(value) >= schema.get("minLength", 0)
        checks["maxLength"] = len(value) <= schema.get("maxLength", math.inf)
        checks["pattern"] = re.search(schema.get("pattern", ""), value) is not None
    elif json_type == "array":
        checks["minItems"] = len(value) >= schema.get("minItems", 0)
        checks["maxItems"] = len(value) <= schema.get("maxItems", math.inf)
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif json_type == "object":
        yield from (
            f"{path}.{key} required"
            for key in schema.get("required", [])
            if key not in value
        )
        for key, member in value.items():
            member_schema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_violations(member, member_schema, f"{path}.{key}")
    yield from (f"{path} {keyword}" for keyword, passed in checks.items() if not passed)
