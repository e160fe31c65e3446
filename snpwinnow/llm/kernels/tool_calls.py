"""Parse a chat message: validate its tool calls, sort them by dependency, and serialise it as canonical JSON."""

import heapq
from collections.abc import Mapping
from typing import Any

from snpwinnow.llm.kernels.json_values import (
    MAX_DEPTH,
    canonical,
    parse_json,
    iter_violations,
)

ROLES = ("system", "user", "assistant", "tool")

# Maps each tool name to the JSON Schema of its arguments.
ToolSchemas = Mapping[str, Mapping[str, Any]]


def _normalize_call(entry: Any) -> dict[str, Any] | None:
    """Flatten a tool call, or return None if it is malformed. Its name and arguments may be nested in ``function``."""
    if not isinstance(entry, dict):
        return None
    nested = entry["function"] if isinstance(entry.get("function"), dict) else {}
    call = {"depends_on": []} | {
        key: value
        for key, value in [*nested.items(), *entry.items()]
        if value is not None
    }
    names = (
        [call.get("id"), call.get("name"), *call["depends_on"]]
        if isinstance(call["depends_on"], list)
        else [None]
    )
    return call if all(isinstance(name, str) for name in names) else None


def _parse_calls(
    raw_json: str, schemas: ToolSchemas, errors: list[str], malformed: list[str]
) -> list[dict[str, Any]]:
    """Return the well-formed calls. Entries are validated independently, and rejected text is added to ``malformed``."""
    try:
        parsed = parse_json(raw_json)
    except ValueError:
        malformed.append(raw_json)
        return []
    calls = []
    for entry in (
        parsed if isinstance(parsed, list) else [parsed] * (parsed is not None)
    ):
        if (call := _normalize_call(entry)) is None:
            malformed.append(canonical(entry))
            continue
        arguments = call.get("arguments", {})
        try:
            arguments = (
                parse_json(arguments) if isinstance(arguments, str) else arguments
            )
        except ValueError:
            errors.append(f"malformed_arguments {call['id']}")
        else:
            violations = iter_violations(arguments, schemas.get(call["name"], True))
            errors += [
                f"invalid_arguments {call['id']} {violation}"
                for violation in violations
            ]
        if call["name"] not in schemas:
            errors.append(f"unknown_tool {call['id']}")
        dependencies = sorted(set(call.get("depends_on", [])))
        calls.append(
            {
                "id": call["id"],
                "name": call["name"],
                "arguments": arguments,
                "depends_on": dependencies,
            }
        )
    return calls


def _sort_calls_topologically(
    calls: list[dict[str, Any]], errors: list[str]
) -> list[dict[str, Any]]:
    """Sort calls with Kahn's algorithm, breaking ties by input order. Calls blocked by a cycle come last."""
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    in_degrees = [0] * len(calls)
    dependents = [[] for _ in calls]
    for index, call in enumerate(calls):
        for dependency in index_by_id.keys() & call["depends_on"]:
            in_degrees[index] += 1
            dependents[index_by_id[dependency]].append(index)
    ready = [index for index, in_degree in enumerate(in_degrees) if not in_degree]
    ordered = []
    while ready:
        index = heapq.heappop(ready)
        ordered.append(calls[index])
        for dependent in dependents[index]:
            in_degrees[dependent] -= 1
            if not in_degrees[dependent]:
                heapq.heappush(ready, dependent)
    blocked = [call for call, in_degree in zip(calls, in_degrees) if in_degree]
    errors += [f"dependency_cycle {call['id']}" for call in blocked]
    return ordered + blocked


def _extract_call_dependencies(calls: list[dict[str, Any]]) -> list[dict[str, Any]]:
    return [{"call_id": call["id"], "depends_on": call["depends_on"]} for call in calls]


def list_calls(tool_calls: str | None) -> list[dict[str, Any]]:
    """Return only the ``calls`` of :func:`parse_message`, avoiding the cost of schema validation and serialisation."""
    return (
        _extract_call_dependencies(
            _sort_calls_topologically(_parse_calls(tool_calls, {}, [], []), [])
        )
        if tool_calls
        else []
    )


def parse_message(
    schemas: ToolSchemas,
    text: str | None,
    role: str | None,
    tool_calls: str | None,
    tool_call_id: str | None,
) -> dict[str, Any]:
    """Return a message's canonical ``json``, its ``calls`` in dependency order, and any message-level ``problems``."""
    errors = [] if role in ROLES else ["unknown_role"]
    malformed = []
    calls = (
        _sort_calls_topologically(
            _parse_calls(tool_calls, schemas, errors, malformed), errors
        )
        if tool_calls
        else []
    )
    message = {"role": role, "content": text or ""}
    if calls:
        message["tool_calls"] = calls
    if malformed:
        message["unreadable_calls"] = malformed
        errors.append("malformed_calls")
    if tool_call_id is not None:
        message["tool_call_id"] = tool_call_id
    if (calls and role != "assistant") or (tool_call_id is not None) != (
        role == "tool"
    ):
        errors.append("wrong_role")
    return {
        # The arguments already passed the depth limit, so the nesting added by the message must not count against it.
        "json": canonical(message, depth=-MAX_DEPTH),
        "calls": _extract_call_dependencies(calls),
        "problems": errors,
    }
