"""Tests for chat transcript formatting. All chat turns and tool calls defined here are synthetic."""

import json
import random

import pyarrow.parquet as pq
import pytest

from snpwinnow.llm import queries
from snpwinnow.llm.chat import format_transcripts
from snpwinnow.llm.kernels.json_values import (
    canonical,
    check_schema_supported,
    parse_json,
    iter_violations,
)
from snpwinnow.llm.kernels.tool_calls import parse_message

SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {
            "terms": {
                "type": "array",
                "items": {"type": "number", "minimum": 0},
                "minItems": 1,
            }
        },
        "required": ["terms"],
        "additionalProperties": False,
    }
}


def call(call_id: str, *depends_on: str, **overrides) -> dict:
    return {
        "id": call_id,
        "name": "add",
        "arguments": {"terms": [1]},
        "depends_on": list(depends_on),
        **overrides,
    }


def tool_call_message(conv_id: int | None, turn: int, *calls: dict) -> tuple:
    return conv_id, turn, "assistant", None, json.dumps(calls), None


def tool_result_message(conv_id: int | None, turn: int, name: str) -> tuple:
    return conv_id, turn, "tool", f"result {name}", None, name


def collect_transcripts(spark, rows: list, **options) -> dict:
    messages_df = (
        spark.createDataFrame(rows, SCHEMA)
        .selectExpr("*", "1 AS json", "1 AS chat", "1 AS part")
        .coalesce(2)
    )
    return {
        (row.conv_id, row.part): row
        for row in format_transcripts(messages_df, TOOLS, **options).collect()
    }


def contents(row) -> list[str]:
    return [message["content"] for message in json.loads(row.transcript)["messages"]]


def test_canonical_json():
    numbers = "[1.0, 1e21, 0.000001, 1.5e-7, -0.0, 12345678901234567890123]"
    source = '{"b": ' + numbers + ', "\\ufb33": 1, "😀": 2, "a": "\\u001fé"}'
    expected = '{"a":"\\u001fé","b":[1,1e+21,0.000001,1.5e-7,0,12345678901234567890123],"😀":2,"\ufb33":1}'
    assert canonical(parse_json(source)) == expected


@pytest.mark.parametrize(
    "source",
    ["", "{", "NaN", "1e999", '{"a":1,"a":2}', '"\\ud800"', "[" * 200 + "]" * 200],
)
def test_rejects_values_without_canonical_form(source):
    with pytest.raises(ValueError):
        parse_json(source)


@pytest.mark.parametrize(
    "value, schema, expected",
    [
        ({"terms": [1, 2.5]}, TOOLS["add"], []),
        (
            {"terms": [True, -1], "x": 1},
            TOOLS["add"],
            ["$.terms[0] type", "$.terms[1] minimum", "$.x forbidden"],
        ),
        ({}, TOOLS["add"], ["$.terms required"]),
        (True, {"enum": [1.0]}, ["$ enum"]),
        (1, {"const": 1.0, "exclusiveMaximum": 1}, ["$ maximum"]),
        ("abc", {"maxLength": 2, "pattern": "^b"}, ["$ maxLength", "$ pattern"]),
        (None, {"anyOf": [{"type": "string"}, {"type": ["integer", "null"]}]}, []),
    ],
)
def test_schema_violations(value, schema, expected):
    assert list(iter_violations(value, schema)) == expected


def test_rejects_unsupported_schemas():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema_supported({"properties": {"a": {"oneOf": []}}})


def test_calls_are_topologically_sorted_with_cycles_last():
    calls = [
        call("x", "y"),
        call("c", "a", "b"),
        call("b", "a"),
        call("y", "x"),
        call("a"),
        call("d", "earlier"),
    ]
    parsed = parse_message(TOOLS, None, "assistant", json.dumps(calls), None)
    assert [tool_call["call_id"] for tool_call in parsed["calls"]] == list("abcdxy")
    assert parsed["problems"] == ["dependency_cycle x", "dependency_cycle y"]


def test_tool_results_are_reordered_to_follow_their_calls(spark):
    rows = [
        (1, 0, "user", "Sum é", None, None),
        tool_call_message(
            1, 1, call("b", "a"), call("a", arguments='{ "terms": [2.0] }')
        ),
        tool_result_message(1, 2, "b"),
        (1, 3, "assistant", "Done", None, None),
        tool_result_message(1, 9, "a"),
    ]
    row = collect_transcripts(spark, rows + rows[::-1])[1, 0]
    assert row.transcript == (
        '{"messages":[{"content":"Sum é","role":"user"},{"content":"","role":"assistant","tool_calls":['
        '{"arguments":{"terms":[2]},"depends_on":[],"id":"a","name":"add"},'
        '{"arguments":{"terms":[1]},"depends_on":["a"],"id":"b","name":"add"}]},'
        '{"content":"result a","role":"tool","tool_call_id":"a"},'
        '{"content":"result b","role":"tool","tool_call_id":"b"},{"content":"Done","role":"assistant"}]}'
    )
    assert row[3:] == (5, 2, 2, [], True, 1)


def test_reports_validation_errors_without_dropping_messages(spark):
    cases = {
        "missing_result a": [tool_call_message(0, 0, call("a"))],
        "orphan_result a": [tool_result_message(1, 0, "a")],
        "repeated_result a": [
            tool_call_message(2, 0, call("a")),
            tool_result_message(2, 1, "a"),
            tool_result_message(2, 2, "a"),
        ],
        "repeated_call a": [
            tool_call_message(3, 0, call("a")),
            tool_result_message(3, 1, "a"),
            tool_call_message(3, 2, call("a")),
        ],
        "unmet_dependency z": [
            tool_call_message(4, 0, call("a", "z")),
            tool_result_message(4, 1, "a"),
        ],
        "unknown_tool a": [
            tool_call_message(5, 0, call("a", name="other")),
            tool_result_message(5, 1, "a"),
        ],
        "malformed_arguments a": [
            tool_call_message(6, 0, call("a", arguments="{")),
            tool_result_message(6, 1, "a"),
        ],
        "invalid_arguments a $.terms required": [
            tool_call_message(None, 0, call("a", arguments={})),
            tool_result_message(None, 1, "a"),
        ],
        "malformed_calls": [(8, 0, "assistant", "", "[{]", None)],
        "unknown_role": [
            (9, None, None, None, None, None),
            (9, 0, "user", "x" * 2_000_000, None, None),
        ],
        "wrong_role": [
            (10, 0, "tool", "no id", None, None),
            (10, 0, "user", "same turn", None, None),
        ],
    }
    transcripts = collect_transcripts(
        spark, [row for rows in cases.values() for row in rows]
    )
    for problem, rows in cases.items():
        row = transcripts[rows[0][0], 0]
        assert (row.problems, row.valid, len(contents(row))) == (
            [problem],
            False,
            len(rows),
        )
    assert contents(transcripts[9, 0])[-1] == ""


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, 7 * turn, "user", str(turn), None, None) for turn in range(25)] * 2 + [
        (2, 0, "user", "", None, None)
    ]
    transcripts = collect_transcripts(spark, rows, max_messages=10)
    assert {key: row.n_messages for key, row in transcripts.items()} == {
        (1, 0): 10,
        (1, 1): 10,
        (1, 2): 5,
        (2, 0): 1,
    }
    assert [
        text for part in range(3) for text in contents(transcripts[1, part])
    ] == list(map(str, range(25)))


def test_tool_results_follow_their_calls_across_parts(spark):
    rows = [
        tool_call_message(1, 0, call("a"), call("b")),
        *((1, turn, "user", str(turn), None, None) for turn in range(1, 6)),
    ]
    transcripts = collect_transcripts(
        spark,
        [*rows, tool_result_message(1, 9, "a"), *[tool_result_message(2, 0, "a")] * 9],
        max_messages=4,
    )
    assert {key: (contents(row), row.problems) for key, row in transcripts.items()} == {
        (1, 0): (["", "result a", "1", "2"], ["missing_result b"]),
        (1, 1): (["3", "4", "5"], []),
        (2, 0): (["result a"], ["orphan_result a"]),
    }


def test_validates_calls_independently_and_accepts_nested_format():
    nested_call = {
        "id": "b",
        "type": "function",
        "function": {"name": "add", "arguments": '{"terms": [1]}'},
    }
    parsed = parse_message(
        TOOLS,
        None,
        "assistant",
        json.dumps([call("a", depends_on=None), {"id": 7}, nested_call]),
        None,
    )
    message = json.loads(parsed["json"])
    assert (message["tool_calls"], message["unreadable_calls"]) == (
        [call("a"), call("b")],
        ['{"id":7}'],
    )
    assert parsed["problems"] == ["malformed_calls"]
    assert json.loads(parse_message(TOOLS, None, "assistant", "[{]", None)["json"])[
        "unreadable_calls"
    ] == ["[{]"]


def link_tool_calls_reference(rows: list[tuple]) -> tuple[list[str], bool]:
    """Return a conversation's ordered contents and whether call IDs are unique and match results one-to-one."""
    calls = [
        (row, tool_call["id"])
        for row in rows
        for tool_call in json.loads(row[4] or "[]")
    ]
    results = [row for row in rows if row[5]]
    pending = {
        row[5]: row
        for row in reversed(results)
        if row[5] in {call_id for _, call_id in calls}
    }
    linked_results, ordered = list(pending.values()), []
    for row in (row for row in rows if row not in linked_results):
        ordered += [
            row,
            *(
                pending.pop(call_id)
                for caller, call_id in calls
                if caller == row and call_id in pending
            ),
        ]
    call_ids = sorted(call_id for _, call_id in calls)
    return [row[3] or "" for row in ordered], call_ids == sorted(
        set(call_ids)
    ) == sorted(row[5] for row in results)


@pytest.mark.parametrize("max_messages", [2, 1000])
def test_random_conversations_match_reference_for_any_part_size(spark, max_messages):
    rng, conversations = random.Random(3), []
    for conv_id in range(60):
        rows = [
            (conv_id, 0, "user", str(i), None, None) for i in range(rng.randint(1, 3))
        ]
        for i in range(rng.randrange(4)):
            call_ids = [
                f"{i * (rng.random() < 0.9)}-{step}"
                for step in range(rng.randint(1, 5))
            ]
            rows += [tool_call_message(conv_id, 0, *map(call, call_ids))] * (
                rng.random() < 0.95
            )
            rows += [
                tool_result_message(conv_id, 0, call_id)
                for call_id in call_ids
                for _ in range(rng.choices([0, 1, 2], [1, 30, 1])[0])
            ]
        conversations.append(
            [
                (conv_id, turn, *row[2:])
                for turn, row in enumerate(rng.sample(rows, len(rows)))
            ]
        )
    transcripts = collect_transcripts(
        spark,
        [row for rows in conversations for row in rows],
        max_messages=max_messages,
    )
    for conv_id, rows in enumerate(conversations):
        parts, (expected, valid) = [
            transcripts[conv_id, part]
            for part in range(transcripts[conv_id, 0].n_parts)
        ], link_tool_calls_reference(rows)
        assert [text for part in parts for text in contents(part)] == expected
        assert {part.valid for part in parts} == {valid}
        assert not valid or all(part.n_calls == part.n_linked for part in parts)


def test_rows_differing_only_in_null_position_are_not_deduplicated(spark):
    assert (
        collect_transcripts(
            spark, [(1, 0, "user", "", None, None), (1, 0, None, "", None, "user")]
        )[1, 0].n_messages
        == 2
    )


def test_empty_table(spark):
    assert collect_transcripts(spark, []) == {}


def test_sample_table_round_trips(spark, sample_dir):
    path = f"{sample_dir}/conversations.parquet"
    expected = {}
    for row in pq.read_table(path).sort_by("turn").to_pylist():
        expected.setdefault(row["conv_id"], []).append(
            {"role": row["role"], "content": row["text"]}
        )
    rows = queries.chat_transcripts(spark, sample_dir).collect()
    assert {
        row.conv_id: json.loads(row.transcript)["messages"] for row in rows
    } == expected
