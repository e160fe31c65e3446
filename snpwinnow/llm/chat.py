"""Convert logged chat messages into canonical JSON transcripts in which each tool result follows its call.

Calls and results are joined on narrow rows containing only their identifiers. The resulting links are unioned with the
messages, so a single shuffle groups both by conversation.
"""

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    every,
    expr,
    first,
    lit,
    row_number,
    struct,
)

from snpwinnow.llm.batches import add_columns
from snpwinnow.llm.kernels.arrays import make_struct_array
from snpwinnow.llm.kernels.json_values import check_schema_supported
from snpwinnow.llm.kernels.tool_calls import ToolSchemas, list_calls, parse_message
from snpwinnow.operators.numbering import number_rows
from snpwinnow.partitioning import broadcast_if_small, skew_join
from snpwinnow.scratch import (
    materialize,
    materialize_with_metrics,
    releasing_shuffles,
    temporary_table,
)

_MESSAGE_FIELDS = ("text", "role", "tool_calls", "tool_call_id")
_CALLS_SCHEMA = "calls array<struct<call_id: string, depends_on: array<string>>>"
_PARSED_MESSAGE_SCHEMA = f"json string, {_CALLS_SCHEMA}, problems array<string>"
_STRING_LIST_TYPE = pa.list_(pa.string())
_CALLS_TYPE = pa.list_(
    pa.struct({"call_id": pa.string(), "depends_on": _STRING_LIST_TYPE})
)
_PARSED_MESSAGE_TYPE = pa.struct(
    {"json": pa.string(), "calls": _CALLS_TYPE, "problems": _STRING_LIST_TYPE}
)
_MAX_TURN = (1 << 63) - 1


def _decode_utf8(column: pa.Array) -> list[str | None]:
    return [
        raw if raw is None else raw.decode(errors="replace")
        for raw in column.cast(pa.binary()).to_pylist()
    ]


def _list_calls_batch(tool_calls: pa.Array) -> pa.StructArray:
    return make_struct_array(
        calls=pa.array(map(list_calls, _decode_utf8(tool_calls)), _CALLS_TYPE)
    )


def _parse_message_batch(tools: ToolSchemas, *columns: pa.Array) -> pa.StructArray:
    return pa.array(
        [
            parse_message(tools, *message)
            for message in zip(*map(_decode_utf8, columns))
        ],
        _PARSED_MESSAGE_TYPE,
    )


def _add_message_keys(messages: DataFrame) -> DataFrame:
    """Return the keys ``chat, message`` and the message fields. ``message`` identifies a message and sorts in log order.

    ``chat`` wraps the conversation id in a struct to make joins on it null-safe.
    """
    input_columns = {name.lower() for name in messages.columns}
    fields = [
        (col(name) if name in input_columns else lit(None)).cast("string").alias(name)
        for name in _MESSAGE_FIELDS
    ]
    digest = "xxhash64(coalesce(text, ''), coalesce(tool_calls, ''), isnull(role), role, tool_call_id)"
    message_key = f"struct(coalesce(bigint(turn), {_MAX_TURN}) AS turn, {digest} AS digest) AS message"
    return messages.select(struct("conv_id").alias("chat"), "turn", *fields).selectExpr(
        "chat", message_key, *_MESSAGE_FIELDS
    )


def _select_tool_messages(keyed_messages: DataFrame) -> DataFrame:
    """Return ``chat, message, calls, answers`` for messages that contain a tool call or a tool result."""
    tool_messages = keyed_messages.filter(
        "tool_calls != '' OR tool_call_id IS NOT NULL"
    )
    with_calls = add_columns(
        tool_messages, _list_calls_batch, [col("tool_calls")], _CALLS_SCHEMA
    )
    return with_calls.selectExpr("chat", "message", "calls", "tool_call_id AS answers")


def _link_tool_results(tool_messages: DataFrame) -> DataFrame:
    """Return ``chat, message, call, link_problems`` for messages that are matched to a call or have a linking error."""
    join_keys = ["chat", "call_id"]
    calls = tool_messages.selectExpr(
        "chat", "message", "posexplode(calls) AS (step, listed)"
    )
    calls = calls.selectExpr(
        "chat", "message", "listed.*", "struct(message, step) AS place"
    )
    first_calls = calls.groupBy(*join_keys).agg(F.min("place").alias("call"))
    results = tool_messages.filter("answers IS NOT NULL").selectExpr(
        "chat", "answers AS call_id", "message"
    )
    first_results = (
        results.groupBy(*join_keys)
        .agg(F.min("message").alias("result"))
        .hint("shuffle_hash")
    )
    links = materialize(first_calls.join(first_results, join_keys, "left")).hint(
        "shuffle_hash"
    )

    results = skew_join(results, links, join_keys, "left")
    linked_calls = skew_join(calls, links, join_keys)
    dependencies = calls.selectExpr("chat", "message", "explode(depends_on) AS call_id")
    dependencies = skew_join(dependencies, links, join_keys, "left")
    result_problem = "CASE WHEN call IS NULL THEN 'orphan_result ' WHEN message != result THEN 'repeated_result ' END"
    call_problem = "CASE WHEN place != call THEN 'repeated_call ' WHEN result IS NULL THEN 'missing_result ' END"
    dependency_problem = (
        "CASE WHEN call IS NULL OR call.message > message THEN 'unmet_dependency ' END"
    )
    matched_call = "if(message = result, call, NULL) AS call"
    link_checks = [
        results.selectExpr(
            "chat", "message", matched_call, f"{result_problem} || call_id AS problem"
        ),
        linked_calls.selectExpr(
            "chat", "message", "NULL", f"{call_problem} || call_id"
        ),
        dependencies.selectExpr(
            "chat", "message", "NULL", f"{dependency_problem} || call_id"
        ),
    ]
    return (
        reduce(DataFrame.union, link_checks)
        .filter("call IS NOT NULL OR problem IS NOT NULL")
        .groupBy("chat", "message")
        .agg(F.max("call").alias("call"), collect_set("problem").alias("link_problems"))
    )


def _parse_and_union_links(
    keyed_messages: DataFrame, links: DataFrame, tools: ToolSchemas
) -> DataFrame:
    """Parse each message into ``chat, message, json, n_calls, problems`` and union the result with ``links``."""
    parsed = add_columns(
        keyed_messages,
        partial(_parse_message_batch, tools),
        [col(name) for name in _MESSAGE_FIELDS],
        _PARSED_MESSAGE_SCHEMA,
    )
    parsed = parsed.selectExpr(
        "chat", "message", "json", "size(calls) AS n_calls", "problems"
    )
    return parsed.unionByName(links, allowMissingColumns=True)


def _merge_message_links(df: DataFrame) -> DataFrame:
    """Deduplicate messages and merge each with its link row into ``chat, place, json, n_calls, linked, problems``."""
    aggregations = (
        first(name, ignorenulls=True).alias(name)
        for name in df.columns
        if name not in ("chat", "message")
    )
    return (
        df.groupBy("chat", "message")
        .agg(*aggregations)
        .selectExpr(
            "chat",
            "struct(coalesce(call.message, message) AS after, coalesce(call.step, -1) AS step, message) AS place",
            "json",
            "n_calls",
            "call IS NOT NULL AS linked",
            "concat(problems, coalesce(link_problems, array())) AS problems",
        )
    )


def _transcripts(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("chat", "part")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, json, n_calls, linked, problems))) AS entries"
            )
        )
        .selectExpr(
            "chat",
            "part",
            """'{"messages":[' || array_join(entries.json, ',') || ']}' AS transcript""",
            "size(entries) AS n_messages",
            "aggregate(entries.n_calls, 0, (total, n) -> total + n) AS n_calls",
            "size(array_remove(entries.linked, false)) AS n_linked",
            "sort_array(array_distinct(flatten(entries.problems))) AS problems",
        )
    )


def _build_chunked_transcripts(
    entries: DataFrame, n_chats: int, max_messages: int
) -> DataFrame:
    """Split long conversations into parts using a global sort, so only per-part flags are gathered in a single task."""
    numbered, _ = number_rows(entries, ["chat", "place"], "n")
    chat_offsets = broadcast_if_small(
        numbered.groupBy("chat").agg(F.min("n").alias("first")), n_chats
    )
    # A result uses the row number of its calling message, so a part boundary never separates it from the call.
    part_expr = f"(min(n) OVER (PARTITION BY chat, place.after) - first) div {max_messages} AS part"
    parts = materialize(
        _transcripts(
            skew_join(numbered, chat_offsets, "chat").selectExpr(
                *entries.columns, part_expr
            )
        )
    )
    chat_window = Window.partitionBy("chat")
    flags = parts.selectExpr("chat", "part", "size(problems) = 0 AS valid").withColumns(
        {
            "number": row_number().over(chat_window.orderBy("part")) - 1,
            "valid": every("valid").over(chat_window),
            "n_parts": count("*").over(chat_window),
        }
    )
    return (
        parts.join(flags, ["chat", "part"], "left")
        .withColumn("part", col("number"))
        .drop("number")
    )


def format_transcripts(
    messages: DataFrame, tools: ToolSchemas, max_messages: int = 1000
) -> DataFrame:
    """Build a canonical JSON transcript per conversation, validating tool calls and linking them to their results.

    ``messages`` requires ``conv_id``, ``turn``, ``role`` and ``text``. Optional columns are ``tool_calls``, a JSON list
    of objects with ``id``, ``name``, ``arguments`` and ``depends_on``, and ``tool_call_id``, the call a message responds
    to. The name and arguments may be nested under ``function``. ``tools`` maps each tool to the JSON Schema of its
    arguments. The input is scanned more than once.

    Messages are ordered by turn. A message's calls are sorted topologically by dependency, and their results follow
    the message in the same order, regardless of when they were logged. Conversations are split into parts of
    ``max_messages`` to bound row and task size; a part is extended to include the results of its last calls. The output
    columns are ``conv_id``, ``part``, ``transcript``, ``n_messages``, ``n_calls``, ``n_linked`` (results linked to their
    call) and the part's sorted ``problems``, plus the conversation-level ``valid`` (no part has problems) and ``n_parts``.

    Invalid records are never dropped: an unparseable call is kept as text in ``unreadable_calls``. Orphan results and
    additional results for the same call stay at their own turn. If two calls share an id, the result is linked to the
    first. Duplicate rows are removed, and distinct messages with the same turn are ordered by hash. Null text is
    treated as empty, a null turn sorts last, a null role is reported as a problem, and null ids form one conversation.
    Other columns are ignored.
    """
    if max_messages < 1:
        raise ValueError("max_messages must be at least 1")
    for schema in tools.values():
        check_schema_supported(schema)
    keyed_messages = _add_message_keys(messages)
    with releasing_shuffles(messages.sparkSession), temporary_table(
        _select_tool_messages(keyed_messages)
    ) as tool_messages:
        links = materialize(_link_tool_results(tool_messages))
        chat_sizes = keyed_messages.groupBy("chat").count()
        long_chats, metrics = materialize_with_metrics(
            chat_sizes.filter(f"count > {max_messages}").select("chat"), n="count(*)"
        )

    def filter_and_parse(how: str) -> DataFrame:
        chat_keys = broadcast_if_small(long_chats, metrics["n"])
        return _parse_and_union_links(
            skew_join(keyed_messages, chat_keys, "chat", how),
            skew_join(links, chat_keys, "chat", how),
            tools,
        )

    single_part = _transcripts(
        _merge_message_links(
            filter_and_parse("left_anti").repartition("chat")
        ).selectExpr("*", "0L AS part")
    )
    result = single_part.selectExpr("*", "size(problems) = 0 AS valid", "1L AS n_parts")
    if metrics["n"]:
        result = result.unionByName(
            _build_chunked_transcripts(
                _merge_message_links(filter_and_parse("left_semi")),
                metrics["n"],
                max_messages,
            )
        )
    return result.selectExpr("chat.conv_id", "* EXCEPT (chat)")
