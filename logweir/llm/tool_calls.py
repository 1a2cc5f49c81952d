"""Chat formatting for conversations with tool use: match calls to their results, order them and validate them.

The input has one row per message: ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` and, for
results, the corresponding ``tool_call_id``. Each call has an ``id``, a ``name``, ``arguments`` as a
JSON string, and ``depends_on``, the ids of the calls whose results it requires.

In the output, each call is a separate message immediately followed by its result, even if the result
was logged late. Calls are sorted topologically across all rows of a turn, so each follows the
results it depends on. Invalid messages are never dropped; their errors are reported in ``problems``.
"""

import heapq
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from logweir.llm.json_values import (
    to_canonical_json,
    check_schema,
    parse,
    iter_violations,
)
from logweir.operators.sequences import running_sum, with_running_aggregates
from logweir.operators.skew import join_per_key
from logweir.workspace import broadcast_if_small, materialize_as_table

CALLS_TYPE = (
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)

_EVENT_SCHEMA = (
    "step int, kind string, call_id string, needs array<string>, own_needs array<string>, "
    "problems array<string>, json string"
)
_REORDER_SCHEMA = (
    "tie bigint, step int, new_tie bigint, new_step int, delay int, is_held_up boolean"
)
_CYCLE_ERROR = "dependency cycle"
_CALL_KEY = ["conversation", "call_id"]


def format_conversations(
    messages: DataFrame, tools: Mapping[str, dict], part_rows: int = 256
) -> DataFrame:
    """Format each conversation as canonical JSON. ``tools`` maps tool names to their arguments' JSON schemas.

    The output columns are ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``problems`` (error messages
    prefixed with the call id) and ``json``. Conversations with more than ``part_rows`` messages are split
    into consecutive parts, numbered from 0, so that no task has to hold a whole long conversation.

    Null text becomes null content, and rows with a null ``conv_id`` form one conversation. Null turns
    sort last. Messages within a turn are ordered by content hash, except that calls follow their
    dependencies. Identical rows are deduplicated.
    If calls share an id, results are matched to the first. Invalid UTF-8 in any message field is
    replaced with U+FFFD. Other columns are ignored.
    """
    schemas = {name: check_schema(schema) for name, schema in tools.items()}
    events = _link_calls_and_results(
        _sort_calls_across_rows(materialize_as_table(_build_events(messages, schemas)))
    )
    sorted_events = F.array_sort(
        F.collect_set(F.struct("order", "kind", "problems", "json"))
    )
    json_messages = F.array_compact("lines.json")
    return (
        _with_parts(events, part_rows)
        .groupBy("conversation", "part")
        .agg(sorted_events.alias("lines"))
        .select(
            "conversation.conv_id",
            "part",
            F.size(json_messages).alias("n_messages"),
            F.size(F.filter("lines.kind", lambda kind: kind == "call")).alias(
                "n_calls"
            ),
            F.flatten("lines.problems").alias("problems"),
            F.concat(
                F.lit('{"messages":['), F.array_join(json_messages, ","), F.lit("]}")
            ).alias("json"),
        )
    )


def topological_order(calls: list[dict]) -> tuple[list[int], list[int]]:
    """Return call indices in topological order (ties broken by input order), and the indices blocked by a cycle."""
    first_index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    dependents: list[list[int]] = [[] for _ in calls]
    in_degree = [0] * len(calls)
    for index, call in enumerate(calls):
        for dependency_id in call["depends_on"] & first_index_by_id.keys():
            dependents[first_index_by_id[dependency_id]].append(index)
            in_degree[index] += 1
    ready = [index for index, n in enumerate(in_degree) if not n]
    ordered = []
    while ready:
        ordered.append(heapq.heappop(ready))
        for index in dependents[ordered[-1]]:
            in_degree[index] -= 1
            if not in_degree[index]:
                heapq.heappush(ready, index)
    return ordered, [index for index, n in enumerate(in_degree) if n]


def _build_events(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """Build one row per plain message, call and result, with its JSON and original sort key (``place``)."""
    result_type = ArrayType(StructType.fromDDL(_EVENT_SCHEMA))

    @F.arrow_udf(result_type)
    def extract_events(rows: pa.Array) -> pa.Array:
        return pa.array(
            [list(_message_events(row, tools)) for row in rows.to_pylist()],
            to_arrow_type(result_type),
        )

    role, text, tool_call_id = (
        F.make_valid_utf8(name).alias(name) for name in ("role", "text", "tool_call_id")
    )
    content = F.struct(
        role,
        text,
        F.transform("tool_calls", _normalize_call).alias("tool_calls"),
        tool_call_id,
    )
    # Wrap the id in a struct to make it a null-safe join key.
    conversation = F.struct("conv_id").alias("conversation")
    events = messages.select(
        conversation,
        "turn",
        F.xxhash64(content).alias("tie"),
        F.inline(extract_events(content)),
    )
    sort_key = F.struct(
        F.isnull("turn").alias("is_last"),
        "turn",
        "tie",
        "step",
        F.lit(0).alias("delay"),
    )
    return events.withColumn("place", sort_key).drop("turn", "tie", "step")


def _sort_calls_across_rows(events: DataFrame) -> DataFrame:
    """Move calls after their dependencies in other rows of the same turn. Tasks hold only a turn's ids."""
    result_type = ArrayType(StructType.fromDDL(_REORDER_SCHEMA))

    @F.arrow_udf(result_type)
    def compute_moves(turns: pa.Array) -> pa.Array:
        return pa.array(
            [list(_compute_call_moves(calls)) for calls in turns.to_pylist()],
            to_arrow_type(result_type),
        )

    turn = F.struct("conversation", "place.turn").alias("turn")
    call = F.struct("place.tie", "place.step", "call_id", "needs", "own_needs")
    turns = (
        events.filter(F.col("kind") == "call")
        .groupBy(turn)
        .agg(F.sort_array(F.collect_set(call)).alias("calls"))
    )
    has_multiple_rows = F.array_min("calls.tie") != F.array_max("calls.tie")
    turns_to_sort = turns.filter(
        has_multiple_rows & (F.size(F.flatten("calls.needs")) > 0)
    )
    moves = turns_to_sort.select(
        "turn", F.explode(compute_moves("calls")).alias("move")
    )
    moves = broadcast_if_small(
        moves.select(F.struct("turn", "move.tie", "move.step").alias("logged"), "move")
    )
    if moves.isEmpty():
        return events
    new_sort_key = F.col("place")
    for field, source in (
        ("tie", "move.new_tie"),
        ("step", "move.new_step"),
        ("delay", "move.delay"),
    ):
        new_sort_key = new_sort_key.withField(field, F.col(source))
    problems_with_cycle = F.array_union("problems", F.lit([_CYCLE_ERROR]))
    updates = {
        "place": F.when(F.isnotnull("move"), new_sort_key).otherwise(F.col("place")),
        "problems": F.when(F.col("move.is_held_up"), problems_with_cycle).otherwise(
            F.col("problems")
        ),
    }
    keyed_events = events.withColumn(
        "logged", F.struct(turn, "place.tie", "place.step")
    )
    calls = (
        keyed_events.filter(F.col("kind") == "call")
        .join(moves, "logged", "left")
        .withColumns(updates)
    )
    return calls.select(*events.columns).unionByName(
        events.filter(F.col("kind") != "call")
    )


def _compute_call_moves(calls: list[dict]) -> Iterator[dict]:
    """For each deferred call in a turn, yield the call it must follow and a ``delay`` that sorts it after that call."""
    graph = [
        {"id": call["call_id"], "depends_on": {*call["needs"], *call["own_needs"]}}
        for call in calls
    ]
    ordered, blocked = topological_order(graph)
    max_index = -1
    for delay, index in enumerate(ordered + blocked, 1):
        max_index = max(max_index, index)
        is_blocked = delay > len(ordered)
        if index < max_index or is_blocked:
            yield {
                "tie": calls[index]["tie"],
                "step": calls[index]["step"],
                "new_tie": calls[max_index]["tie"],
                "new_step": calls[max_index]["step"],
                "delay": delay,
                "is_held_up": is_blocked,
            }


def _normalize_call(call: Column) -> Column:
    string_fields = (
        F.make_valid_utf8(call[name]).alias(name)
        for name in ("id", "name", "arguments")
    )
    depends_on = F.transform(
        call["depends_on"], lambda call_id: F.make_valid_utf8(call_id)
    )
    return F.when(
        F.isnotnull(call), F.struct(*string_fields, depends_on.alias("depends_on"))
    )


def _message_events(message: dict, tools: dict[str, dict]) -> Iterator[dict]:
    role = message["role"]
    text = message["text"]
    tool_call_id = message["tool_call_id"]
    raw_calls = filter(None, message["tool_calls"] or ())
    calls = [
        call | {"depends_on": set(call["depends_on"] or ()) - {None}}
        for call in raw_calls
    ]
    if tool_call_id is not None or role == "tool":
        result_json = to_canonical_json(
            {"role": "tool", "content": text, "tool_call_id": tool_call_id}
        )
        yield {
            "step": 0,
            "kind": "result",
            "call_id": tool_call_id,
            "problems": [],
            "json": result_json,
        }
    elif text or not calls:
        yield {
            "step": 0,
            "kind": "plain",
            "problems": [],
            "json": to_canonical_json({"role": role, "content": text}),
        }
    ordered, blocked = topological_order(calls)
    message_call_ids = {call["id"] for call in calls}
    for step, call in enumerate((calls[index] for index in ordered + blocked), 1):
        arguments, problems = _validate_arguments(call, tools)
        body = {"id": call["id"], "name": call["name"], "arguments": arguments}
        yield {
            "step": step,
            "kind": "call",
            "call_id": call["id"],
            "needs": sorted(call["depends_on"] - message_call_ids),
            "own_needs": sorted(call["depends_on"] & message_call_ids),
            "problems": problems + [_CYCLE_ERROR] * (step > len(ordered)),
            "json": to_canonical_json(
                {"role": role, "content": None, "tool_calls": [body]}
            ),
        }


def _validate_arguments(call: dict, tools: dict[str, dict]) -> tuple[object, list[str]]:
    """Return the parsed arguments (raw text if invalid JSON, ``{}`` if null or empty) and any validation errors."""
    problems = [] if call["name"] in tools else ["unknown tool"]
    try:
        arguments = parse(call["arguments"] or "{}")
    except ValueError:
        return call["arguments"], [*problems, "malformed arguments"]
    violations = iter_violations(arguments, tools.get(call["name"], True))
    return arguments, [*problems, *(f"invalid argument {rule}" for rule in violations)]


def _link_calls_and_results(events: DataFrame) -> DataFrame:
    """Match calls to results, adding the final sort key (``order``) and any problems detected by the join.

    Calls and results are joined to one aggregated row per id, so duplicate ids cannot cause join fan-out.
    """
    is_call = F.col("kind") == "call"
    is_result = F.col("kind") == "result"
    sort_key = F.col("place")
    first_call = F.col("first_call")
    first_result = F.col("first_result")
    tool_events = events.filter(is_call | is_result)
    first_occurrences = tool_events.groupBy(*_CALL_KEY).agg(
        F.min(F.when(is_call, sort_key)).alias("first_call"),
        F.min(F.when(is_result, sort_key)).alias("first_result"),
    )
    dependencies = events.select(
        "conversation",
        "place",
        F.col("call_id").alias("needed_by"),
        F.explode("needs").alias("call_id"),
    ).withColumn("kind", F.lit("need"))
    is_dependency = F.col("kind") == "need"
    joined = join_per_key(
        tool_events.unionByName(dependencies, allowMissingColumns=True),
        first_occurrences,
        _CALL_KEY,
        "place",
        "left",
    )
    link_problem = (
        F.when(is_dependency, F.concat(F.lit("no earlier call "), "call_id"))
        .when(is_call & (sort_key != first_call), "repeated id")
        .when(is_call & F.isnull(first_result), "no result")
        .when(is_result & F.isnull(first_call), "result without call")
        .when(is_result & (sort_key != first_result), "repeated result")
    )
    reported_id = F.coalesce(
        F.when(is_dependency, F.col("needed_by")).otherwise(F.col("call_id")),
        F.lit("(no id)"),
    )
    problems = F.array_compact(
        F.array_append(F.coalesce("problems", F.array()), link_problem)
    )
    anchor = F.coalesce(F.when(is_result, first_call), sort_key)
    # Within a turn, a dependency can only be out of order because of a cycle, which is reported separately.
    is_in_later_turn = (first_call > sort_key) & ~first_call["turn"].eqNullSafe(
        sort_key["turn"]
    )
    return (
        joined.filter(~is_dependency | F.isnull(first_call) | is_in_later_turn)
        .unionByName(events.filter(F.col("kind") == "plain"), allowMissingColumns=True)
        .select(
            "conversation",
            F.struct(
                anchor.alias("anchor"), is_result.alias("is_result"), "place"
            ).alias("order"),
            "kind",
            F.transform(
                problems, lambda problem: F.concat_ws(": ", reported_id, problem)
            ).alias("problems"),
            "json",
        )
    )


def _with_parts(events: DataFrame, part_rows: int) -> DataFrame:
    """Add a ``part`` column. Row numbers are computed only for long conversations, in evenly sized slices."""
    long_conversations = broadcast_if_small(
        events.groupBy("conversation").count().filter(F.col("count") > part_rows)
    )
    single_part_events = events.join(
        long_conversations, "conversation", "left_anti"
    ).withColumn("part", F.lit(0).cast("bigint"))
    if long_conversations.isEmpty():
        return single_part_events
    events_to_split = (
        events.join(long_conversations, "conversation", "left_semi")
        .distinct()
        .withColumn("one", F.lit(1))
    )
    numbered = with_running_aggregates(
        events_to_split,
        ["conversation"],
        ["order", "kind", "problems"],
        number=running_sum("one"),
    )
    part = F.floor((F.col("number") - 1) / part_rows)
    return single_part_events.unionByName(
        numbered.select(*events.columns, part.alias("part"))
    )
