"""Test linking, ordering, validating and serialising tool calls on synthetic conversations."""

from __future__ import annotations

import json
import random
import re
from graphlib import TopologicalSorter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.chat import MESSAGE_SCHEMA, format_conversations
from tallyhouse.llm.json_schema import schema_violations
from tests.support import create_df, recorded_plans, rows_of

WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", 0]},
        "stops": {"maxItems": 2, "items": {"properties": {"at": {"type": "number"}}}},
    },
}


@pytest.fixture
def tools(spark):
    rows = [
        ("weather", json.dumps(WEATHER_TOOL_SCHEMA)),
        *[("any", None)] * 2,
        ("bad", "{"),
        (None, "{}"),
    ]
    return create_df(spark, "name string, parameters string", rows)


def make_tool_call(call_id, *depends_on, name="any", arguments="{}") -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_tool_call_turn(conv_id, turn, *calls) -> dict:
    return {
        "conv_id": conv_id,
        "turn": turn,
        "role": "assistant",
        "tool_calls": list(calls),
    }


def result(conv_id, turn, call_id, text="ok") -> dict:
    return {
        "conv_id": conv_id,
        "turn": turn,
        "role": "tool",
        "text": text,
        "tool_call_id": call_id,
    }


def test_conversation_is_formatted_as_canonical_json_without_python_udfs(spark, tools):
    arguments = '{ "stops": [{"z": 1, "at": 2.50}],\n "city": "Le\\u00f3n" }'
    log = [
        result(1, 2, "b", "warm"),
        {"conv_id": 1, "turn": 0, "role": "user", "text": 'Say "hi"\n😀'},
        {"conv_id": 1, "turn": 3, "role": "user", "text": "Well?"},
        make_tool_call_turn(
            1,
            1,
            make_tool_call("b", "a", name="weather", arguments=arguments),
            make_tool_call("a"),
        ),
        result(1, 4, "a"),
    ]
    with recorded_plans() as plans:
        formatted_df = format_conversations(
            create_df(spark, MESSAGE_SCHEMA, log), tools
        )
        formatted_df.write.format("noop").mode("append").save()
    assert "HashJoin" in plans[-1] and not re.search(
        "Python|Pandas|Arrow", "".join(plans)
    )

    calls = [
        {"id": "a", "name": "any", "arguments": {}},
        {
            "id": "b",
            "name": "weather",
            "arguments": json.loads(arguments),
            "depends_on": ["a"],
        },
    ]
    messages = [
        {"role": "user", "content": 'Say "hi"\n😀'},
        {"role": "assistant", "content": "", "tool_calls": calls},
        {"role": "tool", "content": "ok", "name": "any", "tool_call_id": "a"},
        {"role": "tool", "content": "warm", "name": "weather", "tool_call_id": "b"},
        {"role": "user", "content": "Well?"},
    ]
    canonical_options = {
        "sort_keys": True,
        "separators": (",", ":"),
        "ensure_ascii": False,
    }
    expected_json = json.dumps({"messages": messages}, **canonical_options)
    assert rows_of(formatted_df) == [(1, 0, 5, 2, True, [], expected_json)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_calls_and_results_are_topologically_sorted(spark, tools):
    rng, log, expected = random.Random(1), [], {}
    for conv_id in range(60):
        ids = [f"c{n}" for n in range(rng.randint(1, 12))]
        dependencies = {
            c: [d for d in ids[:n] if rng.random() < 0.3] for n, c in enumerate(ids)
        }
        rng.shuffle(ids)
        log.append(
            make_tool_call_turn(
                conv_id,
                0,
                *[make_tool_call(call_id, *dependencies[call_id]) for call_id in ids],
            )
        )
        log += [result(conv_id, rng.randint(1, 5), call_id) for call_id in ids]
        sorter, expected[conv_id] = TopologicalSorter(dependencies), []
        sorter.prepare()
        while ready_ids := sorted(sorter.get_ready(), key=ids.index):
            expected[conv_id] += ready_ids
            sorter.done(*ready_ids)

    for row in format_conversations(
        create_df(spark, MESSAGE_SCHEMA, log), tools
    ).collect():
        assistant_message, *results = json.loads(row.json)["messages"]
        assert [call["id"] for call in assistant_message["tool_calls"]] == expected[
            row.conv_id
        ]
        assert [message["tool_call_id"] for message in results] == expected.pop(
            row.conv_id
        )
        assert row.valid
    assert not expected


def test_arguments_are_validated_against_json_schema(spark):
    cases = {
        '{"city": "Oslo", "days": 3.0, "unit": 0, "stops": [{"at": 1e3}, 5]}': [],
        '{"city": "Oslo", "days": null}': [],
        '{"days": 2.5, "unit": "0"}': [
            "$.city: required",
            "$.days: type",
            "$.unit: enum",
        ],
        '{"city": "O", "days": 8}': ["$.city: minLength", "$.days: maximum"],
        '{"city": null, "days": "3"}': ["$.city: type", "$.days: type"],
        '{"city": "Oslo", "x": {}}': ["$.x: not allowed"],
        '{"city": "Oslo", "stops": [1, {"at": true}, 3]}': [
            "$.stops: maxItems",
            "$.stops[1].at: type",
        ],
        "[]": ["$: type"],
    }
    value = F.parse_json("text")
    schema = F.parse_json(F.lit(json.dumps(WEATHER_TOOL_SCHEMA)))
    df = create_df(spark, "text string", [(text,) for text in cases])
    assert (
        dict(df.select("text", schema_violations(value, schema, 4)).collect()) == cases
    )
    assert df.select(schema_violations(value, schema, 2)).first()[0] == [
        "$.stops[0].at: too deep"
    ]


def test_malformed_logs_are_reported_without_dropping_messages(spark, tools):
    log = [
        make_tool_call_turn(
            1,
            0,
            make_tool_call("a", "b"),
            make_tool_call("b", "a"),
            make_tool_call("c", "d", "x"),
        ),
        make_tool_call_turn(1, 1, make_tool_call("d")),
        *[result(1, 2, call_id) for call_id in "abcd"],
        *[
            make_tool_call_turn(
                2,
                0,
                make_tool_call("a"),
                make_tool_call("b"),
                make_tool_call(None),
                None,
            )
        ]
        * 2,
        *[result(2, 1, "a"), result(2, 1, "a"), result(2, 2, "z")],
        make_tool_call_turn(
            3,
            0,
            make_tool_call("a", name="bad"),
            make_tool_call("b", name=None),
            make_tool_call("c", arguments=None),
        ),
        make_tool_call_turn(3, 0, make_tool_call("d", name="weather")),
        *[result(3, None, call_id) for call_id in "abcd"],
        *[{}, {"turn": 1, "text": "long " * 500_000}],
        *[make_tool_call_turn(None, 2, make_tool_call("a")), result(None, 3, "a")],
    ]
    messages_df = create_df(spark, MESSAGE_SCHEMA, log).withColumns(
        {"json": F.lit(1), "calls": F.lit(2)}
    )
    rows = {
        row.conv_id: row for row in format_conversations(messages_df, tools).collect()
    }
    assert sum(len(json.loads(row.json)["messages"]) for row in rows.values()) == len(
        log
    )
    problems = {
        conv_id: [f"{p.call_id} {p.problem}" for p in row.problems]
        for conv_id, row in rows.items()
    }
    assert problems == {
        1: [
            "a circular_dependency",
            "b circular_dependency",
            "c dependency_comes_later",
            "c unknown_dependency",
        ],
        2: [
            "None call_without_id",
            "a repeated_call_id",
            "a repeated_result",
            "b repeated_call_id",
            "b unanswered_call",
            "z result_without_call",
        ],
        3: [
            "a unreadable_schema",
            "b unknown_tool",
            "c unreadable_arguments",
            "d $.city: required",
        ],
        None: [],
    }


def test_long_conversation_is_split_into_ordered_parts(spark, tools):
    log = [
        {"conv_id": 1, "turn": turn, "role": "user", "text": str(turn)}
        for turn in range(250)
    ]
    messages_df = create_df(spark, MESSAGE_SCHEMA, log).repartition(5)
    parts = rows_of(
        format_conversations(messages_df, tools, most_messages=100), "part", "json"
    )
    turns_by_part = [
        [int(m["content"]) for m in json.loads(text)["messages"]] for _, text in parts
    ]
    assert turns_by_part == [
        list(range(100)),
        list(range(100, 200)),
        list(range(200, 250)),
    ]


def test_empty_inputs_return_no_rows(spark, tools):
    assert format_conversations(
        create_df(spark, MESSAGE_SCHEMA, []), tools.limit(0)
    ).isEmpty()
