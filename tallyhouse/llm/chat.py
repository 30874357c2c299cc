"""Link, order and validate tool-calling conversations and serialize them as canonical JSON.

Uses only built-in Spark functions. The ``messages`` table follows ``MESSAGE_SCHEMA``: an assistant
message lists its ``tool_calls``, and a tool result references its call by ``tool_call_id``. The
``tools`` table contains each tool's ``name`` and its ``parameters`` as JSON Schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.json_schema import schema_violations
from tallyhouse.llm.steps import split_large_groups, let
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

CALL_TYPE = "struct<id string, name string, arguments string, depends_on array<string>>"
MESSAGE_SCHEMA = (
    f"conv_id long, turn long, role string, text string, tool_calls array<{CALL_TYPE}>, "
    "tool_call_id string"
)

_CALL_KEY = ["conv_id", "call_id"]


def topological_sort_calls(calls: Column) -> Column:
    """Topologically sort a message's tool calls by their dependencies (Kahn, 1962).

    Returns a struct. ``done`` holds the sorted calls, ordered by dependency level and then by input
    order. ``waiting`` holds the calls that are part of a dependency cycle or downstream of one.
    """

    def make_state(done: Column, waiting: Column) -> Column:
        arrays = [column.cast(f"array<{CALL_TYPE}>") for column in (done, waiting)]
        return F.struct(arrays[0].alias("done"), arrays[1].alias("waiting"))

    def process_level(acc: Column, _: Column) -> Column:
        def move_ready_calls(pending_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return F.coalesce(
                    F.arrays_overlap(call["depends_on"], pending_ids), F.lit(False)
                )

            ready = F.filter(acc["waiting"], lambda call: ~is_blocked(call))
            return make_state(
                F.concat(acc["done"], ready), F.filter(acc["waiting"], is_blocked)
            )

        is_finished = F.size(acc["waiting"]) == 0
        return F.when(is_finished, acc).otherwise(
            let(acc["waiting"]["id"], move_ready_calls)
        )

    return F.aggregate(
        calls, make_state(F.array(), F.array_compact(calls)), process_level
    )


def _to_canonical_json(role: Column, name: Column, calls: Column) -> Column:
    """Serialize a message as compact JSON, omitting null fields and sorting keys at every level."""

    def canonicalize_call(call: Column) -> Column:
        arguments = F.try_parse_json(call["arguments"])
        dependencies = F.array_sort(
            F.array_distinct(F.array_compact(call["depends_on"]))
        )
        return F.struct(
            arguments.alias("arguments"),
            F.when(F.size(dependencies) > 0, dependencies).alias("depends_on"),
            call["id"].alias("id"),
            call["name"].alias("name"),
            F.when(arguments.isNull(), call["arguments"]).alias("unparsed_arguments"),
        )

    message = F.struct(
        F.coalesce("text", F.lit("")).alias("content"),
        name.alias("name"),
        role.alias("role"),
        F.col("call_id").alias("tool_call_id"),
        F.when(F.size(calls) > 0, F.transform(calls, canonicalize_call)).alias(
            "tool_calls"
        ),
    )
    return F.to_json(message, {"ignoreNullFields": "true"})


class _MessageLog:
    """Messages, with their tool calls and call-result links materialized for reuse across joins."""

    def __init__(self, messages: DataFrame) -> None:
        self.messages = messages.select(
            "conv_id",
            F.col("turn").cast("long"),
            "role",
            "text",
            F.col("tool_call_id").alias("call_id"),
            topological_sort_calls(F.col("tool_calls")).alias("sorted"),
            # Deterministic tiebreaker for messages in the same turn, independent of partitioning.
            F.xxhash64("role", "text", "tool_calls", "tool_call_id").alias("tie"),
        ).withColumn("calls", F.concat("sorted.done", "sorted.waiting"))
        self.calls = materialize(
            self.messages.select(
                *["conv_id", "turn", "tie"],
                F.size("sorted.done").alias("done"),
                F.posexplode("calls").alias("place", "call"),
            ).withColumn("call_id", F.col("call.id"))
        )
        self.results = self.messages.filter(F.col("call_id").isNotNull())
        call_info = F.struct("turn", "tie", "place", "call.name").alias("made")
        self.links = materialize(
            self.calls.select(*_CALL_KEY, call_info)
            .unionByName(
                self.results.select(*_CALL_KEY, "turn"), allowMissingColumns=True
            )
            .groupBy(*_CALL_KEY)
            .agg(
                F.min("made").alias("made"),
                F.count("made").alias("times_made"),
                F.count_if(F.col("made").isNull()).alias("times_answered"),
                F.min("turn").alias("answered_in"),
            )
        )

    def _with_call(self, df: DataFrame) -> DataFrame:
        """Add the first call with each row's ``call_id`` as ``made``, using a shuffle hash join."""
        first_calls_df = self.links.select(*_CALL_KEY, "made").hint("shuffle_hash")
        return lookup_join(df, first_calls_df, _CALL_KEY, nulls_match=True)

    def ordered_messages(self) -> DataFrame:
        """Return each message's ``json`` and sort keys. Results sort after the calling message."""
        non_results_df = self.messages.filter(F.col("call_id").isNull())
        linked_df = non_results_df.unionByName(
            self._with_call(self.results), allowMissingColumns=True
        )
        has_matching_call = F.col("made").isNotNull()
        return linked_df.select(
            "conv_id",
            F.when(has_matching_call, F.col("made.turn"))
            .otherwise(F.col("turn"))
            .alias("turn"),
            F.coalesce("made.tie", "tie").alias("tie"),
            F.coalesce("made.place", F.lit(-1)).alias("place"),
            _to_canonical_json(F.col("role"), F.col("made.name"), F.col("calls")).alias(
                "json"
            ),
            F.array_size("calls").alias("n_calls"),
        )

    def link_problems(self) -> DataFrame:
        n_calls = F.col("times_made")
        n_results = F.col("times_answered")
        has_id = F.col("call_id").isNotNull()
        problems = _true_condition_names(
            call_without_id=~has_id,
            repeated_call_id=has_id & (n_calls > 1),
            unanswered_call=has_id & (n_results == 0),
            result_without_call=n_calls == 0,
            repeated_result=n_results > 1,
        )
        return self.links.select(
            *_CALL_KEY, F.coalesce("made.turn", "answered_in"), problems
        )

    def dependency_problems(self) -> DataFrame:
        dependencies_df = self.calls.select(
            *["conv_id", "turn", "tie"],
            F.col("call_id").alias("own_id"),
            F.explode(F.array_compact("call.depends_on")).alias("call_id"),
        )
        problems = _true_condition_names(
            unknown_dependency=F.col("made").isNull(),
            dependency_comes_later=F.struct("made.turn", "made.tie")
            > F.struct("turn", "tie"),
        )
        return self._with_call(dependencies_df).select(
            "conv_id", "own_id", "turn", problems
        )

    def call_problems(self, tools: DataFrame, max_depth: int) -> DataFrame:
        schemas_df = tools.groupBy("name").agg(F.min("parameters").alias("parameters"))
        calls_df = lookup_join(
            self.calls.withColumn("name", F.col("call.name")),
            materialize(schemas_df.withColumn("known", F.lit(True))),
            ["name"],
        )
        json_columns = {"arguments": "call.arguments", "schema": "parameters"}
        calls_df = calls_df.withColumns(
            {name: F.try_parse_json(source) for name, source in json_columns.items()}
        )
        arguments = F.col("arguments")
        schema = F.col("schema")
        problems = _true_condition_names(
            circular_dependency=F.col("place") >= F.col("done"),
            unknown_tool=F.col("known").isNull(),
            unreadable_schema=F.col("parameters").isNotNull() & schema.isNull(),
            unreadable_arguments=arguments.isNull(),
        )
        violations = F.when(
            arguments.isNotNull(), schema_violations(arguments, schema, max_depth)
        )
        return calls_df.select(
            *_CALL_KEY, "turn", F.concat(problems, F.coalesce(violations, F.array()))
        )


def _true_condition_names(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in conditions.items()])
    )


def format_conversations(
    messages: DataFrame,
    tools: DataFrame,
    most_messages: int = 1000,
    schema_depth: int = 4,
) -> DataFrame:
    """Return one row per conversation with its canonical ``json`` and validation problems.

    Messages are ordered by ``turn``, nulls first, with a content hash as the tiebreaker. A
    message's tool calls are sorted in dependency order, and their results directly follow it in the
    same order, regardless of their position in the log. ``problems`` lists the ``turn``,
    ``call_id`` and ``problem`` of every invalid link, dependency or argument. A row with no
    problems is ``valid``.

    No messages are dropped: duplicate rows are preserved, an orphaned result stays in its own turn,
    and a result for a duplicate call ID is linked to the first matching call. Null text becomes an
    empty string, and all rows with a null ``conv_id`` form one conversation. Conversations longer
    than ``most_messages`` are split into multiple ``part``s to bound row size. Other columns are
    ignored.
    """
    message_log = _MessageLog(messages)
    checks = (
        message_log.link_problems(),
        message_log.dependency_problems(),
        message_log.call_problems(tools, schema_depth),
    )
    problems_df = materialize(
        reduce(
            DataFrame.union,
            [check.toDF(*_CALL_KEY, "turn", "found") for check in checks],
        )
        .select(*_CALL_KEY, "turn", F.explode_outer("found").alias("problem"))
        .dropna(subset="problem")
    )
    entries_df = message_log.ordered_messages().unionByName(
        problems_df, allowMissingColumns=True
    )
    sort_keys = ["turn", "tie", "place", "json"]

    def collect_sorted(required_column: str, *fields: str) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(F.col(required_column).isNotNull(), F.struct(*fields))
            )
        )

    messages_json = F.array_join(collect_sorted("json", *sort_keys)["json"], ",")
    return (
        split_large_groups(
            entries_df,
            "conv_id",
            [*sort_keys, "call_id", "problem"],
            most_messages,
            messages,
        )
        .groupBy("conv_id", "part")
        .agg(
            F.count("json").alias("n_messages"),
            F.zeroifnull(F.sum("n_calls")).alias("n_calls"),
            (F.count("problem") == 0).alias("valid"),
            F.array_distinct(
                collect_sorted("problem", "turn", "call_id", "problem")
            ).alias("problems"),
            F.concat(F.lit('{"messages":['), messages_json, F.lit("]}")).alias("json"),
        )
    )
