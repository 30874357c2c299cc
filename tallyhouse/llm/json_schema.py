"""JSON Schema validation as a column expression, with the schema supplied as a column.

Supports ``type``, ``enum``, ``required``, ``properties``, ``additionalProperties``, ``items``, the
min/max keywords below, and the boolean schemas ``true`` and ``false``. Other keywords are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.steps import let

# Min/max keywords for numeric value, string length and array size, in that order.
_BOUND_KEYWORDS = [
    ("minimum", "maximum"),
    ("minLength", "maxLength"),
    ("minItems", "maxItems"),
]

# Maps the prefix of Spark's variant type name to its JSON type. Anything else counts as a number.
_JSON_TYPES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
}


def _get_keyword(schema: Column, name: str, as_type: str) -> Column:
    return F.try_variant_get(schema, f"$.{name}", as_type)


def _build_node(value: Column, schema: Column, path: Column) -> Column:
    """Build a struct of a value, its schema and path, and the derived fields that checks reuse."""
    type_map = F.create_map(
        *[F.lit(part) for pair in _JSON_TYPES.items() for part in pair]
    )
    json_type = F.try_element_at(
        type_map, F.substring(F.schema_of_variant(value), 1, 3)
    )
    return F.struct(
        value.alias("value"),
        schema.alias("schema"),
        path.alias("path"),
        F.coalesce(json_type, F.lit("number")).alias("kind"),
        value.try_cast("map<string, variant>").alias("fields"),
        value.try_cast("array<variant>").alias("items"),
    )


def _node_violations(node: Column) -> Column:
    value = node["value"]
    schema = node["schema"]
    json_type = node["kind"]
    number = F.when(json_type == "number", value.try_cast("double"))
    single_type = _get_keyword(schema, "type", "string")
    allowed_types = F.coalesce(
        _get_keyword(schema, "type", "array<string>"), F.array(single_type)
    )
    actual_types = F.array(
        json_type, F.when(number % 1 == 0, "integer").otherwise(json_type)
    )
    enum_values = F.transform(
        _get_keyword(schema, "enum", "array<variant>"), lambda x: F.to_json(x)
    )
    failure_conditions = {
        "not allowed": schema.try_cast("boolean") == F.lit(False),
        "type": ~F.arrays_overlap(allowed_types, actual_types),
        "enum": ~F.array_contains(enum_values, F.to_json(value)),
    }
    string_length = F.when(json_type == "string", F.length(value.try_cast("string")))
    for (min_key, max_key), actual in zip(
        _BOUND_KEYWORDS, [number, string_length, F.array_size(node["items"])]
    ):
        failure_conditions[min_key] = actual < _get_keyword(schema, min_key, "double")
        failure_conditions[max_key] = actual > _get_keyword(schema, max_key, "double")
    path = node["path"]
    errors = [
        F.when(failed, F.concat(path, F.lit(f": {rule}")))
        for rule, failed in failure_conditions.items()
    ]

    required = _get_keyword(schema, "required", "array<string>")
    missing_keys = F.array_except(required, F.map_keys(node["fields"]))
    required_errors = F.transform(
        missing_keys, lambda key: F.format_string("%s.%s: required", path, key)
    )
    return F.array_compact(
        F.concat(F.array(*errors), F.coalesce(required_errors, F.array()))
    )


def _child_nodes(node: Column) -> Column:
    """Return a node for each object field or array item that has a subschema."""
    schema, path = node["schema"], node["path"]

    def build_field_node(entry: Column) -> Column:
        properties = _get_keyword(schema, "properties", "map<string, variant>")
        property_schema = F.try_element_at(properties, entry["key"])
        subschema = F.coalesce(
            property_schema, _get_keyword(schema, "additionalProperties", "variant")
        )
        return _build_node(
            entry["value"], subschema, F.concat(path, F.lit("."), entry["key"])
        )

    def build_item_node(value: Column, index: Column) -> Column:
        subschema = _get_keyword(schema, "items", "variant")
        return _build_node(value, subschema, F.format_string("%s[%d]", path, index))

    children = F.coalesce(
        F.transform(F.map_entries(node["fields"]), build_field_node),
        F.transform(node["items"], build_item_node),
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())


def schema_violations(value: Column, schema: Column, max_depth: int) -> Column:
    """Validate variant ``value`` against variant ``schema``, returning ``path: keyword`` errors.

    Recurses up to ``max_depth`` levels. Deeper values that have a subschema are reported as
    ``too deep``, so nothing passes unchecked.
    """

    def validate_node(node: Column, remaining_depth: int) -> Column:
        children = _child_nodes(node)
        if remaining_depth:
            child_errors = F.flatten(
                F.transform(
                    children, lambda child: validate_node(child, remaining_depth - 1)
                )
            )
        else:
            child_errors = F.transform(
                children["path"], lambda path: F.concat(path, F.lit(": too deep"))
            )
        return F.concat(_node_violations(node), F.coalesce(child_errors, F.array()))

    return let(
        _build_node(value, schema, F.lit("$")),
        lambda node: validate_node(node, max_depth),
    )
