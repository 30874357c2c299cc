"""Validate primary key, foreign key and column constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tallyhouse.functions.numbers import bit_mask
from tallyhouse.operators.joins import fits_broadcast, lookup_join, select_matching_keys

_MAX_ERROR_EXAMPLES = 10


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. The first column is the primary key."""

    name: str
    schema: StructType
    references: Mapping[str, str] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    required: Sequence[str] = ()

    @property
    def key(self) -> str:
        return self.schema.names[0]


@dataclass(frozen=True)
class Rule:
    """A validation rule for ``column`` that reports ``violation`` when ``broken`` is true."""

    column: str
    violation: str
    broken: Column


class ConstraintError(ValueError):
    """Raised when incoming rows violate a primary key, foreign key or column constraint."""


def length_rules(max_lengths: Mapping[str, int]) -> list[Rule]:
    """Build rules that flag strings exceeding their column's maximum length in code points."""
    return [
        Rule(name, "too_long", F.length(name) > limit)
        for name, limit in max_lengths.items()
    ]


def first_rule_violation(rules: Sequence[Rule]) -> Column:
    """Return a row's first violation as ``column: violation``, or null if the row is valid."""
    return F.coalesce(
        *[F.when(rule.broken, f"{rule.column}: {rule.violation}") for rule in rules]
    )


def rule_violations(df: DataFrame, id_col: str, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per input row and violated rule, including the full offending value."""
    violations = [
        F.when(
            rule.broken,
            F.struct(
                F.lit(rule.column).alias("column_name"),
                F.lit(rule.violation).alias("violation"),
                F.col(rule.column).cast("string").alias("found"),
            ),
        )
        for rule in rules
    ]
    return df.select(id_col, F.inline(F.array(*violations))).filter(
        F.col("violation").isNotNull()
    )


def primary_key_violations(df: DataFrame, key: str, position_col: str) -> DataFrame:
    """Return one row per duplicate key and one for all null keys, with first and last positions."""
    is_null = F.col(key).isNull()
    return (
        df.groupBy(key)
        .agg(
            F.count("*").alias("row_count"),
            F.min(position_col).alias(f"first_{position_col}"),
            F.max(position_col).alias(f"last_{position_col}"),
        )
        .filter(is_null | (F.col("row_count") > 1))
        .select(
            F.when(is_null, "null_key").otherwise("repeated_key").alias("violation"),
            "*",
        )
    )


def foreign_key_violations(
    specs: Sequence[TableSpec], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per child row and non-null foreign key with no match in the parent table."""
    primary_keys = {spec.name: spec.key for spec in specs}

    def find_orphans(spec: TableSpec, column: str, parent: str) -> DataFrame:
        child_rows = tables[spec.name].select(
            F.lit(spec.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(spec.key).alias("row_id"),
            F.col(column).alias("missing_id"),
        )
        parent_keys = tables[parent].select(
            F.col(primary_keys[parent]).alias("missing_id")
        )
        return lookup_join(
            child_rows.dropna(subset="missing_id"), parent_keys, ["missing_id"], "anti"
        )

    orphans = [
        find_orphans(spec, *fk) for spec in specs for fk in spec.references.items()
    ]
    return reduce(DataFrame.unionByName, orphans)


def _each_key_has_one_row(keys: DataFrame) -> bool:
    """Return whether every integer key, whether defined or referenced, has exactly one row.

    Keys are packed into 64-bit bitmaps, which keeps the shuffle small for sequential ids.
    """
    key = F.col("key").cast("long")
    bitmaps = keys.groupBy("table_name", F.shiftright(key, 6).alias("word")).agg(
        F.sum("rows").alias("rows"),
        F.bit_or(F.when(F.col("rows") == 1, bit_mask(key)).otherwise(0)).alias("held"),
        F.bit_or(bit_mask(key)).alias("used"),
    )
    return (
        bitmaps.filter(
            "word IS NULL OR rows <> bit_count(held) OR used <> held"
        ).count()
        == 0
    )


def _key_violations(
    specs: Sequence[TableSpec],
    incoming: Mapping[str, DataFrame],
    existing: Mapping[str, DataFrame],
    whole_history: bool,
) -> DataFrame:
    """Check primary and foreign keys together: every key in use must have exactly one row.

    For integer keys, the per-key aggregation runs only if the bitmap check detects a violation.
    """
    key_columns = ["table_name", "key"]

    def extract_keys(
        df: DataFrame, spec: TableSpec, references: Mapping[str, str]
    ) -> DataFrame:
        """Unpivot a table's primary and foreign keys in a single scan."""
        stack_args = [F.lit(spec.name), F.col(spec.key), F.lit(1)]
        for column, parent in references.items():
            stack_args += [F.lit(parent), F.col(column), F.lit(0)]
        stacked = df.select(
            F.stack(F.lit(len(references) + 1), *stack_args).alias(*key_columns, "rows")
        )
        return stacked.filter((F.col("rows") == 1) | F.col("key").isNotNull())

    new_keys = reduce(
        DataFrame.union,
        [extract_keys(incoming[s.name], s, s.references) for s in specs],
    )
    keys = precheck_keys = new_keys
    if existing:
        existing_keys = reduce(
            DataFrame.union, [extract_keys(existing[s.name], s, {}) for s in specs]
        )
        keys = precheck_keys = new_keys.union(existing_keys)
        if not whole_history:
            keys = new_keys.union(
                select_matching_keys(existing_keys, new_keys, key_columns).withColumn(
                    "rows", F.lit(1)
                )
            )
            # Filtering by a batch too large to broadcast needs a shuffle, costing more than it saves.
            precheck_keys = keys if fits_broadcast(new_keys) else precheck_keys
    if isinstance(keys.schema["key"].dataType, IntegralType) and _each_key_has_one_row(
        precheck_keys
    ):
        keys = keys.limit(0)
    violation = (
        F.when(F.col("key").isNull(), "null key")
        .when(F.sum("rows") > 1, "repeated key")
        .when(F.sum("rows") == 0, "referred to, but absent")
    )
    return keys.groupBy(*key_columns).agg(violation.alias("fault"))


def enforce_constraints(
    specs: Sequence[TableSpec],
    incoming: Mapping[str, DataFrame],
    existing: Mapping[str, DataFrame],
    whole_history: bool = True,
) -> None:
    """Raise ``ConstraintError`` if appending ``incoming`` to ``existing`` violates a constraint.

    By default, all existing keys are validated too. If ``whole_history`` is false, only keys that
    incoming rows contain or reference are validated. In both modes, the result is independent of
    table size.
    """
    violations = _key_violations(specs, incoming, existing, whole_history)
    for spec in specs:
        rules = [Rule(name, "missing", F.col(name).isNull()) for name in spec.required]
        rules += length_rules(spec.max_lengths)
        if rules:
            checked = incoming[spec.name].select(
                F.lit(spec.name), spec.key, first_rule_violation(rules)
            )
            violations = violations.union(checked)
    examples = (
        violations.dropna(subset="fault")
        .orderBy("table_name", "key")
        .take(_MAX_ERROR_EXAMPLES)
    )
    if examples:
        raise ConstraintError(
            "; ".join(f"{table} {key}: {reason}" for table, key, reason in examples)
        )
