"""Cleaning and validation rules for rows of the flat sales file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_hash
from tallyhouse.functions.dates import parse_day_first
from tallyhouse.operators.cleaning import (
    FINGERPRINT_COLUMNS,
    deduplicate_rows,
    fill_with_zero,
    with_fingerprint,
)
from tallyhouse.operators.constraints import Rule, first_rule_violation, length_rules
from tallyhouse.operators.joins import fits_broadcast, lookup_join, select_matching_keys
from tallyhouse.operators.screening import (
    split_by_bloom_filter,
    should_use_bloom_filter,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources.schemas import SALES_FIELDS

FILE_COLUMNS = SALES_FIELDS.names

# Maps source column names to the shorter names used by the warehouse and the analysis.
STAR_COLUMN_MAPPING = {
    "customer_gender": "gender",
    "customer_age": "age",
    "product_category": "category",
    "product_price": "unit_price",
    "shipping_region": "region",
}

CUSTOMER_COLUMNS = ("gender", "age")

# Placeholder ID that cleaning assigns to orders with no customer.
UNKNOWN_CUSTOMER_ID = 0

# Maximum length, in code points, of each string column in the warehouse.
MAX_LENGTHS = {
    "customer_gender": 20,
    "product_name": 100,
    "product_category": 50,
    "payment_method": 50,
    "shipping_region": 50,
}


def distinct_rows(raw_df: DataFrame) -> DataFrame:
    """Remove exact duplicates, keeping each row's first ``line_no``.

    For large files, only rows whose hash may be duplicated are buffered and compared in full.
    """
    df = raw_df.select("line_no", *FILE_COLUMNS)
    hash_col = row_hash(FILE_COLUMNS)
    if not should_use_bloom_filter(df):
        return deduplicate_rows(df, FILE_COLUMNS, "line_no")
    duplicate_hashes = (
        df.groupBy(hash_col.alias("code")).count().filter(F.col("count") > 1)
    )
    candidates_df, unique_df = split_by_bloom_filter(
        df, hash_col, materialize(duplicate_hashes.select("code"))
    )
    return unique_df.union(deduplicate_rows(candidates_df, FILE_COLUMNS, "line_no"))


def fill_nulls_and_parse_dates(df: DataFrame) -> DataFrame:
    """Fill nulls with zero, then parse dates. Only unparseable dates are null afterwards."""
    return fill_with_zero(df).withColumn(
        "purchase_date", parse_day_first(F.col("purchase_date"))
    )


def normalize_orders(df: DataFrame) -> DataFrame:
    """Fill nulls, parse dates and rename source columns to their star schema names."""
    return fill_nulls_and_parse_dates(df).withColumnsRenamed(STAR_COLUMN_MAPPING)


def filter_valid_dates(orders: DataFrame) -> DataFrame:
    """Keep orders whose purchase date was parsed successfully.

    A plain filter would be pushed down below the parsing step, parsing every date twice.
    """
    date_col = F.col("purchase_date")
    return orders.withColumn(
        "purchase_date", F.explode(F.when(date_col.isNotNull(), F.array(date_col)))
    )


def _first_value_aggregates(columns: Sequence[str]) -> list[Column]:
    return [F.min_by(name, "line_no").alias(name) for name in columns]


def extract_customers(
    orders: DataFrame, columns: Sequence[str] = CUSTOMER_COLUMNS
) -> DataFrame:
    """Return each customer's attributes from their first row. Duplicate rows have no effect."""
    return orders.groupBy("customer_id").agg(*_first_value_aggregates(columns))


def extract_customers_with_variant_count(orders: DataFrame) -> DataFrame:
    """Like ``extract_customers``, with a ``variant_count`` of distinct attribute combinations."""
    return (
        deduplicate_rows(orders, ["customer_id", *CUSTOMER_COLUMNS], "line_no")
        .groupBy("customer_id")
        .agg(
            *_first_value_aggregates(CUSTOMER_COLUMNS),
            F.count("*").alias("variant_count"),
        )
    )


def clean_orders(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one order per distinct source row, without applying warehouse validation.

    Only ``line_no`` and ``columns`` (given as star schema names) are shuffled and returned.
    ``gender`` and ``age`` come from the customer's first row.
    """
    normalized_df = normalize_orders(with_fingerprint(raw_df, FILE_COLUMNS))
    customer_columns = [name for name in columns if name in CUSTOMER_COLUMNS]
    order_columns = dict.fromkeys(
        "customer_id" if name in customer_columns else name for name in columns
    )
    orders = deduplicate_rows(
        normalized_df, [*FINGERPRINT_COLUMNS, *order_columns], "line_no"
    )
    if customer_columns:
        customers = extract_customers(normalized_df, customer_columns)
        orders = lookup_join(
            orders, customers, ["customer_id"], keyed_like=normalized_df
        )
    return orders.select("line_no", *columns)


def build_validation_rules(parsed_date: Column | None = None) -> list[Rule]:
    """Build the warehouse validation rules for source rows, reusing ``parsed_date`` if given."""
    raw_date = F.col("purchase_date")
    parsed_date = parse_day_first(raw_date) if parsed_date is None else parsed_date
    return [
        Rule("purchase_date", "missing_date", raw_date.isNull()),
        Rule(
            "purchase_date",
            "unreadable_date",
            raw_date.isNotNull() & parsed_date.isNull(),
        ),
        *length_rules(MAX_LENGTHS),
    ]


def _resolve_id_conflicts(df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    """Return the line to keep (``winner``) and its fingerprint for each duplicated order ID.

    The first valid line is kept. ``winner`` is null if the ID is already in ``existing_df``.
    """
    occurrences = df.select(
        "filled_id", F.when(F.isnull("reason"), F.col("line_no")), *FINGERPRINT_COLUMNS
    )
    occurrences = occurrences.toDF(
        "filled_id", "line_no", *FINGERPRINT_COLUMNS
    ).withColumn("is_new", F.lit(True))
    if existing_df is not None:
        incoming_ids = df.select(F.col("filled_id").alias("order_id"))
        existing_ids = select_matching_keys(
            existing_df, incoming_ids, ["order_id"]
        ).toDF("filled_id")
        occurrences = occurrences.unionByName(
            existing_ids.withColumn("is_new", F.lit(False)), True
        )
    return (
        occurrences.groupBy("filled_id")
        .agg(
            F.count("*").alias("claims"),
            F.when(F.bool_and("is_new"), F.min("line_no")).alias("winner"),
            F.struct(
                *[F.min_by(name, "line_no").alias(name) for name in FINGERPRINT_COLUMNS]
            ).alias("won"),
        )
        .filter(F.col("claims") > 1)
    )


def _find_duplicate_ids(df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    """Return duplicated order IDs, with ``is_stored`` flagging those in ``existing_df``."""
    ids = df.select(
        _order_id_or_zero().alias("order_id"), F.lit(False).alias("is_stored")
    )
    if existing_df is not None:
        ids = ids.union(existing_df.select("order_id", F.lit(True)))
    return (
        ids.groupBy("order_id")
        .agg(F.count("*").alias("claims"), F.bool_or("is_stored").alias("is_stored"))
        .filter(F.col("claims") > 1)
        .drop("claims")
    )


def _order_id_or_zero() -> Column:
    return F.coalesce("order_id", F.lit(0).cast("long"))


def _with_rejection_reason(df: DataFrame) -> DataFrame:
    """Add the parsed date as ``day`` and the first column rule violation as ``reason``."""
    df = df.withColumn("day", parse_day_first(F.col("purchase_date")))
    return df.withColumn(
        "reason", first_rule_violation(build_validation_rules(F.col("day")))
    )


def _validate_and_deduplicate(
    df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Flag rule violations and order ID conflicts, and drop exact duplicates of accepted rows."""
    df = _with_rejection_reason(df).withColumn("filled_id", _order_id_or_zero())
    has_conflict = F.col("claims").isNotNull() & ~F.col("line_no").eqNullSafe(
        F.col("winner")
    )
    is_duplicate = (
        has_conflict
        & F.col("winner").isNotNull()
        & (F.struct(*FINGERPRINT_COLUMNS) == F.col("won"))
    )
    reason = F.coalesce("reason", F.when(has_conflict, "order_id: repeated_key"))
    conflicts = materialize(
        _resolve_id_conflicts(with_fingerprint(df, FILE_COLUMNS), existing_df)
    )
    return (
        with_fingerprint(lookup_join(df, conflicts, ["filled_id"]), FILE_COLUMNS)
        .filter(~is_duplicate)
        .select("line_no", *FILE_COLUMNS, "day", reason.alias("reason"))
    )


def split_accepted_and_rejected(
    raw_df: DataFrame, existing_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split the input into accepted orders and distinct raw rejected rows with a reason.

    The first row per order ID that passes the column rules is accepted, unless the facts in
    ``existing_df`` already contain that ID. Exact duplicates of an accepted row appear in neither
    output. For large files, only the IDs and rows with a possibly duplicated ID are shuffled.
    """
    df = raw_df.select("line_no", *FILE_COLUMNS)
    if should_use_bloom_filter(df):
        duplicate_ids = materialize(_find_duplicate_ids(df, existing_df))
        candidates_df, unique_df = split_by_bloom_filter(
            df, _order_id_or_zero(), duplicate_ids
        )
        existing_ids = (
            None if existing_df is None else duplicate_ids.filter("is_stored")
        )
        validated_df = _with_rejection_reason(unique_df).union(
            _validate_and_deduplicate(materialize(candidates_df), existing_ids)
        )
    else:
        # A small file is read by a single task; repartitioning is cheaper than parsing it there.
        df = df.repartition("line_no") if fits_broadcast(df) else df
        validated_df = _validate_and_deduplicate(df, existing_df)
    validated_df = materialize(
        validated_df.withColumn("ok", F.isnull("reason")), split_by="ok", compact=True
    )
    accepted_df = validated_df.filter("ok").withColumn("purchase_date", F.col("day"))
    return (
        fill_with_zero(accepted_df.select("line_no", *FILE_COLUMNS)).withColumnsRenamed(
            STAR_COLUMN_MAPPING
        ),
        deduplicate_rows(
            validated_df.filter("NOT ok"), [*FILE_COLUMNS, "reason"], "line_no"
        ),
    )
