"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence, Set
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.sketches import frequent_values
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

# Salts hash unevenly across partitions; using several per partition balances the load.
_SALTS_PER_PARTITION = 4

# Maximum number of keys to broadcast from a large table, and rows sampled per key to select them.
_MAX_FREQUENT_KEYS = 500_000
_SAMPLES_PER_KEY = 8


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return ``spark.sql.autoBroadcastJoinThreshold`` in bytes (negative if disabled)."""
    return spark._jconf.autoBroadcastJoinThreshold()


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold."""
    return _estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def hot_key_hashes(df: DataFrame, *key_hashes: Column) -> list[set[int]]:
    """Return, for each hash expression, the values frequent enough to skew a partition.

    The sets are empty if ``df`` is small enough to broadcast. All expressions are sketched in one
    scan, and each has at most two hot values per partition, which bounds the data collected to
    the driver. Hot keys affect only the join plan, never its result.
    """
    hot_hashes: list[set[int]] = [set() for _ in key_hashes]
    if key_hashes and not fits_broadcast(df):
        min_share = 1 / get_shuffle_partitions(df.sparkSession)
        for index, item, _ in frequent_values(
            df, key_hashes, min_share, min_share / 2
        ).collect():
            hot_hashes[index].add(item)
    return hot_hashes


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    A small lookup table is broadcast. Otherwise, hot keys in ``df`` are detected and salted with
    a hash of the row, and only the lookup rows for those keys are replicated across the salts.
    Adaptive query execution alone is not enough: it does not split a skewed join when one side
    comes directly from an aggregation.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. ``keyed_like`` is a DataFrame with a key
    distribution similar to ``df`` that is cheaper to scan for hot keys, such as its upstream input.
    """
    return lookup_join_all(
        df, [(lookup_df, keys)], how, nulls_match=nulls_match, keyed_like=keyed_like
    )


def lookup_join_all(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "left",
    *,
    nulls_match: bool = False,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``lookup_join`` for each ``(lookup_df, keys)``, detecting all hot keys in one scan."""
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"A lookup cannot be of type {how!r}")
    key_hashes = {
        i: _key_hash(df, keys)
        for i, (lookup_df, keys) in enumerate(lookups)
        if not fits_broadcast(lookup_df)
    }
    scan_df = df if keyed_like is None else keyed_like
    hot_hashes = dict(zip(key_hashes, hot_key_hashes(scan_df, *key_hashes.values())))
    for i, (lookup_df, keys) in enumerate(lookups):
        if i not in key_hashes:
            df = equi_join(df, F.broadcast(lookup_df), keys, how, nulls_match)
        elif not hot_hashes[i]:
            df = equi_join(df, lookup_df, keys, how, nulls_match)
        else:
            salted = _add_salt(df, key_hashes[i], spread=hot_hashes[i])
            replicated = _add_salt(lookup_df, key_hashes[i], copied=hot_hashes[i])
            df = equi_join(
                salted, replicated, [*keys, "_slice"], how, nulls_match
            ).drop("_slice")
    return df


def partial_broadcast_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Run a lookup join optimized for when a few keys, such as best sellers, cover most of ``df``.

    Broadcasts as many of the most frequent keys as fit and shuffles only the remaining rows. At
    least several keys per partition are broadcast, so hot keys are included. The keys are chosen
    by sampling, which affects only the plan, never the result. Both sides are read more than once.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold <= 0 or fits_broadcast(lookup_df):
        return lookup_join(
            df, lookup_df, keys, how, nulls_match=nulls_match, keyed_like=keyed_like
        )
    scan_df = df if keyed_like is None else keyed_like
    key_hash = _key_hash(df, keys)
    max_keys = min(
        lookup_df.count() * threshold // _estimate_size_bytes(lookup_df),
        _MAX_FREQUENT_KEYS,
    )
    max_keys = max(
        max_keys, _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    fraction = min(max_keys * _SAMPLES_PER_KEY / max(scan_df.count(), 1), 1.0)
    key_counts = (
        scan_df.sample(fraction, seed=0).groupBy(key_hash.alias("_common")).count()
    )
    top_keys = F.broadcast(
        materialize(key_counts.orderBy(F.desc("count")).limit(max_keys).drop("count"))
    )
    is_top_key = key_hash == F.col("_common")
    top_lookup = F.broadcast(lookup_df.join(top_keys, is_top_key, "semi"))
    tail_df, tail_lookup = (
        side.join(top_keys, is_top_key, "anti") for side in (df, lookup_df)
    )
    return equi_join(
        df.join(top_keys, is_top_key, "semi"), top_lookup, keys, how, nulls_match
    ).union(equi_join(tail_df, tail_lookup, keys, how, nulls_match))


def skew_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join two DataFrames when either side may have hot keys.

    The right side of a left outer join cannot be split across tasks, so matched and unmatched
    rows are computed separately.
    """
    key_hash = _key_hash(left, keys)
    hot_right = hot_key_hashes(right, key_hash)[0]
    hot_left = hot_key_hashes(left, key_hash)[0] - hot_right
    matched = equi_join(
        _add_salt(left, key_hash, spread=hot_left, copied=hot_right),
        _add_salt(right, key_hash, spread=hot_right, copied=hot_left),
        [*keys, "_slice"],
        "inner",
    )
    unmatched = lookup_join(left, right.select(*keys).distinct(), keys, "anti")
    return matched.drop("_slice").unionByName(unmatched, allowMissingColumns=True)


def prune_by_key_ranges(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``history`` to a few ranges covering every integer ``key`` in ``batch``.

    Predicate pushdown skips Parquet files outside the ranges. If ids increase over time, as order
    ids do, a batch reads only recent history. There is one range per power of two, 130 at most.
    """
    magnitude = F.signum(key) * F.ceil(F.log2(F.abs(F.col(key).cast("double")) + 1))
    ranges = batch.groupBy(magnitude).agg(F.min(key), F.max(key)).collect()
    predicates = [
        F.isnull(key) if lo is None else F.col(key).between(lo, hi)
        for _, lo, hi in ranges
    ]
    return history.filter(reduce(or_, predicates, F.lit(False)))


def select_matching_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` of the ``history`` rows that match ``batch``, using null-safe equality.

    A small batch is broadcast to avoid shuffling the history.
    """
    batch_keys = batch.select(*keys).distinct()
    batch_keys = F.broadcast(batch_keys) if fits_broadcast(batch_keys) else batch_keys
    return equi_join(history.select(*keys), batch_keys, keys, "semi", nulls_match=True)


def filter_new_keys(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` (unique by key) with no null-safe key match in ``history``."""
    existing = history.select(*keys)
    if not fits_broadcast(existing):
        is_small = fits_broadcast(batch.select(*keys))
        existing = (
            select_matching_keys(existing, batch, keys) if is_small else existing
        ).distinct()
    return equi_join(batch, existing, keys, "anti", nulls_match=True)


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on ``keys``, keeping the left key columns. ``nulls_match`` makes the join null-safe."""
    renamed = {key: f"_right_{key}" for key in keys}
    condition = [
        (
            F.col(left_key).eqNullSafe(F.col(right_key))
            if nulls_match
            else F.col(left_key) == F.col(right_key)
        )
        for left_key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def lowest_id_by_name(master: DataFrame, id_column: str, name_alias: str) -> DataFrame:
    """Map each distinct ``name`` in a master table to its lowest id."""
    return master.groupBy(F.col("name").alias(name_alias)).agg(
        F.min(id_column).alias(id_column)
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Add the latest ``value_col`` from ``history`` for each row's key, on or before its date.

    ``history`` has one row per key and date. Values are forward-filled over distinct dates rather
    than rows, so window size is bounded by the number of dates, even for a hot key.
    """
    join_keys = [*keys, date_col]
    timeline = (
        history.select(*join_keys, value_col)
        .unionByName(df.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.max(value_col).alias(value_col))
    )
    window = Window.partitionBy(*keys).orderBy(date_col)
    filled = timeline.withColumn(
        value_col, F.last(value_col, ignorenulls=True).over(window)
    )
    return lookup_join(df, filled, join_keys)


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Cast the keys to their types in ``df`` and hash them, so both join sides hash alike."""
    return F.xxhash64(*[F.col(key).try_cast(df.schema[key].dataType) for key in keys])


def _add_salt(
    df: DataFrame,
    key_hash: Column,
    spread: Set[int] = frozenset(),
    copied: Set[int] = frozenset(),
) -> DataFrame:
    """Add ``_slice``: a hashed salt for ``spread`` keys, a row per salt for ``copied``, else 0."""
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    first_salt = F.when(
        key_hash.isin(*spread), F.pmod(F.hash("*"), num_salts)
    ).otherwise(0)
    if not copied:
        return df.withColumn("_slice", first_salt)
    last_salt = F.when(key_hash.isin(*copied), num_salts - 1).otherwise(first_salt)
    return df.withColumn("_slice", F.explode(F.sequence(first_salt, last_salt)))
