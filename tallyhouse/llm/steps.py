"""Spark execution helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import SLICE_BYTES, slice_by_bytes
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.scratch import materialize, scratch_path, scratch_scope
from tallyhouse.session import default_settings

# A step's shuffle files are safe to delete once its output table has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_BLOOM_FILTER_WORDS = 2**20

TILE_KEY = ("_rows", "_columns")


def stored(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to write its result to shared scratch storage and clean up intermediate data."""

    @wraps(job)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        all_args = [*args, *kwargs.values()]
        spark = next(arg for arg in all_args if isinstance(arg, DataFrame)).sparkSession
        path = scratch_path(spark, "table")
        with scratch_scope(spark), default_settings(spark, _SHUFFLE_CLEANUP_CONF):
            result = job(*args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in slices of bounded size."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in slice_by_bytes(texts, slice_bytes)]
        )

    # Mark the UDF nondeterministic so it runs only once, even if a later filter reads its result.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()("text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so Spark does not recompute it per reference."""
    return F.transform(F.array(value), body)[0]


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` for a join by dropping most rows whose ``key`` is not in ``keys_df``.

    ``keys_df`` should be materialized. Each of its keys sets two bits in a Bloom filter, which is
    broadcast as a table of 64-bit words. The filter size is capped; beyond that, more keys only
    raise the false positive rate.
    """
    num_words = min(keys_df.count() // 2 + 1, _BLOOM_FILTER_WORDS)
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    bit_a, bit_b = (
        F.call_function("shiftleft", one, F.pmod(key_hash, n).cast("int"))
        for n in (64, 61)
    )
    word_idx = F.pmod(F.shiftright(key_hash, 16), num_words)
    mask = bit_a.bitwiseOR(bit_b)
    bloom = keys_df.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    might_contain = [
        word_idx == F.col("_word"),
        F.col("_bits").bitwiseAND(mask) == mask,
    ]
    return df.join(F.broadcast(bloom), might_contain, "semi")


def assign_tiles(
    left: DataFrame, right: DataFrame, key: str, num_blocks: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides so each left-right row pair with the same ``key`` shares exactly one tile.

    The aggregate expression ``num_blocks`` gives the number of blocks per key on each side. Each
    pair of blocks forms a tile, identified by ``TILE_KEY``. Both inputs are read twice and should
    be materialized.
    """
    rows, columns = (
        df.groupBy(key).agg(num_blocks.alias(n))
        for df, n in zip((left, right), TILE_KEY)
    )
    grid_sizes = materialize(rows.join(columns, key).filter(F.greatest(*TILE_KEY) > 1))

    def salt_and_replicate(side: DataFrame, axis: str, other_axis: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*side.columns), F.coalesce(axis, F.lit(1)))
        replicas = F.explode(F.sequence(F.lit(0), F.coalesce(other_axis, F.lit(1)) - 1))
        return (
            lookup_join(side, grid_sizes, [key])
            .withColumn(axis, salt)
            .withColumn(other_axis, replicas)
        )

    return salt_and_replicate(left, *TILE_KEY), salt_and_replicate(
        right, *reversed(TILE_KEY)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, condition: Column, how: str, block: int
) -> DataFrame:
    """Run an ``inner`` or ``semi`` join on a ``key`` that may be skewed on both sides.

    Uses ``assign_tiles`` with about ``block`` rows per side of a tile, so a semi join may return a
    row once per tile. In ``condition``, ``left`` is aliased as ``ours`` and ``right`` as ``theirs``.
    """
    left_tiled, right_tiled = assign_tiles(
        left, right, key, F.ceil(F.count("*") / block)
    )
    same_tile = [
        F.col(f"ours.{name}") == F.col(f"theirs.{name}") for name in (key, *TILE_KEY)
    ]
    return left_tiled.alias("ours").join(
        right_tiled.alias("theirs"), [*same_tile, condition], how
    )


def split_large_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    max_rows: int,
    reference_df: DataFrame,
) -> DataFrame:
    """Add a ``part`` column so each ``key``'s rows can be collected in chunks of bounded size.

    ``part`` is 0 unless the key has more than ``max_rows`` rows in ``reference_df``. For those hot
    keys it increments every ``max_rows`` rows, sorted by ``order_by``, without moving all of a
    key's rows to a single task.
    """
    hot_keys = materialize(
        reference_df.groupBy(key).count().filter(F.col("count") > max_rows).select(key)
    )
    if hot_keys.isEmpty():
        return df.withColumn("part", F.lit(0).cast("long"))
    df = materialize(df)
    numbered = add_row_numbers(
        lookup_join(df, hot_keys, [key], "semi", nulls_match=True),
        [key, *order_by],
        "_no",
    )
    group_starts = materialize(numbered.groupBy(key).agg(F.min("_no").alias("_first")))
    return (
        lookup_join(numbered, group_starts, [key], nulls_match=True)
        .select(*df.columns, F.expr(f"(_no - _first) div {max_rows}").alias("part"))
        .union(
            lookup_join(df, hot_keys, [key], "anti", nulls_match=True).withColumn(
                "part", F.lit(0)
            )
        )
    )
