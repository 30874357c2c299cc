"""Pack token pieces into as few training sequences as possible without splitting them further."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import sizes_to_bounds
from tallyhouse.llm.packing_plan import Configuration, plan_sequences
from tallyhouse.llm.steps import stored
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.scratch import materialize


def _slot_for_rank(plan: Counter[Configuration], rank_col: str) -> Column:
    """Map a piece's 1-based rank by length to its ``sequence_id`` and ``offset``.

    A run contains the slots for one length across all sequences of one configuration. Concatenated
    in length order, the runs' slots map one-to-one to the ranked pieces.
    """
    runs, first_sequence = [], 0
    for configuration, num_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            runs.append(
                (
                    length,
                    first_sequence,
                    offset,
                    per_sequence,
                    per_sequence * num_sequences,
                )
            )
            offset += length * per_sequence
        first_sequence += num_sequences
    run_table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    bounds = sizes_to_bounds(run_table[:, -1])

    @F.arrow_udf("struct<sequence_id long, offset long>")
    def lookup_slots(ranks: pa.Array) -> pa.Array:
        run_idx = bounds.searchsorted(ranks.to_numpy()) - 1
        length, first_id, offset, per_sequence, _ = run_table[run_idx].T
        sequence_idx, slot_idx = np.divmod(
            ranks.to_numpy() - 1 - bounds[run_idx], per_sequence
        )
        slots = [first_id + sequence_idx, offset + slot_idx * length]
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])

    return lookup_slots(rank_col)


@stored
def _assign_slots(lengths: DataFrame, capacity: int) -> DataFrame:
    """Build a plan from the length histogram (at most ``capacity`` rows) and assign slots by ``key``."""
    valid_lengths = lengths.filter(F.col("length").between(1, capacity))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in valid_lengths.groupBy("length").count().collect():
        histogram[length] = count
    ranked = add_row_numbers(
        valid_lengths, ["length", "doc_id", "piece", "key"], "rank"
    )
    return ranked.select(
        "key", _slot_for_rank(plan_sequences(histogram), "rank").alias("seat")
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``, as returned by ``tokenize_into_pieces``. No
    sequence exceeds ``capacity`` tokens. Pieces of equal length are assigned in ID order using a
    distributed sort, so a very common length does not become a hot key. Duplicate rows each get
    their own slot. Pieces whose length is null, below 1 or above the capacity get nulls. Existing
    ``sequence_id`` and ``offset`` columns are overwritten; all other columns are preserved.
    """
    keyed = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")
        )
    )
    slots = _assign_slots(
        keyed.select("key", "row.doc_id", "row.piece", "row.length"), capacity
    )
    row = F.col("row")
    for name in ("sequence_id", "offset"):
        row = row.withField(name, F.col("seat")[name])
    return keyed.join(slots, "key", "left").select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .select(
            "sequence_id",
            "length",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )
