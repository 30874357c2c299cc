"""Streaming summary statistics for wine laboratory readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.cleaning import nullify_non_finite
from tallyhouse.operators.moments import (
    MOMENT_COLUMNS,
    correlation,
    merge_moments,
    compute_moments,
    sample_stddev,
)
from tallyhouse.operators.quantiles import unpivot_measures
from tallyhouse.operators.summaries import row_for_each
from tallyhouse.plans.wine.profile import MEASURES
from tallyhouse.scratch import materialize
from tallyhouse.sources.schemas import COUNT, FLAG, REAL, TEXT, columns
from tallyhouse.sources.store import Changes, TableStore
from tallyhouse.streaming.runner import deduplicate_stream, start_store_sink

SUMMARY = "wine_summary"

_RUNNING_MOMENTS = "wine_moments"
_STATISTIC_COLUMNS = ["mean", "std", "min_value", "max_value", "quality_correlation"]
_SCHEMAS = {
    SUMMARY: columns(measure=TEXT, n=COUNT, **dict.fromkeys(_STATISTIC_COLUMNS, REAL)),
    _RUNNING_MOMENTS: columns(
        measure=TEXT, graded=FLAG, n=COUNT, **dict.fromkeys(MOMENT_COLUMNS, REAL)
    ),
}


def open_summary(spark: SparkSession, folder: str) -> TableStore:
    """Open the store for the ``SUMMARY`` table written by ``keep_summary``."""
    return TableStore(spark, folder, _SCHEMAS)


def _summarize_moments(running_moments: DataFrame) -> DataFrame:
    overall_stats = merge_moments(running_moments, ["measure"]).select(
        "measure",
        "n",
        F.col("mean_x").alias("mean"),
        sample_stddev().alias("std"),
        F.col("min_x").alias("min_value"),
        F.col("max_x").alias("max_value"),
    )
    correlations = running_moments.filter("graded").select(
        "measure", correlation().alias("quality_correlation")
    )
    summary_df = overall_stats.join(correlations, "measure", "left")
    return row_for_each(summary_df, "measure", MEASURES).fillna({"n": 0})


def keep_summary(
    readings: DataFrame, store: TableStore, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each measure's statistics and correlation with quality over deduplicated readings.

    Each micro-batch's moments are merged into the stored ones, so past readings are never reread.
    """

    def update_summary(samples: DataFrame, _: int) -> Changes:
        pairs = (
            unpivot_measures(samples, MEASURES, keep=["quality"])
            .withColumnsRenamed({"value": "x", "quality": "y"})
            .withColumn("graded", F.col("y").isNotNull())
            .dropna(subset="x")
        )
        group_keys = ["measure", "graded"]
        partial_moments = compute_moments(pairs, group_keys).unionByName(
            store[_RUNNING_MOMENTS]
        )
        running_moments = materialize(merge_moments(partial_moments, group_keys))
        return Changes(
            replace={
                _RUNNING_MOMENTS: running_moments,
                SUMMARY: _summarize_moments(running_moments),
            }
        )

    new_samples = deduplicate_stream(nullify_non_finite(readings), MEASURES)
    return start_store_sink(new_samples, store, update_summary, checkpoint, every)
