"""Profiling jobs that run on a data directory containing the ``wine_samples`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallyhouse.operators.cleaning import filter_by_values
from tallyhouse.operators.linear import fit_least_squares, principal_components
from tallyhouse.operators.quantiles import rank_values, value_counts
from tallyhouse.plans.wine import profile
from tallyhouse.plans.wine.any_columns import Charts, write_numeric_report
from tallyhouse.plans.wine.classifier import score_held_out
from tallyhouse.plans.wine.profile import (
    BOX_PLOT_MEASURES,
    HISTOGRAM_BINS,
    LAB_MEASURES,
    MEASURES,
)
from tallyhouse.scratch import materialize, scratch_path
from tallyhouse.sources.records import to_single_line_records, split_into_lines
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.titled import records_to_table

# Default charts, using the header names from the laboratory files.
LAB_CHARTS = Charts(
    bins={"alcohol": 20, "quality": 10, "pH": 20},
    boxes=["volatile acidity", "total sulfur dioxide"],
    scatters=[("alcohol", "quality")],
)


def _read_distinct_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.deduplicate_samples(read_table(spark, data_dir, "wine_samples"))


def _compute_value_counts(
    spark: SparkSession, data_dir: str, measures: Sequence[str]
) -> DataFrame:
    return materialize(value_counts(_read_distinct_samples(spark, data_dir), measures))


def wine_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct laboratory readings with their occurrence counts."""
    return _read_distinct_samples(spark, data_dir)


def wine_profile_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the full profiling report and return summary statistics for each measure."""
    readings = read_table(spark, data_dir, "wine_samples")
    return profile.write_profile_report(
        readings, folder or scratch_path(spark, "wine-report")
    )


def numeric_profile_report(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    charts: Charts = LAB_CHARTS,
) -> DataFrame:
    """Profile entire laboratory files, regardless of schema, and write the report.

    Returns pairwise correlations, with each measure's summary statistics on its diagonal row.
    """
    files = filter_by_values(read_table(spark, data_dir, "inbox_files"), "feed", "lab")
    df = records_to_table(
        to_single_line_records(split_into_lines(files.select("file_id", "content"))),
        ";",
        "file_id",
    )
    report = write_numeric_report(df, folder or scratch_path(spark, "profile"), charts)
    diagonal_keys = [
        F.col("measure").alias(name) for name in ("measure_a", "measure_b")
    ]
    summary = report["summary"].select(
        *diagonal_keys, "mean", "std", "min_value", "median", "max_value"
    )
    return report["correlations"].join(summary, ["measure_a", "measure_b"], "left")


def alcohol_quality_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted scatter plot points of alcohol against quality."""
    return profile.alcohol_quality_points(_read_distinct_samples(spark, data_dir))


def wine_quality_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple linear regression of quality on the laboratory measures."""
    return fit_least_squares(
        _read_distinct_samples(spark, data_dir), LAB_MEASURES, "quality"
    )


def wine_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of good quality for the holdout and unlabelled samples."""
    return score_held_out(_read_distinct_samples(spark, data_dir))


def wine_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the correlation matrix of the laboratory measures."""
    return principal_components(_read_distinct_samples(spark, data_dir), LAB_MEASURES)
