"""Profiling pipeline for laboratory readings, from input files to report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.boxplots import box_stats, outliers
from tallyhouse.operators.cleaning import (
    nullify_non_finite,
    deduplicate_rows,
    filter_by_values,
)
from tallyhouse.operators.correlation import correlation_matrix
from tallyhouse.operators.distributions import (
    density_curves,
    histograms,
    scatter_points,
)
from tallyhouse.operators.quantiles import unpivot_measures, value_counts
from tallyhouse.operators.summaries import describe_counts, summary_line
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources import inbox
from tallyhouse.sources.schemas import WINE_FIELDS
from tallyhouse.sources.tables import write_report

MEASURES = WINE_FIELDS.names
LAB_MEASURES = [name for name in MEASURES if name != "quality"]

# Measures plotted in the report as histograms (with bin counts) and as box plots.
HISTOGRAM_BINS = {"alcohol": 20, "quality": 10, "ph": 20}
BOX_PLOT_MEASURES = ["volatile_acidity", "total_sulfur_dioxide"]


def deduplicate_samples(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the first line and counting ``copies``. Nulls aren't filled."""
    return deduplicate_rows(
        nullify_non_finite(readings), MEASURES, "line_no", count_as="copies"
    )


def find_outlier_samples(samples: DataFrame, box_summary: DataFrame) -> DataFrame:
    """Find values of the box plot measures that fall outside the fences from ``box_summary``."""
    return outliers(
        unpivot_measures(samples, BOX_PLOT_MEASURES, keep=["line_no"]), box_summary
    )


def alcohol_quality_points(samples: DataFrame) -> DataFrame:
    """Return scatter plot points of alcohol against quality."""
    return scatter_points(samples, "alcohol", "quality", "sample_count")


def write_profile_report(readings: DataFrame, folder: str) -> DataFrame:
    """Write summary statistics and chart data to ``folder``, and return the summary.

    Deduplication and value counts are each computed once. Most tables need only the counts.
    """
    spark = readings.sparkSession
    with scratch_scope(spark):
        samples = materialize(deduplicate_samples(readings))
        counts = materialize(value_counts(samples, MEASURES))
        summary = materialize(describe_counts(counts, MEASURES))
        box_summary = filter_by_values(summary, "measure", *BOX_PLOT_MEASURES).filter(
            "n > 0"
        )
        table_builders = {
            "summary": lambda: summary.withColumn("summary_line", summary_line()),
            "correlations": lambda: correlation_matrix(samples, MEASURES),
            "histograms": lambda: histograms(counts, HISTOGRAM_BINS),
            "density_curves": lambda: density_curves(counts, HISTOGRAM_BINS),
            "box_stats": lambda: box_stats(counts, box_summary),
            "outliers": lambda: find_outlier_samples(samples, box_summary),
            "alcohol_quality_points": lambda: alcohol_quality_points(samples),
        }
        return write_report(spark, folder, table_builders)["summary"]


def write_profile_report_of_csv(
    spark: SparkSession, path: str, folder: str
) -> DataFrame:
    """Profile semicolon-separated laboratory files, writing invalid lines to ``rejected_lines``."""
    with scratch_scope(spark):
        records = inbox.scan(inbox.read_files(spark, path, "wine"), inbox.WINE_LAYOUT)
        write_report(
            spark,
            folder,
            {"rejected_lines": lambda: inbox.get_rejected_records(records)},
        )
        return write_profile_report(inbox.get_valid_records(records), folder)
