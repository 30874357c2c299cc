"""Data profiling for tables and files whose schema is not known in advance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import numeric_columns
from tallyhouse.operators.boxplots import box_stats
from tallyhouse.operators.cleaning import nullify_non_finite, filter_by_values
from tallyhouse.operators.correlation import correlation_matrix
from tallyhouse.operators.distributions import (
    density_curves,
    histograms,
    scatter_points,
)
from tallyhouse.operators.quantiles import value_counts
from tallyhouse.operators.summaries import describe_counts, summary_line
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.records import read_records
from tallyhouse.sources.tables import write_report
from tallyhouse.sources.titled import records_to_table


@dataclass(frozen=True)
class Charts:
    """Measures to plot as histograms and density curves (``bins``), box plots and scatter plots."""

    bins: Mapping[str, int] = field(default_factory=dict)
    boxes: Sequence[str] = ()
    scatters: Sequence[tuple[str, str]] = ()

    def of(self, column_map: Mapping[str, str]) -> Charts:
        """Return a copy with measures renamed by ``column_map``, dropping charts it doesn't cover."""
        return Charts(
            {
                column_map[name]: bins
                for name, bins in self.bins.items()
                if name in column_map
            },
            [column_map[name] for name in self.boxes if name in column_map],
            [
                (column_map[x], column_map[y])
                for x, y in self.scatters
                if x in column_map and y in column_map
            ],
        )


def _build_scatter_points(
    samples: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    def build_pair_points(x: str, y: str) -> DataFrame:
        pair_df = samples.select(F.col(x).cast("double"), F.col(y).cast("double")).toDF(
            "x", "y"
        )
        measure_labels = F.lit(x).alias("measure_a"), F.lit(y).alias("measure_b")
        return scatter_points(pair_df, "x", "y", "n").select(*measure_labels, "*")

    return reduce(DataFrame.union, [build_pair_points(*pair) for pair in pairs])


def write_numeric_report(
    df: DataFrame, folder: str, charts: Charts = Charts()
) -> dict[str, DataFrame]:
    """Deduplicate ``df``, profile its numeric columns, then write and return the report tables.

    The report contains ``summary``, ``correlations`` and the data for each chart in ``charts``
    whose measures are present in ``df``.
    """
    # Use positional column names, since headers may differ only in case or contain any character.
    headers, spark = df.columns, df.sparkSession
    df = df.toDF(*map(str, range(len(headers)))).withColumn(
        "-1", F.lit(None).cast("double")
    )
    measures = numeric_columns(df)
    charts = charts.of({headers[int(position)]: position for position in measures[:-1]})

    def restore_names(result_df: DataFrame) -> DataFrame:
        """Restore measure names and drop the placeholder for inputs with no numeric columns."""
        measure_columns = [
            name for name in result_df.columns if name.startswith("measure")
        ]
        header_array = F.lit(headers).cast("array<string>")
        renamed_df = result_df.withColumns(
            {c: F.get(header_array, F.col(c).cast("int")) for c in measure_columns}
        )
        return renamed_df.dropna(subset=measure_columns)

    with scratch_scope(spark):
        samples = materialize(nullify_non_finite(df).distinct().select(*measures))
        counts = materialize(value_counts(samples, measures))
        summary = materialize(describe_counts(counts, measures))
        table_builders = {
            "summary": lambda: restore_names(summary).withColumn(
                "summary_line", summary_line()
            ),
            "correlations": lambda: restore_names(
                correlation_matrix(samples, measures)
            ),
        }
        if charts.bins:
            table_builders["histograms"] = lambda: restore_names(
                histograms(counts, charts.bins)
            )
            table_builders["density_curves"] = lambda: restore_names(
                density_curves(counts, charts.bins)
            )
        if charts.boxes:
            box_summary = filter_by_values(summary, "measure", *charts.boxes).filter(
                "n > 0"
            )
            table_builders["box_stats"] = lambda: restore_names(
                box_stats(counts, box_summary)
            )
        if charts.scatters:
            table_builders["scatter_points"] = lambda: restore_names(
                _build_scatter_points(samples, charts.scatters)
            )
        return write_report(spark, folder, table_builders)


def write_numeric_report_of_files(
    spark: SparkSession,
    path: str,
    folder: str,
    separator: str = ",",
    charts: Charts = Charts(),
) -> dict[str, DataFrame]:
    """Union delimited files by header name and profile them with ``write_numeric_report``."""
    with scratch_scope(spark):
        df = records_to_table(read_records(spark, path, separator), separator)
        return write_numeric_report(df, folder, charts)
