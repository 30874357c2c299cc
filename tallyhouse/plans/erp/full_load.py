"""Restartable full load of the ERP from an inbox of raw files."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import filter_by_values
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.erp.imports import import_purchases, import_sales
from tallyhouse.plans.erp.master_data import load_employees, merge_catalogue
from tallyhouse.plans.erp.order_lines import PURCHASES, SALES, order_lines_from_inbox
from tallyhouse.plans.erp.tables import LOADED_FILES, ErpTables
from tallyhouse.scratch import scratch_scope
from tallyhouse.sources.inbox import read_files
from tallyhouse.sources.records import find_new_files
from tallyhouse.sources.store import Changes, TableStore, content_id

# The loader for each feed, in execution order: products must be loaded before orders.
STAGES: dict[str, Callable[[ErpTables, DataFrame], Changes]] = {
    "employees": load_employees,
    "products": merge_catalogue,
    PURCHASES: lambda erp, lines: import_purchases(
        erp, order_lines_from_inbox(lines, PURCHASES)
    ),
    SALES: lambda erp, lines: import_sales(erp, order_lines_from_inbox(lines, SALES)),
}


def _load_files(erp: ErpTables, feed: str, lines: DataFrame, again: bool) -> Changes:
    new_files = find_new_files(lines, erp[LOADED_FILES])
    if not again:
        lines = lookup_join(lines, new_files.select("file_name"), ["file_name"], "semi")
    changes = STAGES[feed](erp, lines)
    return Changes({**changes.append, LOADED_FILES: new_files}, changes.replace)


def load_inbox(
    erp: TableStore,
    lines: DataFrame,
    feeds: Iterable[str] = STAGES,
    run_id: str | None = None,
) -> DataFrame:
    """Load the inbox ``feeds`` sequentially and return written row counts per stage and table.

    Each stage is committed atomically with the list of its files. Previously loaded files are
    skipped, so restarts and later runs are incremental. To reprocess the same files, pass a
    unique ``run_id``.
    """
    stage_counts = []
    for feed in feeds:
        feed_lines = filter_by_values(lines, "feed", feed)
        batch_id = run_id or content_id(
            feed_lines.select("line_no", "file_name", "body")
        )
        load_stage = partial(
            _load_files, erp, feed, feed_lines, again=run_id is not None
        )
        written = erp.run_once(f"{feed} {batch_id}", load_stage)
        stage_counts.append(
            written.row_counts().select(F.lit(feed).alias("stage"), "*")
        )
    return reduce(DataFrame.union, stage_counts)


def load_csv(
    erp: TableStore, feed: str, path: str, run_id: str | None = None
) -> DataFrame:
    """Run ``load_inbox`` on one feed's UTF-8 CSV files, each of which must have a header."""
    with scratch_scope(erp.spark):
        return load_inbox(erp, read_files(erp.spark, path, feed), [feed], run_id)
