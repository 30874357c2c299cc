"""Tests for atomic table store commits and scratch tables in the shared checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse import files
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.schemas import ID, columns
from tallyhouse.sources.store import Changes, TableStore, content_id
from tests.support import create_df, rows_of


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda: TableStore(spark, str(tmp_path), dict.fromkeys("ab", columns(id=ID)))


def test_run_once_appends_and_replaces_idempotently(spark, open_store):
    for run_number in (1, 2, 2):
        df = spark.range(run_number, run_number + 1)
        changes = Changes(append={"a": df}, replace={"b": df})
        written_tables = open_store().run_once(
            f"run {run_number}", lambda changes=changes: changes
        )
    assert rows_of(written_tables["a"]) == [(2,)]
    assert rows_of(open_store()["a"]) == [(1,), (2,)]
    assert rows_of(open_store()["b"]) == [(2,)]


def test_failed_write_leaves_all_tables_unchanged(spark, open_store):
    open_store().run_once("first", lambda: Changes(append={"a": spark.range(1)}))
    failing_df = spark.range(1).select(F.raise_error("disk full").alias("id"))
    changes = Changes(replace={"a": spark.range(9), "b": failing_df})
    with pytest.raises(Exception, match="disk full"):
        open_store().run_once("second", lambda: changes)
    assert rows_of(open_store().row_counts()) == [("a", 1), ("b", 0)]
    assert not open_store().has_run("second")


def test_second_concurrent_writer_is_rejected(spark, open_store):
    first_writer = open_store()
    second_writer = open_store()
    first_writer.run_once("ours", lambda: Changes(append={"a": spark.range(1)}))
    with pytest.raises(FileExistsError):
        second_writer.run_once("theirs", lambda: Changes(append={"a": spark.range(5)}))
    assert open_store()["a"].count() == 1


def test_store_compacts_appends_and_reads_one_manifest_on_open(
    spark, open_store, monkeypatch
):
    store = open_store()
    for run_number in range(30):
        df = spark.range(-run_number - 1, -run_number, numPartitions=1)
        store.run_once(f"run {run_number}", lambda df=df: Changes(append={"a": df}))
        assert store.highest_ids(["a", "b"]) == {"a": -1, "b": 0}

    read_text_spy = mock.Mock(wraps=files.read_text)
    monkeypatch.setattr(files, "read_text", read_text_spy)
    store = open_store()
    assert read_text_spy.call_count == 1
    assert len(store["a"].inputFiles()) == 3 + 6
    assert rows_of(store["a"]) == [(n,) for n in range(-30, 0)]
    assert rows_of(store.run_once("run 3", pytest.fail)["a"]) == [(-4,)]


def test_content_id_ignores_row_order_but_not_duplicates_or_null_positions(spark):
    def hash_rows(*rows):
        return content_id(create_df(spark, "a string, b string", rows))

    assert hash_rows(("x", None), ("y", "z")) == hash_rows(("y", "z"), ("x", None))
    assert (
        len(
            {
                hash_rows(),
                hash_rows(("x", None)),
                hash_rows((None, "x")),
                hash_rows(("x", None), ("x", None)),
            }
        )
        == 4
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.exists()
    assert outer_file.exists() and not scoped_file.exists()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert outer_file.is_relative_to(checkpoint_dir) and scoped_file.is_relative_to(
        checkpoint_dir
    )
