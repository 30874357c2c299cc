"""Tests for CSV and JDBC reads, writes and round trips. Edge-case text is synthetic."""

from __future__ import annotations

import csv
import random
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tallyhouse.plans.sales import queries as sales
from tallyhouse.plans.sales.star import DIM_REGION, FACT_SALES, STAR_TABLES
from tallyhouse.plans.wine.profile import MEASURES, write_profile_report_of_csv
from tallyhouse.session import default_settings
from tallyhouse.sources import inbox, queries
from tallyhouse.sources.csv_files import (
    read_csv,
    read_export,
    with_line_numbers,
    write_csv,
)
from tallyhouse.sources.jdbc import SETTINGS_PREFIX, Database
from tests.support import assert_same_rows, create_df, rows_of


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)
    tokens = [*'a ,"\\\n\r\t#é🍷﻿\0', "\r\n", "NA"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in "ab"]
        for _ in range(3000)
    ]
    rows += [[None, None], ["x" * 100_000, None]]
    write_csv(create_df(spark, "a string, b string", rows), str(tmp_path), replace=True)

    expected = [[text or None for text in row] for row in rows]
    assert_same_rows(
        read_export(spark, str(tmp_path), {"a": "a", "b": "b"}).collect(), expected
    )
    stdlib_rows = []
    for path in tmp_path.glob("*.csv"):
        with path.open(encoding="utf-8-sig", newline="") as file:
            stdlib_rows += [
                [text or None for text in row] for row in list(csv.reader(file))[1:]
            ]
    assert_same_rows(stdlib_rows, expected)


def test_every_exported_file_starts_with_bom_and_header(
    spark, small_dir, odd_dir, tmp_path
):
    queries.purchase_csv_export(spark, small_dir, str(tmp_path))
    assert queries.purchase_csv_export(spark, odd_dir, str(tmp_path)).count() == 240
    first_lines = {path.read_bytes().splitlines()[0] for path in tmp_path.glob("*.csv")}
    header = "Proveedor,Producto,Cantidad,Precio Unitario,Precio Total,Fecha Orden"
    assert first_lines == {header.encode("utf-8-sig")}


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "budget.csv").write_text("keep me")
    for target in (tmp_path, tmp_path / "budget.csv"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(target), replace=True)
    assert (tmp_path / "budget.csv").read_text() == "keep me"


def test_overwriting_existing_export_requires_replace_flag(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    write_csv(spark.range(1), export_dir)
    with pytest.raises(PySparkException, match="already exists"):
        write_csv(spark.range(2), export_dir)


def test_schema_inference_ignores_null_tokens(spark, tmp_path):
    text = 'año;"fixed acidity";note\n2023;NA;"a ""b""; c"\nnull;7.5;1\n'
    (tmp_path / "a.csv").write_text(text, encoding="utf-8-sig")
    inferred_df = read_csv(spark, str(tmp_path), separator=";")
    assert inferred_df.dtypes == [
        ("año", "bigint"),
        ("fixed acidity", "double"),
        ("note", "string"),
    ]
    assert rows_of(inferred_df) == [(2023, None, 'a "b"; c'), (None, 7.5, "1")]

    schema = StructType.fromDDL("note int, `fixed acidity` decimal(3,1)")
    typed_df = read_csv(spark, str(tmp_path), schema, ";")
    assert rows_of(typed_df) == [(1, Decimal("7.5")), (None, None)]


def test_inferred_and_explicit_schemas_do_not_round_values(spark, tmp_path):
    ids = [1234567890123456788, 1234567890123456789]
    long_id = 10**25 + 1
    lines = ["id,long,short,tiny,price"]
    lines += [f"{ids[0]},{long_id},.5,1e-100,1.239", f"{ids[1]},1,+1,2.,1.230"]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    assert rows_of(read_csv(spark, str(tmp_path)).drop("price")) == [
        (ids[0], long_id, 0.5, 1e-100),
        (ids[1], 1, 1.0, 2.0),
    ]
    prices = read_csv(spark, str(tmp_path), StructType.fromDDL("price decimal(10,2)"))
    assert rows_of(prices) == [(Decimal("1.23"),), (None,)]


@pytest.mark.parametrize("line_breaks", [False, True])
def test_files_with_different_columns_are_unioned_by_name(spark, tmp_path, line_breaks):
    (tmp_path / "a b.csv").write_text("x,y\n1,one\n", encoding="utf-8-sig")
    (tmp_path / "b.csv").write_text('z.1,"y",x\r\n2.5,two,2\r\n')
    df = read_csv(spark, str(tmp_path), line_breaks=line_breaks)
    assert df.columns == ["x", "y", "z.1"]
    assert rows_of(df) == [(1, "one", None), (2, "two", 2.5)]


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_line_numbers_are_independent_of_split_size(spark, tmp_path, split_bytes):
    lines_by_file = {
        name: [f"{name}{i}" * (i % 3) for i in range(500)] for name in "ab"
    }
    for name, lines in lines_by_file.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = rows_of(
            with_line_numbers(spark.read.text(str(tmp_path))), "line_no", "value"
        )
    assert actual == list(enumerate(lines_by_file["a"] + lines_by_file["b"], start=1))


def test_multiline_records_are_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text('note\n"two\nlines"\none\n')
    numbered_df = with_line_numbers(read_csv(spark, str(tmp_path), line_breaks=True))
    assert rows_of(numbered_df, "line_no", "note") == [(1, "two\nlines"), (2, "one")]


def test_inbox_scan_maps_file_columns_by_header(spark, tmp_path):
    files = {
        "a.csv": "Fecha Orden,Nota,PRODUCTO,Cliente,unit price,Cantidad\n2024-03-01,x,TV,Ana,9,2",
        "b.csv": "Cliente,Producto,Cantidad,Precio Unitario,Fecha Orden\nAna,TV,2,9,18,2024-03-01",
        "c.csv": "Cliente,Producto\nAna,TV",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8-sig")
    records = inbox.scan(
        inbox.read_files(spark, str(tmp_path), "sales"), inbox.ORDERS_LAYOUT
    )
    assert rows_of(inbox.get_valid_records(records)) == [
        (2, "Ana", "TV", "2", "9", None, "2024-03-01")
    ]
    assert rows_of(inbox.get_rejected_records(records), "reason") == [
        ("bad_header",),
        ("malformed",),
    ]


@pytest.mark.parametrize(
    "scan", [queries.shop_csv_scan, queries.wine_csv_scan, queries.order_csv_scan]
)
def test_scans_quarantine_raw_rejected_lines_idempotently(
    spark, odd_dir, tmp_path, scan
):
    scan(spark, odd_dir, str(tmp_path))
    rejected_df = (
        scan(spark, odd_dir, str(tmp_path))
        .filter("status <> 'ok'")
        .select("line_no", "status")
    )
    expected = spark.read.parquet(f"{odd_dir}/inbox_lines.parquet").join(
        rejected_df, "line_no"
    )
    assert rows_of(spark.read.parquet(str(tmp_path))) == rows_of(expected) != []


def test_writes_profile_report_from_wine_csv(spark, tmp_path):
    header = ";".join(f'"{name.replace("_", " ")}"' for name in MEASURES)
    lines = [header, *(";".join([value] * 12) for value in ("1", "1", "2", "6", "1,5"))]
    (tmp_path / "wine.csv").write_text("\n".join(lines))
    report_dir = tmp_path / "report"
    summary = write_profile_report_of_csv(
        spark, str(tmp_path / "wine.csv"), str(report_dir)
    )

    assert ("ph: mean = 3.00, standard deviation = 2.65",) in rows_of(
        summary, "summary_line"
    )
    assert {
        path.name: spark.read.parquet(str(path)).count()
        for path in report_dir.iterdir()
    } == {
        "summary": 12,
        "correlations": 144,
        "histograms": 50,
        "density_curves": 600,
        "box_stats": 2,
        "outliers": 0,
        "alcohol_quality_points": 3,
        "rejected_lines": 1,
    }


@pytest.fixture
def database(spark):
    database = Database.in_memory(spark)
    database.create_tables(list(STAR_TABLES.values()))
    return database


def test_verifies_and_drops_star_schema_without_affecting_other_tables(database):
    budget_spec = replace(DIM_REGION, name="budget")
    table_names = list(STAR_TABLES)
    database.create_tables([budget_spec])
    database.verify(table_names)
    for _ in range(2):
        database.drop_tables(table_names)
    assert database.missing_tables([*table_names, "budget"]) == table_names
    with pytest.raises(LookupError, match="fact_sales"):
        database.verify(table_names)


def test_append_retries_missing_rows_after_partial_failure(
    spark, database, monkeypatch
):
    append_missing = Database._append_missing

    def fail_after_partial_write(self, df, spec):
        monkeypatch.undo()
        append_missing(self, df.filter("region_id < 4"), spec)
        raise PySparkException("An executor was lost")

    monkeypatch.setattr(Database, "_append_missing", fail_after_partial_write)
    regions = [(key, "West") for key in range(9)]
    database.append(create_df(spark, DIM_REGION.schema, regions), DIM_REGION)
    assert rows_of(database.read_table(DIM_REGION)) == regions


def test_database_enforces_primary_and_foreign_keys(spark, database):
    database.append(create_df(spark, DIM_REGION.schema, [(1, "West")]), DIM_REGION)
    with pytest.raises(Exception, match="duplicate key"):
        database.append(create_df(spark, DIM_REGION.schema, [(1, "East")]), DIM_REGION)
    orphan_df = create_df(spark, FACT_SALES.schema, [{"order_id": 1, "region_id": 2}])
    with pytest.raises(Exception, match="foreign key"):
        database.append(orphan_df, FACT_SALES)


def test_partitioned_read_returns_all_rows(spark, database):
    keys = [-(2**62), -1, 0, 1, 2**62]
    database.append(
        create_df(spark, DIM_REGION.schema, [(key, "West") for key in keys]), DIM_REGION
    )
    query = 'SELECT NULLIF("region_id", 1) AS "part" FROM dim_region'
    result = database.read_query(query, "part")
    assert rows_of(result) == [(-(2**62),), (-1,), (0,), (2**62,), (None,)]
    assert result.rdd.getNumPartitions() > 1


def test_database_reads_session_config_and_hides_password_in_repr(spark):
    # The URL and password are dummy test values.
    config = {
        "url": "jdbc:postgresql://example.com/shop",
        "password": "hunter2",
        "connections": "3",
    }
    with default_settings(
        spark, {SETTINGS_PREFIX + key: value for key, value in config.items()}
    ):
        database = Database.from_session(spark)
    assert database == Database(spark, config["url"], {"password": "hunter2"}, 3)
    assert "hunter2" not in repr(database)
