"""Smoke tests for the CLI commands."""

from __future__ import annotations

import pytest

from tallyhouse import cli
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.tables import read_table


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test SparkSession and returns stdout without spaces."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)

    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_loads_sales_files_and_builds_report(spark, run, small_dir, tmp_path):
    sales = read_table(spark, small_dir, "shop_orders").drop("line_no", "received_on")
    write_csv(sales, str(tmp_path / "files"))
    location = tmp_path / "database"
    assert "|fact_sales|true|0|" in run(
        "warehouse", "create", "shop", "--location", location
    )
    assert "|fact_sales|true|0|" not in run("load-sales", tmp_path / "files", "shop")
    assert "|top_category|" in run("report-sales", "shop", tmp_path / "report")
    assert "|fact_sales|false|NULL|" in run("warehouse", "drop", "shop")


def test_describes_and_imports_generated_files(run, tmp_path):
    erp_dir = tmp_path / "erp"
    run("generate", "shop", tmp_path, "--seed", 7, "--first-day", "2025-12-31")
    assert "|Disponible|40|1.0|" in run("describe", tmp_path / "products")
    assert "|erp_products|40|" in run(
        "import", "products", tmp_path / "products", erp_dir
    )
    assert "|erp_vendor_bills|50|" in run(
        "import", "purchases", tmp_path / "purchases", erp_dir
    )
    assert "|erp_vendor_bills|0|" in run("workflow", "bill", erp_dir)


def test_loads_inbox_into_erp(run, small_dir, tmp_path):
    assert "|sales|erp_sales_orders|" in run("load-erp", small_dir, tmp_path)


def test_stream_processes_available_data_and_terminates(
    spark, run, small_dir, tmp_path
):
    read_table(spark, small_dir, "wine_samples").write.parquet(
        str(tmp_path / "wine_samples")
    )
    output = run(
        "stream", "wine-summary", tmp_path, tmp_path / "summary", tmp_path / "progress"
    )
    assert "|wine_summary|12|" in output


def test_profiles_arbitrary_csv_files(run, tmp_path):
    (tmp_path / "a.csv").write_text("x;note\n1;a\n3;b\n")
    options = ["--separator", ";", "--histogram", "x"]
    assert "x:mean=2.00," in run(
        "profile", tmp_path / "a.csv", tmp_path / "report", *options
    )
    assert (tmp_path / "report" / "histograms").exists()


def test_stages_and_imports_files(run, tmp_path):
    header = "Fecha Orden,Cliente,Producto,Cantidad,Precio Unitario"
    (tmp_path / "a.csv").write_text(f"{header}\n,Ana,TV,1,2")
    assert "|staged_records|1|" in run(
        "stage", "sales", tmp_path / "a.csv", tmp_path / "staging"
    )
    assert "|sales|erp_partners|1|" in run(
        "import-staged", tmp_path / "staging", tmp_path / "erp"
    )
