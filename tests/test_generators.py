"""Tests for synthetic data generators: value ranges, referential integrity and determinism."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tallyhouse.plans.erp import audits, full_load, tables
from tallyhouse.plans.generators import queries
from tallyhouse.plans.generators.files import write_shop_files
from tallyhouse.plans.generators.shop import CATEGORIES, PRODUCT_KINDS, Shop
from tallyhouse.plans.generators.words import unique_word
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.tables import read_table
from tests.support import get_physical_plan, rows_of

PRODUCT_NAME_PATTERN = f"[A-Z][a-z]+ (?:{'|'.join(PRODUCT_KINDS)})"


def to_pandas_checking_nulls(df):
    """Convert the DataFrame to pandas and assert that it contains no nulls."""
    pdf = df.toPandas()
    assert pdf.notna().all(axis=None)
    return pdf


def assert_valid_order_lines(lines, price_range: tuple[int, int]) -> None:
    assert lines.unit_price.between(*price_range).all()
    assert (lines.total_price == lines.quantity * lines.unit_price).all()
    assert lines.order_date.between(date(2025, 1, 1), date(2025, 12, 31)).all()


def test_job_titles_and_departments_are_independent(spark, medium_dir):
    employees = to_pandas_checking_nulls(queries.generate_employees(spark, medium_dir))
    n = read_table(spark, medium_dir, "erp_partners").count()
    pair_counts = employees.groupby(["job_title", "department"]).size()
    assert sorted(employees.employee_no) == list(range(1, n + 1))
    assert len(pair_counts) == 30 and (abs(pair_counts - n / 30) <= n**0.5).all()
    assert employees.email.str.fullmatch(r"[a-z.0-9]+@example\.(?:com|net|org)").all()


def test_original_purchases_have_unique_products_and_repeats_differ_only_by_date(
    spark, odd_dir
):
    purchases = to_pandas_checking_nulls(
        queries.generate_shop_files(spark, odd_dir)
    ).set_index("purchase_no")
    originals = purchases[~purchases.is_repeat]
    assert len(purchases) == 250 and list(originals.index) == list(range(1, 201))
    assert originals.product_name.is_unique
    assert (
        len(purchases.drop(columns=["is_repeat", "order_date"]).drop_duplicates())
        == 200
    )
    assert len(purchases.drop(columns="is_repeat").drop_duplicates()) > 240
    assert purchases.quantity.between(10, 100).all()
    assert_valid_order_lines(purchases, (50, 800))


def test_products_are_marked_up_by_20_to_50_percent(spark):
    products = to_pandas_checking_nulls(Shop(spark).stocked_catalogue(4000))
    markup_factors = (products.list_price / products.cost).astype(float).round(3)
    assert (markup_factors.min(), markup_factors.max()) == (1.2, 1.5)
    assert products.product_name.str.fullmatch(PRODUCT_NAME_PATTERN).all()
    assert set(products.category) == set(CATEGORIES)


def test_unique_word_has_no_collisions_across_word_lengths(spark):
    ids_df = spark.range(1, 800_000).union(spark.range(10**13, 10**13 + 1000))
    assert (
        ids_df.select(unique_word(F.col("id"), seed=-7)).distinct().count()
        == ids_df.count()
    )


def test_baskets_contain_one_or_two_distinct_catalogue_products(
    spark, odd_dir, tmp_path
):
    lines = to_pandas_checking_nulls(
        queries.generate_baskets(spark, odd_dir, str(tmp_path))
    )
    catalogue = to_pandas_checking_nulls(read_csv(spark, str(tmp_path / "products")))
    baskets = lines.groupby("basket_no").item_no.agg(tuple)
    assert list(baskets.index) == list(range(1, 241)) and set(baskets) == {(1,), (1, 2)}
    assert 330 < len(lines) < 390
    assert not lines.duplicated(["basket_no", "product_name"]).any()
    assert (lines.groupby("basket_no").customer_name.nunique() == 1).all()
    assert (
        set(lines.product_name) <= set(catalogue.Nombre) and catalogue.Nombre.is_unique
    )
    assert catalogue.Precio.between(60, 1200).all()
    assert_valid_order_lines(lines, (100, 1200))


def test_sales_lines_sample_distinct_product_names_uniformly(spark, odd_dir):
    catalogue = read_table(spark, odd_dir, "erp_products")
    lines = to_pandas_checking_nulls(Shop(spark).sales_of(10_000, catalogue))
    assert set(lines.product_name) == {name for (name,) in rows_of(catalogue, "name")}
    assert set(lines.quantity) == set(range(1, 11))
    for counts in (lines.product_name.value_counts(), lines.quantity.value_counts()):
        assert (abs(counts - counts.mean()) <= 200).all()
    assert_valid_order_lines(lines, (60, 1200))


def test_output_depends_on_seed_but_not_partitioning(spark):
    def generate_rows(generator: Shop) -> list:
        dfs = [
            generator.employees(99),
            generator.purchases(90, 9),
            generator.sales(99, 9),
            generator.baskets(99, 2),
        ]
        assert not any("Exchange" in get_physical_plan(df) for df in dfs)
        return [rows_of(df) for df in dfs]

    partitioned_generator = Shop(spark, seed=1, rows_per_task=1)
    assert partitioned_generator.employees(99).rdd.getNumPartitions() >= 99
    assert (
        generate_rows(partitioned_generator)
        == generate_rows(Shop(spark, seed=1))
        != generate_rows(Shop(spark, seed=2))
    )


def test_generated_files_load_into_empty_erp_without_rejects(spark, tmp_path):
    write_shop_files(Shop(spark), 2, str(tmp_path))
    erp = tables.open_erp(spark, str(tmp_path / "erp"))
    for feed in full_load.STAGES:
        full_load.load_csv(erp, feed, str(tmp_path / feed))

    counts = dict(erp.row_counts().collect())
    assert (counts[tables.EMPLOYEES], counts[tables.PRODUCTS]) == (70, 80)
    assert (counts[tables.BILLS], counts[tables.SALES_ORDERS]) == (100, 200)
    assert counts[tables.QUARANTINE] == 0
    assert audits.find_broken_references(erp).isEmpty()
    assert set(rows_of(audits.three_way_match(erp), "verdict")) == {("matched",)}
