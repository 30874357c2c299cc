"""Generate data sized to match the tables in a data directory, for realistic load tests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.generators import files
from tallyhouse.plans.generators.shop import Shop
from tallyhouse.scratch import scratch_path
from tallyhouse.sources.tables import read_table


def _rows(spark: SparkSession, data_dir: str, table: str) -> int:
    return read_table(spark, data_dir, table).count()


def generate_shop_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the four shop files, scaled to the purchase feed's row count; return the purchases."""
    base_purchase_count = files.PRODUCT_COUNT + files.REPEAT_PURCHASE_COUNT
    scale_factor = math.ceil(
        _rows(spark, data_dir, "purchase_feed") / base_purchase_count
    )
    return files.write_shop_files(
        Shop(spark), scale_factor, folder or scratch_path(spark, "shop")
    )


def generate_baskets(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write an ERP-sized catalogue and one basket per sales feed row; return the basket lines."""
    return files.write_basket_files(
        Shop(spark),
        baskets=_rows(spark, data_dir, "sales_feed"),
        products=max(_rows(spark, data_dir, "erp_products"), 2),
        folder=folder or scratch_path(spark, "baskets"),
    )


def generate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many synthetic employees as the ERP has partners."""
    return Shop(spark).employees(_rows(spark, data_dir, "erp_partners"))


def generate_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate importable sales lines for the ERP catalogue, matching the feed's row count."""
    catalogue = read_table(spark, data_dir, "erp_products")
    return Shop(spark).sales_of(_rows(spark, data_dir, "sales_feed"), catalogue)
