"""Write consistent sets of synthetic CSV files to populate and load-test the ERP."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.plans.generators.shop import Shop
from tallyhouse.session import run_concurrently
from tallyhouse.sources import headers
from tallyhouse.sources.csv_files import write_csv

# Row counts at scale factor 1.
EMPLOYEE_COUNT = 35
PRODUCT_COUNT = 40
REPEAT_PURCHASE_COUNT = 10
SALES_COUNT = 100
BASKET_COUNT = 100


def _write_files(
    generator: Shop,
    folder: str,
    files: Mapping[str, tuple[DataFrame, Mapping[str, str]]],
) -> None:
    def write_file(name: str) -> None:
        df, header = files[name]
        write_csv(df, f"{folder}/{name}", header)

    run_concurrently(generator.spark, write_file, files)


def write_shop_files(generator: Shop, scale_factor: int, folder: str) -> DataFrame:
    """Write ``employees``, ``products``, ``purchases`` and ``sales``; return the purchases."""
    products = PRODUCT_COUNT * scale_factor
    purchases = generator.purchases(products, REPEAT_PURCHASE_COUNT * scale_factor)
    files = {
        "employees": (
            generator.employees(EMPLOYEE_COUNT * scale_factor),
            headers.EMPLOYEE_HEADER,
        ),
        "products": (
            generator.stocked_catalogue(products),
            headers.STOCKED_CATALOGUE_HEADER,
        ),
        "purchases": (purchases, headers.PURCHASE_HEADER),
        "sales": (
            generator.sales(SALES_COUNT * scale_factor, products),
            headers.SALES_HEADER,
        ),
    }
    _write_files(generator, folder, files)
    return purchases


def write_basket_files(
    generator: Shop, baskets: int, products: int, folder: str
) -> DataFrame:
    """Write a catalogue to ``products`` and its basket lines to ``sales``; return the lines."""
    lines = generator.baskets(baskets, products)
    files = {
        "products": (generator.retail_catalogue(products), headers.CATALOGUE_HEADER),
        "sales": (lines, headers.SALES_HEADER),
    }
    _write_files(generator, folder, files)
    return lines
