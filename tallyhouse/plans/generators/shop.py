"""Generate synthetic tables for an electronics shop.

Every value is a deterministic function of the seed and row number. Purchases and sales therefore
recompute product attributes instead of joining to the product table, which avoids a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.functions.draws import RandomDraws
from tallyhouse.functions.numbers import MONEY, line_total, markup_price
from tallyhouse.functions.text import product_label
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.plans.erp.catalogue import MAX_MARKUP, MIN_MARKUP
from tallyhouse.plans.generators import words

# The shop's departments and job titles.
DEPARTMENTS = ["Ventas", "Compras", "Administración", "Logística", "Marketing"]
JOB_TITLES = [
    "Vendedor",
    "Supervisor",
    "Encargado de compras",
    "Contador",
    "Jefe de almacén",
    "Analista de marketing",
]

# Catalogue categories, product name suffixes, and the product type for stocked goods.
CATEGORIES = ["Telefonía", "Audio", "Video", "Accesorios", "Redes", "Computación"]
PRODUCT_KINDS = [
    "Smartphone",
    "Auriculares",
    "TV",
    "Cámara",
    "Router",
    "Laptop",
    "Monitor",
    "Cable",
    "Teclado",
    "Mouse",
]
STOCKED_TYPE = "Storable Product"

# Inclusive price and quantity ranges.
COST_RANGE = (50, 800)
RETAIL_PRICE_RANGE = (60, 1200)
BASKET_PRICE_RANGE = (100, 1200)
PURCHASE_QUANTITY_RANGE = (10, 100)
SALE_QUANTITY_RANGE = (1, 10)


def _with_total_price(lines: DataFrame) -> DataFrame:
    total = line_total(F.col("quantity"), F.col("unit_price")).cast(MONEY)
    *leading_columns, last_column = lines.columns
    return lines.select(*leading_columns, total.alias("total_price"), last_column)


@dataclass(frozen=True)
class Shop:
    """Generate shop data from ``seed``, with orders dated from ``first_day`` to ``last_day``."""

    spark: SparkSession
    seed: int = 42
    first_day: date = date(2025, 1, 1)
    last_day: date = date(2025, 12, 31)
    rows_per_task: int = 2_000_000

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError("The last day lies before the first")

    def employees(self, count: int) -> DataFrame:
        """Generate employees with independently sampled job titles and departments."""
        employee_no = F.col("employee_no")
        draws = RandomDraws(self.seed, "employees", employee_no)
        employees = self._numbers("employee_no", count).withColumn(
            "name", words.random_person_name(draws)
        )
        return employees.withColumns(
            {
                "email": words.email(draws, F.col("name"), employee_no),
                "phone": words.random_phone_number(draws),
                "job_title": draws.choice("job title", JOB_TITLES),
                "department": draws.choice("department", DEPARTMENTS),
            }
        )

    def stocked_catalogue(self, count: int) -> DataFrame:
        """Generate uniquely named products, each priced at a markup on its ``cost``."""
        return self._with_product(self._numbers("product_no", count))

    def retail_catalogue(self, count: int) -> DataFrame:
        """Generate the stocked catalogue with independent random prices and no cost or type."""
        price = RandomDraws(self.seed, "products", F.col("product_no")).decimal(
            "price", *RETAIL_PRICE_RANGE
        )
        return (
            self.stocked_catalogue(count)
            .withColumn("list_price", price)
            .drop("cost", "type")
        )

    def purchases(self, product_count: int, repeat_count: int) -> DataFrame:
        """Generate one purchase per product at cost, plus repeat purchases with resampled dates."""
        if repeat_count and not product_count:
            raise ValueError("There is no purchase to repeat")
        purchase_no = F.col("purchase_no")
        purchase_draws = RandomDraws(self.seed, "purchases", purchase_no)
        original_draws = RandomDraws(self.seed, "purchases", F.col("product_no"))
        is_repeat = purchase_no > product_count
        product_no = F.when(
            is_repeat, purchase_draws.integer("original", 1, product_count)
        ).otherwise(purchase_no)
        purchases = self._numbers(
            "purchase_no", product_count + repeat_count
        ).withColumn("product_no", product_no)
        return _with_total_price(
            self._with_product(purchases).select(
                purchase_no,
                is_repeat.alias("is_repeat"),
                words.random_company_name(original_draws).alias("vendor_name"),
                "product_name",
                "category",
                "list_price",
                original_draws.integer("quantity", *PURCHASE_QUANTITY_RANGE)
                .cast("int")
                .alias("quantity"),
                F.col("cost").alias("unit_price"),
                self._order_date(purchase_draws),
            )
        )

    def sales(self, count: int, product_count: int) -> DataFrame:
        """Generate sales lines for the first ``product_count`` products at random prices."""
        product_name = self._product_name(F.col("product_no"))
        return self._as_sales(
            self._sold_products(count, product_count).withColumn(
                "product_name", product_name
            )
        )

    def sales_of(self, count: int, catalogue: DataFrame) -> DataFrame:
        """Generate sales lines by uniformly sampling a catalogue's distinct ``name`` values."""
        distinct_names = catalogue.select(
            F.col("name").alias("product_name")
        ).distinct()
        product_lookup = add_row_numbers(distinct_names, ["product_name"], "product_no")
        sales = self._sold_products(count, product_lookup.count())
        return self._as_sales(lookup_join(sales, product_lookup, ["product_no"]))

    def baskets(self, count: int, product_count: int) -> DataFrame:
        """Generate single-customer baskets, equally likely to have one or two distinct products."""
        if product_count < 2:
            raise ValueError("Baskets need a catalogue of at least two products")
        basket_draws = RandomDraws(self.seed, "baskets", F.col("basket_no"))
        item_draws = RandomDraws(
            self.seed, "basket items", F.col("basket_no"), F.col("item_no")
        )
        # An offset in [1, product_count - 1] keeps the second product distinct after the modulo.
        offset = (F.col("item_no") - 1) * basket_draws.integer(
            "step", 1, product_count - 1
        )
        product_no = (
            basket_draws.integer("product", 0, product_count - 1) + offset
        ) % product_count + 1
        item_numbers = F.sequence(
            F.lit(1), basket_draws.integer("items", 1, 2).cast("int")
        )
        return _with_total_price(
            self._numbers("basket_no", count)
            .withColumn("item_no", F.explode(item_numbers))
            .select(
                "*",
                words.random_person_name(basket_draws).alias("customer_name"),
                self._product_name(product_no).alias("product_name"),
                F.lit(1).alias("quantity"),
                item_draws.decimal("price", *BASKET_PRICE_RANGE).alias("unit_price"),
                self._order_date(item_draws),
            )
        )

    def _numbers(self, column_name: str, count: int) -> DataFrame:
        partition_count = max(
            self.spark.sparkContext.defaultParallelism, count // self.rows_per_task
        )
        return self.spark.range(1, count + 1, numPartitions=partition_count).toDF(
            column_name
        )

    def _order_date(self, draws: RandomDraws) -> Column:
        return draws.day("order date", self.first_day, self.last_day).alias(
            "order_date"
        )

    def _product_name(self, product_no: Column) -> Column:
        kind = RandomDraws(self.seed, "products", product_no).choice(
            "kind", PRODUCT_KINDS
        )
        return product_label(words.unique_word(product_no, self.seed), kind)

    def _with_product(self, df: DataFrame) -> DataFrame:
        """Add product attributes derived from each row's ``product_no``."""
        draws = RandomDraws(self.seed, "products", F.col("product_no"))
        cost = draws.decimal("cost", *COST_RANGE)
        markup = draws.decimal("markup", MIN_MARKUP, MAX_MARKUP, DecimalType(7, 6))
        return df.withColumns(
            {
                "product_name": self._product_name(F.col("product_no")),
                "category": draws.choice("category", CATEGORIES),
                "cost": cost,
                "list_price": markup_price(cost, markup).cast(MONEY),
                "available": F.lit("1"),
                "description": words.random_sentence(draws),
                "type": F.lit(STOCKED_TYPE),
            }
        )

    def _sold_products(self, count: int, product_count: int) -> DataFrame:
        product_no = RandomDraws(self.seed, "sales", F.col("sale_no")).integer(
            "product", 1, product_count
        )
        sales = self._numbers("sale_no", count if product_count else 0)
        return sales.withColumn("product_no", product_no)

    def _as_sales(self, df: DataFrame) -> DataFrame:
        draws = RandomDraws(self.seed, "sales", F.col("sale_no"))
        return _with_total_price(
            df.select(
                "sale_no",
                words.random_person_name(draws).alias("customer_name"),
                "product_name",
                draws.integer("quantity", *SALE_QUANTITY_RANGE)
                .cast("int")
                .alias("quantity"),
                draws.decimal("price", *RETAIL_PRICE_RANGE).alias("unit_price"),
                self._order_date(draws),
            )
        )
