"""Sales analysis queries over orders from the cleaned flat file or the joined star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.operators.boxplots import box_stats, boxes_of, outliers
from tallyhouse.operators.correlation import correlation_matrix
from tallyhouse.operators.distributions import scatter_points
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import add_exclusive_prefix_sum
from tallyhouse.operators.quantiles import unpivot_measures, value_counts
from tallyhouse.operators.ranking import argmax_key, top_k
from tallyhouse.operators.summaries import statistics_table
from tallyhouse.plans.sales.orders import UNKNOWN_CUSTOMER_ID, filter_valid_dates
from tallyhouse.scratch import materialize
from tallyhouse.session import estimate_partition_count
from tallyhouse.sources.schemas import TOTAL

MEASURES = ["age", "unit_price", "quantity", "order_total"]

CUBE_DIMENSIONS = ["category", "region", "month_start"]

BEST_SELLER_COUNT = 10

CLASS_A_SHARE, CLASS_B_SHARE = 0.8, 0.95


def _count_and_total() -> list[Column]:
    return [F.count("*").alias("order_count"), F.sum("order_total").alias("total")]


def _sum_units() -> Column:
    return F.sum("quantity").alias("units")


def compute_summary_statistics(orders: DataFrame) -> DataFrame:
    """Compute the mean, median and mode of each measure, over orders rather than customers."""
    return statistics_table(orders, MEASURES)


def correlations(orders: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the four measures."""
    return correlation_matrix(orders, MEASURES).drop("n")


def get_age_total_points(orders: DataFrame) -> DataFrame:
    """Return scatter plot points for customer age against order total."""
    return scatter_points(orders, "age", "order_total", "order_count")


def aggregate_by_category_and_region(orders: DataFrame) -> DataFrame:
    """Aggregate orders and sales by category and by region in one pass; flag the top of each."""
    unpivoted = orders.unpivot(
        "order_total", ["category", "region"], "dimension", "member"
    )
    totals = materialize(
        unpivoted.groupBy("dimension", "member").agg(*_count_and_total())
    )
    top_members = totals.groupBy("dimension").agg(
        argmax_key("member", F.col("total")).alias("leader")
    )
    return totals.join(F.broadcast(top_members), "dimension").select(
        *totals.columns, (F.col("member") == F.col("leader")).alias("is_top")
    )


def aggregate_by_dimension(orders: DataFrame) -> DataFrame:
    """Aggregate orders, units and sales by each of category, region, product, month and gender."""
    derived_columns = {
        "product": F.col("product_name"),
        "month": F.date_format("purchase_date", "yyyy-MM"),
    }
    dimensions = ["category", "region", "product", "month", "gender"]
    count, total = _count_and_total()
    return (
        orders.withColumns(derived_columns)
        .unpivot(["quantity", "order_total"], dimensions, "section", "label")
        .groupBy("section", "label")
        .agg(count, _sum_units(), total)
    )


def compute_monthly_trend(orders: DataFrame) -> DataFrame:
    """Sum sales for each month with orders and flag the best and worst; ties go to the earliest."""
    by_month = filter_valid_dates(orders).groupBy(month_start("purchase_date"))
    monthly_sales = materialize(by_month.agg(*_count_and_total()))

    def is_top_month(measure: Column) -> Column:
        return (
            F.col("month_start")
            == monthly_sales.agg(argmax_key("month_start", measure)).scalar()
        )

    return monthly_sales.select(
        "month_start",
        month_label("month_start").alias("label"),
        "order_count",
        "total",
        is_top_month(F.col("total")).alias("is_best"),
        is_top_month(-F.col("total")).alias("is_worst"),
    )


def units_by_product(orders: DataFrame) -> DataFrame:
    """Sum units sold per product name, across all its prices and categories."""
    return orders.groupBy("product_name").agg(_sum_units())


def get_best_sellers(orders: DataFrame, k: int = BEST_SELLER_COUNT) -> DataFrame:
    """Return the top ``k`` product names by units sold, breaking ties by ascending name."""
    ranked = top_k(units_by_product(orders), [F.desc("units"), "product_name"], k)
    return ranked.select("place", "product_name", "units")


def get_best_sellers_per_region(
    orders: DataFrame, k: int = BEST_SELLER_COUNT
) -> DataFrame:
    """Return the top ``k`` product names by units sold for each region and month."""
    product_sales = (
        filter_valid_dates(orders)
        .groupBy("region", month_start("purchase_date"), "product_name")
        .agg(_sum_units(), F.sum("order_total").alias("total"))
    )
    ranked = top_k(
        product_sales,
        [F.desc("units"), "product_name"],
        k,
        by=["region", "month_start"],
    )
    return ranked.select(
        "region", "month_start", "place", "product_name", "units", "total"
    )


def compute_mean_order_by_gender(orders: DataFrame) -> DataFrame:
    """Compute the mean order total per gender, as a decimal precise enough to round to cents."""
    return orders.groupBy("gender").agg(
        (F.sum("order_total") / F.count("*")).alias("mean")
    )


def compute_order_box_plot_stats(orders: DataFrame) -> DataFrame:
    """Compute the mean and box plot statistics of order totals per gender."""
    counts = materialize(value_counts(orders, ["order_total"], ["gender"]))
    return box_stats(counts, boxes_of(counts, ["gender"]), ["gender"]).drop("measure")


def find_outlier_orders(orders: DataFrame) -> DataFrame:
    """Return orders whose total lies beyond the whiskers of their gender's box plot."""
    orders = materialize(orders.select("line_no", "order_id", "gender", "order_total"))
    boxes = boxes_of(value_counts(orders, ["order_total"], ["gender"]), ["gender"])
    totals = unpivot_measures(orders, ["order_total"], keep=orders.columns)
    return outliers(totals, boxes, ["gender"]).drop("measure", "value")


def _build_customer_first_row_flags() -> dict[int, Column]:
    """Map each cube grouping ID to a flag marking each customer's first row in a group.

    Every subset of the three dimensions is a prefix of one of their rotations, so three sort
    orders cover all eight grouping sets.
    """
    flags: dict[int, Column] = {0: F.lit(True)}
    for rotation in range(len(CUBE_DIMENSIONS)):
        dimensions = CUBE_DIMENSIONS[rotation:] + CUBE_DIMENSIONS[:rotation]
        window = Window.partitionBy("customer_id").orderBy(*dimensions)
        grouping_id, is_first = (
            2 ** len(dimensions) - 1,
            F.lag(F.lit(True)).over(window).isNull(),
        )
        flags.setdefault(grouping_id, is_first)
        for dimension in dimensions[:-1]:
            grouping_id -= 2 ** CUBE_DIMENSIONS[::-1].index(dimension)
            is_first = is_first | ~F.lag(dimension).over(window).eqNullSafe(
                F.col(dimension)
            )
            flags[grouping_id] = is_first
    return {
        grouping_id: flag & F.isnotnull("customer_id")
        for grouping_id, flag in flags.items()
    }


def cube(orders: DataFrame) -> DataFrame:
    """Aggregate sales for every combination of category, region and month; null means all.

    Each customer is counted in only one cell per group. This makes all measures additive, so the
    cube rolls up the finest-grain aggregates instead of raw orders. Each window partition holds
    at most one row per cell.
    """
    partition_count = estimate_partition_count(orders)
    group_keys = ["customer_id", *CUBE_DIMENSIONS]
    first_row_flags = {
        f"first_{grouping_id}": flag
        for grouping_id, flag in sorted(_build_customer_first_row_flags().items())
    }
    sums = [F.sum(name).alias(name) for name in ("order_count", "units", "total")]
    customer_count = F.get(
        F.array(*map(F.sum, first_row_flags)), F.grouping_id().cast("int")
    )
    return (
        filter_valid_dates(orders)
        .withColumn("month_start", month_start("purchase_date"))
        .repartition(partition_count, *group_keys)
        .groupBy(*group_keys)
        .agg(*_count_and_total(), _sum_units())
        .repartition(partition_count, "customer_id")
        .withColumns(first_row_flags)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*sums, *[F.count_if(name).alias(name) for name in first_row_flags])
        .cube(*CUBE_DIMENSIONS)
        .agg(*sums, customer_count.alias("customer_count"))
        .select(
            *CUBE_DIMENSIONS,
            "order_count",
            "customer_count",
            "units",
            F.col("total").cast(TOTAL),
        )
    )


def compute_segment_spend(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute spend and share of spend by category for each gender and ten-year age band.

    Orders are pre-aggregated by customer and category before joining ``customers``, so an account
    shared by many buyers does not skew the join.
    """
    segment_keys = ["gender", "age_band"]
    age = F.col("age").cast("long")
    segments = customers.select(
        "customer_id", "gender", (age - F.pmod(age, 10)).alias("age_band")
    )
    spend = materialize(
        orders.groupBy("customer_id", "category")
        .agg(*_count_and_total())
        .join(segments, "customer_id")
        .groupBy(*segment_keys, "category")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("order_count").alias("order_count"),
            F.sum("total").cast(TOTAL).alias("total"),
        )
    )
    segment_totals = spend.groupBy(*segment_keys).agg(
        F.sum("total").cast("double").alias("segment_total")
    )
    total = F.col("total").cast("double")
    return lookup_join(spend, segment_totals, segment_keys).select(
        *spend.columns,
        (total / F.col("order_count")).alias("mean_order"),
        F.try_divide(total, "segment_total").alias("share"),
    )


def build_price_periods(orders: DataFrame) -> DataFrame:
    """Build a price history with validity periods for each product name.

    The daily price is the mode across orders, with ties going to the lowest price. Windows run
    over one row per sales day, so partition size is bounded by the date range, not sales volume.
    """
    daily_prices = (
        filter_valid_dates(orders)
        .filter(F.col("unit_price") > 0)
        .groupBy("product_name", "purchase_date", "unit_price")
        .count()
        .groupBy("product_name", "purchase_date")
        .agg(
            argmax_key("unit_price", F.col("count")).alias("unit_price"),
            F.sum("count").alias("orders"),
        )
    )
    daily_window = Window.partitionBy("product_name").orderBy("purchase_date")
    price_changed = (
        ~F.lag("unit_price").over(daily_window).eqNullSafe(F.col("unit_price"))
    )
    period_window = Window.partitionBy("product_name").orderBy("valid_from")
    return (
        daily_prices.withColumn(
            "change_day", F.when(price_changed, F.col("purchase_date"))
        )
        .withColumn("valid_from", F.max("change_day").over(daily_window))
        .groupBy("product_name", "valid_from", "unit_price")
        .agg(F.sum("orders").alias("order_count"))
        .withColumn("valid_to", F.lead("valid_from").over(period_window))
        .select("product_name", "valid_from", "valid_to", "unit_price", "order_count")
    )


def assign_abc_classes(orders: DataFrame) -> DataFrame:
    """Assign ABC inventory classes to product names with positive sales, by share of the total.

    In descending order of sales, class ``A`` runs until 80% of all sales are covered, ``B``
    until 95%, and ``C`` is the rest. Ties are broken by ascending name.
    """
    product_sales = materialize(
        orders.groupBy("product_name")
        .agg(F.sum("order_total").alias("total"))
        .filter(F.col("total") > 0)
        .withColumn("cents", (F.col("total") * 100).cast("long"))
    )
    ranked = add_exclusive_prefix_sum(
        product_sales, [F.desc("total"), "product_name"], "cents", "cents_before"
    )
    total_cents = product_sales.agg(F.sum("cents")).scalar()
    preceding_share = F.col("cents_before") / total_cents
    abc_class = F.when(preceding_share < CLASS_A_SHARE, "A").when(
        preceding_share < CLASS_B_SHARE, "B"
    )
    return ranked.select(
        "product_name",
        "total",
        (preceding_share + F.col("cents") / total_cents).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first purchase month.

    Pre-aggregating by customer and month bounds both windows by the number of months.
    """
    monthly_spend = (
        filter_valid_dates(orders)
        .filter(F.col("customer_id") != UNKNOWN_CUSTOMER_ID)
        .groupBy("customer_id", month_start("purchase_date"))
        .agg(F.sum("order_total").alias("total"))
    )
    months_later = (
        F.months_between("month_start", "cohort").cast("int").alias("months_later")
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return (
        monthly_spend.withColumn(
            "cohort", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", months_later)
        .agg(F.count("*").alias("customers"), F.sum("total").cast(TOTAL).alias("total"))
        .withColumn("retention", F.col("customers") / cohort_size)
    )
