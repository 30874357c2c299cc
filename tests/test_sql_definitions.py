"""Check every query expressible in SQL against its reference SQL definition."""

from __future__ import annotations

import pytest

from tallyhouse.cli import discover_queries
from tallyhouse.sql_definitions import load_sql_definition
from tests.support import assert_matches_sql

QUERIES = discover_queries()

SAME_NAME_QUERIES = """
    clean_shop_orders shop_column_profile order_key_violations domain_violations dim_date
    dim_customer dim_product dim_method_and_region star_join sales_statistics
    sales_by_category_and_region monthly_sales units_by_product top_products top_products_per_region
    order_value_by_gender order_outliers sales_correlations age_total_scatter sales_cube
    customer_segment_spend product_price_history rejected_sales_rows product_abc_classes
    customer_cohort_retention
    wine_deduplicate describe_numeric_table wine_correlations wine_histograms wine_density_curves
    wine_box_stats wine_outliers alcohol_quality_scatter wine_profile_by_quality
    purchase_import sales_order_import employee_master_load product_master_upsert
    partner_get_or_create confirm_purchase_orders receive_goods post_vendor_bills
    purchase_workflow_resume foreign_key_violations documents_by_origin billing_status
    three_way_match unknown_products products_bought_together catalog_markup_check line_total_audit
    stock_ledger slow_moving_stock product_margins vendor_scorecard sales_import_reconciliation
    shop_csv_scan wine_csv_scan order_csv_scan csv_schema_inference
""".split()

DEFINITIONS = {name: name for name in SAME_NAME_QUERIES} | {
    "csv_record_load": "staged_records",
    "numeric_profile_report": "lab_file_profile",
    "database_query_scan": "lines_with_orders",
    "purchase_csv_export": "exported_purchases",
    "wine_profile_report": "wine_summary",
    "stream_order_dedup": "distinct_sales",
    "stream_monthly_sales": "monthly_category_sales",
    "stream_purchase_import": "vendor_totals",
    "stream_billing_status": "posted_bills_by_order",
    "stream_wine_summary": "running_wine_summary",
}

# Free-text report columns are tested separately.
FREE_TEXT_COLUMNS = ["finding", "summary_line"]


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_on_typical_data(spark, small_dir, name):
    result_df = QUERIES[name](spark, small_dir).drop(*FREE_TEXT_COLUMNS)
    assert_matches_sql(result_df, small_dir, load_sql_definition(DEFINITIONS[name]))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_on_edge_cases_without_broadcasts(spark, odd_dir, name):
    result_df = QUERIES[name](spark, odd_dir).drop(*FREE_TEXT_COLUMNS)
    assert_matches_sql(result_df, odd_dir, load_sql_definition(DEFINITIONS[name]))
