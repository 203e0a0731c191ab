"""Every job agrees with its DuckDB reference statement on the same tables."""

from __future__ import annotations

import pytest

from oracle import compare, duckdb_over
from conftest import tables_dir
from tillroll.plans import jobs
from tillroll.plans import reference_sql as sql

CASES = {
    "read_raw_sales": sql.RAW_SALES_WITH_NULL_TOKENS,
    "dedup_first_transaction": sql.FIRST_ROW_PER_TRANSACTION,
    "drop_sparse_rows": sql.ROWS_WITH_AT_MOST_TWO_NULLS,
    "coerce_numeric_fields": sql.NUMBERS_PARSED,
    "parse_transaction_date": sql.DATES_PARSED,
    "normalize_text_fields": sql.TEXT_NORMALIZED,
    "flag_total_mismatch": sql.TOTALS_FLAGGED,
    "count_invalid_totals": sql.INVALID_TOTAL_COUNT,
    "repair_unit_price": sql.PRICES_REPAIRED,
    "complete_rows": sql.DONOR_ROWS,
    "impute_missing_item": sql.ITEMS_IMPUTED,
    "coerce_discount_flag": sql.DISCOUNTS_PARSED,
    "clean_raw_sales": sql.CLEANED_SALES,
    "load_rejects": sql.LOAD_REJECTS,
    "build_dim_customers": sql.CUSTOMER_DIMENSION,
    "build_dim_dates": sql.DATE_DIMENSION,
    "build_dim_products": sql.PRODUCT_DIMENSION,
    "build_dim_locations": sql.LOCATION_DIMENSION,
    "resolve_product_keys": sql.PRODUCT_KEYS,
    "resolve_location_keys": sql.LOCATION_KEYS,
    "build_fact_sales": sql.FACT_ROWS,
    "top_customers_from_raw": sql.TOP_CUSTOMERS_FROM_RAW,
    "sales_by_fy_from_raw": sql.SALES_BY_FY_FROM_RAW,
    "fact_star_join": sql.STAR_JOINED_FACTS,
    "fact_date_product_join": sql.DATE_PRODUCT_JOINED_FACTS,
    "customer_baskets": sql.CUSTOMER_BASKETS,
    "daily_baskets": sql.DAILY_BASKETS,
    "multi_item_baskets": sql.MULTI_ITEM_BASKETS,
    "basket_item_pairs": sql.BASKET_ITEM_PAIRS,
    "pair_counts": sql.PAIR_COUNTS,
    "top_pairs": sql.TOP_PAIRS,
    "monthly_item_lists": sql.MONTHLY_ITEM_LISTS,
    "monthly_top_item": sql.MONTHLY_TOP_ITEM,
    "monthly_top_item_whole_month": sql.MONTHLY_TOP_ITEM_WHOLE_MONTH,
    "baskets_by_location_quarter": sql.BASKETS_BY_LOCATION_QUARTER,
    "sales_by_fy_month": sql.SALES_BY_FY_MONTH,
    "sales_by_fy": sql.SALES_BY_FY,
    "baskets_by_month_customer": sql.BASKETS_BY_MONTH_CUSTOMER,
    "trading_days_by_quarter": sql.TRADING_DAYS_BY_QUARTER,
    "customer_totals": sql.CUSTOMER_TOTALS,
    "top_customers": sql.TOP_CUSTOMERS,
    "profile_describe": sql.BASKET_SUMMARY_STATISTICS,
    "fiscal_calendar_mismatches": sql.FISCAL_CALENDAR_MISMATCHES,
    "primary_key_violations": sql.PRIMARY_KEY_VIOLATIONS,
    "foreign_key_violations": sql.FOREIGN_KEY_VIOLATIONS,
    "warehouse_integrity_check": sql.WAREHOUSE_PROBLEMS,
    "rows_with_nulls": sql.ROWS_WITH_NULLS,
    "head_rows": sql.FIRST_FIVE_ROWS,
    "profile_columns": sql.COLUMN_PROFILE,
    "profile_null_rows": sql.COLUMN_PROFILE_OF_NULL_ROWS,
    "profile_cardinality": sql.DISTINCT_VALUES_PER_COLUMN,
    "profile_values": sql.VALUE_FIRST_SEEN,
    "profile_raw_sales": sql.RAW_SALES_PROFILE,
    "build_star_schema": sql.FACT_ROWS,
    "sql_customer_baskets": sql.CUSTOMER_BASKETS,
    "sql_daily_baskets": sql.DAILY_BASKETS,
    "revenue_by_category_fy": sql.REVENUE_BY_CATEGORY_FY,
    "basket_size_distribution": sql.BASKET_SIZE_DISTRIBUTION,
    "quarantine_summary": sql.QUARANTINE_SUMMARY,
    "sales_reports": sql.REPORT_MANIFEST,
    "association_rules": sql.ASSOCIATION_RULES,
    "monthly_item_entries": sql.MONTHLY_ITEM_ENTRIES,
    "reconcile_load": sql.RECONCILED_LINES,
    "next_visit_rules": sql.NEXT_VISIT_RULES,
    "customer_recency": sql.CUSTOMER_RECENCY,
    "customer_retention": sql.CUSTOMER_RETENTION,
    "weekend_share_by_category": sql.WEEKEND_SHARE_BY_CATEGORY,
    "sales_report_document": sql.SALES_REPORT_DOCUMENT,
    "late_sales_by_month": sql.LATE_SALES_BY_MONTH,
    "dimension_associations": sql.DIMENSION_ASSOCIATIONS,
}

# The odd tables carry nulls, repeated rows and repeated keys.
ODD_CASES = ["clean_raw_sales", "load_rejects", "build_fact_sales", "build_dim_products",
             "customer_baskets", "pair_counts", "top_pairs", "monthly_top_item",
             "customer_totals", "primary_key_violations", "foreign_key_violations",
             "warehouse_integrity_check", "profile_values", "profile_describe", "reconcile_load",
             "next_visit_rules", "customer_recency", "customer_retention", "weekend_share_by_category"]


@pytest.fixture(scope="module")
def small():
    folder = tables_dir("sf0.001")
    return folder, duckdb_over(folder)


@pytest.fixture(scope="module")
def odd():
    folder = tables_dir("odd")
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, small, name):
    folder, con = small
    assert compare(getattr(jobs, name)(spark, folder), con, CASES[name]) is None


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    folder, con = odd
    assert compare(getattr(jobs, name)(spark, folder), con, CASES[name]) is None
