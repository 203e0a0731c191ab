"""Named jobs over a folder of tables.

Each job takes a Spark session and the folder that holds the input tables
(``shop_transactions.parquet`` for the raw export; ``wh_*.parquet`` for a
stored star schema) and returns a DataFrame.  Jobs that write output put it
in a fresh folder below the session's shared checkpoint folder unless a
target is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (associations, baskets, cleaning, forecast, late_sales, profiling, reconcile, reports,
                                returning, segments, visits, warehouse)
from tillroll.plans import pipelines
from tillroll.schema import FACT_SALES, LINE_NO
from tillroll.session import scratch_path
from tillroll.sources.raw import read_raw_sales as _read_raw
from tillroll.sources.warehouse import StarSchema, read_star_schema

RAW_TABLE = "shop_transactions"


def raw_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/{RAW_TABLE}.parquet"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_raw(spark, raw_path(tables_dir))


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipelines.clean_sales(_raw(spark, tables_dir), scratch_path(spark, "clean"))


def _star(spark: SparkSession, tables_dir: str) -> StarSchema:
    return read_star_schema(spark, tables_dir)


def _built_star(spark: SparkSession, tables_dir: str) -> tuple[StarSchema, DataFrame]:
    return pipelines.build_star(_clean(spark, tables_dir), scratch_path(spark, "star"))


# Reading and cleaning the raw export.

def read_raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export as eleven text columns plus line_no, missing tokens as null."""
    return _raw(spark, tables_dir)


def dedup_first_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first row in file order for each raw transaction id."""
    return pipelines.dedup_step(_raw(spark, tables_dir))


def drop_sparse_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated rows with at most two nulls, after filling the discount."""
    return pipelines.sparse_step(_raw(spark, tables_dir))


def coerce_numeric_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price, quantity and total parsed as doubles."""
    return pipelines.numeric_step(_raw(spark, tables_dir))


def parse_transaction_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale date parsed; invalid dates null."""
    return pipelines.date_step(_raw(spark, tables_dir))


def normalize_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six text columns lower-cased and trimmed."""
    return pipelines.normalize_step(_raw(spark, tables_dir))


def flag_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows flagged with whether price times quantity equals the total."""
    return pipelines.flag_step(_raw(spark, tables_dir))


def count_invalid_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of rows whose total check fails."""
    return cleaning.count_invalid_totals(pipelines.flag_step(_raw(spark, tables_dir)))


def repair_unit_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices re-derived from total and quantity where the check failed."""
    return pipelines.repair_step(_raw(spark, tables_dir))


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired rows without nulls: the donors for item imputation."""
    return cleaning.complete_rows(pipelines.repair_step(_raw(spark, tables_dir)))


def impute_missing_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing items filled from the first complete row with equal category and price."""
    return pipelines.impute_step(_raw(spark, tables_dir))


def coerce_discount_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The discount text parsed as a flag."""
    return pipelines.discount_step(_raw(spark, tables_dir))


def clean_raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fully cleaned rows with calendar columns."""
    return _clean(spark, tables_dir)


# Building the star schema from the cleaned rows.

def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows that cannot be loaded, with their reason."""
    return warehouse.load_rejects(_clean(spark, tables_dir))


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.accepted_rows(_clean(spark, tables_dir))


def build_dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers of the loadable rows."""
    return warehouse.dim_customers(_accepted(spark, tables_dir))


def build_dim_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sale dates of the loadable rows with fiscal calendar attributes."""
    return warehouse.dim_dates(_accepted(spark, tables_dir))


def build_dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products numbered in order of first appearance."""
    star, _ = _built_star(spark, tables_dir)
    return star.products


def build_dim_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations numbered in order of first appearance."""
    star, _ = _built_star(spark, tables_dir)
    return star.locations


def resolve_product_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loadable row's product id by item name."""
    clean = _clean(spark, tables_dir)
    star, _ = pipelines.build_star(clean, scratch_path(spark, "star"))
    accepted = warehouse.accepted_rows(clean).select(LINE_NO, "item", "category")
    return warehouse.resolve_product_keys(accepted, star.products) \
        .select(LINE_NO, "item", "category", "prod_id")


def resolve_location_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loadable row's location id by name."""
    clean = _clean(spark, tables_dir)
    star, _ = pipelines.build_star(clean, scratch_path(spark, "star"))
    accepted = warehouse.accepted_rows(clean).select(LINE_NO, "location")
    return warehouse.resolve_location_keys(accepted, star.locations) \
        .select(LINE_NO, "location", "loc_id")


def build_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with surrogate ids and dimension keys."""
    star, _ = _built_star(spark, tables_dir)
    return star.facts


def top_customers_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-spending customers, from the raw export through an in-memory star."""
    star, _ = _built_star(spark, tables_dir)
    return reports.top_customers(reports.customer_totals(star), 10)


def sales_by_fy_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per fiscal year, from the raw export through an in-memory star."""
    star, _ = _built_star(spark, tables_dir)
    return reports.sales_by_fy(star)


# Checks of a stored star schema.

def fiscal_calendar_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored calendar rows that disagree with the calendar rules."""
    return warehouse.fiscal_calendar_mismatches(_star(spark, tables_dir).dates)


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated primary keys of the five stored tables."""
    return warehouse.all_primary_key_violations(_star(spark, tables_dir).tables())


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts whose non-null foreign key has no parent row."""
    star = _star(spark, tables_dir)
    return warehouse.foreign_key_violations(star.facts, star.tables())


def warehouse_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-key problems and missing parents, one row per problem group."""
    star = _star(spark, tables_dir)
    pk = warehouse.all_primary_key_violations(star.tables()).select(
        F.lit("primary_key").alias("kind"), "table_name", "column_name", "key_value", "n")
    fk = warehouse.missing_parent_counts(star.facts, star.tables(), FACT_SALES).select(
        F.lit("foreign_key").alias("kind"), "table_name", "column_name", "key_value", "n")
    return pk.unionByName(fk)


# Baskets and reports over a stored star schema.

def fact_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact with its location, date and product."""
    return baskets.star_join(_star(spark, tables_dir))


def fact_date_product_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact with its date and product."""
    return baskets.date_product_join(_star(spark, tables_dir))


def customer_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per customer, date and location."""
    return baskets.customer_baskets(_star(spark, tables_dir))


def daily_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per sale date."""
    return baskets.daily_baskets(_star(spark, tables_dir))


def multi_item_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer baskets with two or more entries."""
    return baskets.multi_item_baskets(baskets.customer_baskets(_star(spark, tables_dir)))


def basket_item_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every position pair of each basket's sorted items."""
    return baskets.basket_item_pairs(baskets.customer_baskets(_star(spark, tables_dir)))


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each item pair is bought together, with multiplicity."""
    return baskets.pair_counts(_star(spark, tables_dir))


def top_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs bought together more than twice, ranked."""
    return baskets.top_pairs(baskets.pair_counts(_star(spark, tables_dir)), 3)


def monthly_item_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month name, the daily item lists in date order."""
    return reports.monthly_item_lists(baskets.daily_baskets(_star(spark, tables_dir)))


def monthly_top_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month name, the top item of its earliest sale day."""
    return reports.monthly_top_item(_star(spark, tables_dir))


def monthly_top_item_whole_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month name, the top item over all its sale days."""
    return reports.monthly_top_item_whole_month(_star(spark, tables_dir))


def baskets_by_location_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket counts per location and quarter."""
    return reports.baskets_by_location_quarter(_star(spark, tables_dir))


def sales_by_fy_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per fiscal year and month."""
    return reports.sales_by_fy_month(_star(spark, tables_dir))


def sales_by_fy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per fiscal year."""
    return reports.sales_by_fy(_star(spark, tables_dir))


def baskets_by_month_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket counts per month name and customer."""
    return reports.baskets_by_month_customer(_star(spark, tables_dir))


def trading_days_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with a sale per quarter."""
    return reports.trading_days_by_quarter(_star(spark, tables_dir))


def customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and basket count per customer."""
    return reports.customer_totals(_star(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the highest revenue."""
    return reports.top_customers(reports.customer_totals(_star(spark, tables_dir)), 10)


def profile_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the numeric basket columns.

    The basket totals are written once to the shared scratch folder, since
    the statistics read them several times.
    """
    from tillroll.operators.keys import stage

    totals = stage(baskets.basket_totals(_star(spark, tables_dir)), scratch_path(spark, "baskets"))
    return reports.profile_describe(totals)


# Profiles of the raw export.

def rows_with_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with at least one missing value."""
    return profiling.rows_with_nulls(_raw(spark, tables_dir))


def head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five raw rows."""
    return profiling.head_rows(_raw(spark, tables_dir), 5)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, type, row and non-null counts per raw column."""
    return profiling.profile_columns(_raw(spark, tables_dir))


def profile_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null values per raw column."""
    return profiling.profile_cardinality(_raw(spark, tables_dir))


def profile_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct value per raw column with its first line."""
    return profiling.profile_values(_raw(spark, tables_dir))


def profile_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profile of the raw rows with a missing value."""
    return profiling.profile_null_rows(_raw(spark, tables_dir))


def approx_profile_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values per raw column."""
    return profiling.approx_profile_cardinality(_raw(spark, tables_dir))


# Jobs that write.

def build_star_schema(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Build the star schema from the raw export and write it to ``target``
    (a fresh folder below the checkpoint folder when not given)."""
    from tillroll.plans.loading import build_star_schema as build

    return build(spark, raw_path(tables_dir), target or scratch_path(spark, "warehouse"))


def sales_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the eight titled reports over the stored star schema; returns the manifest."""
    return pipelines.save_sales_reports(spark, _star(spark, tables_dir),
                                        out_dir or scratch_path(spark, "reports"))


def sales_report_document(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Save the eight reports in reading order as one document; returns its rows."""
    return pipelines.save_report_document(_star(spark, tables_dir), path or scratch_path(spark, "document"))


def profile_raw_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      run_at: str | None = None) -> DataFrame:
    """Profile the raw export and save the sections stamped with one run time."""
    return pipelines.save_profile(spark, _raw(spark, tables_dir),
                                  out_dir or scratch_path(spark, "profile"), run_at)


def sql_customer_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer baskets through the SQL table function."""
    from tillroll.plans.sql_functions import CUSTOMER_BASKETS_FUNCTION, register_basket_functions

    register_basket_functions(spark, _star(spark, tables_dir))
    return spark.sql(f"SELECT * FROM {CUSTOMER_BASKETS_FUNCTION}()")


def sql_daily_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily baskets through the SQL table function."""
    from tillroll.plans.sql_functions import DAILY_BASKETS_FUNCTION, register_basket_functions

    register_basket_functions(spark, _star(spark, tables_dir))
    return spark.sql(f"SELECT * FROM {DAILY_BASKETS_FUNCTION}()")


# Mining and approximate reports.

def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support, confidence and lift of item pairs bought together in 3+ baskets."""
    from tillroll.operators import mining

    return mining.association_rules(_star(spark, tables_dir), 3)


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item sets of any size contained in enough customer baskets."""
    from tillroll.operators import mining

    return mining.frequent_itemsets(_star(spark, tables_dir))


def approx_basket_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated quartiles of basket revenue."""
    from tillroll.operators import mining

    return mining.approx_basket_quartiles(baskets.basket_totals(_star(spark, tables_dir)))


def approx_top_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item pairs holding at least 0.1% of all pair counts."""
    from tillroll.operators import mining

    return mining.approx_top_pairs(_star(spark, tables_dir))


def item_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten unbought items per customer from basket co-occurrence."""
    from tillroll.operators import mining

    return mining.item_recommendations(_star(spark, tables_dir))


# Further reports.

def revenue_by_category_fy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and sold lines per product category and fiscal year."""
    return reports.revenue_by_category_fy(_star(spark, tables_dir))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer baskets per number of entries."""
    return reports.basket_size_distribution(_star(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw rows per reason and sale month."""
    return warehouse.quarantine_summary(_clean(spark, tables_dir))


def monthly_item_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly item lists in long form: month, day, fact id, item."""
    return reports.monthly_item_entries(_star(spark, tables_dir))


def weekend_share_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekend's share of revenue per fiscal year and category."""
    return reports.weekend_share_by_category(_star(spark, tables_dir))


def reconcile_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines that the raw export and the stored warehouse don't hold equally often."""
    return reconcile.line_differences(reconcile.expected_lines(_accepted(spark, tables_dir)),
                                      reconcile.stored_lines(_star(spark, tables_dir)))


def late_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per month when it closed and now, from the raw export."""
    return late_sales.late_sales_by_month(_accepted(spark, tables_dir), scratch_path(spark, "late-sales"))


# Customers and demand.

def dimension_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, times, places and products that go together more or less than by chance."""
    return associations.dimension_associations(_star(spark, tables_dir), scratch_path(spark, "associations"))


def next_visit_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What customers buy on the visit after buying an item."""
    return visits.next_visit_rules(_star(spark, tables_dir), scratch_path(spark, "visits"))


def customer_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since each customer's last basket, and baskets of the last 90 days."""
    return visits.customer_recency(_star(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each month's new customers come back in later months."""
    return visits.customer_retention(_star(spark, tables_dir).facts)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in five segments by recency, frequency and value."""
    return segments.customer_segments(_star(spark, tables_dir), scratch_path(spark, "segments"))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units of every item for the next four weeks, and for the last four as a test."""
    return forecast.demand_forecast(_star(spark, tables_dir), scratch_path(spark, "forecast"))


def return_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each customer comes back within 30 days, with a back-test."""
    return returning.return_probability(_star(spark, tables_dir).facts, scratch_path(spark, "returning"))
