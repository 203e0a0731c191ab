"""Star-schema building and checking.

Cleaned rows are split into loadable and rejected rows; the loadable rows
give the four dimensions and the fact table.  Key checks replace the
constraints a relational database would enforce: null or repeated primary
keys, foreign keys without a parent row, and calendar rows that disagree
with the fiscal calendar rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import calendar
from tillroll.operators.keys import number_lines, sequence_numbers, stage
from tillroll.session import scratch_path
from tillroll.schema import (DIM_CUSTOMERS, DIM_DATES, DIM_LOCATIONS, DIM_PRODUCTS, FOREIGN_KEYS, LINE_NO,
                             MAX_CUSTOMER_ID, MAX_LOCATION_NAME, MAX_PRODUCT_TEXT, MONEY, PRIMARY_KEYS)

REJECT_REASON = "reason"


def reject_reason() -> Column:
    """The first load rule a cleaned row breaks, or null when it can be loaded.

    Text limits are the sizes of the dimension columns, counted in Unicode
    characters.  A missing total alone never rejects a row.
    """
    cust, item, cat, loc = (F.col(c) for c in ("customer_id", "item", "category", "location"))
    return (F.when(cust.isNull() | (F.length(cust) > MAX_CUSTOMER_ID), "customer")
            .when(F.col("transaction_date").isNull(), "date")
            .when(item.isNull() | (F.length(item) > MAX_PRODUCT_TEXT), "item")
            .when(F.length(cat) > MAX_PRODUCT_TEXT, "category")
            .when(loc.isNull() | (F.length(loc) > MAX_LOCATION_NAME), "location")
            .when(F.col("quantity").isNull(), "quantity")
            .when(F.col("price_per_unit").isNull() & F.col("total_spent").isNotNull(), "price"))


def with_reject_reason(clean: DataFrame) -> DataFrame:
    return clean.withColumn(REJECT_REASON, reject_reason())


def load_rejects(clean: DataFrame) -> DataFrame:
    """Cleaned rows that cannot be loaded, with the first rule they break."""
    return (with_reject_reason(clean)
            .filter(F.col(REJECT_REASON).isNotNull())
            .select(LINE_NO, REJECT_REASON))


def accepted_rows(clean: DataFrame) -> DataFrame:
    """Cleaned rows that break no load rule."""
    return clean.filter(reject_reason().isNull())


MEMBER_COLUMNS = {
    DIM_CUSTOMERS: ["customer_id"],
    DIM_DATES: ["transaction_date"],
    DIM_PRODUCTS: ["item", "category"],
    DIM_LOCATIONS: ["location"],
}


def dimension_members(accepted: DataFrame) -> dict[str, DataFrame]:
    """Per dimension, the distinct values in the loadable rows with the smallest line number of each.

    One scan finds the members of all four dimensions.  They are written to the shared
    scratch folder, so building and checking dimensions doesn't read the rows again.
    """
    columns = [c for columns in MEMBER_COLUMNS.values() for c in columns]
    firsts = accepted.groupingSets(list(MEMBER_COLUMNS.values()), *columns).agg(F.min(LINE_NO).alias(LINE_NO))
    members = stage(firsts, scratch_path(accepted.sparkSession, "dimension-members"))
    # Loadable rows have a customer, date, item and location, so only other dimensions' members lack one.
    return {name: members.where(F.col(columns[0]).isNotNull()).select(*columns, LINE_NO)
            for name, columns in MEMBER_COLUMNS.items()}


def dim_customers(accepted: DataFrame) -> DataFrame:
    """One row per distinct customer id."""
    return accepted.select(F.col("customer_id").alias("id")).distinct()


def dim_dates(accepted: DataFrame) -> DataFrame:
    """One row per sale date, with its calendar attributes.

    Dates are made distinct first, so the calendar is computed once per day.
    """
    days = accepted.select(F.col("transaction_date").alias("trans_date")).distinct()
    d = F.col("trans_date")
    return days.select(
        "trans_date",
        calendar.is_weekend(d).alias("is_weekend"),
        calendar.month_name(d).alias("month_name"),
        calendar.quarter(d).alias("qtr"),
        calendar.fiscal_year(d).alias("fy"),
    )


def _first_appearances(accepted: DataFrame, keys: list[str]) -> DataFrame:
    """Smallest line number per key, written to the shared scratch folder:
    numbering reads it twice and it is small, so the loadable rows are
    scanned once for it."""
    firsts = accepted.groupBy(*keys).agg(F.min(LINE_NO).alias("_first"))
    return stage(firsts, scratch_path(accepted.sparkSession, "first-appearances"))


def dim_products(accepted: DataFrame, start: int = 1) -> DataFrame:
    """Distinct (item, category) pairs numbered in order of first appearance."""
    firsts = _first_appearances(accepted, ["item", "category"])
    numbered = sequence_numbers(firsts, "_first", "id", start=start)
    return numbered.select(F.col("id").cast("int").alias("id"),
                           F.col("item").alias("prod_name"), "category")


def dim_locations(accepted: DataFrame, start: int = 1) -> DataFrame:
    """Distinct locations numbered in order of first appearance."""
    firsts = _first_appearances(accepted, ["location"])
    numbered = sequence_numbers(firsts, "_first", "id", start=start)
    return numbered.select(F.col("id").cast("int").alias("id"), F.col("location").alias("name"))


def product_lookup(products: DataFrame) -> DataFrame:
    """Product name to id; a name under several categories maps to its largest id."""
    return products.groupBy("prod_name").agg(F.max("id").alias("prod_id"))


def location_lookup(locations: DataFrame) -> DataFrame:
    """Location name to id; a repeated name maps to its largest id."""
    return locations.groupBy("name").agg(F.max("id").alias("loc_id"))


def resolve_product_keys(accepted: DataFrame, products: DataFrame) -> DataFrame:
    """Attach prod_id by item name; null when no product has that name."""
    lookup = product_lookup(products)
    return accepted.join(lookup, accepted["item"] == lookup["prod_name"], "left").drop("prod_name")


def resolve_location_keys(accepted: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach loc_id by location name; null when no location has that name."""
    lookup = location_lookup(locations)
    return accepted.join(lookup, accepted["location"] == lookup["name"], "left").drop("name")


def fact_projection(keyed: DataFrame) -> DataFrame:
    """The fact columns: quantity truncated to an integer, money as decimal(28,10)."""
    return keyed.select(
        F.col("id").cast("long").alias("id"),
        F.col("customer_id").alias("cust_id"),
        F.col("transaction_date").alias("trans_date"),
        F.col("prod_id").cast("int").alias("prod_id"),
        F.col("loc_id").cast("int").alias("loc_id"),
        F.col("quantity").try_cast("int").alias("quantity"),
        F.col("price_per_unit").try_cast(MONEY).alias("price_per_unit"),
        F.col("total_spent").try_cast(MONEY).alias("total_spent"),
    )


def build_facts(accepted: DataFrame, products: DataFrame, locations: DataFrame,
                first_id: int = 1) -> DataFrame:
    """Fact rows: ids from ``first_id`` in line order, with product and location keys."""
    numbered = number_lines(accepted, LINE_NO, "id", start=first_id)
    keyed = resolve_location_keys(resolve_product_keys(numbered, products), locations)
    return fact_projection(keyed)


def key_text(col: Column) -> Column:
    """A key value as text; dates come out as yyyy-MM-dd."""
    return col.cast("string")


def primary_key_violations(table: DataFrame, table_name: str, key: str | None = None) -> DataFrame:
    """Null or repeated primary key values of one table, with their row counts."""
    key = key or PRIMARY_KEYS[table_name]
    counts = table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return (counts.filter(F.col(key).isNull() | (F.col("n") > 1))
            .select(F.lit(table_name).alias("table_name"), F.lit(key).alias("column_name"),
                    key_text(F.col(key)).alias("key_value"), F.col("n").cast("long").alias("n")))


def all_primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key violations of several tables, keyed by table name."""
    parts = [primary_key_violations(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _parent_keys(dim: DataFrame, pk: str, alias: str) -> DataFrame:
    return dim.select(F.col(pk).alias(alias)).filter(F.col(alias).isNotNull()).distinct()


def foreign_key_violations(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per fact and relation whose non-null key has no parent row."""
    parts = []
    for fk, relation, table, pk in FOREIGN_KEYS:
        parents = _parent_keys(dims[table], pk, "_parent")
        orphans = (facts.select("id", fk).filter(F.col(fk).isNotNull())
                   .join(parents, F.col(fk) == F.col("_parent"), "left_anti"))
        parts.append(orphans.select(F.col("id").alias("fact_id"), F.lit(relation).alias("relation"),
                                    key_text(F.col(fk)).alias("key_value")))
    return reduce(DataFrame.unionByName, parts)


def missing_parent_counts(facts: DataFrame, dims: dict[str, DataFrame],
                          fact_table: str) -> DataFrame:
    """Missing foreign-key values with the number of facts carrying each.

    Facts are first counted per key value (combined on the map side, so a
    hot key costs one row per partition); only those counts meet the
    dimension keys.
    """
    parts = []
    for fk, _relation, table, pk in FOREIGN_KEYS:
        counts = (facts.filter(F.col(fk).isNotNull()).groupBy(fk)
                  .agg(F.count(F.lit(1)).alias("n")))
        parents = _parent_keys(dims[table], pk, "_parent")
        orphans = counts.join(parents, F.col(fk) == F.col("_parent"), "left_anti")
        parts.append(orphans.select(F.lit(fact_table).alias("table_name"),
                                    F.lit(fk).alias("column_name"),
                                    key_text(F.col(fk)).alias("key_value"),
                                    F.col("n").cast("long").alias("n")))
    return reduce(DataFrame.unionByName, parts)


def fiscal_calendar_mismatches(dates: DataFrame) -> DataFrame:
    """Stored calendar rows whose attributes differ from the calendar rules or are null."""
    d = F.col("trans_date")
    expected = {
        "is_weekend": calendar.is_weekend(d),
        "month_name": calendar.month_name(d),
        "qtr": calendar.quarter(d),
        "fy": calendar.fiscal_year(d),
    }
    with_expected = dates.select(
        "trans_date", "is_weekend", "month_name", "qtr", "fy",
        *[e.alias(f"expected_{c}") for c, e in expected.items()])
    differs = reduce(lambda a, b: a | b,
                     [~F.col(c).eqNullSafe(F.col(f"expected_{c}")) for c in expected])
    return with_expected.filter(differs)


def quarantine_summary(clean: DataFrame) -> DataFrame:
    """Rejected cleaned rows per reason and sale month (``yyyy-MM``, null
    when the date is missing)."""
    rejected = with_reject_reason(clean).filter(F.col(REJECT_REASON).isNotNull())
    month = F.date_format(F.col("transaction_date"), "yyyy-MM")
    return (rejected.groupBy(F.col(REJECT_REASON), month.alias("sale_month"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows")))
