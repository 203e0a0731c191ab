"""Column lists and schemas of the raw export and of the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven text columns of the raw sales export, in file order.
RAW_TEXT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "category",
    "item",
    "price_per_unit",
    "quantity",
    "total_spent",
    "payment_method",
    "location",
    "transaction_date",
    "discount_applied",
]

# Position of each line in the export; it orders the file.
LINE_NO = "line_no"

RAW_SCHEMA = T.StructType(
    [T.StructField(LINE_NO, T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
)

# Text tokens that a spreadsheet-style export uses for a missing value.
# A cell equal to one of them (exactly, case and spaces counting) is null.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
]

NUMERIC_COLUMNS = ["price_per_unit", "quantity", "total_spent"]

# The six text columns that cleaning lower-cases and trims.
NORMALIZED_COLUMNS = ["transaction_id", "customer_id", "category", "item",
                      "payment_method", "location"]

# Star-schema table names and schemas.
FACT_SALES = "wh_fact_sales"
DIM_CUSTOMERS = "wh_customers"
DIM_DATES = "wh_dates"
DIM_PRODUCTS = "wh_products"
DIM_LOCATIONS = "wh_locations"
DIMENSION_TABLES = [DIM_CUSTOMERS, DIM_DATES, DIM_PRODUCTS, DIM_LOCATIONS]
WAREHOUSE_TABLES = DIMENSION_TABLES + [FACT_SALES]

MONEY = T.DecimalType(28, 10)

WAREHOUSE_SCHEMAS = {
    DIM_CUSTOMERS: T.StructType([T.StructField("id", T.StringType(), True)]),
    DIM_DATES: T.StructType([
        T.StructField("trans_date", T.DateType(), True),
        T.StructField("is_weekend", T.BooleanType(), True),
        T.StructField("month_name", T.StringType(), True),
        T.StructField("qtr", T.IntegerType(), True),
        T.StructField("fy", T.IntegerType(), True),
    ]),
    DIM_PRODUCTS: T.StructType([
        T.StructField("id", T.IntegerType(), True),
        T.StructField("prod_name", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
    ]),
    DIM_LOCATIONS: T.StructType([
        T.StructField("id", T.IntegerType(), True),
        T.StructField("name", T.StringType(), True),
    ]),
    FACT_SALES: T.StructType([
        T.StructField("id", T.LongType(), True),
        T.StructField("cust_id", T.StringType(), True),
        T.StructField("trans_date", T.DateType(), True),
        T.StructField("prod_id", T.IntegerType(), True),
        T.StructField("loc_id", T.IntegerType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("price_per_unit", MONEY, True),
        T.StructField("total_spent", MONEY, True),
    ]),
}

# Primary key of each table, and the foreign keys of the fact table as
# (fact column, relation name, dimension table, dimension key).
PRIMARY_KEYS = {
    DIM_CUSTOMERS: "id",
    DIM_DATES: "trans_date",
    DIM_PRODUCTS: "id",
    DIM_LOCATIONS: "id",
    FACT_SALES: "id",
}
FOREIGN_KEYS = [
    ("cust_id", "customer", DIM_CUSTOMERS, "id"),
    ("trans_date", "date", DIM_DATES, "trans_date"),
    ("prod_id", "product", DIM_PRODUCTS, "id"),
    ("loc_id", "location", DIM_LOCATIONS, "id"),
]

# Longest text each dimension column accepts (the DDL's VARCHAR sizes).
MAX_CUSTOMER_ID = 10
MAX_PRODUCT_TEXT = 75
MAX_LOCATION_NAME = 25
