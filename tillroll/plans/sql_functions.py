"""Basket queries offered to SQL users as table functions without arguments.

The baskets are registered as temporary views and wrapped in SQL table
functions with declared result columns, so a SQL user writes
``SELECT * FROM transactions_by_cust()`` and Spark inlines the function
into the calling query's plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets
from tillroll.sources.warehouse import StarSchema

CUSTOMER_BASKETS_FUNCTION = "transactions_by_cust"
DAILY_BASKETS_FUNCTION = "products_bought_by_date"

CUSTOMER_BASKET_COLUMNS = (
    "cust_id STRING, trans_date DATE, month_name STRING, qtr INT, fy INT, is_weekend BOOLEAN, "
    "loc_name STRING, items ARRAY<STRING>, item_cats ARRAY<STRING>, total_quantity BIGINT, "
    "total_sales DECIMAL(38,10)")
DAILY_BASKET_COLUMNS = (
    "trans_date DATE, month_name STRING, fy INT, qtr INT, is_weekend BOOLEAN, "
    "items ARRAY<STRING>, item_cats ARRAY<STRING>")


def _register(spark: SparkSession, df: DataFrame, function: str, columns: str,
              order_by: str) -> None:
    view = f"{function}_rows"
    df.createOrReplaceTempView(view)
    names = ", ".join(df.columns)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function}() RETURNS TABLE ({columns}) "
              f"RETURN SELECT {names} FROM {view} ORDER BY {order_by}")


def register_basket_functions(spark: SparkSession, wh: StarSchema,
                              customer_function: str = CUSTOMER_BASKETS_FUNCTION,
                              daily_function: str = DAILY_BASKETS_FUNCTION) -> None:
    """Register both basket table functions over the given star schema."""
    _register(spark, baskets.customer_baskets(wh), customer_function, CUSTOMER_BASKET_COLUMNS,
              "cust_id ASC NULLS LAST, trans_date ASC NULLS LAST, loc_name ASC NULLS LAST")
    _register(spark, baskets.daily_baskets(wh), daily_function, DAILY_BASKET_COLUMNS,
              "trans_date ASC NULLS LAST")
