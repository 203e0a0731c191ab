"""Reference SQL for the jobs, written for DuckDB over the same tables.

Each constant is one SELECT statement that states, in plain SQL over the
tables registered under their own names (``shop_transactions``,
``wh_fact_sales``, ...), what the job of the same meaning returns.  The
test suite runs these statements with DuckDB and compares the results
with the Spark jobs.  They are written for clarity, not speed.
"""

from __future__ import annotations

from tillroll.functions.text import (DECIMAL_NUMBER, FALSE_WORDS, ISO_DATE_SHAPE,
                                     TRUE_WORDS, WHITESPACE_CODE_POINTS)
from tillroll.schema import NA_TOKENS, RAW_TEXT_COLUMNS


def _quoted(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_WHITESPACE = " || ".join(f"chr({c})" for c in WHITESPACE_CODE_POINTS)


def _strip(expr: str) -> str:
    return f"trim({expr}, {_WHITESPACE})"


def _number(col: str) -> str:
    return (f"CASE WHEN regexp_matches({_strip(col)}, '{DECIMAL_NUMBER}') "
            f"THEN TRY_CAST({_strip(col)} AS DOUBLE) END")


_NULL_COUNT = " + ".join(f"({c} IS NULL)::INT" for c in RAW_TEXT_COLUMNS)

_RAW = f"""raw AS (
  SELECT line_no, {", ".join(f"CASE WHEN {c} IN ({_quoted(NA_TOKENS)}) THEN NULL ELSE {c} END AS {c}"
                             for c in RAW_TEXT_COLUMNS)}
  FROM shop_transactions
)"""

_DEDUP = """dedup AS (
  SELECT * FROM raw
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no) = 1
)"""

_SPARSE = f"""sparse AS (
  SELECT * FROM (SELECT * REPLACE (coalesce(discount_applied, 'False') AS discount_applied) FROM dedup)
  WHERE {_NULL_COUNT} <= 2
)"""

_NUMERIC = f"""numeric AS (
  SELECT * REPLACE ({_number('price_per_unit')} AS price_per_unit,
                    {_number('quantity')} AS quantity,
                    {_number('total_spent')} AS total_spent)
  FROM sparse
)"""

_DATED = f"""dated AS (
  SELECT * REPLACE (
    CASE WHEN regexp_matches({_strip('transaction_date')}, '{ISO_DATE_SHAPE}')
         THEN CAST(try_strptime({_strip('transaction_date')}, '%Y-%m-%d') AS DATE) END
      AS transaction_date)
  FROM numeric
)"""

_NORMALIZED = f"""normalized AS (
  SELECT * REPLACE ({", ".join(f"lower({_strip(c)}) AS {c}" for c in
                               ["transaction_id", "customer_id", "category", "item",
                                "payment_method", "location"])})
  FROM dated
)"""

_FLAGGED = """flagged AS (
  SELECT *, coalesce(price_per_unit * quantity = total_spent, false) AS total_is_correct
  FROM normalized
)"""

_REPAIRED = """repaired AS (
  SELECT * REPLACE (CASE WHEN total_is_correct THEN price_per_unit
                         WHEN quantity <> 0 THEN total_spent / quantity END AS price_per_unit)
  FROM flagged
)"""

_DATA_COLUMNS = RAW_TEXT_COLUMNS + ["total_is_correct"]

_COMPLETE = f"""complete AS (
  SELECT * FROM repaired WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _DATA_COLUMNS)}
)"""

_IMPUTED = f"""{_COMPLETE},
donors AS (
  SELECT category, price_per_unit, arg_min(item, line_no) AS donor_item
  FROM complete GROUP BY category, price_per_unit
),
imputed AS (
  SELECT r.* REPLACE (coalesce(r.item, d.donor_item) AS item)
  FROM repaired r
  LEFT JOIN donors d
    ON r.item IS NULL AND r.category = d.category AND r.price_per_unit = d.price_per_unit
)"""

_DISCOUNTED = f"""discounted AS (
  SELECT * REPLACE (
    CASE WHEN lower({_strip('discount_applied')}) IN ({_quoted(TRUE_WORDS)}) THEN true
         WHEN lower({_strip('discount_applied')}) IN ({_quoted(FALSE_WORDS)}) THEN false END
      AS discount_applied)
  FROM imputed
)"""


def _calendar(d: str) -> str:
    return (f"monthname({d}) AS month_name, "
            f"CAST((year({d}) + CASE WHEN month({d}) >= 11 THEN 1 ELSE 0 END) % 100 AS INTEGER) AS fy, "
            f"CAST(quarter({d}) AS INTEGER) AS qtr, isodow({d}) >= 6 AS is_weekend")


_CLEAN = f"""clean AS (
  SELECT line_no, transaction_id, customer_id, category, item, price_per_unit, quantity,
         total_spent, payment_method, location, transaction_date, discount_applied,
         total_is_correct, {_calendar('transaction_date')}
  FROM discounted
)"""

_CLEAN_CHAIN = ",\n".join([_RAW, _DEDUP, _SPARSE, _NUMERIC, _DATED, _NORMALIZED, _FLAGGED,
                           _REPAIRED, _IMPUTED, _DISCOUNTED, _CLEAN])

_REASONED = """reasoned AS (
  SELECT *, CASE
      WHEN customer_id IS NULL OR length(customer_id) > 10 THEN 'customer'
      WHEN transaction_date IS NULL THEN 'date'
      WHEN item IS NULL OR length(item) > 75 THEN 'item'
      WHEN length(category) > 75 THEN 'category'
      WHEN location IS NULL OR length(location) > 25 THEN 'location'
      WHEN quantity IS NULL THEN 'quantity'
      WHEN price_per_unit IS NULL AND total_spent IS NOT NULL THEN 'price'
    END AS reason
  FROM clean
),
accepted AS (SELECT * FROM reasoned WHERE reason IS NULL)"""

_STAR = f"""{_CLEAN_CHAIN},
{_REASONED},
products AS (
  SELECT CAST(row_number() OVER (ORDER BY first_line) AS INTEGER) AS id,
         item AS prod_name, category
  FROM (SELECT item, category, min(line_no) AS first_line FROM accepted GROUP BY item, category)
),
locations AS (
  SELECT CAST(row_number() OVER (ORDER BY first_line) AS INTEGER) AS id, location AS name
  FROM (SELECT location, min(line_no) AS first_line FROM accepted GROUP BY location)
),
product_lookup AS (SELECT prod_name, max(id) AS prod_id FROM products GROUP BY prod_name),
location_lookup AS (SELECT name, max(id) AS loc_id FROM locations GROUP BY name),
facts AS (
  SELECT CAST(row_number() OVER (ORDER BY a.line_no) AS BIGINT) AS id,
         a.customer_id AS cust_id, a.transaction_date AS trans_date,
         p.prod_id, l.loc_id,
         CAST(trunc(a.quantity) AS INTEGER) AS quantity,
         CAST(a.price_per_unit AS DECIMAL(28,10)) AS price_per_unit,
         CAST(a.total_spent AS DECIMAL(28,10)) AS total_spent
  FROM accepted a
  LEFT JOIN product_lookup p ON a.item = p.prod_name
  LEFT JOIN location_lookup l ON a.location = l.name
),
dates AS (
  SELECT trans_date, isodow(trans_date) >= 6 AS is_weekend, monthname(trans_date) AS month_name,
         CAST(quarter(trans_date) AS INTEGER) AS qtr,
         CAST((year(trans_date) + CASE WHEN month(trans_date) >= 11 THEN 1 ELSE 0 END) % 100 AS INTEGER) AS fy
  FROM (SELECT DISTINCT transaction_date AS trans_date FROM accepted)
)"""

_COLS = ", ".join(["line_no"] + RAW_TEXT_COLUMNS)

RAW_SALES_WITH_NULL_TOKENS = f"WITH {_RAW} SELECT * FROM raw"
FIRST_ROW_PER_TRANSACTION = f"WITH {_RAW}, {_DEDUP} SELECT * FROM dedup"
ROWS_WITH_AT_MOST_TWO_NULLS = f"WITH {_RAW}, {_DEDUP}, {_SPARSE} SELECT * FROM sparse"
NUMBERS_PARSED = f"WITH {_RAW}, {_DEDUP}, {_SPARSE}, {_NUMERIC} SELECT * FROM numeric"
DATES_PARSED = f"WITH {_RAW}, {_DEDUP}, {_SPARSE}, {_NUMERIC}, {_DATED} SELECT * FROM dated"
TEXT_NORMALIZED = (f"WITH {_RAW}, {_DEDUP}, {_SPARSE}, {_NUMERIC}, {_DATED}, {_NORMALIZED} "
                   "SELECT * FROM normalized")
_TO_FLAGGED = ", ".join([_RAW, _DEDUP, _SPARSE, _NUMERIC, _DATED, _NORMALIZED, _FLAGGED])
TOTALS_FLAGGED = f"WITH {_TO_FLAGGED} SELECT * FROM flagged"
INVALID_TOTAL_COUNT = (f"WITH {_TO_FLAGGED} SELECT CAST(count(*) FILTER (WHERE NOT total_is_correct) "
                       "AS BIGINT) AS n_invalid FROM flagged")
PRICES_REPAIRED = f"WITH {_TO_FLAGGED}, {_REPAIRED} SELECT * FROM repaired"
DONOR_ROWS = f"WITH {_TO_FLAGGED}, {_REPAIRED}, {_COMPLETE} SELECT * FROM complete"
ITEMS_IMPUTED = f"WITH {_TO_FLAGGED}, {_REPAIRED}, {_IMPUTED} SELECT * FROM imputed"
DISCOUNTS_PARSED = (f"WITH {_TO_FLAGGED}, {_REPAIRED}, {_IMPUTED}, {_DISCOUNTED} "
                    "SELECT * FROM discounted")
CLEANED_SALES = f"WITH {_CLEAN_CHAIN} SELECT * FROM clean"
LOAD_REJECTS = (f"WITH {_CLEAN_CHAIN}, {_REASONED} "
                "SELECT line_no, reason FROM reasoned WHERE reason IS NOT NULL")
CUSTOMER_DIMENSION = f"WITH {_CLEAN_CHAIN}, {_REASONED} SELECT DISTINCT customer_id AS id FROM accepted"
DATE_DIMENSION = f"WITH {_STAR} SELECT * FROM dates"
PRODUCT_DIMENSION = f"WITH {_STAR} SELECT * FROM products"
LOCATION_DIMENSION = f"WITH {_STAR} SELECT * FROM locations"
PRODUCT_KEYS = (f"WITH {_STAR} SELECT a.line_no, a.item, a.category, p.prod_id "
                "FROM accepted a LEFT JOIN product_lookup p ON a.item = p.prod_name")
LOCATION_KEYS = (f"WITH {_STAR} SELECT a.line_no, a.location, l.loc_id "
                 "FROM accepted a LEFT JOIN location_lookup l ON a.location = l.name")
FACT_ROWS = f"WITH {_STAR} SELECT * FROM facts"


def _basket_totals(facts: str, locations: str, dates: str) -> str:
    return f"""baskets AS (
  SELECT f.cust_id, f.trans_date, d.month_name, d.qtr, d.fy, d.is_weekend, l.name AS loc_name,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity, sum(f.total_spent) AS total_sales
  FROM {facts} f
  LEFT JOIN {locations} l ON f.loc_id = l.id
  LEFT JOIN {dates} d ON f.trans_date = d.trans_date
  GROUP BY ALL
)"""


def _top_customers(baskets: str) -> str:
    return f"""SELECT cust_id, total_sales, num_trans,
       CAST(row_number() OVER (ORDER BY total_sales DESC, cust_id) AS INTEGER) AS position
FROM (
  SELECT cust_id, CAST(coalesce(sum(total_sales), 0) AS DOUBLE) AS total_sales,
         CAST(count(trans_date) AS BIGINT) AS num_trans
  FROM {baskets} WHERE cust_id IS NOT NULL GROUP BY cust_id
)
ORDER BY total_sales DESC, cust_id LIMIT 10"""


def _sales_by_fy(baskets: str) -> str:
    return (f"SELECT fy, CAST(coalesce(sum(total_sales), 0) AS DOUBLE) AS total_sales "
            f"FROM {baskets} WHERE fy IS NOT NULL GROUP BY fy")


TOP_CUSTOMERS_FROM_RAW = (f"WITH {_STAR}, {_basket_totals('facts', 'locations', 'dates')} "
                          + _top_customers("baskets"))
SALES_BY_FY_FROM_RAW = (f"WITH {_STAR}, {_basket_totals('facts', 'locations', 'dates')} "
                        + _sales_by_fy("baskets"))

# Over the stored star schema.

_STORED_BASKETS = _basket_totals("wh_fact_sales", "wh_locations", "wh_dates")

_STAR_JOIN = """star AS (
  SELECT f.id, f.cust_id, f.trans_date, f.quantity, f.total_spent, l.name AS loc_name,
         d.month_name, d.qtr, d.fy, d.is_weekend, p.prod_name, p.category
  FROM wh_fact_sales f
  LEFT JOIN wh_locations l ON f.loc_id = l.id
  LEFT JOIN wh_dates d ON f.trans_date = d.trans_date
  LEFT JOIN wh_products p ON f.prod_id = p.id
)"""

_DATE_PRODUCT_JOIN = """dp AS (
  SELECT f.id, f.trans_date, d.month_name, d.fy, d.qtr, d.is_weekend, p.prod_name, p.category
  FROM wh_fact_sales f
  LEFT JOIN wh_dates d ON f.trans_date = d.trans_date
  LEFT JOIN wh_products p ON f.prod_id = p.id
)"""

_CUSTOMER_BASKETS = f"""{_STAR_JOIN},
cb AS (
  SELECT cust_id, trans_date, month_name, qtr, fy, is_weekend, loc_name,
         list(prod_name ORDER BY id) AS items, list(category ORDER BY id) AS item_cats,
         CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum(total_spent) AS DECIMAL(38,10)) AS total_sales
  FROM star GROUP BY ALL
)"""

_DAILY_BASKETS = f"""{_DATE_PRODUCT_JOIN},
db AS (
  SELECT trans_date, month_name, fy, qtr, is_weekend,
         list(prod_name ORDER BY id) AS items, list(category ORDER BY id) AS item_cats
  FROM dp GROUP BY ALL
)"""

STAR_JOINED_FACTS = f"WITH {_STAR_JOIN} SELECT * FROM star"
DATE_PRODUCT_JOINED_FACTS = f"WITH {_DATE_PRODUCT_JOIN} SELECT * FROM dp"
CUSTOMER_BASKETS = f"WITH {_CUSTOMER_BASKETS} SELECT * FROM cb"
DAILY_BASKETS = f"WITH {_DAILY_BASKETS} SELECT * FROM db"
MULTI_ITEM_BASKETS = f"WITH {_CUSTOMER_BASKETS} SELECT * FROM cb WHERE len(items) >= 2"

_PAIRS = f"""{_CUSTOMER_BASKETS},
entries AS (
  SELECT cust_id, trans_date, loc_name, i AS pos, it AS item
  FROM (SELECT cust_id, trans_date, loc_name,
               list_sort(list_filter(items, lambda x: x IS NOT NULL)) AS s FROM cb),
       LATERAL (SELECT unnest(range(1, len(s) + 1)) AS i, unnest(s) AS it)
),
pairs AS (
  SELECT a.cust_id, a.trans_date, a.loc_name, a.item AS item_a, b.item AS item_b
  FROM entries a JOIN entries b
    ON a.cust_id IS NOT DISTINCT FROM b.cust_id AND a.trans_date IS NOT DISTINCT FROM b.trans_date
   AND a.loc_name IS NOT DISTINCT FROM b.loc_name AND a.pos < b.pos
)"""

BASKET_ITEM_PAIRS = f"WITH {_PAIRS} SELECT * FROM pairs"
PAIR_COUNTS = (f"WITH {_PAIRS} SELECT item_a, item_b, CAST(count(*) AS BIGINT) AS pair_count "
               "FROM pairs GROUP BY item_a, item_b")
TOP_PAIRS = (f"WITH {_PAIRS}, pc AS (SELECT item_a, item_b, CAST(count(*) AS BIGINT) AS pair_count "
             "FROM pairs GROUP BY item_a, item_b) "
             "SELECT item_a, item_b, pair_count, CAST(row_number() OVER "
             "(ORDER BY pair_count DESC, item_a, item_b) AS INTEGER) AS position "
             "FROM pc WHERE pair_count > 2")

MONTHLY_ITEM_LISTS = (f"WITH {_DAILY_BASKETS} SELECT month_name, list(items ORDER BY trans_date) AS items "
                      "FROM db WHERE month_name IS NOT NULL GROUP BY month_name")


def _mode(entries: str, order: str) -> str:
    return f"""SELECT month_name, arg_min(prod_name, (-n, first_seen)) AS most_purchased_item
FROM (SELECT month_name, prod_name, count(*) AS n, min({order}) AS first_seen
      FROM {entries} GROUP BY month_name, prod_name)
GROUP BY month_name"""


MONTHLY_TOP_ITEM = (f"WITH {_DATE_PRODUCT_JOIN}, first_day AS (SELECT * FROM dp WHERE month_name IS NOT NULL "
                    "QUALIFY trans_date = min(trans_date) OVER (PARTITION BY month_name)) "
                    + _mode("first_day", "id"))
MONTHLY_TOP_ITEM_WHOLE_MONTH = (f"WITH {_DATE_PRODUCT_JOIN}, m AS (SELECT * FROM dp WHERE month_name IS NOT NULL) "
                                + _mode("m", "(trans_date, id)"))

BASKETS_BY_LOCATION_QUARTER = (f"WITH {_STORED_BASKETS} SELECT loc_name, qtr, CAST(count(*) AS BIGINT) AS n_baskets "
                               "FROM baskets WHERE loc_name IS NOT NULL AND qtr IS NOT NULL GROUP BY loc_name, qtr")
SALES_BY_FY_MONTH = (f"WITH {_STORED_BASKETS} SELECT fy, month_name, "
                     "CAST(coalesce(sum(total_sales), 0) AS DOUBLE) AS total_sales FROM baskets "
                     "WHERE fy IS NOT NULL AND month_name IS NOT NULL GROUP BY fy, month_name")
SALES_BY_FY = f"WITH {_STORED_BASKETS} " + _sales_by_fy("baskets")
BASKETS_BY_MONTH_CUSTOMER = (f"WITH {_STORED_BASKETS} SELECT month_name, cust_id, CAST(count(*) AS BIGINT) AS n_baskets "
                             "FROM baskets WHERE month_name IS NOT NULL AND cust_id IS NOT NULL "
                             "GROUP BY month_name, cust_id")
TRADING_DAYS_BY_QUARTER = (f"WITH {_DAILY_BASKETS} SELECT qtr, CAST(count(*) AS BIGINT) AS n_days FROM db "
                           "WHERE qtr IS NOT NULL GROUP BY qtr")
CUSTOMER_TOTALS = (f"WITH {_STORED_BASKETS} SELECT cust_id, CAST(coalesce(sum(total_sales), 0) AS DOUBLE) AS total_sales, "
                   "CAST(count(trans_date) AS BIGINT) AS num_trans FROM baskets WHERE cust_id IS NOT NULL GROUP BY cust_id")
TOP_CUSTOMERS = f"WITH {_STORED_BASKETS} " + _top_customers("baskets")


def _describe(col: str) -> str:
    x = f"CAST({col} AS DOUBLE)"
    return (f"SELECT '{col}' AS column_name, CAST(count({x}) AS BIGINT) AS n, avg({x}) AS mean, "
            f"stddev_samp({x}) AS std, min({x}) AS min, quantile_cont({x}, 0.25) AS p25, "
            f"quantile_cont({x}, 0.5) AS p50, quantile_cont({x}, 0.75) AS p75, max({x}) AS max "
            "FROM baskets")


BASKET_SUMMARY_STATISTICS = (f"WITH {_STORED_BASKETS} "
                             + " UNION ALL ".join(_describe(c) for c in
                                                  ["qtr", "fy", "total_quantity", "total_sales"]))

FISCAL_CALENDAR_MISMATCHES = f"""SELECT * FROM (
  SELECT trans_date, is_weekend, month_name, qtr, fy,
         isodow(trans_date) >= 6 AS expected_is_weekend, monthname(trans_date) AS expected_month_name,
         CAST(quarter(trans_date) AS INTEGER) AS expected_qtr,
         CAST((year(trans_date) + CASE WHEN month(trans_date) >= 11 THEN 1 ELSE 0 END) % 100 AS INTEGER) AS expected_fy
  FROM wh_dates)
WHERE is_weekend IS DISTINCT FROM expected_is_weekend OR month_name IS DISTINCT FROM expected_month_name
   OR qtr IS DISTINCT FROM expected_qtr OR fy IS DISTINCT FROM expected_fy"""


def _pk(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{key}' AS column_name, CAST({key} AS VARCHAR) AS key_value, "
            f"CAST(count(*) AS BIGINT) AS n FROM {table} GROUP BY {key} "
            f"HAVING {key} IS NULL OR count(*) > 1")


_PK_PARTS = [("wh_customers", "id"), ("wh_dates", "trans_date"), ("wh_products", "id"),
             ("wh_locations", "id"), ("wh_fact_sales", "id")]
PRIMARY_KEY_VIOLATIONS = " UNION ALL ".join(_pk(t, k) for t, k in _PK_PARTS)

_FK_PARTS = [("cust_id", "customer", "wh_customers", "id"), ("trans_date", "date", "wh_dates", "trans_date"),
             ("prod_id", "product", "wh_products", "id"), ("loc_id", "location", "wh_locations", "id")]
FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"SELECT f.id AS fact_id, '{rel}' AS relation, CAST(f.{fk} AS VARCHAR) AS key_value "
    f"FROM wh_fact_sales f WHERE f.{fk} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {dim} d WHERE d.{pk} = f.{fk})"
    for fk, rel, dim, pk in _FK_PARTS)
WAREHOUSE_PROBLEMS = (
    "SELECT 'primary_key' AS kind, * FROM (" + PRIMARY_KEY_VIOLATIONS + ") UNION ALL "
    + " UNION ALL ".join(
        f"SELECT 'foreign_key' AS kind, 'wh_fact_sales' AS table_name, '{fk}' AS column_name, "
        f"CAST(f.{fk} AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n "
        f"FROM wh_fact_sales f WHERE f.{fk} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {dim} d WHERE d.{pk} = f.{fk}) GROUP BY f.{fk}"
        for fk, _rel, dim, pk in _FK_PARTS))

# Profiles of the raw export.

ROWS_WITH_NULLS = (f"WITH {_RAW} SELECT * FROM raw WHERE "
                   + " OR ".join(f"{c} IS NULL" for c in RAW_TEXT_COLUMNS))
FIRST_FIVE_ROWS = (f"WITH {_RAW} SELECT *, CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS position "
                   "FROM raw ORDER BY line_no LIMIT 5")


def _profile(rows: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {i} AS position, '{c}' AS column_name, 'string' AS data_type, "
        f"CAST(count(*) AS BIGINT) AS n_rows, CAST(count({c}) AS BIGINT) AS n_non_null FROM {rows}"
        for i, c in enumerate(RAW_TEXT_COLUMNS))


_NULL_ROWS = "nr AS (SELECT * FROM raw WHERE " + " OR ".join(f"{c} IS NULL" for c in RAW_TEXT_COLUMNS) + ")"
COLUMN_PROFILE = f"WITH {_RAW} " + _profile("raw")
COLUMN_PROFILE_OF_NULL_ROWS = f"WITH {_RAW}, {_NULL_ROWS} " + _profile("nr")
DISTINCT_VALUES_PER_COLUMN = f"WITH {_RAW} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct FROM raw"
    for c in RAW_TEXT_COLUMNS)
VALUE_FIRST_SEEN = f"WITH {_RAW} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, min(line_no) AS first_seen FROM raw GROUP BY {c}"
    for c in RAW_TEXT_COLUMNS)
RAW_SALES_PROFILE = f"WITH {_RAW}, {_NULL_ROWS} " + " UNION ALL ".join(
    f"SELECT '{s}' AS section, {i} AS position, '{c}' AS column_name, 'string' AS data_type, "
    f"CAST(count(*) AS BIGINT) AS n_rows, CAST(count({c}) AS BIGINT) AS n_non_null, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct FROM {rows}"
    for s, rows in (("all", "raw"), ("with_nulls", "nr")) for i, c in enumerate(RAW_TEXT_COLUMNS))

REVENUE_BY_CATEGORY_FY = """SELECT p.category, d.fy,
       CAST(coalesce(sum(f.total_spent), 0) AS DOUBLE) AS total_sales,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_quantity,
       CAST(count(*) AS BIGINT) AS n_lines
FROM wh_fact_sales f
LEFT JOIN wh_products p ON f.prod_id = p.id
LEFT JOIN wh_dates d ON f.trans_date = d.trans_date
WHERE p.category IS NOT NULL AND d.fy IS NOT NULL
GROUP BY p.category, d.fy"""

BASKET_SIZE_DISTRIBUTION = """SELECT n_entries, CAST(count(*) AS BIGINT) AS n_baskets
FROM (SELECT CAST(count(*) AS BIGINT) AS n_entries
      FROM wh_fact_sales f LEFT JOIN wh_locations l ON f.loc_id = l.id
      GROUP BY f.cust_id, f.trans_date, l.name)
GROUP BY n_entries"""

QUARANTINE_SUMMARY = (f"WITH {_CLEAN_CHAIN}, {_REASONED} "
                      "SELECT reason, strftime(transaction_date, '%Y-%m') AS sale_month, "
                      "CAST(count(*) AS BIGINT) AS n_rows FROM reasoned WHERE reason IS NOT NULL "
                      "GROUP BY reason, sale_month")

# Loads into the stored star schema.

INCREMENTAL_FACTS = f"""WITH {_CLEAN_CHAIN},
{_REASONED},
new_products AS (
  SELECT item, category, min(line_no) AS first_line FROM accepted a
  WHERE NOT EXISTS (SELECT 1 FROM wh_products p
                    WHERE p.prod_name = a.item AND p.category IS NOT DISTINCT FROM a.category)
  GROUP BY item, category
),
all_products AS (
  SELECT id, prod_name FROM wh_products
  UNION ALL
  SELECT CAST((SELECT coalesce(max(id), 0) FROM wh_products)
              + row_number() OVER (ORDER BY first_line) AS INTEGER), item
  FROM new_products
),
new_locations AS (
  SELECT location, min(line_no) AS first_line FROM accepted a
  WHERE NOT EXISTS (SELECT 1 FROM wh_locations l WHERE l.name = a.location)
  GROUP BY location
),
all_locations AS (
  SELECT id, name FROM wh_locations
  UNION ALL
  SELECT CAST((SELECT coalesce(max(id), 0) FROM wh_locations)
              + row_number() OVER (ORDER BY first_line) AS INTEGER), location
  FROM new_locations
),
product_lookup AS (SELECT prod_name, max(id) AS prod_id FROM all_products GROUP BY prod_name),
location_lookup AS (SELECT name, max(id) AS loc_id FROM all_locations GROUP BY name)
SELECT CAST((SELECT coalesce(max(id), 0) FROM wh_fact_sales)
            + row_number() OVER (ORDER BY a.line_no) AS BIGINT) AS id,
       a.customer_id AS cust_id, a.transaction_date AS trans_date, p.prod_id, l.loc_id,
       CAST(trunc(a.quantity) AS INTEGER) AS quantity,
       CAST(a.price_per_unit AS DECIMAL(28,10)) AS price_per_unit,
       CAST(a.total_spent AS DECIMAL(28,10)) AS total_spent
FROM accepted a
LEFT JOIN product_lookup p ON a.item = p.prod_name
LEFT JOIN location_lookup l ON a.location = l.name"""

WAREHOUSE_RESET_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_before, CAST(0 AS BIGINT) AS rows_after "
    f"FROM {t}"
    for t in ["wh_fact_sales", "wh_customers", "wh_dates", "wh_products", "wh_locations"])


def _count_of(title: str, statement: str) -> str:
    return f"SELECT '{title}' AS title, CAST(count(*) AS BIGINT) AS n_rows FROM ({statement})"


REPORT_MANIFEST = " UNION ALL ".join([
    _count_of("Top Pairings", TOP_PAIRS),
    f"SELECT 'Item Count by Month' AS title, CAST(count(*) AS BIGINT) AS n_rows "
    f"FROM ({MONTHLY_TOP_ITEM}) t JOIN ({MONTHLY_ITEM_LISTS}) l USING (month_name)",
    _count_of("Products by Locations and Quarter", BASKETS_BY_LOCATION_QUARTER),
    _count_of("Sales by FY and Month", SALES_BY_FY_MONTH),
    _count_of("Sales by Fiscal Year", SALES_BY_FY),
    _count_of("Sales by Customer and Month", BASKETS_BY_MONTH_CUSTOMER),
    _count_of("Sales by Quarter", TRADING_DAYS_BY_QUARTER),
    _count_of("Top Customers", TOP_CUSTOMERS),
])

ASSOCIATION_RULES = """WITH presence AS (
  SELECT DISTINCT f.cust_id, f.trans_date, l.name AS loc_name, p.prod_name AS item
  FROM wh_fact_sales f
  LEFT JOIN wh_locations l ON f.loc_id = l.id
  LEFT JOIN wh_products p ON f.prod_id = p.id
  WHERE p.prod_name IS NOT NULL
),
basket_count AS (
  SELECT count(*) AS n FROM (
    SELECT DISTINCT f.cust_id, f.trans_date, l.name
    FROM wh_fact_sales f LEFT JOIN wh_locations l ON f.loc_id = l.id)
),
item_baskets AS (SELECT item, count(*) AS n_item FROM presence GROUP BY item),
together AS (
  SELECT a.item AS antecedent, b.item AS consequent, count(*) AS n_both
  FROM presence a JOIN presence b
    ON a.cust_id IS NOT DISTINCT FROM b.cust_id AND a.trans_date IS NOT DISTINCT FROM b.trans_date
   AND a.loc_name IS NOT DISTINCT FROM b.loc_name AND a.item <> b.item
  GROUP BY a.item, b.item
  HAVING count(*) >= 3
)
SELECT t.antecedent, t.consequent, CAST(t.n_both AS BIGINT) AS n_both,
       t.n_both / c.n AS support,
       t.n_both / ia.n_item AS confidence,
       (t.n_both / ia.n_item) / (ic.n_item / c.n) AS lift
FROM together t
JOIN item_baskets ia ON ia.item = t.antecedent
JOIN item_baskets ic ON ic.item = t.consequent
CROSS JOIN basket_count c"""

MONTHLY_ITEM_ENTRIES = (f"WITH {_DATE_PRODUCT_JOIN} SELECT month_name, trans_date, id AS fact_id, "
                        "prod_name AS item FROM dp WHERE month_name IS NOT NULL")

RECONCILED_LINES = f"""WITH {_STAR},
expected AS (
  SELECT customer_id AS cust_id, transaction_date AS trans_date, item, location,
         CAST(trunc(quantity) AS INTEGER) AS quantity, CAST(price_per_unit AS DECIMAL(28,10)) AS price_per_unit,
         CAST(total_spent AS DECIMAL(28,10)) AS total_spent
  FROM accepted
),
stored AS (
  SELECT lower(trim(f.cust_id, {_WHITESPACE})) AS cust_id, f.trans_date,
         lower(trim(p.prod_name, {_WHITESPACE})) AS item, lower(trim(l.name, {_WHITESPACE})) AS location,
         f.quantity, f.price_per_unit, f.total_spent
  FROM wh_fact_sales f LEFT JOIN wh_products p ON f.prod_id = p.id LEFT JOIN wh_locations l ON f.loc_id = l.id
)
SELECT cust_id, trans_date, item, location, quantity, price_per_unit, total_spent,
       CAST(sum(e) AS BIGINT) AS n_expected, CAST(sum(1 - e) AS BIGINT) AS n_stored
FROM (SELECT *, 1 AS e FROM expected UNION ALL SELECT *, 0 FROM stored)
GROUP BY ALL HAVING sum(e) <> sum(1 - e)"""

NEXT_VISIT_RULES = """WITH visits AS (
  SELECT cust_id, trans_date, lead(trans_date) OVER (PARTITION BY cust_id ORDER BY trans_date) AS next_date
  FROM (SELECT DISTINCT cust_id, trans_date FROM wh_fact_sales WHERE cust_id IS NOT NULL AND trans_date IS NOT NULL)
),
bought AS (
  SELECT DISTINCT f.cust_id, f.trans_date, p.prod_name AS item
  FROM wh_fact_sales f JOIN wh_products p ON f.prod_id = p.id WHERE p.prod_name IS NOT NULL
),
steps AS (SELECT * FROM visits WHERE next_date IS NOT NULL),
first_items AS (SELECT s.*, b.item FROM steps s JOIN bought b ON s.cust_id = b.cust_id AND s.trans_date = b.trans_date),
next_items AS (SELECT s.*, b.item FROM steps s JOIN bought b ON s.cust_id = b.cust_id AND s.next_date = b.trans_date),
pairs AS (
  SELECT a.item, b.item AS next_item, CAST(count(*) AS BIGINT) AS n_steps
  FROM first_items a JOIN next_items b ON a.cust_id = b.cust_id AND a.trans_date = b.trans_date
  GROUP BY ALL HAVING count(*) >= 3
)
SELECT p.item, p.next_item, n_steps, n_steps / (SELECT count(*) FROM steps) AS support, n_steps / a.n AS confidence,
       n_steps / a.n / (b.n / (SELECT count(*) FROM steps)) AS lift
FROM pairs p
JOIN (SELECT item, count(*) AS n FROM first_items GROUP BY item) a ON p.item = a.item
JOIN (SELECT item, count(*) AS n FROM next_items GROUP BY item) b ON p.next_item = b.item"""

CUSTOMER_RECENCY = f"""WITH {_STORED_BASKETS}, last AS (SELECT max(trans_date) AS day FROM wh_fact_sales)
SELECT cust_id, max(trans_date) AS last_date, CAST(day - max(trans_date) AS INTEGER) AS days_since_last,
       CAST(count(*) FILTER (WHERE day - trans_date < 90) AS BIGINT) AS n_baskets_90d
FROM baskets, last WHERE cust_id IS NOT NULL GROUP BY cust_id, day"""

CUSTOMER_RETENTION = """WITH used AS (
  SELECT cust_id, CAST(date_trunc('month', trans_date) AS DATE) AS month, total_spent
  FROM wh_fact_sales WHERE cust_id IS NOT NULL AND trans_date IS NOT NULL
),
cohorts AS (SELECT cust_id, min(month) AS cohort_month FROM used GROUP BY cust_id),
every_month AS (
  SELECT cohort_month, count(*) AS n_customers,
         unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM used)) + 1)) AS months_since
  FROM cohorts GROUP BY cohort_month
),
active AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since,
         count(DISTINCT cust_id) AS n_active, sum(total_spent) AS spent
  FROM used JOIN cohorts USING (cust_id) GROUP BY ALL
)
SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, n_customers, coalesce(n_active, 0) AS n_active,
       coalesce(n_active, 0) / n_customers AS retention, CAST(coalesce(spent, 0) AS DOUBLE) AS total_sales
FROM every_month LEFT JOIN active USING (cohort_month, months_since)"""

WEEKEND_SHARE_BY_CATEGORY = f"""WITH {_STAR_JOIN}
SELECT fy, category, CAST(coalesce(sum(total_spent), 0) AS DOUBLE) AS total_sales,
       CAST(coalesce(sum(total_spent) FILTER (WHERE is_weekend), 0) AS DOUBLE) AS weekend_sales,
       CASE WHEN coalesce(sum(total_spent), 0) <> 0 THEN CAST(coalesce(sum(total_spent) FILTER (WHERE is_weekend), 0) AS DOUBLE)
         / CAST(sum(total_spent) AS DOUBLE) END AS weekend_share
FROM star WHERE fy IS NOT NULL AND category IS NOT NULL GROUP BY fy, category"""


def _section(number: int, title: str, report: str, order: str, label_1: str, label_2: str = "NULL",
             n: str = "NULL", total_sales: str = "NULL") -> str:
    return f"""SELECT CAST({number} AS INTEGER) AS section, '{title}' AS title,
  row_number() OVER (ORDER BY {order}) AS position, CAST({label_1} AS VARCHAR) AS label_1,
  CAST({label_2} AS VARCHAR) AS label_2, CAST({n} AS BIGINT) AS n, CAST({total_sales} AS DOUBLE) AS total_sales
FROM ({report})"""


SALES_REPORT_DOCUMENT = " UNION ALL ".join([
    _section(1, "Top Pairings", TOP_PAIRS, "position", "item_a", "item_b", "pair_count"),
    _section(2, "Item Count by Month", MONTHLY_TOP_ITEM, "month_name", "month_name", "most_purchased_item"),
    _section(3, "Products by Locations and Quarter", BASKETS_BY_LOCATION_QUARTER, "loc_name, qtr",
             "loc_name", "qtr", "n_baskets"),
    _section(4, "Sales by FY and Month", SALES_BY_FY_MONTH, "fy, month_name", "fy", "month_name",
             total_sales="total_sales"),
    _section(5, "Sales by Fiscal Year", SALES_BY_FY, "fy", "fy", total_sales="total_sales"),
    _section(6, "Sales by Customer and Month", BASKETS_BY_MONTH_CUSTOMER, "month_name, cust_id",
             "month_name", "cust_id", "n_baskets"),
    _section(7, "Sales by Quarter", TRADING_DAYS_BY_QUARTER, "qtr", "qtr", n="n_days"),
    _section(8, "Top Customers", TOP_CUSTOMERS, "position", "cust_id", n="num_trans", total_sales="total_sales"),
])

LATE_SALES_BY_MONTH = f"""WITH {_CLEAN_CHAIN}, {_REASONED},
lines AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, transaction_date,
         CAST(total_spent AS DECIMAL(28,10)) AS spent,
         date_trunc('month', transaction_date) < max(date_trunc('month', transaction_date)) OVER (ORDER BY line_no) AS late
  FROM accepted)
SELECT month_start,
       CAST((year(month_start) + CASE WHEN month(month_start) >= 11 THEN 1 ELSE 0 END) % 100 AS INTEGER) AS fy,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS n_late,
       CAST(coalesce(sum(spent) FILTER (WHERE NOT late), 0) AS DOUBLE) AS sales_at_close,
       CAST(coalesce(sum(spent), 0) AS DOUBLE) AS sales_now
FROM lines GROUP BY month_start"""


def _together(a: str, b: str) -> str:
    return f"""SELECT '{a}' AS attribute_a, CAST({a} AS VARCHAR) AS value_a, '{b}' AS attribute_b,
  CAST({b} AS VARCHAR) AS value_b, count(*) AS n_both, sum(count(*)) OVER () AS n,
  sum(count(*)) OVER (PARTITION BY {a}) AS n_a, sum(count(*)) OVER (PARTITION BY {b}) AS n_b
FROM star WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b}"""


DIMENSION_ASSOCIATIONS = f"""WITH {_STAR_JOIN}, together AS ({" UNION ALL ".join(_together(a, b) for a, b in [
    ("cust_id", "month_name"), ("cust_id", "is_weekend"), ("cust_id", "loc_name"), ("cust_id", "prod_name"),
    ("cust_id", "category"), ("month_name", "loc_name"), ("month_name", "prod_name"), ("month_name", "category"),
    ("is_weekend", "loc_name"), ("is_weekend", "prod_name"), ("is_weekend", "category"), ("loc_name", "prod_name"),
    ("loc_name", "category")])})
SELECT attribute_a, value_a, attribute_b, value_b, CAST(n_both AS BIGINT) AS n_both, expected,
       n_both / expected AS lift, (n_both - expected) / sqrt(expected) AS deviation
FROM (SELECT *, CAST(n_a AS DOUBLE) * n_b / n AS expected FROM together WHERE n_both >= 3)"""

FACTS_WITH_DAYS_REPLACED = f"""WITH loaded AS ({INCREMENTAL_FACTS})
SELECT * FROM wh_fact_sales WHERE trans_date IS NULL OR trans_date NOT IN (SELECT trans_date FROM loaded)
UNION ALL SELECT * FROM loaded"""
