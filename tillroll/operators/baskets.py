"""Star joins, baskets and item-pair counting.

A customer basket is a customer's purchases on one day at one location.
Reports that only need totals or counts never build item arrays (see
``basket_totals`` and ``reports``); the array-valued baskets are built only
when asked for.

Pair counting avoids the quadratic expansion of rows: each basket is first
reduced to its distinct items with their counts (an aggregate combined on
the map side), pairs are formed from those distinct items, and a pair is
weighted by ``n_a * n_b`` (``n(n-1)/2`` for an item with itself).  The
result equals counting every 2-combination of the basket's entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.keys import positions_in_order
from tillroll.sources.warehouse import StarSchema

BASKET_KEYS = ["cust_id", "trans_date", "month_name", "qtr", "fy", "is_weekend", "loc_name"]
DAY_KEYS = ["trans_date", "month_name", "fy", "qtr", "is_weekend"]


def location_names(wh: StarSchema) -> DataFrame:
    """Location id to name."""
    return wh.locations.select(F.col("id").alias("_loc_key"), F.col("name").alias("loc_name"))


def date_attributes(wh: StarSchema) -> DataFrame:
    """Sale date to calendar attributes."""
    return wh.dates.select(F.col("trans_date").alias("_date_key"), "month_name", "qtr", "fy", "is_weekend")


def product_names(wh: StarSchema) -> DataFrame:
    """Product id to name and category."""
    return wh.products.select(F.col("id").alias("_prod_key"), "prod_name", "category")


def left_lookup(facts: DataFrame, dim: DataFrame, fk: str, key: str) -> DataFrame:
    """Left join facts to a lookup on ``fk == key``, dropping the lookup key;
    facts without a match keep nulls."""
    return facts.join(dim, F.col(fk) == F.col(key), "left").drop(key)


def star_join(wh: StarSchema) -> DataFrame:
    """Every fact with its location, date and product; unmatched facts keep nulls.

    Dimensions are broadcast after their size is checked, so the fact table
    is read once and never shuffled for the join.
    """
    facts = wh.facts.select("id", "cust_id", "trans_date", "prod_id", "loc_id",
                            "quantity", "total_spent")
    joined = left_lookup(facts, location_names(wh), "loc_id", "_loc_key")
    joined = left_lookup(joined, date_attributes(wh), "trans_date", "_date_key")
    joined = left_lookup(joined, product_names(wh), "prod_id", "_prod_key")
    return joined.select("id", "cust_id", "trans_date", "quantity", "total_spent", "loc_name",
                         "month_name", "qtr", "fy", "is_weekend", "prod_name", "category")


def date_product_join(wh: StarSchema) -> DataFrame:
    """Every fact with its date and product only; unmatched facts keep nulls."""
    facts = wh.facts.select("id", "trans_date", "prod_id")
    joined = left_lookup(facts, date_attributes(wh), "trans_date", "_date_key")
    joined = left_lookup(joined, product_names(wh), "prod_id", "_prod_key")
    return joined.select("id", "trans_date", "month_name", "fy", "qtr", "is_weekend",
                         "prod_name", "category")


def _aligned_arrays(entries: str = "_entries") -> list:
    """items and item_cats from a fact-id-sorted array of (id, name, category)."""
    return [F.transform(F.col(entries), lambda e: e["prod_name"]).alias("items"),
            F.transform(F.col(entries), lambda e: e["category"]).alias("item_cats")]


def _sorted_entries() -> F.Column:
    # collect_list drops nulls, so whole structs are collected to keep a
    # missing product aligned in both arrays; sorting by the leading fact id
    # gives the fact order.
    return F.array_sort(F.collect_list(F.struct("id", "prod_name", "category"))).alias("_entries")


def _basket_facts(wh: StarSchema, with_products: bool) -> DataFrame:
    """Facts with their location name (and product name and category)."""
    facts = wh.facts.select("id", "cust_id", "trans_date", "loc_id", "prod_id", "quantity",
                            "total_spent")
    rows = left_lookup(facts, location_names(wh), "loc_id", "_loc_key")
    if with_products:
        rows = left_lookup(rows, product_names(wh), "prod_id", "_prod_key")
    return rows


def customer_baskets(wh: StarSchema) -> DataFrame:
    """One row per customer, date and location with the basket's items and totals.

    Facts are grouped by customer, date and location name only; month,
    quarter, fiscal year and weekend depend on the date alone (dates are
    unique in the calendar), so they are looked up after the aggregate, on
    one row per basket, and the shuffle carries three key columns, not seven.
    """
    grouped = _basket_facts(wh, True).groupBy("cust_id", "trans_date", "loc_name").agg(
        _sorted_entries(),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("total_spent").alias("total_sales"),
    )
    with_dates = left_lookup(grouped, date_attributes(wh), "trans_date", "_date_key")
    return with_dates.select(*BASKET_KEYS, *_aligned_arrays(), "total_quantity", "total_sales")


def basket_totals(wh: StarSchema) -> DataFrame:
    """Customer baskets without item arrays: keys, total quantity and revenue."""
    grouped = _basket_facts(wh, False).groupBy("cust_id", "trans_date", "loc_name").agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("total_spent").alias("total_sales"),
    )
    with_dates = left_lookup(grouped, date_attributes(wh), "trans_date", "_date_key")
    return with_dates.select(*BASKET_KEYS, "total_quantity", "total_sales")


def daily_baskets(wh: StarSchema) -> DataFrame:
    """One row per sale date with the day's item and category lists.

    Grouped by the date alone; the calendar attributes are looked up after
    the aggregate.
    """
    facts = wh.facts.select("id", "trans_date", "prod_id")
    rows = left_lookup(facts, product_names(wh), "prod_id", "_prod_key")
    grouped = rows.groupBy("trans_date").agg(_sorted_entries())
    with_dates = left_lookup(grouped, date_attributes(wh), "trans_date", "_date_key")
    return with_dates.select(*DAY_KEYS, *_aligned_arrays())


def multi_item_baskets(baskets: DataFrame, min_size: int = 2) -> DataFrame:
    """Baskets with at least ``min_size`` entries, repeats and nulls counted."""
    return baskets.filter(F.size("items") >= min_size)


def basket_item_pairs(baskets: DataFrame) -> DataFrame:
    """All position pairs i < j of each basket's sorted non-null items."""
    items = F.array_sort(F.filter(F.col("items"), lambda x: x.isNotNull()))
    with_items = baskets.select("cust_id", "trans_date", "loc_name", items.alias("_items"))
    first = with_items.select("cust_id", "trans_date", "loc_name", "_items",
                              F.posexplode("_items").alias("_pos", "item_a"))
    rest = F.slice(F.col("_items"), F.col("_pos") + 2, F.size("_items"))
    return first.select("cust_id", "trans_date", "loc_name", "item_a",
                        F.explode(rest).alias("item_b"))


def basket_item_counts(wh: StarSchema) -> DataFrame:
    """How often each non-null item occurs in each customer basket.

    A basket is keyed by customer, date and location name; the calendar
    attributes depend on the date alone, so the date dimension is not
    joined here.
    """
    facts = wh.facts.select("cust_id", "trans_date", "loc_id", "prod_id")
    joined = left_lookup(left_lookup(facts, location_names(wh), "loc_id", "_loc_key"),
                         product_names(wh), "prod_id", "_prod_key")
    return (joined.filter(F.col("prod_name").isNotNull())
            .groupBy("cust_id", "trans_date", "loc_name", F.col("prod_name").alias("item"))
            .agg(F.count(F.lit(1)).alias("n")))


def weighted_pairs(item_counts: DataFrame, keys: list[str],
                   same_item_weight: bool = True) -> DataFrame:
    """Pairs of distinct items per group with multiplicity weights.

    ``item_counts`` has one row per (group, item) with count ``n``.  Each
    group's distinct items are sorted by code point, and every pair a <= b
    gets ``n_a * n_b``, or ``n_a (n_a - 1) / 2`` when a = b.  With
    ``same_item_weight`` false only pairs of different items are emitted,
    each with weight 1 (presence).
    """
    per_group = item_counts.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("item", "n"))).alias("_its"))
    first = per_group.select("_its", F.posexplode("_its").alias("_pos", "_a"))
    offset = 1 if same_item_weight else 2
    rest = F.slice(F.col("_its"), F.col("_pos") + offset, F.size("_its"))
    pairs = first.select("_a", F.explode(rest).alias("_b"))
    a_n, b_n = F.col("_a.n"), F.col("_b.n")
    if same_item_weight:
        # n(n-1) is even, so halving it with a shift is exact.
        weight = F.when(F.col("_a.item") == F.col("_b.item"),
                        F.shiftright((a_n * (a_n - 1)).cast("long"), 1)) \
            .otherwise((a_n * b_n).cast("long"))
    else:
        weight = F.lit(1).cast("long")
    return pairs.select(F.col("_a.item").alias("item_a"), F.col("_b.item").alias("item_b"),
                        weight.alias("weight")).filter(F.col("weight") > 0)


def pair_counts(wh: StarSchema) -> DataFrame:
    """Number of times each unordered item pair is bought together, with multiplicity."""
    keys = ["cust_id", "trans_date", "loc_name"]
    pairs = weighted_pairs(basket_item_counts(wh), keys)
    return pairs.groupBy("item_a", "item_b").agg(F.sum("weight").cast("long").alias("pair_count"))


def pair_counts_from_baskets(baskets: DataFrame) -> DataFrame:
    """The same counts computed from array-valued baskets."""
    entries = baskets.select("cust_id", "trans_date", "loc_name",
                             F.explode("items").alias("item")).filter(F.col("item").isNotNull())
    counts = entries.groupBy("cust_id", "trans_date", "loc_name", "item").agg(
        F.count(F.lit(1)).alias("n"))
    pairs = weighted_pairs(counts, ["cust_id", "trans_date", "loc_name"])
    return pairs.groupBy("item_a", "item_b").agg(F.sum("weight").cast("long").alias("pair_count"))


def top_pairs(pairs: DataFrame, min_count: int = 3, scratch: str | None = None) -> DataFrame:
    """Pairs counted at least ``min_count`` times, ranked by count then by items.

    There is no limit on the number of pairs, so positions come from the
    distributed ranking in ``keys.positions_in_order`` rather than from an
    unpartitioned window.
    """
    kept = pairs.filter(F.col("pair_count") >= min_count)
    order = [F.col("pair_count").desc(), F.col("item_a").asc(), F.col("item_b").asc()]
    return positions_in_order(kept, order, scratch=scratch).withColumn("position", F.col("position").cast("int"))


def ordered_baskets(df: DataFrame, keys: list[str]) -> DataFrame:
    """Baskets sorted by ``keys`` ascending with nulls last (a global sort,
    range-partitioned across tasks)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def most_frequent_item(df: DataFrame, keys: list[str], array_col: str,
                       out_col: str = "item") -> DataFrame:
    """The most frequent entry of an array column per group of ``keys``.

    Entries are counted over all rows of a group (a null entry counts like
    any value); ties go to the entry found at the smallest array position.
    A group whose arrays are all empty gives null.  Counting is an aggregate
    over exploded entries, so a large group is combined on the map side.
    """
    entries = df.select(*keys, F.posexplode_outer(array_col).alias("_pos", "_item"))
    counts = entries.groupBy(*keys, "_item").agg(
        F.count(F.col("_pos")).alias("_n"), F.min("_pos").alias("_first"))
    return counts.groupBy(*keys).agg(
        F.min_by("_item", F.struct((-F.col("_n")).alias("_neg"), F.col("_first"))).alias(out_col))
