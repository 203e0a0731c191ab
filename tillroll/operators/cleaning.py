"""Cleaning and repair steps for raw sales rows.

The steps run in a fixed order, and the order changes results: rows are
deduplicated on the raw id text before ids are normalised, nulls are
counted before numbers are parsed, and prices are repaired before items are
imputed from complete rows.  ``tillroll.plans.pipelines.clean_sales`` chains
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import text
from tillroll.operators.keys import line_words, with_words
from tillroll.schema import LINE_NO, NORMALIZED_COLUMNS, NUMERIC_COLUMNS, RAW_TEXT_COLUMNS


def dedup_first(df: DataFrame, keys: list[str] | None = None, order: str = LINE_NO) -> DataFrame:
    """Keep the first row (smallest ``order``) for each value of ``keys``.

    Keys compare as exact values; all rows with a null key form one group.
    ``order`` must be a unique whole number, like a line number.  The smallest
    ``order`` per key is found with a hash aggregate over just the key and order
    columns, combined on the map side (a key holding a large share of the rows costs
    one row per input partition).  These numbers are written to the shared scratch
    folder as one bit each, 64 neighbours to a word, so that whole rows needn't be
    shuffled to look theirs up.
    """
    keys = keys or ["transaction_id"]
    firsts = df.groupBy(*keys).agg(F.min(order).alias("_first"))
    return with_words(df, line_words(firsts, "_first"), order).where("getbit(bits, bit) = 1").select(*df.columns)


def fill_default(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls in the named columns by fixed values."""
    return df.fillna(values)


def drop_sparse_rows(df: DataFrame, cols: list[str] | None = None, max_nulls: int = 2) -> DataFrame:
    """Keep rows with at most ``max_nulls`` nulls among ``cols``."""
    cols = cols or RAW_TEXT_COLUMNS
    return df.filter(text.null_count(cols) <= max_nulls)


def _replace(df: DataFrame, replacements: dict[str, F.Column]) -> DataFrame:
    """Replace columns in place, keeping the column order."""
    return df.select(*[replacements[c].alias(c) if c in replacements else F.col(c)
                       for c in df.columns])


def coerce_numeric(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Parse text columns as doubles; unparseable text becomes null."""
    cols = cols or NUMERIC_COLUMNS
    return _replace(df, {c: text.parse_decimal_number(F.col(c)) for c in cols})


def parse_date(df: DataFrame, col: str = "transaction_date", fmt: str = "yyyy-MM-dd",
               strict: bool = False) -> DataFrame:
    """Parse a text date; invalid text becomes null, or fails the job when strict."""
    if strict:
        parsed = F.to_date(text.strip_whitespace(F.col(col)), fmt)
    else:
        parsed = text.parse_iso_date(F.col(col), fmt)
    return _replace(df, {col: parsed})


def normalize_text(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Lower-case and strip outer white space of text columns."""
    cols = cols or NORMALIZED_COLUMNS
    return _replace(df, {c: text.normalize_text(F.col(c)) for c in cols})


def flag_total_correct(df: DataFrame, price: str = "price_per_unit", qty: str = "quantity",
                       total: str = "total_spent", flag: str = "total_is_correct") -> DataFrame:
    """Add ``flag``: price times quantity equals total exactly; a null operand gives false."""
    check = F.coalesce(F.col(price) * F.col(qty) == F.col(total), F.lit(False))
    return df.withColumn(flag, check)


def count_invalid_totals(df: DataFrame, flag: str = "total_is_correct") -> DataFrame:
    """One row: the number of rows whose total check failed."""
    return df.agg(F.count_if(~F.col(flag)).cast("long").alias("n_invalid"))


def repair_unit_price(df: DataFrame, price: str = "price_per_unit", qty: str = "quantity",
                      total: str = "total_spent", flag: str = "total_is_correct") -> DataFrame:
    """Where the total check failed, set price to total / quantity (null on a zero
    or missing quantity or a missing total).  The flag is not recomputed."""
    q, t = F.col(qty), F.col(total)
    derived = F.when(q != 0, t / q)
    return _replace(df, {price: F.when(F.col(flag), F.col(price)).otherwise(derived)})


def complete_rows(df: DataFrame, order: str = LINE_NO) -> DataFrame:
    """Rows without a null in any data column."""
    data_cols = [c for c in df.columns if c != order]
    return df.filter(~text.any_null(data_cols))


def impute_item(df: DataFrame, target: str = "item",
                match_on: list[str] | None = None, order: str = LINE_NO) -> DataFrame:
    """Fill a null ``target`` from the first complete row with equal ``match_on``.

    The first line of each match key comes from a hash aggregate, and only those
    lines are looked up for their value, so no complete row is sorted.  Only rows
    that miss the target are joined to the donors, with plain equality so that
    null keys never match.  The donor table has one row per distinct key;
    adaptive execution broadcasts it when its measured size is small and
    otherwise keeps a shuffle join with skew splitting.
    """
    match_on = match_on or ["category", "price_per_unit"]
    complete = complete_rows(df, order)
    first_lines = complete.groupBy(*match_on).agg(F.min(order).alias(order))
    # Lines that share their number leave one donor.
    donors = (complete.join(first_lines, [*match_on, order])
              .groupBy(*match_on).agg(F.min(target).alias("_donor_value")))
    missing = df.filter(F.col(target).isNull())
    present = df.filter(F.col(target).isNotNull())
    filled = (missing.join(donors, on=match_on, how="left")
              .withColumn(target, F.col("_donor_value"))
              .select(*df.columns))
    return present.unionByName(filled)


def coerce_boolean(df: DataFrame, col: str = "discount_applied") -> DataFrame:
    """Turn yes/no text into a boolean; unknown text becomes null."""
    return _replace(df, {col: text.parse_flag(F.col(col))})
