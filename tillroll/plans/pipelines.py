"""End-to-end pipelines: cleaning, the in-memory star schema, reports, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import with_calendar
from tillroll.operators import baskets, cleaning, reports, warehouse
from tillroll.operators.document import SECTIONS, report_document, save_document
from tillroll.operators.keys import stage
from tillroll.schema import DIM_CUSTOMERS, DIM_DATES, DIM_LOCATIONS, DIM_PRODUCTS, LINE_NO
from tillroll.session import run_together, scratch_path
from tillroll.sources.warehouse import StarSchema


def dedup_step(raw: DataFrame) -> DataFrame:
    return cleaning.dedup_first(raw, ["transaction_id"], LINE_NO)


def sparse_step(raw: DataFrame) -> DataFrame:
    filled = cleaning.fill_default(dedup_step(raw), {"discount_applied": "False"})
    return cleaning.drop_sparse_rows(filled)


def numeric_step(raw: DataFrame) -> DataFrame:
    return cleaning.coerce_numeric(sparse_step(raw))


def date_step(raw: DataFrame) -> DataFrame:
    return cleaning.parse_date(numeric_step(raw), "transaction_date")


def normalize_step(raw: DataFrame) -> DataFrame:
    return cleaning.normalize_text(date_step(raw))


def flag_step(raw: DataFrame) -> DataFrame:
    return cleaning.flag_total_correct(normalize_step(raw))


def repair_step(raw: DataFrame) -> DataFrame:
    return cleaning.repair_unit_price(flag_step(raw))


def impute_step(raw: DataFrame) -> DataFrame:
    # Imputation reads the repaired rows several times.
    repaired = stage(repair_step(raw), scratch_path(raw.sparkSession, "repaired"))
    return cleaning.impute_item(repaired, "item", ["category", "price_per_unit"], LINE_NO)


def discount_step(raw: DataFrame) -> DataFrame:
    return cleaning.coerce_boolean(impute_step(raw), "discount_applied")


CLEAN_COLUMNS = [
    "line_no", "transaction_id", "customer_id", "category", "item", "price_per_unit",
    "quantity", "total_spent", "payment_method", "location", "transaction_date",
    "discount_applied", "total_is_correct", "month_name", "fy", "qtr", "is_weekend",
]


def clean_sales(raw: DataFrame, scratch: str | None = None) -> DataFrame:
    """All cleaning steps in order, then the calendar columns of the sale date.

    Deduplicate on the raw id, fill a missing discount with 'False', drop
    rows with three or more nulls, parse numbers and dates, normalise text,
    flag and repair prices, impute items from the first complete row with
    the same category and price, parse the discount flag.

    Imputation reads the repaired rows twice (for the donors and for the
    rows to fill).  With ``scratch`` (a shared folder) the repaired rows are
    written there once, so the deduplication shuffle runs once instead of
    once per reader.
    """
    repaired = repair_step(raw)
    if scratch:
        repaired = stage(repaired, f"{scratch}/repaired")
    imputed = cleaning.impute_item(repaired, "item", ["category", "price_per_unit"], LINE_NO)
    finished = cleaning.coerce_boolean(imputed, "discount_applied")
    return with_calendar(finished, "transaction_date").select(*CLEAN_COLUMNS)


def build_star(clean: DataFrame, scratch: str) -> tuple[StarSchema, DataFrame]:
    """The five star-schema tables and the rejected rows, built in memory.

    The cleaned rows are written once to ``scratch`` (a shared folder) with
    their reject reason, so the dimension, key and fact steps read that copy
    instead of re-running the cleaning shuffles.  The dimensions are built from
    their distinct members, which one scan of the loadable rows finds.
    The small product, location and date dimensions are staged too, so their
    ids are computed once and their size checks read a small file.
    """
    reason = F.col(warehouse.REJECT_REASON)
    flagged = stage(warehouse.with_reject_reason(clean), f"{scratch}/cleaned")
    accepted = flagged.filter(reason.isNull()).drop(warehouse.REJECT_REASON)
    rejects = flagged.filter(reason.isNotNull())
    members = warehouse.dimension_members(accepted)
    dims = run_together({
        "products": lambda: stage(warehouse.dim_products(members[DIM_PRODUCTS]), f"{scratch}/products"),
        "locations": lambda: stage(warehouse.dim_locations(members[DIM_LOCATIONS]), f"{scratch}/locations"),
        "dates": lambda: stage(warehouse.dim_dates(members[DIM_DATES]), f"{scratch}/dates"),
    })
    star = StarSchema(
        facts=warehouse.build_facts(accepted, dims["products"], dims["locations"]),
        customers=warehouse.dim_customers(members[DIM_CUSTOMERS]),
        dates=dims["dates"],
        products=dims["products"],
        locations=dims["locations"],
    )
    return star, rejects


REPORT_TITLES = [title for title, *_ in SECTIONS]


def item_count_by_month(wh: StarSchema) -> DataFrame:
    """Each month's top item on its first sale day, beside the month's daily item lists."""
    lists = reports.monthly_item_lists(baskets.daily_baskets(wh))
    return reports.monthly_top_item(wh).join(lists, "month_name")


def sales_report_frames(wh: StarSchema) -> dict[str, DataFrame]:
    """The eight titled reports, each a lazy DataFrame."""
    frames = [
        baskets.top_pairs(baskets.pair_counts(wh), 3),
        item_count_by_month(wh),
        reports.baskets_by_location_quarter(wh),
        reports.sales_by_fy_month(wh),
        reports.sales_by_fy(wh),
        reports.baskets_by_month_customer(wh),
        reports.trading_days_by_quarter(wh),
        reports.top_customers(reports.customer_totals(wh), 10),
    ]
    return dict(zip(REPORT_TITLES, frames))


def save_sales_reports(spark, wh: StarSchema, out_dir: str) -> DataFrame:
    """Save the eight reports under ``out_dir``, replacing earlier output; returns
    the manifest of titles and saved row counts."""
    from tillroll.sources.export import save_titled

    return save_titled(spark, sales_report_frames(wh), out_dir)


def save_report_document(wh: StarSchema, path: str) -> DataFrame:
    """Save the eight reports as one document at ``path``; the months' item lists, which
    grow with the data, are left out."""
    frames = sales_report_frames(wh)
    frames["Top Pairings"] = baskets.pair_counts(wh).where("pair_count > 2")
    frames["Item Count by Month"] = reports.monthly_top_item(wh)
    return save_document(report_document(frames), path)


def save_profile(spark, raw: DataFrame, out_dir: str, run_at: str | None = None) -> DataFrame:
    """Profile raw rows and save the first rows, the value lists and the column
    profile, all stamped with one run time; returns the saved column profile."""
    import datetime

    from tillroll.operators import profiling
    from tillroll.sources.export import save_titled

    from tillroll.sources.export import folder_name

    profile = profiling.profile_sections(raw)
    stamp = run_at or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    save_titled(spark, {"head_rows": profiling.head_rows(raw, 5),
                        "profile_values": profiling.profile_values(raw),
                        "profile": profile}, out_dir, stamp)
    saved = f"{out_dir.rstrip('/')}/{folder_name('profile')}.parquet"
    return spark.read.schema(profile.schema).parquet(saved)
