"""Weekly unit sales of every item, forecast by smoothing and proved on past weeks.

A forecast is a weighted average of the item's last year, older weeks counting less.
How much less is chosen for all items together: the fading under which forecasts made
from earlier weeks came closest to the weeks that followed.  No week takes part in
its own forecast or in the choice for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.keys import stage
from tillroll.sources.warehouse import StarSchema

HISTORY_WEEKS = 52
AHEAD_WEEKS = 4

# How much each week loses to the next; none is the plain average.
FADINGS = (0.0, 0.02, 0.05, 0.1, 0.2, 0.35)

# Earlier forecasts that the choice of a fading rests on.
TRIALS = 3


def weekly_units(wh: StarSchema) -> DataFrame:
    """``item``, ``week``, ``units`` and ``last`` (the last sale date): weeks are counted back
    from 0, the seven days that end with the last sale; weeks without sales have no row."""
    names = wh.products.where("prod_name is not null").groupBy(F.col("id").alias("prod_id")) \
        .agg(F.min("prod_name").alias("item"))
    sales = wh.facts.where("trans_date is not null").join(names, "prod_id").groupBy("item", "trans_date") \
        .agg(F.sum("quantity").cast("long").alias("units"))
    last = F.lit(sales.agg(F.max("trans_date")).first()[0]).cast("date")
    week = -F.floor(F.datediff(last, "trans_date") / 7).cast("int")
    return sales.groupBy("item", week.alias("week")).agg(F.sum("units").alias("units"), F.first(last).alias("last"))


def _smoothed(origin: int, fading: float) -> Column:
    """An item's forecast from the weeks up to ``origin``."""
    age = F.lit(origin) - F.col("week")
    weight = F.pow(F.lit(1 - fading), age)
    used = age.between(0, HISTORY_WEEKS - 1)
    return F.coalesce(F.sum(F.when(used, weight * F.col("units"))), F.lit(0.0)) / sum(
        (1 - fading) ** k for k in range(HISTORY_WEEKS))


def _best_fading(weekly: DataFrame, origin: int) -> float:
    """The fading that served best for forecasts whose weeks had passed by ``origin``."""
    origins = [origin - AHEAD_WEEKS * trial for trial in range(1, TRIALS + 1)]
    columns = {}
    for o in origins:
        for week in range(o + 1, o + AHEAD_WEEKS + 1):
            columns[f"actual_{-week}"] = F.coalesce(F.sum(F.when(F.col("week") == week, F.col("units"))), F.lit(0))
        for i, fading in enumerate(FADINGS):
            columns[f"forecast_{-o}_{i}"] = _smoothed(o, fading)
    items = weekly.where(F.col("week") <= origin).groupBy("item").agg(*[c.alias(name) for name, c in columns.items()])
    errors = items.agg(*[F.sum(sum(F.pow(F.col(f"forecast_{-o}_{i}") - F.col(f"actual_{-week}"), F.lit(2))
                                   for o in origins for week in range(o + 1, o + AHEAD_WEEKS + 1)))
                         for i in range(len(FADINGS))]).first()
    return min(zip((e or 0.0 for e in errors), FADINGS))[1]


def demand_forecast(wh: StarSchema, scratch: str) -> DataFrame:
    """A row per item and week from -3 to 4: ``week_start``, ``actual`` units (null for
    weeks ahead) and ``forecast``.

    Weeks -3 to 0 are forecast from the weeks before them, as a test; weeks 1 to 4 from
    all.  Facts without an item name or a date are left out; an item without sales in
    the year before is forecast at 0.
    """
    weekly = stage(weekly_units(wh), f"{scratch}/weekly_units")
    tested, ahead = (_smoothed(origin, _best_fading(weekly, origin)) for origin in (-AHEAD_WEEKS, 0))
    weeks = range(1 - AHEAD_WEEKS, AHEAD_WEEKS + 1)
    actual = [F.coalesce(F.sum(F.when(F.col("week") == w, F.col("units"))), F.lit(0)) if w <= 0 else F.lit(None).cast("long")
              for w in weeks]
    items = weekly.groupBy("item").agg(F.max("last").alias("last"), tested.alias("tested"), ahead.alias("ahead"),
                                       F.array(*actual).alias("actual"))
    rows = items.select("item", "last", "tested", "ahead", F.posexplode("actual").alias("place", "actual"))
    week = F.col("place") + weeks[0]
    return rows.select("item", week.cast("int").alias("week"), F.date_add("last", 7 * week - 6).alias("week_start"), "actual",
                       F.when(week <= 0, F.col("tested")).otherwise(F.col("ahead")).alias("forecast"))
