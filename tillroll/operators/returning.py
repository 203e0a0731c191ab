"""How likely each customer is to come back within 30 days.

Time is cut into periods of 30 days, counted back from the last visit of all.  A
logistic regression learns from earlier periods which customers visited in the next
one: from how often, how recently and for how long they had come by then.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.keys import stage

PERIOD_DAYS = 30

# Periods, before the one to predict, whose outcomes the model learns from.
LEARNED_PERIODS = 6

FEATURES = ["share_log_odds", "log_periods", "log_idle", "in_last", "in_last_but_one"]


def _histories(customers: DataFrame, outcome: F.Column) -> DataFrame:
    """What was known of each customer before the period ``outcome`` (0 is the last one,
    -1 the one to come), and whether a visit followed; customers who hadn't come yet are
    left out."""
    known = customers.withColumn("outcome", outcome) \
        .withColumn("known", F.filter("periods", lambda p: p > F.col("outcome"))).where("size(known) > 0")
    newest = F.col("outcome") + 1
    n, hits = F.array_max("known") - newest + 1, F.size("known")
    return known.select(
        "cust_id", F.array_contains("periods", F.col("outcome")).cast("double").alias("returned"),
        F.log((hits + 0.5) / (n - hits + 0.5)).alias("share_log_odds"), F.log(n.cast("double")).alias("log_periods"),
        F.log1p((F.array_min("known") - newest).cast("double")).alias("log_idle"),
        F.array_contains("known", newest).cast("double").alias("in_last"),
        F.array_contains("known", newest + 1).cast("double").alias("in_last_but_one"),
        ((hits + 1) / (n + 2)).alias("plain_share"))


def _estimates(customers: DataFrame, outcome: int, name: str, scratch: str) -> DataFrame:
    """The probability of a visit in period ``outcome``, learned from the periods before."""
    earlier = F.explode(F.sequence(F.lit(outcome + 1), F.lit(outcome + LEARNED_PERIODS)))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learned, asked = _histories(customers, earlier), _histories(customers, F.lit(outcome))
    if learned.isEmpty():
        # Nobody has come for longer than one period.
        return asked.select("cust_id", F.col("plain_share").alias(name))
    model = LogisticRegression(labelCol="returned", family="binomial", regParam=0.001).fit(vectors.transform(learned))
    # A fitted model holds its session, which can't be sent to tasks once anything was
    # observed in it (``DataFrame.observe``); a loaded one doesn't.
    model.save(f"{scratch}/model-{name}")
    model = LogisticRegressionModel.load(f"{scratch}/model-{name}")
    return model.transform(vectors.transform(asked)).select("cust_id", vector_to_array("probability")[1].alias(name))


def return_probability(facts: DataFrame, scratch: str) -> DataFrame:
    """Per customer, the probability of a visit in the 30 days after the last visit of all
    (``p_next``), and what the same method would have said 30 days before (``p_test``)
    beside what came true (``returned``).

    ``p_test`` is learned from nothing later than its own day.  It and ``returned`` are
    null for customers who came after it for the first time.  Facts without a customer or
    a date are left out.
    """
    dated = facts.where("cust_id is not null and trans_date is not null")
    last = dated.agg(F.max("trans_date")).first()[0]
    period = F.floor(F.datediff(F.lit(last).cast("date"), "trans_date") / PERIOD_DAYS).cast("int")
    # A customer has one entry per period, however many facts.
    customers = stage(dated.groupBy("cust_id").agg(F.collect_set(period).alias("periods")), f"{scratch}/customers")
    tested = _estimates(customers, 0, "p_test", scratch).join(
        _histories(customers, F.lit(0)).select("cust_id", (F.col("returned") == 1).alias("returned")), "cust_id")
    return _estimates(customers, -1, "p_next", scratch).join(tested, "cust_id", "left") \
        .select("cust_id", "returned", "p_test", "p_next")
