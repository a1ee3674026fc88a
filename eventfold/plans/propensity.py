"""Predicting which open to-do items get completed within 14 days of being added.

Training uses items added at least 14 days before the cutoff C, whose
outcome is known from actions before C.  Scored items are those added in the
14 days before C and still open at C, so each training item is also taken at
every whole-day age at which it was still open: the model learns the chance of
completion given that an item has stayed open that long.  Features use only
actions logged before C: the owner's earlier completion rate (leaving the item
itself out), the item's age, its hour of day and hashed words of its text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.functions.time import utc_hour
from eventfold.operators import replay as rp
from eventfold.plans.replay import replay_inputs
from eventfold.sources import store

CUTOFF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
HORIZON_DAYS = 14
PRIOR_RATE, PRIOR_WEIGHT = 0.5, 5.0
DAY_US = 86_400_000_000


def _features(df: DataFrame) -> DataFrame:
    return df.select(
        "*", F.coalesce(F.col("text"), F.lit("")).alias("words_text"),
        utc_hour("born_at").cast("double").alias("hour"),
        F.log1p(F.length(F.coalesce(F.col("text"), F.lit("")))).cast("double").alias("log_len"))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="words_text", outputCol="words", pattern=r"\W+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="word_hash", numFeatures=1 << 12),
        VectorAssembler(inputCols=["owner_rate", "age_days", "hour", "log_len", "word_hash"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def training_and_scoring(items: DataFrame, cutoff: dt.datetime = CUTOFF,
                         horizon_days: int = HORIZON_DAYS) -> tuple[DataFrame, DataFrame]:
    """Training examples (one per item and open age) and the open items to score at ``cutoff``."""
    c = F.lit(cutoff).cast("timestamp")
    horizon = F.make_dt_interval(days=F.lit(horizon_days))
    label = (F.col("done_at").isNotNull() & (F.col("done_at") <= F.col("born_at") + horizon)).cast("double")
    train_items = items.filter(F.col("born_at") < c - horizon).withColumn("label", label)
    owners = train_items.groupBy("owner_id").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("k"))
    train = train_items.join(owners, "owner_id").withColumn(
        "owner_rate", (F.col("k") - F.col("label") + PRIOR_RATE * PRIOR_WEIGHT) / (F.col("n") - 1 + PRIOR_WEIGHT))
    at_age = F.col("born_at") + F.make_dt_interval(days=F.col("age"))
    open_at_age = ((F.col("done_at").isNull() | (F.col("done_at") > at_age))
                   & (F.col("dead_at").isNull() | (F.col("dead_at") > at_age)))
    examples = (train.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))))
                .filter(open_at_age).withColumn("age_days", F.col("age").cast("double")))
    open_at_c = ((F.col("done_at").isNull() | (F.col("done_at") >= c))
                 & (F.col("dead_at").isNull() | (F.col("dead_at") >= c)))
    scoring = (items.filter((F.col("born_at") >= c - horizon) & (F.col("born_at") < c) & open_at_c)
               .join(owners, "owner_id", "left")
               .withColumn("owner_rate", (F.coalesce(F.col("k"), F.lit(0.0)) + PRIOR_RATE * PRIOR_WEIGHT)
                           / (F.coalesce(F.col("n"), F.lit(0)) + PRIOR_WEIGHT))
               .withColumn("age_days", ((F.unix_micros(c) - F.unix_micros("born_at")) / DAY_US).cast("double")))
    return _features(examples), _features(scoring)


def completion_propensity(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Probability that each item open at the cutoff is completed within 14 days of its add.

    Writes the fitted model and the scored items under ``out``.
    """
    out = out or store.run_folder(spark, "completion_propensity")
    actions, lifecycle = replay_inputs(spark, folder, keep=True)
    items = rp.lifecycle_columns(lifecycle).join(
        lifecycle.select("entity", "text"), "entity")
    train, scoring = training_and_scoring(items)
    model = _pipeline().fit(store.cut_lineage(train))
    model.write().overwrite().save(f"{out}/model")
    scored = model.transform(scoring).select(
        "entity", "owner_id", vector_to_array("probability")[1].cast("double").alias("p"))
    store.write_table(scored, f"{out}/scored")
    return store.read_table(spark, f"{out}/scored")
