"""The completion model ranks open items better than chance on held-out outcomes."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from eventfold.plans.propensity import completion_propensity
from eventfold.plans.replay import item_lifecycle


def test_propensity_scores_open_items(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = completion_propensity(spark, folder)
    assert scored.filter((F.col("p") < 0) | (F.col("p") > 1) | F.col("p").isNull()).count() == 0
    outcome = (F.col("done_at").isNotNull()
               & (F.col("done_at") <= F.col("born_at") + F.expr("INTERVAL 14 DAYS"))).cast("double")
    labels = item_lifecycle(spark, folder).select("entity", outcome.alias("label"))
    joined = scored.join(labels, "entity")
    assert joined.count() == scored.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(joined)
    assert auc >= 0.65
