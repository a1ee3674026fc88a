"""Plans do no needless work: stages 1 and 2 are projections, filters reach the scan, each text is parsed once."""

from pyspark.sql import functions as F

from eventfold.operators.assemble import group_status, released_facts
from eventfold.operators.decode import classify_actions, classify_transactions
from eventfold.operators.derive import derive_transactions
from eventfold.operators.gather import gather_entities
from eventfold.operators.state import fold_state


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stages_add_no_exchange_or_python(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    actions = classify_actions(spark.read.parquet(f"{folder}/action_log.parquet")).filter(F.col("reason").isNull())
    stage1 = derive_transactions(actions)
    txs = classify_transactions(spark.read.parquet(f"{folder}/tx_log.parquet")).filter(F.col("reason").isNull())
    stage2 = gather_entities(txs.select("seq", "facts"))
    both = gather_entities(stage1.drop("tx_id"))
    for df in (stage1, stage2, both):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_state_as_of_pushes_its_filter_to_the_scan(spark, data_dir):
    from eventfold.plans.transactions import state_as_of
    plan = _plan(state_as_of(spark, f"{data_dir}/sf0.001", as_of=100))
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    assert scans and all("LessThanOrEqual(seq,100)" in line for line in scans)


def test_released_facts_are_parsed_once(spark):
    # A made-up transaction.  The fold reads four fields of each fact and filters on one of them.
    fact = '{"@type":"value-assertion","entity":"e-1","attribute":{"name":"text"},"value":"made up"}'
    released = spark.createDataFrame([(7, [fact])], "released_seq long, facts array<string>")
    state = fold_state(released_facts(released))
    assert state.collect() == [("e-1", {"text": '"made up"'}, 7)]
    plan = state._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(") == 1


def test_loose_facts_are_dealt_once_for_each_grouping(spark):
    # Made-up facts: a redelivered one, two texts at one place, and one without a text.
    fact = '{"@type":"entity-retraction","entity":"e-%s"}'
    rows = [(1, "copy", 0, fact % 1), (2, "copy", 0, fact % 1), (3, "two", 0, fact % 1), (4, "two", 0, fact % 2), (5, "none", 0, None)]
    records = spark.createDataFrame([(*row, 1, 7) for row in rows], "seq long, tx_key string, pos int, fact string, fact_count int, owner_id long")
    status = group_status(records.withColumn("logged_at", F.lit(None).cast("timestamp")))
    assert dict(status.select("tx_key", "reason").collect()) == {"copy": None, "two": "conflicting_fact", "none": "bad_fact"}
    assert _plan(status).count("Exchange hashpartitioning") == 2
