"""Strict reading, and reports over empty logs and repeated texts."""

import tempfile

import pytest

from eventfold.operators.decode import classify_actions
from eventfold.operators.records import require_valid
from eventfold.plans import reports
from eventfold.sources.tables import SCHEMAS


def test_strict_reading_names_log_and_payload(spark):
    raw = spark.createDataFrame([(1, '{"type":"COMPLETE_ALL"}'), (2, "{broken")], "seq long, payload string")
    good = require_valid(classify_actions(raw.filter("seq = 1")), "action_log")
    assert [r.type for r in good.collect()] == ["COMPLETE_ALL"]
    with pytest.raises(Exception, match="action_log: bad_json: {broken"):
        require_valid(classify_actions(raw), "action_log").collect()


def test_empty_logs_have_a_redelivery_row(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("action_log", "tx_log", "fact_log", "entity_log"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    rows = [tuple(r) for r in reports.redelivery_report(spark, folder).collect()]
    assert sorted(r[0] for r in rows) == ["entity_log", "fact_log", "tx_log"]
    assert {r[1:] for r in rows} == {(None, 0, 0, 0, 0)}


def test_frequent_texts_take_one_pass(spark, data_dir):
    job = reports.approx_top_item_texts(spark, f"{data_dir}/sf0.001")
    plan = job._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
