"""Logs are parsed where they are read; days, ids and numbers do not depend on how they are written."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from eventfold.functions.json import fits_type, json_text, parse_strict
from eventfold.operators.replay import referenced_seq
from eventfold.plans import replay, reports
from eventfold.plans.common import valid_actions, valid_transactions
from eventfold.plans.transactions import state_as_of



def test_no_payload_is_shuffled(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for df in (reports.daily_active_owners(spark, folder), valid_actions(spark, folder, ["seq", "owner_id"])):
        plan = df._jdf.queryExecution().executedPlan()
        text = plan.toString()
        assert "Exchange" in text and "RepartitionByExpression" not in text and "REPARTITION" not in text
    assert "Exchange" not in valid_transactions(spark, folder, ["seq", "facts"], keep_copies=True)._jdf.queryExecution().executedPlan().toString()
    # Only the fold itself shuffles.
    assert state_as_of(spark, folder, 100)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 2


def test_item_ids_reach_the_largest_position(spark):
    ids = {"e-9223372036854775807": 2**63 - 1, "e-1000000000000000005": 10**18 + 5, "e-9223372036854775808": None, "e-01": None, "e-0": 0, "x": None}
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", referenced_seq(F.col("id")).alias("seq")).collect()
    assert {r.id: r.seq for r in rows} == ids


@pytest.mark.parametrize("texts, canonical, is_int", [
    (["100", "1e2", "100.0", "1.0E+2"], "100", True), (["3.0", "3"], "3", True), (["2.5", "25e-1"], "2.5", False), (["-0.0", "0"], "0", True),
    (["1e30"], None, False), (['"3"'], '"3"', False)])
def test_equal_numbers_have_one_text(spark, texts, canonical, is_int):
    v = parse_strict(F.col("t"))
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(json_text(v).alias("text"), fits_type(F.col("t"), F.lit("int")).alias("fits")).collect()
    assert canonical is None or {r.text for r in rows} == {canonical}
    assert {r.fits for r in rows} == {is_int}


def test_days_are_utc_in_any_session(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    jobs = [reports.late_arrivals, reports.owner_activity_daily, reports.daily_active_owners, reports.owner_retention_weekly,
            replay.daily_live_item_counts, replay.completion_rate_daily]
    found = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found.append([sorted(map(str, job(spark, folder).collect())) for job in jobs])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]


def test_workers_need_no_installed_package(tmp_path, data_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = f"""
import sys; sys.path.insert(0, {root!r})
from eventfold.session import build_session
from eventfold.plans.reports import top_item_texts
spark = build_session("local[2]", 2)
assert top_item_texts(spark, {data_dir + '/sf0.001'!r}).count() > 0
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, check=True, timeout=300)
