"""Operational reports over the logs: activity, clocks, redelivery, skew, texts, fact quality."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfold.functions.json import fits_type
from eventfold.functions.text import normalize_text
from eventfold.functions.time import utc_day, utc_week
from eventfold.operators.decode import ENTITY_RETRACTION, VALUE_ASSERTION
from eventfold.operators.records import distinct_records
from eventfold.operators.scan import blocked_scan, time_block
from eventfold.plans.common import valid_actions, valid_transactions
from eventfold.plans.transactions import fact_table
from eventfold.sources import tables

ACTION_COUNTS = {"ADD_TODO": "adds", "DELETE_TODO": "deletes", "EDIT_TODO": "edits",
                 "COMPLETE_TODO": "completes", "COMPLETE_ALL": "complete_alls", "CLEAR_COMPLETED": "clears"}


def hot_owners(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Owners holding at least ``min_share`` of all records, valid or not."""
    records = distinct_records(tables.action_log(spark, folder).select("seq", "owner_id", "log_partition"))
    total = records.agg(F.count(F.lit(1))).scalar()
    per_owner = records.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("log_partition").alias("partitions"))
    return (per_owner.filter(F.col("records") >= F.lit(min_share) * total)
            .select("owner_id", "records", (F.col("records") / total).cast("double").alias("share"),
                    "partitions"))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and partition: records, missing clocks, late and ahead records, largest lag."""
    records = distinct_records(tables.action_log(spark, folder).select(
        "seq", "log_partition", "sent_at", "logged_at"))
    lag_us = F.unix_micros("logged_at") - F.unix_micros("sent_at")
    return (records.groupBy(utc_day("logged_at").alias("day"), "log_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("sent_at").isNull(), 1)).alias("no_clock"),
        F.count(F.when(lag_us > 3_600_000_000, 1)).alias("late"),
        F.count(F.when(F.col("sent_at") > F.col("logged_at"), 1)).alias("ahead"),
        F.floor(F.max(lag_us) / F.lit(1_000_000)).cast("long").alias("max_lag_s")))


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per log (and action-log partition): stored rows, distinct records, redelivered records.

    A log without partitions gives one row, even if it is empty.
    """
    def summary(name: str, *partition: str) -> DataFrame:
        per_seq = tables.read_log(spark, folder, name).groupBy("seq", *partition).agg(F.count(F.lit(1)).alias("n"))
        totals = per_seq.groupBy(*partition).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("n") > 1, 1)).alias("redelivered"))
        label = F.col(partition[0]) if partition else F.lit(None)
        return totals.select(F.lit(name).alias("log"), label.cast("int").alias("log_partition"), "rows", "records",
                             "redelivered", (F.col("rows") - F.col("records")).alias("extra"))

    out = summary("action_log", "log_partition")
    for name in ("tx_log", "fact_log", "entity_log"):
        out = out.unionByName(summary(name))
    return out


def owner_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per owner and UTC day, valid actions by type."""
    actions = valid_actions(spark, folder, ["seq", "owner_id", "type", "logged_at"])
    counts = [F.count(F.when(F.col("type") == tag, 1)).alias(name) for tag, name in ACTION_COUNTS.items()]
    return (actions.groupBy("owner_id", utc_day("logged_at").alias("day")).agg(*counts)
            .withColumn("total", sum(F.col(name) for name in ACTION_COUNTS.values())))


def daily_active_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct owners with a valid action, and valid actions, per UTC day."""
    actions = valid_actions(spark, folder, ["seq", "owner_id", "logged_at"])
    return actions.groupBy(utc_day("logged_at").alias("day")).agg(
        F.count_distinct("owner_id").alias("owners"), F.count(F.lit(1)).alias("actions"))


def approx_daily_active_owners(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Like daily_active_owners, with HyperLogLog++ owner counts (relative error ~``rsd``)."""
    actions = valid_actions(spark, folder, ["seq", "owner_id", "logged_at"])
    return actions.groupBy(utc_day("logged_at").alias("day")).agg(
        F.approx_count_distinct("owner_id", rsd).cast("double").alias("owners"),
        F.count(F.lit(1)).alias("actions"))


def approx_distinct_entities_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct entities touched per UTC day of the transaction log, exact fact counts."""
    facts = fact_table(spark, folder, extra=["logged_at"])
    return facts.groupBy(utc_day("logged_at").alias("day")).agg(
        F.approx_count_distinct("entity", rsd).cast("double").alias("entities"),
        F.count(F.lit(1)).alias("facts"))


def owner_retention_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cohorts by first active week; active cohort owners in each later week."""
    actions = valid_actions(spark, folder, ["seq", "owner_id", "logged_at"])
    weeks = actions.select("owner_id", utc_week("logged_at").alias("week")).distinct()
    cohorts = weeks.groupBy("owner_id").agg(F.min("week").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = (F.datediff("week", "cohort") / 7).cast("int")
    active = (weeks.join(cohorts, "owner_id")
              .groupBy("cohort", offset.alias("week_offset"))
              .agg(F.count(F.lit(1)).alias("active")))
    return active.join(sizes, "cohort").select("cohort", "week_offset", "cohort_size", "active")


def owner_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30,
                   block_seconds: int = 3600) -> DataFrame:
    """Each owner's valid actions cut into sessions at gaps over ``gap_minutes``.

    The previous action per owner comes from a blocked scan over hourly
    blocks of time, so an owner with a huge share of the log is spread over
    many tasks (one per hour of activity) and the carried summary has one row
    per owner and hour; session numbers are a blocked running count of
    session starts.
    """
    actions = valid_actions(spark, folder, ["seq", "owner_id", "logged_at"])
    order = ["logged_at", "seq"]
    prev = blocked_scan(actions, ["owner_id"], order, time_block("logged_at", block_seconds),
                        {"prev": ("max", F.struct(F.col("logged_at"), F.col("seq")))}, inclusive=False)
    gap = F.unix_micros("logged_at") - F.unix_micros(F.col("prev")["logged_at"])
    starts = prev.withColumn("start", F.when(F.col("prev").isNull() | (gap > gap_minutes * 60_000_000), 1)
                             .otherwise(0)).drop("prev")
    numbered = blocked_scan(starts, ["owner_id"], order, time_block("logged_at", block_seconds),
                            {"session": ("sum", F.col("start"))})
    return (numbered.groupBy("owner_id", "session").agg(
        F.min("logged_at").alias("session_start"),
        (F.max("logged_at") + F.make_dt_interval(mins=F.lit(gap_minutes))).alias("session_end"),
        F.count(F.lit(1)).alias("actions"))
        .select("owner_id", "session_start", "session_end", "actions"))


def _normalized_adds(spark: SparkSession, folder: str) -> DataFrame:
    adds = valid_actions(spark, folder, ["seq", "owner_id", "type", "text"]).filter(F.col("type") == "ADD_TODO")
    return (adds.select("owner_id", normalize_text(F.col("text")).alias("norm_text"))
            .filter(F.col("norm_text").isNotNull()))


def top_item_texts(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The ``top`` most common normalized add texts, ties broken by text."""
    counted = _normalized_adds(spark, folder).groupBy("norm_text").agg(
        F.count(F.lit(1)).alias("adds"), F.count_distinct("owner_id").alias("owners"))
    # Top-k: each task keeps its best rows and one task merges at most top x tasks rows.
    ranked = counted.orderBy(F.col("adds").desc(), F.col("norm_text").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("adds").desc(), F.col("norm_text").asc()))
    return ranked.select(rank.cast("int").alias("rank"), "norm_text", "adds", "owners")


def approx_top_item_texts(spark: SparkSession, folder: str, support: float = 0.005,
                          floor: float = 0.0025) -> DataFrame:
    """Heavy-hitter texts, counted in one pass: every one with ``support`` of all adds, none below ``floor``.

    A frequent-items sketch counts texts to within 3.5 / ``counters`` of all
    adds, whatever the number of distinct texts; the gap between the two
    shares decides how many counters that takes.
    """
    counters = math.ceil(8 / (support - floor))
    found = _normalized_adds(spark, folder).agg(
        F.expr(f"approx_top_k(norm_text, {int(1 / floor) + 1}, {counters})").alias("top"),
        F.count(F.lit(1)).alias("total"))
    return (found.select("total", F.inline("top")).filter(F.col("count") >= F.lit(support) * F.col("total"))
            .select(F.col("item").alias("norm_text"), F.col("count").alias("adds")))


def transaction_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many valid transactions carry each (facts, entities) size."""
    txs = valid_transactions(spark, folder, ["seq", "facts"])
    sizes = txs.select(F.size("facts").cast("int").alias("facts"),
                       F.size(F.array_distinct(F.transform("facts", lambda f: f["entity"]))).cast("int")
                       .alias("entities"))
    return sizes.groupBy("facts", "entities").agg(F.count(F.lit(1)).alias("transactions"))


def fact_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction and entity: names asserted with two values, and assertions beside a retraction."""
    asserted, retracted = F.col("kind") == VALUE_ASSERTION, F.col("kind") == ENTITY_RETRACTION
    per_name = fact_table(spark, folder).groupBy("seq", "entity", "name").agg(
        F.max(asserted).alias("asserted"), F.max(retracted).alias("retracted"),
        (F.min(F.when(asserted, F.col("value_json"))) < F.max(F.when(asserted, F.col("value_json")))).alias("differ"))
    found = per_name.groupBy("seq", "entity").agg(
        F.collect_list(F.when(F.col("differ"), F.struct(F.lit("value_conflict").alias("conflict"), "name")))
        .alias("differing"),
        (F.max("asserted") & F.max("retracted")).alias("mixed"))
    mixed = F.array(F.struct(F.lit("mixed_retraction").alias("conflict"), F.lit(None).cast("string").alias("name")))
    return found.select("seq", "entity", F.inline(
        F.concat("differing", F.when(F.col("mixed"), mixed).otherwise(F.array().cast(
            "array<struct<conflict:string,name:string>>")))))


def namespace_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Entity attributes asserted under two or more namespaces over the whole log."""
    facts = fact_table(spark, folder).filter(F.col("kind") == VALUE_ASSERTION)
    return (facts.groupBy("entity", "name").agg(
        F.array_sort(F.collect_set("namespace")).alias("namespaces"),
        F.count(F.lit(1)).alias("assertions"))
        .filter(F.size("namespaces") >= 2))


def value_type_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Assertions that don't match the attribute catalog, with the first reason."""
    facts = fact_table(spark, folder).filter(F.col("kind") == VALUE_ASSERTION)
    catalog = tables.attribute_catalog(spark, folder).select(
        "namespace", "name", F.col("value_type").alias("declared"), "spark_type", F.lit(True).alias("known"))
    joined = facts.join(catalog, ["namespace", "name"], "left")
    reason = (F.when(F.col("known").isNull(), "unknown_attribute")
              .when(~F.col("value_type").eqNullSafe(F.col("declared")), "declared_type")
              .when(~fits_type(F.col("value_json"), F.col("spark_type")), "bad_value"))
    return (joined.select("seq", "pos", "entity", "namespace", "name", "value_json", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))
