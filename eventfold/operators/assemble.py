"""Regrouping loose facts into transactions.

Records group by transaction key in two aggregates -- per (tx_key, pos), then
per tx_key -- both with map-side partial aggregation.  A group is released
only when its declared count is consistent, positions 0..n-1 are all present
with one fact text each and every fact is well formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.operators.decode import is_fact, parse_fact


def group_status(records: DataFrame) -> DataFrame:
    """One row per tx_key with its facts, declared count and the first reason it is incomplete.

    ``records`` are de-duplicated fact_log rows.  ``reason`` is null for a
    complete group, else conflicting_count, bad_fact, conflicting_fact,
    out_of_range or missing.
    """
    checked = records.withColumn("_bad", ~is_fact(F.col("fact")))
    per_pos = checked.groupBy("tx_key", "pos").agg(
        (F.min("fact") < F.max("fact")).cast("int").alias("differing"),
        F.min("fact").alias("fact"),
        F.max(F.col("_bad").cast("int")).alias("bad"),
        F.min("fact_count").alias("lo_count"), F.max("fact_count").alias("hi_count"),
        F.count("fact_count").alias("declared"),
        F.min("owner_id").alias("owner_id"),
        F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("records"),
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"))
    groups = per_pos.groupBy("tx_key").agg(
        F.min("lo_count").alias("lo_count"), F.max("hi_count").alias("hi_count"),
        F.sum("declared").alias("declared"),
        F.max("bad").alias("bad"), F.max("differing").alias("differing"),
        F.min("pos").alias("min_pos"), F.max("pos").alias("max_pos"),
        F.count(F.lit(1)).alias("received"),
        F.min("owner_id").alias("owner_id"), F.max("last_seq").alias("released_seq"),
        F.sum("records").alias("records"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        F.array_sort(F.collect_list(F.struct("pos", "fact"))).alias("_facts"))
    consistent = (F.col("declared") > 0) & (F.col("lo_count") == F.col("hi_count"))
    n = F.when(consistent, F.col("lo_count"))
    reason = (F.when(~consistent, "conflicting_count")
              .when(F.col("bad") > 0, "bad_fact")
              .when(F.col("differing") > 0, "conflicting_fact")
              .when((F.col("min_pos") < 0) | (F.col("max_pos") >= n), "out_of_range")
              .when(F.col("received") < n, "missing"))
    return groups.select(
        "tx_key", "owner_id", n.cast("int").alias("fact_count"), F.col("received").cast("int").alias("received"),
        reason.alias("reason"), F.transform("_facts", lambda f: f["fact"]).alias("facts"),
        "released_seq", "records", "first_at", "last_at")


def released(status: DataFrame) -> DataFrame:
    """Complete groups: tx_key, owner_id, fact_count, facts (texts by pos), released_seq."""
    return (status.filter(F.col("reason").isNull())
            .select("tx_key", "owner_id", "fact_count", "facts", "released_seq"))


def pending(status: DataFrame) -> DataFrame:
    """Incomplete groups with why: tx_key, owner_id, fact_count, received, reason, first_at, last_at."""
    return (status.filter(F.col("reason").isNotNull())
            .select("tx_key", "owner_id", "fact_count", "received", "reason", "first_at", "last_at"))


def released_facts(complete: DataFrame) -> DataFrame:
    """Facts of released transactions in fold order: seq is the release position."""
    facts = complete.select(F.col("released_seq").alias("seq"),
                            F.posexplode("facts").alias("pos", "text"))
    # A generator, since Spark would copy the parse into every later use of each field.
    parsed = facts.select("seq", F.col("pos").cast("int"), F.inline(F.array(parse_fact(F.col("text")))))
    return parsed.select("seq", "pos", "kind", "entity", "name", "value_json")
