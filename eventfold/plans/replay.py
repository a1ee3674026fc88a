"""Jobs built on the replay of the action log: live items, bulk actions, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfold.functions.text import normalize_text
from eventfold.functions.time import utc_day
from eventfold.operators import replay as rp
from eventfold.operators.decode import classify_actions, repair_actions
from eventfold.operators.derive import default_entity_id
from eventfold.operators.records import distinct_records
from eventfold.plans.common import valid_actions
from eventfold.sources import store, tables
from eventfold.sources.versioned import replace_table

REPLAY_COLUMNS = ["seq", "owner_id", "type", "text", "id", "logged_at"]


def replay_inputs(spark: SparkSession, folder: str, keep: bool = False):
    """Valid actions and the item lifecycle.

    The decoded actions feed several branches of the replay, so they are
    materialized once in the checkpoint folder instead of being parsed again
    per branch; with ``keep`` the lifecycle is materialized too, for jobs that
    read it more than once.
    """
    actions = store.cut_lineage(valid_actions(spark, folder, REPLAY_COLUMNS))
    lifecycle = rp.item_lifecycle(actions)
    return actions, (store.cut_lineage(lifecycle) if keep else lifecycle)


def item_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """When each item was added, first completed and removed."""
    _, lifecycle = replay_inputs(spark, folder)
    return rp.lifecycle_columns(lifecycle)


def actions_to_transactions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole action log as fact transactions, edits and bulk actions acting on live items only.

    Writes the transaction log range-partitioned by (owner_id, seq), so each
    owner's transactions stay in seq order even when one owner fills several
    partitions, and diverts invalid and rejected actions to a dead-letter table.
    """
    out = out or store.run_folder(spark, "actions_to_transactions")
    classified = distinct_records(classify_actions(tables.action_log(spark, folder)).select(
        *REPLAY_COLUMNS, "reason", F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")))
    classified = store.cut_lineage(classified)
    actions = classified.filter(F.col("reason").isNull()).select(*REPLAY_COLUMNS)
    lifecycle = store.cut_lineage(rp.item_lifecycle(actions))
    # The target outcomes feed both the facts and the dead letters, and range
    # partitioning samples its input in a separate job; keeping both for the
    # duration of the writes stops either from recomputing the replay.
    outcomes = rp.target_outcomes(actions, lifecycle).persist()
    facts = rp.replayed_facts(actions, lifecycle, outcomes).persist()
    try:
        ordered = facts.repartitionByRange("owner_id", "seq").sortWithinPartitions("owner_id", "seq", "entity", "name")
        store.write_table(ordered, f"{out}/transactions")
        rejected = outcomes.filter(~F.col("accepted") & ((F.col("type") != rp.DELETE) | F.col("id").isNull()))
        dead = (classified.filter(F.col("reason").isNotNull()).select("seq", "owner_id", "reason", "payload")
                .unionByName(rejected.select("seq", "owner_id", "reason",
                                             F.lit(None).cast("string").alias("payload"))))
        store.write_table(dead, f"{out}/dead_letters")
    finally:
        facts.unpersist()
        outcomes.unpersist()
    return store.read_table(spark, f"{out}/transactions").select(
        "tx_id", "seq", "owner_id", "kind", "entity", "name", "value_json")


def complete_all(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete-all as one complete per live, incomplete item of its owner."""
    _, lifecycle = replay_inputs(spark, folder)
    return rp.bulk_expansions(lifecycle, rp.COMPLETE_ALL)


def clear_completed(spark: SparkSession, folder: str) -> DataFrame:
    """Each clear-completed as one delete per live, completed item of its owner."""
    _, lifecycle = replay_inputs(spark, folder)
    return rp.bulk_expansions(lifecycle, rp.CLEAR_COMPLETED)


def todo_items_current(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The current to-do list: one row per live item, replacing the item table at ``out``."""
    out = out or store.run_folder(spark, "todo_items_current")
    actions, lifecycle = replay_inputs(spark, folder, keep=True)
    items = rp.current_items(lifecycle, rp.target_outcomes(actions, lifecycle))
    return replace_table(items, f"{out}/todo_items")


def owner_state_as_of(spark: SparkSession, folder: str, as_of: int | None = None, owner_id: int | None = None) -> DataFrame:
    """Live items right after log position ``as_of`` (default: mid-log), of one owner or of all."""
    if as_of is None:
        low, high = tables.action_log(spark, folder).agg(F.min("seq"), F.max("seq")).first()
        as_of = ((low or 0) + (high or 0)) // 2
    actions = valid_actions(spark, folder, REPLAY_COLUMNS).filter(F.col("seq") <= as_of)
    if owner_id is not None:
        actions = actions.filter(F.col("owner_id") == owner_id)
    actions = store.cut_lineage(actions)
    lifecycle = store.cut_lineage(rp.item_lifecycle(actions))
    return rp.current_items(lifecycle, rp.target_outcomes(actions, lifecycle)).drop("last_seq")


def item_text_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every text that each item carried, from its add and its accepted edits, and since when."""
    actions, lifecycle = replay_inputs(spark, folder, keep=True)
    edits = rp.target_outcomes(actions, lifecycle).filter((F.col("type") == rp.EDIT) & F.col("accepted"))
    adds = actions.filter(F.col("type") == rp.ADD).withColumn("id", default_entity_id())
    columns = [F.col("id").alias("entity"), "owner_id", "seq", "text", F.col("logged_at").alias("set_at")]
    return adds.select(*columns).unionByName(edits.select(*columns))


def reprocess_dead_letters(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Live items when rejected actions are repaired where possible and replayed at their own positions.

    Writes the repaired actions, and those still rejected with their reason, under ``out``.
    """
    out = out or store.run_folder(spark, "reprocess_dead_letters")
    log = tables.action_log(spark, folder)
    classified = store.cut_lineage(distinct_records(classify_actions(log).select(
        *REPLAY_COLUMNS, "reason", F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"))))
    rejected = classified.filter(F.col("reason").isNotNull()).select("seq", "owner_id", "logged_at", "payload", F.col("reason").alias("first_reason"),
                                                                     F.col("payload").alias("sent"))
    again = classify_actions(repair_actions(rejected))
    store.write_table(again.filter(F.col("reason").isNull()).select(*REPLAY_COLUMNS), f"{out}/repaired")
    store.write_table(again.filter(F.col("reason").isNotNull()).select(
        "seq", "owner_id", F.col("sent").alias("payload"), F.col("first_reason").alias("reason"), "logged_at"), f"{out}/dead_letters")
    repaired = store.read_table(spark, f"{out}/repaired")
    actions = store.cut_lineage(classified.filter(F.col("reason").isNull()).select(*REPLAY_COLUMNS).unionByName(repaired))
    lifecycle = store.cut_lineage(rp.item_lifecycle(actions))
    items = rp.current_items(lifecycle, rp.target_outcomes(actions, lifecycle)).drop("last_seq")
    adds = repaired.filter(F.col("type") == rp.ADD).select(F.col("seq").alias("added_seq"), F.lit(True).alias("repaired"))
    return items.join(adds, "added_seq", "left").select(
        "entity", "owner_id", "text", "completed", "added_seq", F.coalesce("repaired", F.lit(False)).alias("repaired"))


def owner_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per owner: items added, live, active, completed and removed at the end of the log."""
    _, lifecycle = replay_inputs(spark, folder)
    return rp.owner_counts(lifecycle)


def rejected_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Targeted actions that name no live item of their owner, with why."""
    actions, lifecycle = replay_inputs(spark, folder, keep=True)
    outcomes = rp.target_outcomes(actions, lifecycle)
    return outcomes.filter(~F.col("accepted")).select("seq", "owner_id", "type", "id", "reason")


def edits_after_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Items that stateless edit or complete rules would revive after an explicit delete.

    Only ids matter here (no owner check), as for the stateless rules.
    """
    actions = valid_actions(spark, folder, ["seq", "owner_id", "type", "id"])
    items = actions.filter(F.col("type") == rp.ADD).select(
        F.concat(F.lit("e-"), F.col("seq").cast("string")).alias("entity"), "owner_id",
        F.col("seq").alias("born_seq"))
    targeted = (actions.filter(F.col("type").isin(rp.DELETE, rp.EDIT, rp.COMPLETE))
                .filter(F.col("seq") > rp.referenced_seq(F.col("id")))
                .select(F.col("id").alias("entity"), "seq", "type"))
    deleted = (targeted.filter(F.col("type") == rp.DELETE)
               .groupBy("entity").agg(F.min("seq").alias("deleted_seq")))
    touched = targeted.filter(F.col("type") != rp.DELETE).join(deleted, "entity") \
        .filter(F.col("seq") > F.col("deleted_seq"))
    revived = touched.groupBy("entity", "deleted_seq").agg(
        F.min("seq").alias("first_revive_seq"), F.count(F.lit(1)).alias("revivals"))
    return items.join(revived, "entity").select(
        "entity", "owner_id", "deleted_seq", "first_revive_seq", "revivals")


def daily_live_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Live and completed items at the end of each UTC day, with daily adds and removals."""
    actions, lifecycle = replay_inputs(spark, folder, keep=True)
    flat = rp.lifecycle_columns(lifecycle)
    born = utc_day("born_at")
    done = utc_day("done_at")
    dead = utc_day("dead_at")
    deltas = (flat.select(born.alias("day"), F.lit(1).alias("d_live"), F.lit(0).alias("d_done"),
                          F.lit(1).alias("added"), F.lit(0).alias("removed"))
              .unionByName(flat.filter(F.col("done_at").isNotNull()).select(
                  done.alias("day"), F.lit(0).alias("d_live"), F.lit(1).alias("d_done"),
                  F.lit(0).alias("added"), F.lit(0).alias("removed")))
              .unionByName(flat.filter(F.col("dead_at").isNotNull()).select(
                  dead.alias("day"), F.lit(-1).alias("d_live"),
                  F.when(F.col("done_at").isNotNull(), -1).otherwise(0).alias("d_done"),
                  F.lit(0).alias("added"), F.lit(1).alias("removed"))))
    per_day = deltas.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("d_live", "d_done", "added", "removed")])
    span = actions.agg(F.min(utc_day("logged_at")).alias("lo"), F.max(utc_day("logged_at")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # One row per calendar day: the running sums run over a table bounded by the log's time span.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = days.join(per_day, "day", "left").na.fill(0, ["d_live", "d_done", "added", "removed"])
    return filled.select(
        "day", F.sum("d_live").over(running).cast("long").alias("live"),
        F.sum("d_done").over(running).cast("long").alias("completed"),
        F.col("added").cast("long").alias("added"), F.col("removed").cast("long").alias("removed"))


def completion_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's new items completed within seven days."""
    flat = rp.lifecycle_columns(replay_inputs(spark, folder)[1])
    in_week = F.col("done_at").isNotNull() & (F.col("done_at") <= F.col("born_at") + F.expr("INTERVAL 7 DAYS"))
    return (flat.groupBy(utc_day("born_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("added"), F.count(F.when(in_week, 1)).alias("done_7d"))
            .select("day", "added", "done_7d", (F.col("done_7d") / F.col("added")).alias("rate")))


def completion_time_quantiles(spark: SparkSession, folder: str,
                              quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of hours from add to completion (rank error well under 1%)."""
    flat = rp.lifecycle_columns(replay_inputs(spark, folder)[1]).filter(F.col("done_at").isNotNull())
    hours = (F.unix_micros("done_at") - F.unix_micros("born_at")) / F.lit(3_600_000_000.0)
    stats = flat.agg(F.percentile_approx(hours, list(quantiles), 10_000).alias("hours"),
                     F.count(F.lit(1)).alias("items"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (stats.filter(F.col("items") > 0)
            .select(F.inline(F.arrays_zip(qs.alias("q"), F.col("hours").alias("hours"))), "items")
            .select(F.col("q").cast("double").alias("q"), F.col("hours").cast("double").alias("hours"),
                    "items"))


def duplicate_item_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Owners with several live items saying the same thing, ignoring case and spacing."""
    actions, lifecycle = replay_inputs(spark, folder, keep=True)
    items = rp.current_items(lifecycle, rp.target_outcomes(actions, lifecycle))
    normalized = items.select("owner_id", "entity", normalize_text(F.col("text")).alias("norm_text"))
    return (normalized.filter(F.col("norm_text").isNotNull())
            .groupBy("owner_id", "norm_text")
            .agg(F.count(F.lit(1)).alias("items"), F.array_sort(F.collect_list("entity")).alias("entities"))
            .filter(F.col("items") >= 2))
