"""Streaming jobs over the service's logs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventfold.operators.assemble import group_status, released
from eventfold.operators.decode import classify_actions, classify_entity_records, classify_transactions
from eventfold.operators.derive import default_entity_id
from eventfold.operators.facts import explode_facts
from eventfold.operators.gather import gather_entities
from eventfold.operators.records import distinct_records
from eventfold.operators.replay import (ADD, CLEAR_COMPLETED, COMPLETE_ALL, DELETE, bulk_expansions, replayed_facts,
                                        target_outcomes)
from eventfold.operators.state import FACT_COLUMNS, expand_retractions, full_updates
from eventfold.operators.upsert import current_table, merge_facts
from eventfold.plans.common import log_facts, only_valid
from eventfold.sources import store
from eventfold.sources.tables import SCHEMAS
from eventfold.sources.versioned import append_new, merge_newest, read_versioned
from eventfold.streaming.runner import batch_writer, run_until_caught_up, table_stream
from eventfold.streaming.stored import BEFORE, FOOTER, ReplayedBatch, fact_batch, replay_batch, store_facts, store_replay

# How long an incomplete group of facts waits for the rest, in event time.
EXPIRY = "INTERVAL 1 HOUR"
SAME_INSTANT = "INTERVAL 1 SECOND"
DEAD_LETTERS = ["seq", "owner_id", "type", "id", "reason", "payload"]


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def stream_dead_letters(spark: SparkSession, folder: str, out: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Split the action stream into valid typed actions and rejected records, both sinks per batch.

    Copies are found by the seqs that the tables already hold, so a record
    counts once however late it or its copies arrive.
    """
    out = out or store.run_folder(spark, "stream_dead_letters")
    valid = "seq long, owner_id long, type string, text string, id string, sent_at timestamp, logged_at timestamp"
    rejected = "seq long, owner_id long, payload string, reason string, logged_at timestamp"
    actions = classify_actions(table_stream(spark, folder, "action_log", files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_new(batch.filter(F.col("reason").isNull()).select(
            "seq", "owner_id", "type", "text", "id", "sent_at", "logged_at"), f"{out}/valid", valid, "seq", batch_id)
        append_new(batch.filter(F.col("reason").isNotNull()).select(
            "seq", "owner_id", "payload", "reason", "logged_at"), f"{out}/rejected", rejected, "seq", batch_id)

    run_until_caught_up(actions.writeStream.foreachBatch(
        lambda batch, batch_id: batch_writer(write)(distinct_records(batch), batch_id)), f"{out}/checkpoint")
    return read_versioned(spark, f"{out}/rejected", rejected)


def stream_gather_entities(spark: SparkSession, folder: str, out: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Stage 2 on the transaction stream: each batch adds the changes of transactions that the changelog lacks."""
    out = out or store.run_folder(spark, "stream_gather_entities")
    schema = "seq long, tx_key string, owner_id long, entity string, fields map<string,string>"
    txs = classify_transactions(table_stream(spark, folder, "tx_log", files_per_batch)).select(
        "seq", "tx_key", "owner_id", "facts", "reason")

    def write(batch: DataFrame, batch_id: int) -> None:
        append_new(batch, f"{out}/entity_changelog", schema, "seq", batch_id)

    run_until_caught_up(txs.writeStream.foreachBatch(
        lambda batch, batch_id: batch_writer(write)(gather_entities(only_valid(distinct_records(batch))), batch_id)),
        f"{out}/checkpoint")
    return read_versioned(spark, f"{out}/entity_changelog", schema)


def stream_current_state(spark: SparkSession, folder: str, out: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Current entity state from the transaction stream, in any order of arrival.

    Each batch is merged into the state table, which keeps the last event of
    every field and the last retraction: a late transaction still lands at its
    own position, and late facts can't revive an entity.  Merging a batch
    again after a restart changes nothing.
    """
    out = out or store.run_folder(spark, "stream_current_state")
    facts = log_facts(table_stream(spark, folder, "tx_log", files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_facts(batch, f"{out}/state")

    run_until_caught_up(facts.writeStream.foreachBatch(write), f"{out}/checkpoint")
    return current_table(spark, f"{out}/state")


def stream_latest_by_key(spark: SparkSession, folder: str, out: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Newest full update per key from the changelog stream, merged into the item table after each batch.

    The table keeps tombstones, unseen by readers, so a record arriving after
    one with a larger seq never replaces it.
    """
    out = out or store.run_folder(spark, "stream_latest_by_key")
    records = classify_entity_records(table_stream(spark, folder, "entity_log", files_per_batch))
    versions = records.filter(F.col("reason").isNull()).select("entity", F.struct("seq", "fields").alias("newest"))
    schema = "entity string, newest struct<seq:long,fields:string>"

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_newest(batch, f"{out}/items", schema, "entity")

    run_until_caught_up(versions.writeStream.foreachBatch(write), f"{out}/checkpoint")
    return (read_versioned(spark, f"{out}/items", schema).select("entity", "newest.seq", "newest.fields")
            .filter(F.col("fields").isNotNull()))


def action_type_windows(spark: SparkSession, folder: str, out: str | None = None,
                        files_per_batch: int | None = None,
                        lateness: str = "2 hours") -> DataFrame:
    """Valid actions per type in hourly event-time windows; records later than ``lateness`` are dropped.

    Each window is emitted once, when the watermark passes its end (append
    mode through the exactly-once file sink).
    """
    out = out or store.run_folder(spark, "action_type_windows")
    actions = classify_actions(table_stream(spark, folder, "action_log", files_per_batch))
    timed = (actions.filter(F.col("reason").isNull() & F.col("sent_at").isNotNull())
             .withWatermark("sent_at", lateness)
             .dropDuplicatesWithinWatermark(["seq"]))
    counts = timed.groupBy(F.window("sent_at", "1 hour"), "type").agg(F.count(F.lit(1)).alias("actions"))
    rows = counts.select(F.col("window.start").alias("window_start"), "type", "actions")
    run_until_caught_up(rows.writeStream.format("parquet").outputMode("append"),
                        f"{out}/checkpoint", f"{out}/windows")
    return store.read_table(spark, f"{out}/windows")


def _as_table(spark: SparkSession, batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    """The micro-batch read back from a table: Spark plans a stream's own rows without adapting to their size and skew."""
    path = _batch_path(f"{out}/input", batch_id)
    batch.write.mode("overwrite").parquet(path)
    return spark.read.schema(batch.schema).parquet(path)


def _replay(spark: SparkSession, folder: str, out: str, files_per_batch: int | None,
            write: Callable[[ReplayedBatch, int], None] | None = None) -> None:
    """Replay the action stream on the items and counts stored under ``out``; ``write`` fills the sinks of a batch."""
    actions = classify_actions(table_stream(spark, folder, "action_log", files_per_batch)).select(
        "seq", "owner_id", "type", "text", "id", "reason", F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"))

    def replay(batch: DataFrame, batch_id: int) -> None:
        replayed = replay_batch(_as_table(spark, distinct_records(batch), out, batch_id), out, batch_id)
        if write:
            write(replayed, batch_id)
        store_replay(replayed, out, batch_id)

    run_until_caught_up(actions.writeStream.foreachBatch(replay), f"{out}/checkpoint")


def _dead_letters(records: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Invalid actions, and those without effect; a delete of any id at all is a fact."""
    missed = outcomes.filter(~F.col("accepted") & ((F.col("type") != DELETE) | F.col("id").isNull()))
    reason = F.when(F.col("id").isNull(), "null_id").otherwise("no_live_item")
    return records.filter(F.col("reason").isNotNull()).select(*DEAD_LETTERS).unionByName(
        missed.withColumn("reason", reason).withColumn("payload", F.lit(None).cast("string")).select(*DEAD_LETTERS))


def stream_actions_to_transactions(spark: SparkSession, folder: str, out: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """The replay as a stream: live items kept between batches, facts and dead letters per batch."""
    out = out or store.run_folder(spark, "stream_actions_to_transactions")

    def write(batch: ReplayedBatch, batch_id: int) -> None:
        outcomes = target_outcomes(batch.actions, batch.items).persist()
        try:
            replayed_facts(batch.actions, batch.lifecycle, outcomes).write.mode("overwrite").parquet(
                _batch_path(f"{out}/transactions", batch_id))
            _dead_letters(batch.records, outcomes).write.mode("overwrite").parquet(_batch_path(f"{out}/dead_letters", batch_id))
        finally:
            outcomes.unpersist()

    _replay(spark, folder, out, files_per_batch, write)
    return store.read_table(spark, f"{out}/transactions").select(
        "tx_id", "seq", "owner_id", "kind", "entity", "name", "value_json")


def stream_expand_bulk_actions(spark: SparkSession, folder: str, out: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Complete-all and clear-completed expanded continuously from each owner's live items.

    Records older than the last one applied to their owner go to the dead letters.
    """
    out = out or store.run_folder(spark, "stream_expand_bulk_actions")

    def write(batch: ReplayedBatch, batch_id: int) -> None:
        bulk_expansions(batch.lifecycle, COMPLETE_ALL).unionByName(bulk_expansions(batch.lifecycle, CLEAR_COMPLETED)) \
            .write.mode("overwrite").parquet(_batch_path(f"{out}/expanded", batch_id))
        late = batch.late.withColumn("reason", F.lit("older_than_applied")).select(*DEAD_LETTERS)
        _dead_letters(batch.records, target_outcomes(batch.actions, batch.items)).unionByName(late) \
            .write.mode("overwrite").parquet(_batch_path(f"{out}/dead_letters", batch_id))

    _replay(spark, folder, out, files_per_batch, write)
    return store.read_table(spark, f"{out}/expanded").select("source_seq", "owner_id", "type", "id")


def stream_rejected_targets(spark: SparkSession, folder: str, out: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Targeted actions that name no live item of their owner, reported as they stream in.

    The replay finds them from each owner's items.  Why depends on all owners'
    adds, which may arrive later; these are kept beside the report, which looks
    them up when it is read.
    """
    out = out or store.run_folder(spark, "stream_rejected_targets")

    def write(batch: ReplayedBatch, batch_id: int) -> None:
        target_outcomes(batch.actions, batch.items).filter(~F.col("accepted")).select("seq", "owner_id", "type", "id") \
            .write.mode("overwrite").parquet(_batch_path(f"{out}/rejected", batch_id))
        batch.actions.filter(F.col("type") == ADD).select(
            default_entity_id().alias("id"), F.col("seq").alias("added_seq"), F.col("owner_id").alias("added_by")) \
            .write.mode("overwrite").parquet(_batch_path(f"{out}/added", batch_id))

    _replay(spark, folder, out, files_per_batch, write)
    rejected, added = store.read_table(spark, f"{out}/rejected"), store.read_table(spark, f"{out}/added").drop("batch")
    known = rejected.filter(F.col("id").isNotNull()).join(added, "id", "left")
    reason = (F.when(F.col("added_seq").isNull() | (F.col("added_seq") > F.col("seq")), "never_added")
              .when(F.col("added_by") != F.col("owner_id"), "other_owner").otherwise("not_live"))
    columns = ["seq", "owner_id", "type", "id"]
    return known.select(*columns, reason.alias("reason")).unionByName(
        rejected.filter(F.col("id").isNull()).select(*columns, F.lit("null_id").alias("reason")))


def stream_owner_item_counts(spark: SparkSession, folder: str, out: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """The per-owner footer: after every batch, the new counts of its owners replace those in the table."""
    out = out or store.run_folder(spark, "stream_owner_item_counts")
    _replay(spark, folder, out, files_per_batch)
    newest = read_versioned(spark, f"{out}/footer", FOOTER).select("owner_id", "newest.*").filter(F.col("added") > 0)
    return newest.select("owner_id", "added", "live", (F.col("live") - F.col("completed")).alias("active"),
                         "completed", (F.col("added") - F.col("live")).alias("removed"))


def _fold(spark: SparkSession, folder: str, out: str, files_per_batch: int | None, table: str,
          rewrite: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Append to ``table`` what ``rewrite`` makes of each batch's facts on top of the entities stored under ``out``."""
    transactions = classify_transactions(table_stream(spark, folder, "tx_log", files_per_batch)).select("seq", "facts", "reason")

    def write(batch: DataFrame, batch_id: int) -> None:
        facts = explode_facts(only_valid(distinct_records(batch)), keep=["seq"]).select(*FACT_COLUMNS)
        found = fact_batch(_as_table(spark, facts, out, batch_id), out, batch_id)
        rewrite(found.before.unionByName(found.new)).filter(F.col("seq") > BEFORE) \
            .write.mode("overwrite").parquet(_batch_path(f"{out}/{table}", batch_id))
        store_facts(found, out, batch_id)

    run_until_caught_up(transactions.writeStream.foreachBatch(write), f"{out}/checkpoint")
    return store.read_table(spark, f"{out}/{table}").drop("batch")


def stream_full_updates(spark: SparkSession, folder: str, out: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Each entity's whole map after every transaction touching it, appended per batch."""
    out = out or store.run_folder(spark, "stream_full_updates")
    return _fold(spark, folder, out, files_per_batch, "full_updates", full_updates)


def stream_expand_retractions(spark: SparkSession, folder: str, out: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """The transaction stream with entity retractions rewritten from each entity's live fields before them."""
    out = out or store.run_folder(spark, "stream_expand_retractions")
    return _fold(spark, folder, out, files_per_batch, "facts", expand_retractions)


def stream_assemble_transactions(spark: SparkSession, folder: str, out: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Loose facts assembled into transactions as they stream in; stale groups go to a pending table.

    Each batch is grouped together with the facts that earlier ones left open.
    A group is released as soon as it is complete; once the stream's event time
    passes its first fact plus one hour it goes to the pending table instead.
    Keys of released groups are kept for as long, so that copies don't release
    a group again.
    """
    out = out or store.run_folder(spark, "stream_assemble_transactions")
    columns = SCHEMAS["fact_log"].names

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def kept(name: str, schema: StructType | str) -> DataFrame:
            return store.read_if_written(spark, _batch_path(f"{out}/{name}", batch_id - 1), schema)

        before = kept("clock", "event_time timestamp").agg(F.max("event_time")).first()[0]
        newest = batch.agg(F.max("logged_at")).first()[0]
        clock = max((at for at in (before, newest) if at), default=None)
        # Facts logged in the same instant may arrive in several batches; older ones are copies or too late.
        in_time = batch if before is None else batch.filter(F.col("logged_at") > F.lit(before) - F.expr(SAME_INSTANT))
        done = kept("done", "tx_key string, last_at timestamp")
        new = in_time.select(*columns).join(done, "tx_key", "left_anti")
        facts = distinct_records(new.unionByName(kept("open", SCHEMAS["fact_log"]))).persist()
        status = group_status(facts).persist()
        try:
            released(status).write.mode("overwrite").parquet(_batch_path(f"{out}/released", batch_id))
            waiting = status.filter(F.col("reason").isNotNull())
            stale = F.col("first_at") < F.lit(clock) - F.expr(EXPIRY)
            facts.join(waiting.filter(~stale), "tx_key", "left_semi").write.mode("overwrite").parquet(_batch_path(f"{out}/open", batch_id))
            texts = F.array_sort(F.collect_list(F.struct("pos", "fact")))
            expired = facts.groupBy("tx_key").agg(F.transform(texts, lambda f: f["fact"]).alias("facts"))
            waiting.filter(stale).drop("facts").join(expired, "tx_key").select(
                "tx_key", "owner_id", "fact_count", "facts", "reason", "first_at", "last_at") \
                .write.mode("overwrite").parquet(_batch_path(f"{out}/pending", batch_id))
            done.unionByName(status.filter(F.col("reason").isNull()).select("tx_key", "last_at")) \
                .filter(F.col("last_at") >= F.lit(clock) - F.expr(EXPIRY)).write.mode("overwrite").parquet(_batch_path(f"{out}/done", batch_id))
            spark.createDataFrame([(clock,)], "event_time timestamp").coalesce(1) \
                .write.mode("overwrite").parquet(_batch_path(f"{out}/clock", batch_id))
        finally:
            status.unpersist()
            facts.unpersist()

    run_until_caught_up(table_stream(spark, folder, "fact_log", files_per_batch).writeStream.foreachBatch(write),
                        f"{out}/checkpoint")
    return store.read_table(spark, f"{out}/released").select(
        "tx_key", "owner_id", "fact_count", "facts", "released_seq")


def stream_owner_sessions(spark: SparkSession, folder: str, out: str | None = None,
                          files_per_batch: int | None = None, gap_minutes: int = 30) -> DataFrame:
    """Owner activity sessions as a stream: event-time session windows on logged_at.

    A session closes ``gap_minutes`` after its last action; with a watermark
    of the same gap, each session is emitted once, after it is closed,
    through the exactly-once file sink.
    """
    out = out or store.run_folder(spark, "stream_owner_sessions")
    gap = f"{gap_minutes} minutes"
    actions = classify_actions(table_stream(spark, folder, "action_log", files_per_batch))
    timed = (actions.filter(F.col("reason").isNull()).select("seq", "owner_id", "logged_at")
             .withWatermark("logged_at", gap).dropDuplicatesWithinWatermark(["seq"]))
    sessions = (timed.groupBy("owner_id", F.session_window("logged_at", gap).alias("session"))
                .agg(F.count(F.lit(1)).alias("actions"))
                .select("owner_id", F.col("session.start").alias("session_start"),
                        F.col("session.end").alias("session_end"), "actions"))
    run_until_caught_up(sessions.writeStream.format("parquet").outputMode("append"),
                        f"{out}/checkpoint", f"{out}/sessions")
    return store.read_table(spark, f"{out}/sessions")
