"""Jobs over the action log: typing, dead letters, stage 1 and the end-to-end slice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.operators.decode import classify_actions
from eventfold.operators.derive import derive_transactions as derive_rows
from eventfold.operators.derive import derive_updates as derive_update_rows
from eventfold.operators.facts import explode_facts
from eventfold.operators.gather import gather_entities
from eventfold.operators.project import typed_field
from eventfold.operators.records import distinct_records
from eventfold.plans.common import valid_actions
from eventfold.sources import store, tables


def decode_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid actions of the log, typed: tag, text and id decoded exactly."""
    return valid_actions(spark, folder)


def split_actions(spark: SparkSession, folder: str, out: str) -> tuple[str, str]:
    """Write valid typed actions and rejected records as two tables under ``out``.

    The log is scanned, parsed and de-duplicated once; one partitioned write
    puts each record into exactly one of the two tables.
    """
    classified = classify_actions(tables.action_log(spark, folder))
    rows = distinct_records(classified.select(
        "seq", "owner_id", "type", "text", "id", "sent_at", "logged_at", "reason",
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")))
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("rejected")
    store.write_table(rows.withColumn("outcome", outcome), f"{out}/actions", partition_by=["outcome"])
    return f"{out}/actions/outcome=valid", f"{out}/actions/outcome=rejected"


def action_dead_letters(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Invalid action records with their raw payload and the first reason that applies."""
    out = out or store.run_folder(spark, "action_dead_letters")
    _, rejected = split_actions(spark, folder, out)
    return (store.read_table(spark, rejected)
            .select("seq", "owner_id", "payload", "reason", "logged_at"))


def dedupe_action_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A clean copy of the action log, one row per seq, every column kept exactly."""
    out = out or store.run_folder(spark, "dedupe_action_log")
    clean = distinct_records(tables.action_log(spark, folder))
    store.write_table(clean, f"{out}/action_log")
    return store.read_table(spark, f"{out}/action_log")


def derive_transactions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stage 1: each valid add or delete becomes one transaction; one row per fact.

    The transaction log (one record per action, facts as an array) is written
    under ``out``; the returned rows are its facts.
    """
    out = out or store.run_folder(spark, "derive_transactions")
    transactions = derive_rows(valid_actions(spark, folder, ["seq", "owner_id", "type", "text", "id"]))
    store.write_table(transactions, f"{out}/transactions")
    written = store.read_table(spark, f"{out}/transactions")
    return explode_facts(written, keep=["tx_id", "seq", "owner_id"]).drop("pos")


def derive_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Stateless edit and complete rules: one assertion per valid edit or complete."""
    transactions = derive_update_rows(valid_actions(spark, folder, ["seq", "owner_id", "type", "text", "id"]))
    return explode_facts(transactions, keep=["tx_id", "seq", "owner_id"]).drop("pos", "kind")


def actions_to_entities(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The end-to-end slice: adds and deletes, through stages 1 and 2, read as typed items.

    Stage 2's changelog (key entity, value the field map or a tombstone) is
    written under ``out`` and read back as typed to-do items.
    """
    out = out or store.run_folder(spark, "actions_to_entities")
    transactions = derive_rows(valid_actions(spark, folder, ["seq", "owner_id", "type", "text", "id"]))
    changes = gather_entities(transactions.drop("tx_id"))
    store.write_table(changes, f"{out}/entity_changelog")
    written = store.read_table(spark, f"{out}/entity_changelog")
    return written.select(
        "seq", "owner_id", "entity",
        F.col("fields").isNull().alias("deleted"),
        typed_field(F.col("fields"), "text", "string").alias("text"),
        typed_field(F.col("fields"), "completed", "boolean").alias("completed"))
