"""Importing the legacy to-do export as facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.functions.text import normalize_text
from eventfold.operators.facts import explode_facts
from eventfold.operators.state import FACT_COLUMNS
from eventfold.operators.tables_to_facts import table_to_facts as import_rows
from eventfold.operators.upsert import current_table, merge_facts
from eventfold.plans.transactions import state_facts
from eventfold.sources import store, tables
from eventfold.sources.keyed_log import KeyedLog

# How legacy columns become to-do attributes: column -> (namespace, name, declared class).
LEGACY_ATTRIBUTES = {
    "title": ("todo-item", "text", "java.lang.String"),
    "done": ("todo-item", "completed", "java.lang.Boolean"),
    "priority": ("todo-item", "priority", "java.lang.Integer"),
    "due_on": ("todo-item", "due", "java.time.LocalDate"),
}


def legacy_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One transaction per legacy row, on entity 'legacy-' || legacy_id."""
    legacy = tables.legacy_todos(spark, folder)
    key = F.concat(F.lit("legacy-"), F.col("legacy_id").cast("string"))
    return import_rows(legacy, key, key, LEGACY_ATTRIBUTES, keep=["legacy_id", "owner_id"])


def table_to_facts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The legacy export as fact rows, appended as transactions to the log at ``out``.

    Transactions that the log already has are left out, so importing a grown
    export again, or one that a failed run left half written, adds only the rest.
    """
    log = f"{out or store.run_folder(spark, 'table_to_facts')}/transactions"
    imported = legacy_transactions(spark, folder)
    known = store.read_if_written(spark, log, imported.schema).select("tx_id")
    store.write_table(imported.join(known, "tx_id", "left_anti"), log, mode="append")
    written = store.read_table(spark, log)
    return explode_facts(written, keep=["tx_id", "owner_id"]).select(
        "tx_id", "owner_id", "entity", "namespace", "name", "value_type", "value_json")


def legacy_duplicate_items(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy items exported more than once: same owner and normalized title."""
    legacy = tables.legacy_todos(spark, folder).select(
        "owner_id", "legacy_id", normalize_text(F.col("title")).alias("norm_title"))
    return (legacy.filter(F.col("norm_title").isNotNull())
            .groupBy("owner_id", "norm_title")
            .agg(F.array_sort(F.collect_list("legacy_id")).alias("legacy_ids"), F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") >= 2))


def legacy_import_state(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Entity state after appending the legacy import to the transaction log.

    Imported transactions go after every logged one, in legacy_id order: their
    position is the log's last seq plus the legacy_id offset, so no global sort
    is needed.  Under ``out``, they are appended to the imported transactions,
    each once, and merged by entity into the state table.  Running the job again
    for the same log and export changes nothing.
    """
    out = out or store.run_folder(spark, "legacy_import_state")
    last_seq = tables.tx_log(spark, folder).agg(F.max("seq")).first()[0] or 0
    first_id = tables.legacy_todos(spark, folder).agg(F.min("legacy_id")).first()[0] or 0
    imported = legacy_transactions(spark, folder).withColumn("seq", F.col("legacy_id") + F.lit(last_seq + 1 - first_id))
    log = KeyedLog(f"{out}/imported_transactions")
    log.append_missing(imported, "tx_id")
    merge_facts(state_facts(spark, folder, keep_copies=True), f"{out}/state")
    merge_facts(explode_facts(log.read(spark, imported.schema), keep=["seq"]).select(*FACT_COLUMNS), f"{out}/state")
    source = F.when(F.col("last_seq") > last_seq, "legacy").otherwise("log")
    return current_table(spark, f"{out}/state").select("entity", "fields", source.alias("source"))
