"""Shared first steps of the jobs: valid, de-duplicated records of each log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.operators.decode import (classify_actions, classify_entity_records, classify_transactions,
                                        entity_field_map)
from eventfold.operators.facts import explode_facts
from eventfold.operators.records import distinct_records
from eventfold.operators.state import FACT_COLUMNS
from eventfold.sources import tables

ACTION_COLUMNS = ["seq", "owner_id", "type", "text", "id", "sent_at", "logged_at"]
TX_COLUMNS = ["seq", "tx_key", "owner_id", "logged_at", "facts"]


def only_valid(records: DataFrame) -> DataFrame:
    """Keep records without a rejection reason.

    Applied after de-duplication: a filter on an aggregated column stays above
    the aggregate, so the parse that computes ``reason`` runs once per record
    instead of being copied into a pushed-down filter.
    """
    return records.filter(F.col("reason").isNull()).drop("reason")


def valid_actions(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Typed valid actions, one row per seq."""
    columns = columns or ACTION_COLUMNS
    classified = classify_actions(tables.action_log(spark, folder))
    return only_valid(distinct_records(classified.select(*columns, "reason")))


def valid_transactions(spark: SparkSession, folder: str, columns: list[str] | None = None,
                       kinds: dict[str, list[str]] | None = None, keep_copies: bool = False,
                       log: DataFrame | None = None) -> DataFrame:
    """Valid transactions with ``facts`` ARRAY<FACT> (all elements, in order), one row per seq.

    ``keep_copies`` leaves redelivered copies in and so needs no shuffle, for
    jobs that only take the newest value of something.  ``log`` is another
    transaction log to read than the folder's ``tx_log``.
    """
    columns = columns or TX_COLUMNS
    classified = classify_transactions(log if log is not None else tables.tx_log(spark, folder), kinds)
    records = classified.select(*columns, "reason")
    return only_valid(records if keep_copies else distinct_records(records))


def log_facts(log: DataFrame) -> DataFrame:
    """Facts of the valid transactions of a raw log, batch or stream, copies included."""
    transactions = only_valid(classify_transactions(log).select("seq", "facts", "reason"))
    return explode_facts(transactions, keep=["seq"]).select(*FACT_COLUMNS)


def valid_entity_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid changelog records, one row per seq, with ``field_map`` (null for tombstones)."""
    classified = classify_entity_records(tables.entity_log(spark, folder))
    valid = only_valid(distinct_records(classified.select("seq", "entity", "fields", "logged_at", "reason")))
    return valid.withColumn("field_map", entity_field_map(F.col("fields")))
