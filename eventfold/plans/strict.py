"""Strict reading: a consumer that stops at the first record it cannot read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.operators.decode import classify_actions, classify_entity_records, classify_transactions
from eventfold.operators.records import distinct_records, require_valid
from eventfold.sources import tables

# How each log is read, and its column that holds the record's text.
READERS = {
    "action_log": (classify_actions, "payload"),
    "tx_log": (classify_transactions, "payload"),
    "entity_log": (classify_entity_records, "fields"),
}


def read_strictly(spark: SparkSession, folder: str, log: str) -> DataFrame:
    """The decoded records of a log; the job fails on the first one that is invalid, naming log, reason and text."""
    classify, payload = READERS[log]
    return require_valid(classify(tables.read_log(spark, folder, log)), log, payload)


def first_failures(log: DataFrame, classified: DataFrame, payload: str) -> DataFrame:
    """Per partition of a log, the invalid record with the smallest seq and the number of records before it.

    Both are aggregates over all records at once: no partition is read in
    order, so one long partition keeps as many tasks busy as many short ones.
    """
    failure = F.min(F.struct("seq", "reason", F.col(payload).alias("payload"))).alias("failure")
    failures = classified.filter(F.col("reason").isNotNull()).groupBy("log_partition").agg(failure)
    records = distinct_records(log.select("log_partition", "seq"))
    # A log that is one partition has no number for it.
    same = records["log_partition"].eqNullSafe(failures["log_partition"])
    read = F.col("failure").isNull() | (F.col("seq") < F.col("failure.seq"))
    halts = records.join(F.broadcast(failures), same, "left").groupBy(records["log_partition"]).agg(
        F.count(F.when(read, 1)).alias("records_read"), F.first("failure").alias("failure"))
    return halts.select("log_partition", "records_read", F.col("failure.seq").alias("halt_seq"), "failure.reason", "failure.payload")


def strict_read_halts(spark: SparkSession, folder: str) -> DataFrame:
    """Where a strict reader of each log partition would stop, why, and how many records it reads before."""
    found = None
    for name, (classify, payload) in READERS.items():
        log = tables.read_log(spark, folder, name)
        if "log_partition" not in log.columns:
            log = log.withColumn("log_partition", F.lit(None).cast("int"))
        halts = first_failures(log, classify(log), payload).select(F.lit(name).alias("log"), "*")
        found = halts if found is None else found.unionByName(halts)
    return found
