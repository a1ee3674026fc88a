"""Jobs over the loose fact log, and writing transactions partitioned by owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.operators import assemble as asm
from eventfold.operators.records import distinct_records
from eventfold.operators.scan import numbered
from eventfold.operators.state import fold_state
from eventfold.plans.common import valid_transactions
from eventfold.sources import store, tables


def _status(spark: SparkSession, folder: str) -> DataFrame:
    records = distinct_records(tables.fact_log(spark, folder))
    return asm.group_status(records)


def assemble_transactions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Complete transactions regrouped from loose facts; incomplete ones stay pending.

    Released transactions are written in release order and pending groups
    with their facts to a separate table, to be completed by later facts.
    """
    out = out or store.run_folder(spark, "assemble_transactions")
    status = store.cut_lineage(_status(spark, folder))
    store.write_table(asm.released(status).repartitionByRange("released_seq").sortWithinPartitions("released_seq"),
                      f"{out}/released")
    store.write_table(status.filter(F.col("reason").isNotNull()), f"{out}/pending")
    return store.read_table(spark, f"{out}/released")


def pending_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Loose-fact groups that cannot be released yet, with why."""
    return asm.pending(_status(spark, folder))


def assembled_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current entity state from complete transactions applied in release order."""
    return fold_state(asm.released_facts(asm.released(_status(spark, folder))))


def assembly_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Time from first to last arriving fact of each complete transaction."""
    status = _status(spark, folder).filter(F.col("reason").isNull())
    latency = F.floor((F.unix_micros("last_at") - F.unix_micros("first_at")) / F.lit(1000)).cast("long")
    return status.select("tx_key", "first_at", "last_at", latency.alias("latency_ms"),
                         F.col("records").cast("long").alias("records"))


def partition_by_owner(spark: SparkSession, folder: str, partitions: int = 8,
                       out: str | None = None) -> DataFrame:
    """Write valid transactions so each owner's records share one of ``partitions`` partitions.

    Within a partition, records are in seq order and ``out_offset`` counts
    them.  Several tasks write the partition of a hot owner, as consecutive
    files.
    """
    out = out or store.run_folder(spark, "partition_by_owner")
    txs = store.cut_lineage(valid_transactions(spark, folder, ["seq", "tx_key", "owner_id", "logged_at", "facts"]))
    placed = txs.withColumn("out_partition", F.pmod(F.xxhash64("owner_id"), F.lit(partitions)).cast("int"))
    offsets = numbered(placed, "out_partition", "seq").withColumnRenamed("position", "out_offset")
    store.write_table(offsets, f"{out}/transactions", partition_by=["out_partition"])
    return store.read_table(spark, f"{out}/transactions").select(
        "seq", "tx_key", "owner_id", F.col("out_partition").cast("int"), "out_offset")
