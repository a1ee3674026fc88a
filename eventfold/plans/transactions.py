"""Jobs over the transaction log: typing, dead letters, stage 2 and entity state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.operators import state as st
from eventfold.operators.decode import classify_transactions, distinct_facts
from eventfold.operators.facts import explode_facts as explode_rows
from eventfold.operators.gather import gather_entities as gather_rows
from eventfold.operators.records import distinct_records
from eventfold.plans.common import valid_transactions
from eventfold.sources import store, tables

TX_FACT_COLUMNS = ["seq", "tx_key", "owner_id", "pos", "kind", "entity", "namespace", "name",
                   "value_type", "value_json"]


def split_transactions(spark: SparkSession, folder: str, out: str) -> tuple[str, str]:
    """Write valid transactions and rejected records as two tables under ``out``."""
    classified = classify_transactions(tables.on_all_cores(tables.tx_log(spark, folder)))
    rows = distinct_records(classified.select(
        "seq", "tx_key", "owner_id", "logged_at", "reason",
        F.when(F.col("reason").isNull(), F.size("facts")).cast("int").alias("fact_count"),
        F.when(F.col("reason").isNull(), distinct_facts(F.col("facts"))).alias("facts"),
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")))
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("rejected")
    store.write_table(rows.withColumn("outcome", outcome), f"{out}/transactions", partition_by=["outcome"])
    return f"{out}/transactions/outcome=valid", f"{out}/transactions/outcome=rejected"


def decode_transactions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Valid transactions, one row each, facts in order with equal facts collapsed."""
    out = out or store.run_folder(spark, "decode_transactions")
    valid, _ = split_transactions(spark, folder, out)
    return (store.read_table(spark, valid)
            .select("seq", "tx_key", "owner_id", "logged_at", "fact_count", "facts"))


def transaction_dead_letters(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rejected transaction records with their raw payload and reason."""
    out = out or store.run_folder(spark, "transaction_dead_letters")
    _, rejected = split_transactions(spark, folder, out)
    return store.read_table(spark, rejected).select("seq", "tx_key", "owner_id", "payload", "reason")


def fact_table(spark: SparkSession, folder: str, extra: list[str] | None = None, keep_copies: bool = False,
               name: str = "tx_log") -> DataFrame:
    """Every fact of every valid transaction of the log ``name``, with its position (repeats kept)."""
    keep = ["seq", "tx_key", "owner_id"] + (extra or [])
    log = tables.on_all_cores(tables.read_log(spark, folder, name))
    return explode_rows(valid_transactions(spark, folder, keep + ["facts"], keep_copies=keep_copies, log=log), keep=keep)


def explode_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table: one row per fact of each valid transaction."""
    return fact_table(spark, folder).select(*TX_FACT_COLUMNS)


def gather_entities(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stage 2: per valid transaction and entity, the folded partial map or a tombstone.

    Writes the changelog keyed by entity and the dead letters under ``out``.
    """
    out = out or store.run_folder(spark, "gather_entities")
    valid, _ = split_transactions(spark, folder, out)
    changes = gather_rows(store.read_table(spark, valid).select("seq", "tx_key", "owner_id", "facts"))
    store.write_table(changes, f"{out}/entity_changelog")
    return store.read_table(spark, f"{out}/entity_changelog")


def encode_changes(changes: DataFrame) -> DataFrame:
    """Entity changes as a keyed JSON log: key the entity, value a JSON object or SQL null."""
    embedded = F.transform_values(F.col("fields"), lambda k, v: F.parse_json(v))
    return changes.select("seq", F.col("entity").alias("key"),
                          F.when(F.col("fields").isNotNull(), F.to_json(embedded)).alias("value"))


def encode_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Encode stage 2's changelog as (key, value) JSON records and read them back."""
    out = out or store.run_folder(spark, "encode_log")
    changes = gather_rows(valid_transactions(spark, folder, ["seq", "tx_key", "owner_id", "facts"]))
    store.write_table(encode_changes(changes), f"{out}/entity_log_json")
    return store.read_table(spark, f"{out}/entity_log_json")


def state_facts(spark: SparkSession, folder: str, materialize: bool = False, keep_copies: bool = False,
                name: str = "tx_log") -> DataFrame:
    """Facts in fold order; ``materialize`` checkpoints them for jobs that read them many times.

    Folding to a state takes the newest fact of each field, so there redelivered
    copies may be kept.
    """
    facts = fact_table(spark, folder, keep_copies=keep_copies, name=name).select(*st.FACT_COLUMNS)
    return store.cut_lineage(facts) if materialize else facts


def current_state(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every entity's current fields, merging partial updates across transactions."""
    out = out or store.run_folder(spark, "current_state")
    store.write_table(st.fold_state(state_facts(spark, folder, keep_copies=True)), f"{out}/state")
    return store.read_table(spark, f"{out}/state")


def _seq_point(spark: SparkSession, folder: str, fraction: float):
    """A log position ``fraction`` of the way from the smallest to the largest seq."""
    bounds = tables.tx_log(spark, folder).agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    return bounds.select(F.floor(F.col("lo") + (F.col("hi") - F.col("lo")) * F.lit(fraction))
                         .cast("long")).scalar()


def state_as_of(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Every entity's state right after log position ``as_of`` (default: mid-log)."""
    as_of = _seq_point(spark, folder, 0.5) if as_of is None else F.lit(as_of)
    facts = state_facts(spark, folder, keep_copies=True)
    return st.fold_state(facts.filter(F.col("seq") <= as_of))


def state_changes_between(spark: SparkSession, folder: str, from_seq=None, to_seq=None) -> DataFrame:
    """Entities created, removed or changed between two positions (default: thirds of the log)."""
    lo = _seq_point(spark, folder, 1 / 3) if from_seq is None else F.lit(from_seq)
    hi = _seq_point(spark, folder, 2 / 3) if to_seq is None else F.lit(to_seq)
    facts = state_facts(spark, folder, materialize=True, keep_copies=True)
    return st.state_changes(st.fold_state(facts.filter(F.col("seq") <= lo)),
                            st.fold_state(facts.filter(F.col("seq") <= hi)))


def full_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Each entity's whole map after every transaction touching it."""
    return st.full_updates(state_facts(spark, folder, materialize=True))


def expand_retractions(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table with entity retractions replaced by per-field retractions."""
    return st.expand_retractions(state_facts(spark, folder, materialize=True))


def entity_revivals(spark: SparkSession, folder: str) -> DataFrame:
    """Entities emptied by retractions and later asserted again."""
    return st.revivals(st.full_updates(state_facts(spark, folder, materialize=True)))
