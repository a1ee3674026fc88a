"""Stage 1 and stage 2 with caller-supplied rules, and random record keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.operators.derive import TODO_RULES, UPDATE_RULES, Rule
from eventfold.operators.derive import derive_with_rules as derive_rows
from eventfold.operators.facts import explode_facts
from eventfold.operators.gather import DEFAULT_FOLD, FoldRule, gather_with_rules
from eventfold.operators.records import distinct_records
from eventfold.plans.common import valid_actions, valid_transactions
from eventfold.sources import tables


def derive_with_rules(spark: SparkSession, folder: str, rules: dict[str, Rule] | None = None) -> DataFrame:
    """Stage 1 over the action log with the given rules (default: add, delete, edit, complete)."""
    rules = rules if rules is not None else {**TODO_RULES, **UPDATE_RULES}
    txs = derive_rows(valid_actions(spark, folder, ["seq", "owner_id", "type", "text", "id"]), rules)
    return explode_facts(txs, keep=["tx_id", "seq", "owner_id"]).drop("pos")


def fold_with_rules(spark: SparkSession, folder: str, rules: dict[str, FoldRule] | None = None,
                    kinds: dict[str, list[str]] | None = None) -> DataFrame:
    """Stage 2 over the transaction log with the given fold rules (default: the three fact kinds).

    ``kinds`` declares the properties of any new fact kinds so the decoder
    accepts them instead of rejecting their transactions.
    """
    txs = valid_transactions(spark, folder, ["seq", "tx_key", "owner_id", "facts"], kinds)
    return gather_with_rules(txs, rules if rules is not None else DEFAULT_FOLD)


def with_random_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct action record with a fresh random version-4 UUID key."""
    records = distinct_records(tables.action_log(spark, folder).select("seq"))
    return records.select("seq", F.expr("uuid()").alias("key"))
