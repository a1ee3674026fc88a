"""Jobs over the history of transaction logs: what held when, who moved where, and undoing what came after."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.functions.json import json_kind
from eventfold.operators.decode import ATTRIBUTE_RETRACTION, ENTITY_RETRACTION, VALUE_ASSERTION
from eventfold.operators.records import distinct_records
from eventfold.operators.spans import field_spans
from eventfold.operators.state import fold_state
from eventfold.plans.transactions import state_facts
from eventfold.sources import store, tables

LISTED_LOGS = ("tx_log", "list_log")


def _moments(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """When each record of a log was appended, and whose it is."""
    return distinct_records(tables.read_log(spark, folder, name).select("seq", "logged_at", "owner_id"))


def attribute_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every value of every attribute of every entity: from when to when it held, and who set it."""
    out = out or store.run_folder(spark, "attribute_history")
    spans = field_spans(state_facts(spark, folder, materialize=True, keep_copies=True))
    moments = _moments(spark, folder, "tx_log")
    begins = moments.select(F.col("seq").alias("from_seq"), F.col("logged_at").alias("from_at"), F.col("owner_id").alias("set_by"))
    ends = moments.select(F.col("seq").alias("to_seq"), F.col("logged_at").alias("to_at"))
    ended = spans.filter(F.col("to_seq").isNotNull()).join(ends, "to_seq")
    holding = spans.filter(F.col("to_seq").isNull()).withColumn("to_at", F.lit(None).cast("timestamp"))
    rows = ended.unionByName(holding).join(begins, "from_seq")
    store.write_table(rows.select("entity", "name", "value_json", "from_seq", "to_seq", "from_at", "to_at", "set_by"), f"{out}/history")
    return store.read_table(spark, f"{out}/history")


def memberships(facts: DataFrame) -> DataFrame:
    """Facts on the lists that items are in; a list that is no JSON text counts as none."""
    value = F.try_parse_json("value_json")
    other = (F.col("kind") == VALUE_ASSERTION) & (json_kind(value) != "string")
    return facts.filter((F.col("kind") == ENTITY_RETRACTION) | (F.col("name") == "list")).withColumns({
        "kind": F.when(other, ATTRIBUTE_RETRACTION).otherwise(F.col("kind")),
        "value_json": F.try_variant_get(value, "$", "string")})


def list_membership_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each time an item joins, changes or leaves a list, in both transaction logs."""
    found = None
    for name in LISTED_LOGS:
        facts = store.cut_lineage(memberships(state_facts(spark, folder, keep_copies=True, name=name)))
        spans = store.cut_lineage(field_spans(facts))
        left = spans.filter(F.col("to_seq").isNotNull()).select("entity", F.col("to_seq").alias("seq"), F.col("value_json").alias("from_list"))
        joined = spans.select("entity", F.col("from_seq").alias("seq"), F.col("value_json").alias("to_list"))
        changes = left.join(joined, ["entity", "seq"], "full_outer").join(_moments(spark, folder, name), "seq")
        rows = changes.select(F.lit(name).alias("log"), "seq", "entity", "from_list", "to_list", F.col("logged_at").alias("changed_at"))
        found = rows if found is None else found.unionByName(rows)
    return found


def undoing_facts(then: DataFrame, now: DataFrame) -> DataFrame:
    """The facts (entity, kind, name, value_json) that turn state ``now`` back into ``then``."""
    both = then.select("entity", F.col("fields").alias("then")).join(now.select("entity", F.col("fields").alias("now")), "entity", "full_outer")

    def fact(kind: str, name: Column, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), name.cast("string").alias("name"), value.cast("string").alias("value_json"))

    none = F.lit(None)
    changed = F.filter(F.map_entries("then"), lambda e: ~e["value"].eqNullSafe(F.try_element_at("now", e["key"])))
    added = F.filter(F.map_keys("now"), lambda name: ~F.map_contains_key("then", name))
    back = F.concat(F.coalesce(F.transform(changed, lambda e: fact(VALUE_ASSERTION, e["key"], e["value"])), F.array()),
                    F.coalesce(F.transform(added, lambda name: fact(ATTRIBUTE_RETRACTION, name, none)), F.array()))
    facts = F.when(F.col("then").isNull(), F.array(fact(ENTITY_RETRACTION, none, none))).otherwise(back)
    return both.select("entity", F.inline(facts)).select("entity", "kind", "name", "value_json")


def rollback_facts(spark: SparkSession, folder: str, as_of: int | None = None, out: str | None = None) -> DataFrame:
    """Undo everything after log position ``as_of`` (default: mid-log) by new facts, one transaction per entity.

    The transactions are appended to the log at ``out`` in the form of the
    transaction log, after its last position and under owner 0, the service
    itself; earlier records stay as they are.
    """
    out = out or store.run_folder(spark, "rollback_facts")
    log = tables.tx_log(spark, folder)
    low, high, last_time = log.agg(F.min("seq"), F.max("seq"), F.max("logged_at")).first()
    as_of = as_of if as_of is not None else ((low or 0) + (high or 0)) // 2
    facts = state_facts(spark, folder, materialize=True, keep_copies=True)
    undo = store.cut_lineage(undoing_facts(fold_state(facts.filter(F.col("seq") <= as_of)), fold_state(facts)))

    attribute = F.when(F.col("kind") != ENTITY_RETRACTION, F.struct(F.lit("todo-item").alias("namespace"), "name"))
    value = F.when(F.col("kind") == VALUE_ASSERTION, F.parse_json("value_json"))
    fact = F.struct(F.col("kind").alias("@type"), "entity", attribute.alias("attribute"), value.alias("value"))
    payload = F.to_json(F.struct(F.collect_list(fact).alias("facts")))
    transactions = undo.groupBy("entity").agg(payload.alias("payload"))
    # Each entity's facts stand in one transaction, so any order of the new positions gives the same state.
    numbered = transactions.select((F.monotonically_increasing_id() + F.lit((high or 0) + 1)).alias("seq"),
                                   F.concat(F.lit("undo-"), "entity").alias("tx_key"), F.lit(0).cast("long").alias("owner_id"), "payload",
                                   F.lit(last_time).cast("timestamp").alias("logged_at"))
    store.write_table(numbered, f"{out}/tx_log.parquet", mode="append")
    return undo
