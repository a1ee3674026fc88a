"""What the replay and the fold remember between micro-batches, kept in tables.

Each batch is worked out with the joins and aggregates of the batch jobs: first
the state that its owners or entities had before it, then its own records.  So
a busy owner or entity is shared by many tasks, and a batch costs no call per
item.  Tables are read as they were before the batch, so a batch that is run
again after a stop gives the same rows.  Records not newer than the last one
applied to their owner or entity are redelivered copies and are skipped.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.operators import replay as rp
from eventfold.operators.decode import VALUE_ASSERTION
from eventfold.operators.state import FACT_COLUMNS
from eventfold.operators.upsert import STATE, merge_facts
from eventfold.sources.store import cut_lineage
from eventfold.sources.versioned import merge_by_key, merge_newest, read_versioned

ITEMS = "entity string, owner_id long, born long, done long, done_by string"
FOOTER = "owner_id long, newest struct<seq:long,added:long,live:long,completed:long>"
# Position of the facts that state a batch's entities as they were before it.
BEFORE = -2**62


class ReplayedBatch(NamedTuple):
    """One batch of actions after the replay."""

    records: DataFrame  # classified actions that were not applied before
    late: DataFrame  # those older than the last action applied to their owner
    actions: DataFrame  # valid new actions
    items: DataFrame  # lifecycle of its owners' items, with what earlier batches knew: ``known`` and ``was_done``
    footer: DataFrame  # new counts of its owners

    @property
    def lifecycle(self) -> DataFrame:
        """The lifecycle in which only this batch's bulk actions complete items."""
        return self.items.withColumn("done_by", F.when(F.col("was_done").isNull(), F.col("done_by")))


def _essential_actions(items: DataFrame) -> DataFrame:
    """The applied actions that made live items what they are; replaying them alone gives the same items."""
    def actions(rows: DataFrame, kind: str, seq: str, item: str | None = None) -> DataFrame:
        return rows.select(F.col(seq).alias("seq"), "owner_id", F.lit(kind).alias("type"), F.lit(None).cast("string").alias("text"),
                           (F.col(item) if item else F.lit(None).cast("string")).alias("id"))

    completed = actions(items.filter(F.col("done_by") == "complete"), rp.COMPLETE, "done", "entity")
    bulk = actions(items.filter(F.col("done_by") == "all"), rp.COMPLETE_ALL, "done").distinct()
    return actions(items, rp.ADD, "born").unionByName(completed).unionByName(bulk)


def replay_batch(records: DataFrame, out: str, batch: int) -> ReplayedBatch:
    """Replay distinct classified actions (seq, owner_id, type, text, id, reason, ...) on the state stored under ``out``."""
    spark = records.sparkSession
    owners = read_versioned(spark, f"{out}/footer", FOOTER, batch).select("owner_id", F.col("newest.seq").alias("applied"), F.col("newest.added").alias("added"))
    dated = records.join(owners.select("owner_id", "applied"), "owner_id", "left")
    new = dated.filter(F.col("applied").isNull() | (F.col("seq") > F.col("applied"))).drop("applied")
    new = cut_lineage(new) if batch else records  # nothing was applied before the first batch
    actions = new.filter(F.col("reason").isNull()).select("seq", "owner_id", "type", "text", "id")

    before = read_versioned(spark, f"{out}/items", ITEMS, batch).join(new.select("owner_id").distinct(), "owner_id", "left_semi")
    replayed = actions.unionByName(_essential_actions(before)).withColumn("logged_at", F.lit(None).cast("timestamp"))
    known = before.select("entity", F.lit(True).alias("known"), F.col("done").alias("was_done"))
    items = cut_lineage(rp.item_lifecycle(replayed).join(known, "entity", "left"))

    live = F.col("dead").isNull()
    counts = items.groupBy("owner_id").agg(
        F.count(F.when(F.col("known").isNull(), 1)).alias("new"), F.count(F.when(live, 1)).alias("live"),
        F.count(F.when(live & F.col("done").isNotNull(), 1)).alias("completed"))
    def number(name: str):
        return F.coalesce(name, F.lit(0))

    footer = (new.groupBy("owner_id").agg(F.max("seq").alias("seq")).join(counts, "owner_id", "left").join(owners, "owner_id", "left")
              .select("owner_id", F.struct("seq", (number("added") + number("new")).alias("added"), number("live").alias("live"),
                                           number("completed").alias("completed")).alias("newest")))
    return ReplayedBatch(new, dated.filter(F.col("seq") < F.col("applied")).drop("applied"), actions, items, footer)


def store_replay(replayed: ReplayedBatch, out: str, batch: int) -> None:
    """Keep the live items and counts after ``batch``; storing a batch again changes nothing."""
    gone = F.col("dead").isNotNull()
    finished = F.col("done").isNotNull() & F.col("was_done").isNull()
    changes = replayed.items.filter(F.when(F.col("known"), gone | finished).otherwise(~gone)).select(
        "entity", "owner_id", F.col("born.seq").alias("born"), F.col("done.seq").alias("done"), "done_by", gone.alias("gone"))
    merge_by_key(changes, f"{out}/items", ITEMS, "entity", lambda stored, new: stored.join(new, "entity", "left_anti").unionByName(
        new.filter(~F.col("gone")).drop("gone")), upto=batch)
    merge_newest(replayed.footer, f"{out}/footer", FOOTER, "owner_id", upto=batch)


class FactBatch(NamedTuple):
    """One batch of facts."""

    new: DataFrame  # facts that were not applied before
    before: DataFrame  # facts at position ``BEFORE`` that state its entities as they were


def fact_batch(facts: DataFrame, out: str, batch: int) -> FactBatch:
    """Distinct facts beside the state of their entities that is stored under ``out``."""
    if not batch:  # nothing was applied before the first one
        return FactBatch(facts, facts.limit(0))
    stored = read_versioned(facts.sparkSession, f"{out}/state", STATE, batch).select("entity", "fields", "last_seq")
    dated = facts.join(stored.select("entity", "last_seq"), "entity", "left")
    facts = cut_lineage(dated.filter(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))).select(*FACT_COLUMNS))
    held = stored.join(facts.select("entity").distinct(), "entity", "left_semi").select(
        "entity", F.posexplode("fields").alias("pos", "name", "value_json"))
    before = held.select(F.lit(BEFORE).cast("long").alias("seq"), "pos", F.lit(VALUE_ASSERTION).alias("kind"), "entity", "name", "value_json")
    return FactBatch(facts, cut_lineage(before))  # the fold reads them several times


def store_facts(facts: FactBatch, out: str, batch: int) -> None:
    """Keep the entities after ``batch``; storing a batch again changes nothing."""
    merge_facts(facts.new, f"{out}/state", upto=batch)
