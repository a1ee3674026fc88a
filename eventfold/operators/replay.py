"""Replaying the action log: which items are live, completed and removed, and when.

Each item reduces to three positions in its owner's log:

* ``born``: its add;
* ``done``: the first accepted complete naming it, or its owner's first
  complete-all after ``born`` -- unless a delete removed it before;
* ``dead``: the first delete naming it after ``born``, or its owner's first
  clear-completed after ``done``, whichever comes first.

Nothing un-completes, so these positions follow from "first event after a
position" lookups, computed with aggregates (first complete / delete per item)
and one backward scan over each owner's bulk actions.  No step replays a
whole owner's history in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.operators.decode import ENTITY_RETRACTION, VALUE_ASSERTION
from eventfold.operators.derive import default_entity_id
from eventfold.operators.facts import json_string
from eventfold.operators.scan import blocked_scan, seq_block

ADD, DELETE, EDIT, COMPLETE = "ADD_TODO", "DELETE_TODO", "EDIT_TODO", "COMPLETE_TODO"
COMPLETE_ALL, CLEAR_COMPLETED = "COMPLETE_ALL", "CLEAR_COMPLETED"
TARGETED = [DELETE, EDIT, COMPLETE]


def _mark(seq: str = "seq", at: str = "logged_at") -> Column:
    """A position in the log with its time; min/max order by position."""
    return F.struct(F.col(seq).alias("seq"), F.col(at).alias("at"))


def _first(a: Column, b: Column) -> Column:
    return F.least(a, b)


def referenced_seq(item_id: Column) -> Column:
    """The add position an item id 'e-<seq>' refers to, or null for any other text."""
    digits = F.regexp_extract(item_id, r"^e-(0|[1-9][0-9]{0,18})$", 1)
    return F.when(digits != "", digits.try_cast("long"))


def item_lifecycle(actions: DataFrame, width: int | None = None) -> DataFrame:
    """One row per valid add: entity, owner_id, text, born, done and dead marks.

    ``actions`` are valid, de-duplicated actions (seq, owner_id, type, text,
    id, logged_at).  Marks are structs (seq, at); ``done_by`` is complete or
    all, ``dead_by`` delete or clear.
    """
    items = actions.filter(F.col("type") == ADD).select(
        default_entity_id().alias("entity"), "owner_id", _mark().alias("born"), "text")

    # First complete and first delete naming each item after its add.  The id
    # itself says which add it means, so the filter and the aggregate (with
    # map-side partial aggregation) run before any join.
    complete_seq = F.when(F.col("type") == COMPLETE, F.col("seq"))
    delete_seq = F.when(F.col("type") == DELETE, F.col("seq"))
    firsts = (actions.filter(F.col("type").isin(COMPLETE, DELETE))
              .filter(F.col("seq") > referenced_seq(F.col("id")))
              .groupBy(F.col("id").alias("entity"), "owner_id")
              .agg(F.min(complete_seq).alias("c1_seq"), F.min_by("logged_at", complete_seq).alias("c1_at"),
                   F.min(delete_seq).alias("d1_seq"), F.min_by("logged_at", delete_seq).alias("d1_at"))
              .select("entity", "owner_id",
                      F.when(F.col("c1_seq").isNotNull(), _mark("c1_seq", "c1_at")).alias("c1"),
                      F.when(F.col("d1_seq").isNotNull(), _mark("d1_seq", "d1_at")).alias("d1")))

    # Next complete-all and next clear-completed after every position that can
    # be an item's born or done mark.
    anchors = actions.filter(F.col("type").isin(ADD, COMPLETE, COMPLETE_ALL, CLEAR_COMPLETED)).select(
        "owner_id", "seq", "type", "logged_at")
    nexts = blocked_scan(
        anchors, ["owner_id"], ["seq"], seq_block("seq", width),
        {"next_all": ("min", F.when(F.col("type") == COMPLETE_ALL, _mark())),
         "next_clear": ("min", F.when(F.col("type") == CLEAR_COMPLETED, _mark()))},
        forward=False, inclusive=False, width=width).select("owner_id", "seq", "next_all", "next_clear")

    with_firsts = items.join(firsts, ["entity", "owner_id"], "left")
    # Both lookups read the same projection of the scan, so it is computed once.
    at_born = nexts.select("owner_id", F.col("seq").alias("_at"), F.col("next_all").alias("ca"),
                           F.col("next_clear").alias("_unused"))
    staged = (with_firsts.withColumn("_at", F.col("born.seq"))
              .join(at_born, ["owner_id", "_at"], "left").drop("_at", "_unused"))
    done_candidate = _first(F.col("c1"), F.col("ca"))
    before_delete = F.col("d1").isNull() | (done_candidate["seq"] < F.col("d1")["seq"])
    staged = staged.select(
        "entity", "owner_id", "text", "born", "d1",
        F.when(before_delete, done_candidate).alias("done"),
        F.when(before_delete & done_candidate.isNotNull(),
               F.when(F.col("c1").eqNullSafe(done_candidate), "complete").otherwise("all")).alias("done_by"))

    at_done = nexts.select("owner_id", F.col("seq").alias("_at"), F.col("next_all").alias("_unused"),
                           F.col("next_clear").alias("cc"))
    # Items never completed look nothing up; numbers of their own keep them from meeting in one task.
    own_number = -1 - F.shiftrightunsigned(F.xxhash64("entity"), 1)
    joined = (staged.withColumn("_at", F.coalesce("done.seq", own_number))
              .join(at_done, ["owner_id", "_at"], "left").drop("_at", "_unused")
              .withColumn("cc", F.when(F.col("done").isNotNull(), F.col("cc"))))
    dead = _first(F.col("d1"), F.col("cc"))
    return joined.select(
        "entity", "owner_id", "text", "born", "done", "done_by", dead.alias("dead"),
        F.when(dead.isNotNull(), F.when(F.col("d1").eqNullSafe(dead), "delete").otherwise("clear"))
        .alias("dead_by"))


def lifecycle_columns(lifecycle: DataFrame) -> DataFrame:
    """The lifecycle as flat columns: born/done/dead seq and time."""
    return lifecycle.select(
        "entity", "owner_id",
        F.col("born.seq").alias("born_seq"), F.col("done.seq").alias("done_seq"),
        F.col("dead.seq").alias("dead_seq"),
        F.col("born.at").alias("born_at"), F.col("done.at").alias("done_at"),
        F.col("dead.at").alias("dead_at"))


def target_outcomes(actions: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Every targeted action (delete, edit, complete) with ``accepted`` and ``reason``.

    An action is accepted when its id is an item its own owner added before it
    and the item is still live.  ``reason`` for the others, first that
    applies: null_id, never_added, other_owner, not_live.  Joined on the item
    id; a hot id is split by adaptive skew-join handling.
    """
    targeted = actions.filter(F.col("type").isin(*TARGETED))
    items = lifecycle.select(F.col("entity").alias("_item"), F.col("owner_id").alias("item_owner"),
                             F.col("born.seq").alias("born_seq"), F.col("dead.seq").alias("dead_seq"))
    # Actions without an id name no item; texts of their own, which no item has, spread them over all tasks.
    item = F.coalesce("id", F.concat(F.lit("no item "), F.col("seq")))
    joined = targeted.withColumn("_item", item).join(items, "_item", "left")
    exists = F.col("born_seq").isNotNull() & (F.col("born_seq") < F.col("seq"))
    own = exists & (F.col("item_owner") == F.col("owner_id"))
    live = own & (F.col("dead_seq").isNull() | (F.col("seq") <= F.col("dead_seq")))
    accepted = F.when(F.col("type") == DELETE, live & F.col("dead_seq").eqNullSafe(F.col("seq"))) \
        .otherwise(live & (F.col("dead_seq").isNull() | (F.col("seq") < F.col("dead_seq"))))
    reason = (F.when(F.col("id").isNull(), "null_id")
              .when(~exists, "never_added")
              .when(~own, "other_owner")
              .when(~accepted, "not_live"))
    return joined.select(*actions.columns, F.coalesce(accepted, F.lit(False)).alias("accepted"),
                         F.when(~F.coalesce(accepted, F.lit(False)), reason).alias("reason"))


def _fact_row(seq: Column, owner: Column, kind: str, entity: Column, name, value_json) -> list[Column]:
    return [F.concat(F.lit("t-"), seq.cast("string")).alias("tx_id"), seq.alias("seq"), owner.alias("owner_id"),
            F.lit(kind).alias("kind"), entity.alias("entity"),
            (name if isinstance(name, Column) else F.lit(name)).cast("string").alias("name"),
            (value_json if isinstance(value_json, Column) else F.lit(value_json)).cast("string").alias("value_json")]


def replayed_facts(actions: DataFrame, lifecycle: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The facts the replay emits: tx_id, seq, owner_id, kind, entity, name, value_json."""
    seq, owner = F.col("seq"), F.col("owner_id")
    adds = actions.filter(F.col("type") == ADD)
    add_text = adds.select(*_fact_row(seq, owner, VALUE_ASSERTION, default_entity_id(), "text",
                                      json_string(F.col("text"))))
    add_done = adds.select(*_fact_row(seq, owner, VALUE_ASSERTION, default_entity_id(), "completed", "false"))
    edits = outcomes.filter((F.col("type") == EDIT) & F.col("accepted")).select(
        *_fact_row(seq, owner, VALUE_ASSERTION, F.col("id"), "text", json_string(F.col("text"))))
    completes = outcomes.filter((F.col("type") == COMPLETE) & F.col("accepted")).select(
        *_fact_row(seq, owner, VALUE_ASSERTION, F.col("id"), "completed", "true"))
    deletes = outcomes.filter((F.col("type") == DELETE) & F.col("id").isNotNull()).select(
        *_fact_row(seq, owner, ENTITY_RETRACTION, F.col("id"), None, None))
    bulk_done = lifecycle.filter(F.col("done_by") == "all").select(
        *_fact_row(F.col("done.seq"), owner, VALUE_ASSERTION, F.col("entity"), "completed", "true"))
    bulk_dead = lifecycle.filter(F.col("dead_by") == "clear").select(
        *_fact_row(F.col("dead.seq"), owner, ENTITY_RETRACTION, F.col("entity"), None, None))
    out = add_text
    for part in (add_done, edits, completes, deletes, bulk_done, bulk_dead):
        out = out.unionByName(part)
    return out


def bulk_expansions(lifecycle: DataFrame, which: str) -> DataFrame:
    """Actions a bulk action expands into: complete-all -> COMPLETE_TODO, clear -> DELETE_TODO."""
    if which == COMPLETE_ALL:
        rows, mark, tag = lifecycle.filter(F.col("done_by") == "all"), "done", COMPLETE
    else:
        rows, mark, tag = lifecycle.filter(F.col("dead_by") == "clear"), "dead", DELETE
    return rows.select(F.col(f"{mark}.seq").alias("source_seq"), "owner_id",
                       F.lit(tag).alias("type"), F.col("entity").alias("id"))


def current_items(lifecycle: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Live items after the last action: text from the add or last accepted edit."""
    accepted = outcomes.filter(F.col("accepted") & F.col("type").isin(EDIT, COMPLETE))
    per_item = accepted.groupBy(F.col("id").alias("entity")).agg(
        F.max(F.when(F.col("type") == EDIT, F.struct(F.col("seq"), F.col("text")))).alias("last_edit"),
        F.max("seq").alias("last_touch"))
    live = lifecycle.filter(F.col("dead").isNull())
    joined = live.join(per_item, "entity", "left")
    text = F.when(F.col("last_edit").isNotNull(), F.col("last_edit")["text"]).otherwise(F.col("text"))
    last_seq = F.greatest(F.col("born.seq"), F.col("last_touch"),
                          F.when(F.col("done_by") == "all", F.col("done.seq")))
    return joined.select("entity", "owner_id", text.alias("text"),
                         F.col("done").isNotNull().alias("completed"),
                         F.col("born.seq").alias("added_seq"), last_seq.alias("last_seq"))


def owner_counts(lifecycle: DataFrame) -> DataFrame:
    """The to-do footer per owner."""
    live = F.col("dead").isNull()
    return (lifecycle.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("added"),
        F.count(F.when(live, 1)).alias("live"),
        F.count(F.when(live & F.col("done").isNotNull(), 1)).alias("completed"))
        .select("owner_id", "added", "live", (F.col("live") - F.col("completed")).alias("active"),
                "completed", (F.col("added") - F.col("live")).alias("removed")))
