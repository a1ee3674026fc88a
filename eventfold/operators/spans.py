"""How long each field of an entity kept each value.

A field's value holds from the transaction that asserts it to the next one that
changes or retracts it.  These spans come from each fact's neighbours among the
facts on the same field and the entity's retractions, so there are never more
of them than facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.operators.decode import ENTITY_RETRACTION, VALUE_ASSERTION
from eventfold.operators.scan import DEFAULT_WIDTH, blocked_scan, seq_block
from eventfold.sources.store import cut_lineage

NEVER = 2**63 - 1
# Touches of an entity that are matched with its spans together.
TOUCHES_AT_ONCE = 16


def entity_touches(facts: DataFrame, width: int | None = None) -> DataFrame:
    """Every (``entity``, ``seq``) of ``facts`` once, kept for the joins that read it.

    ``later`` counts the entity's later touches, so its newest one has 0.
    ``clear_pos`` is the place of the last entity retraction in the transaction,
    ``next_clear`` the next later touch (seq, later) with one, or (NEVER, -1).
    """
    clear_pos = F.max(F.when(F.col("kind") == ENTITY_RETRACTION, F.col("pos")))
    touches = cut_lineage(facts.groupBy("entity", "seq").agg(clear_pos.alias("clear_pos"))).withColumn("block", seq_block("seq", width))
    touches = blocked_scan(touches, ["entity"], ["seq"], "block", {"later": ("sum", F.lit(1))}, forward=False, inclusive=False)
    clear = F.when(F.col("clear_pos").isNotNull(), F.struct("seq", "later"))
    touches = blocked_scan(touches, ["entity"], ["seq"], "block", {"next_clear": ("min", clear)}, forward=False, inclusive=False)
    never = F.struct(F.lit(NEVER).alias("seq"), F.lit(-1).cast("long").alias("later"))
    return cut_lineage(touches.select("entity", "seq", "later", "clear_pos", F.coalesce("next_clear", never).alias("next_clear")))


def field_spans(facts: DataFrame, width: int | None = None, touches: DataFrame | None = None) -> DataFrame:
    """Rows (``entity``, ``name``, ``value_json``, ``from_seq``, ``to_seq``) of unbroken spans with one value.

    ``facts`` has seq, pos, kind, entity, name, value_json and may hold
    redelivered copies.  Fields are looked at after whole transactions.
    ``to_seq`` is the transaction that ends the span, null if the value still
    holds.  Asserting the same value again begins no new span, nor does
    retracting and restoring it within one transaction.  ``from_later`` and
    ``to_later`` count the entity's touches after these two transactions, -1
    for a value that still holds.  ``touches`` are the :func:`entity_touches`
    of ``facts``, if the caller has them.
    """
    touches = entity_touches(facts, width) if touches is None else touches
    # The fields are scanned in blocks of ``width`` touches.  Few entities have more of them than that: at most one for each full block.
    width = width or DEFAULT_WIDTH
    busy = touches.filter(F.col("later") == width).select("entity", F.lit(True).alias("busy"))
    touches = touches.join(F.broadcast(busy), "entity", "left").withColumn("busy", F.coalesce("busy", F.lit(False)))

    # Rows that the join has dealt by entity and seq are grouped where they are.
    cells = facts.filter(F.col("kind") != ENTITY_RETRACTION).join(touches, ["entity", "seq"]).groupBy(
        "entity", "seq", "name", "busy", "later", "clear_pos", "next_clear").agg(F.max(F.struct("pos", "kind", "value_json")).alias("last"))
    holds = (F.col("last.kind") == VALUE_ASSERTION) & (F.col("clear_pos").isNull() | (F.col("last.pos") > F.col("clear_pos")))
    cells = cut_lineage(cells.select("entity", "name", "busy", "seq", "later", "next_clear", F.when(holds, F.col("last.value_json")).alias("value_json")))
    cells = cells.withColumn("block", -F.floor(F.col("later") / width))

    field = ["entity", "name", "busy"]
    cells = blocked_scan(cells, field, ["seq"], "block", {"before": ("max", F.struct("seq", "value_json", "next_clear"))},
                         inclusive=False, spread="busy")
    kept = (F.col("value_json") == F.col("before.value_json")) & (F.col("before.next_clear.seq") >= F.col("seq"))
    # Where a span begins, the one before it has ended: there, or at a retraction of the entity in between.
    ended = F.when(~F.coalesce(kept, F.lit(False)), F.least(F.struct("seq", "later"), "before.next_clear"))
    spans = blocked_scan(cells.withColumn("ended", ended).drop("before"), field, ["seq"], "block",
                         {"next_end": ("min", F.col("ended")), "last_clear": ("max", F.col("next_clear"))},
                         forward=False, inclusive=False, spread="busy")
    to = F.coalesce("next_end", F.greatest("next_clear", "last_clear"))
    return spans.filter(F.col("ended").isNotNull() & F.col("value_json").isNotNull()).withColumn("to", to).select(
        "entity", "name", "value_json", F.col("seq").alias("from_seq"), F.nullif("to.seq", F.lit(NEVER)).alias("to_seq"),
        F.col("later").alias("from_later"), F.col("to.later").alias("to_later"))


def maps_at_touches(facts: DataFrame, width: int | None = None) -> DataFrame:
    """Every (``seq``, ``entity``) of ``facts`` with ``entries``, the fields (name, value) that hold after it.

    An entity's touches are matched with its spans a few at a time, so a span
    only meets touches that it covers or that lie close to it.
    """
    def part(later):
        return F.floor(later / TOUCHES_AT_ONCE)

    touches = entity_touches(facts, width)
    spans = field_spans(facts, width, touches).select(
        "entity", "name", "value_json", "from_later", "to_later",
        F.explode(F.sequence(part(F.col("to_later") + 1), part(F.col("from_later")))).alias("part"))
    covered = (F.col("later") <= F.col("from_later")) & (F.col("later") > F.col("to_later"))
    held = touches.select("entity", "seq", "later", part(F.col("later")).alias("part")).alias("t").join(
        spans.alias("s"), (F.col("t.entity") == F.col("s.entity")) & (F.col("t.part") == F.col("s.part")) & covered, "left")
    # With ``part`` among the keys, rows are grouped where the join has put them.
    entry = F.when(F.col("value_json").isNotNull(), F.struct("name", F.col("value_json").alias("value")))
    return held.groupBy("t.entity", "t.part", "seq").agg(F.collect_list(entry).alias("entries")).select("seq", "entity", "entries")
