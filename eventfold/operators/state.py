"""Entity state from facts: current, as of a position, and after every transaction.

Facts apply in order of (seq, pos): an assertion sets field ``name``, an
attribute retraction removes it and an entity retraction empties the entity.
So a field's value is its last assertion or attribute retraction, counted only
when it comes after the entity's last retraction.  That is a max over
(seq, pos) per (entity, name) -- an aggregate with map-side partial
aggregation, so a hot entity never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfold.operators.decode import ATTRIBUTE_RETRACTION, ENTITY_RETRACTION, VALUE_ASSERTION
from eventfold.operators.scan import blocked_scan, seq_block
from eventfold.operators.spans import maps_at_touches
from eventfold.sources.store import cut_lineage

FACT_COLUMNS = ["seq", "pos", "kind", "entity", "name", "value_json"]


def _event(seq: Column, pos: Column, kind: Column, value_json: Column) -> Column:
    return F.struct(seq.alias("seq"), pos.alias("pos"), kind.alias("kind"), value_json.alias("value_json"))


def _later(a: Column, b: Column) -> Column:
    """Whether event ``a`` comes after event ``b`` (null ``b`` counts as never)."""
    return b.isNull() | (F.struct(a["seq"], a["pos"]) > F.struct(b["seq"], b["pos"]))


def _sorted_map(entries: Column) -> Column:
    """MAP from ARRAY<STRUCT<name, value>>, keys in ascending order; empty gives null."""
    return F.when(F.size(entries) > 0, F.map_from_entries(F.array_sort(entries)))


def fact_cells(facts: DataFrame) -> DataFrame:
    """Per (entity, cell) the last event; the cell of an entity retraction is null.

    Merging two cell tables is again a max per cell, so cells can be kept
    incrementally (a streaming aggregate) and in any order of arrival.
    """
    cell_name = F.when(F.col("kind") != ENTITY_RETRACTION, F.col("name"))
    return (facts
            .filter(F.col("kind").isin(VALUE_ASSERTION, ENTITY_RETRACTION, ATTRIBUTE_RETRACTION))
            .groupBy("entity", cell_name.alias("cell"))
            .agg(F.max(_event(F.col("seq"), F.col("pos"), F.col("kind"), F.col("value_json"))).alias("last")))


def entities_from_cells(cells: DataFrame) -> DataFrame:
    """Every entity of a cell table with its map (null if empty), largest seq and cells.

    A field is in the map if its last event is an assertion after the last clear.
    """
    per_entity = cells.groupBy("entity").agg(
        F.max("last.seq").alias("last_seq"),
        F.max(F.when(F.col("cell").isNull(), F.col("last"))).alias("cleared"),
        F.collect_list(F.struct("cell", "last")).alias("cells"))
    live = F.filter(F.col("cells"), lambda c: (c["last"]["kind"] == VALUE_ASSERTION)
                    & _later(c["last"], F.col("cleared")))
    fields = _sorted_map(F.transform(live, lambda c: F.struct(c["cell"].alias("name"),
                                                              c["last"]["value_json"].alias("value"))))
    return per_entity.select("entity", fields.alias("fields"), "last_seq", "cells")


def fold_state(facts: DataFrame, keep_last_seq: bool = True) -> DataFrame:
    """Final field map of every entity with a non-empty map.

    ``facts`` has seq, pos, kind, entity, name, value_json.  Output: entity,
    fields MAP<STRING,STRING> (keys sorted), last_seq (largest seq of a fact
    on the entity).
    """
    out = (entities_from_cells(fact_cells(facts)).filter(F.col("fields").isNotNull())
           .select("entity", "fields", "last_seq"))
    return out if keep_last_seq else out.drop("last_seq")


def state_as_of(facts: DataFrame, as_of: int) -> DataFrame:
    """State after every fact with seq at most ``as_of`` (a filter that reaches the scan)."""
    return fold_state(facts.filter(F.col("seq") <= F.lit(as_of)))


def _sorted_entries(fields: Column) -> Column:
    return F.array_sort(F.map_entries(fields))


def same_fields(a: Column, b: Column) -> Column:
    """Null-safe equality of two field maps (values are canonical JSON text)."""
    return _sorted_entries(a).eqNullSafe(_sorted_entries(b))


def state_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Entities created, removed or changed between two states."""
    b = before.select("entity", F.col("fields").alias("before"))
    a = after.select("entity", F.col("fields").alias("after"))
    joined = b.join(a, "entity", "full_outer")
    change = (F.when(F.col("before").isNull(), "created")
              .when(F.col("after").isNull(), "removed")
              .otherwise("changed"))
    return (joined.filter(~same_fields(F.col("before"), F.col("after")))
            .select("entity", change.alias("change"), "before", "after"))


def full_updates(facts: DataFrame, width: int | None = None) -> DataFrame:
    """The entity's whole map after every transaction that touches it (null when empty).

    Output: seq, entity, fields.  One row per (seq, entity) among the facts.
    """
    return maps_at_touches(facts, width).select("seq", "entity", _sorted_map(F.col("entries")).alias("fields"))


def expand_retractions(facts: DataFrame, width: int | None = None) -> DataFrame:
    """Replace each entity retraction by one attribute retraction per field live just before it.

    Output: seq, pos, sub, kind, entity, name, value_json; expansions are
    numbered by ``sub`` in ascending name order.  Other facts keep sub 0.
    Each fact looks ahead to the entity's next retraction, which then takes the
    fields whose last fact before it is an assertion.
    """
    retraction = F.when(F.col("kind") == ENTITY_RETRACTION, F.struct("seq", "pos"))
    ahead = blocked_scan(facts.select(*FACT_COLUMNS), ["entity"], ["seq", "pos"], seq_block("seq", width),
                         {"ends": ("min", retraction)}, forward=False, inclusive=False, width=width)
    others = ahead.filter(F.col("kind") != ENTITY_RETRACTION)
    lasts = others.filter(F.col("ends").isNotNull()).groupBy("entity", "ends", "name").agg(F.max(F.struct("seq", "pos", "kind")).alias("last"))
    expanded = lasts.filter(F.col("last.kind") == VALUE_ASSERTION).select("ends.seq", "ends.pos", "entity", "name")
    numbered = expanded.withColumn(
        "sub", (F.row_number().over(Window.partitionBy("seq", "pos").orderBy("name")) - 1).cast("int"))
    columns = ["seq", "pos", "sub", "kind", "entity", "name", "value_json"]
    return others.withColumn("sub", F.lit(0)).select(*columns).unionByName(
        numbered.withColumn("kind", F.lit(ATTRIBUTE_RETRACTION)).withColumn("value_json", F.lit(None).cast("string")).select(*columns))


def revivals(updates: DataFrame, width: int | None = None) -> DataFrame:
    """Entities emptied and later asserted again, from :func:`full_updates` rows."""
    # Kept, as the scan reads them twice.
    flagged = cut_lineage(updates.select("entity", "seq", F.col("fields").isNotNull().alias("alive")))
    scanned = blocked_scan(flagged, ["entity"], ["seq"], seq_block("seq", width),
                           {"before": ("max", F.struct(F.col("seq"), F.col("alive")))},
                           inclusive=False, width=width)
    was_alive = F.coalesce(F.col("before")["alive"], F.lit(False))
    born = F.col("alive") & ~was_alive
    died = ~F.col("alive") & was_alive
    return (scanned.groupBy("entity").agg(
        F.count(F.when(born, 1)).alias("lives"),
        F.count(F.when(died, 1)).alias("empties"),
        F.min(F.when(F.col("alive"), F.col("seq"))).alias("first_seq"),
        F.max(F.when(born, F.col("seq"))).alias("last_revival_seq"))
        .filter(F.col("lives") >= 2))
