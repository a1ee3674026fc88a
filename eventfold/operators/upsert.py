"""Merging appended transactions into a stored state table instead of rebuilding it.

Beside its current fields, each stored entity keeps the last event of every
field and its last retraction.  Merging takes the newest event per field, so it
gives the same table in any order of arrival, and merging a transaction again
changes nothing.  Entities without fields stay stored, unseen by readers, so
that late facts can't revive them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.operators.state import entities_from_cells, fact_cells
from eventfold.sources.versioned import ROWS_PER_PART, merge_by_key, read_versioned

STATE = ("entity string, fields map<string,string>, last_seq long, "
         "cells array<struct<cell:string,last:struct<seq:long,pos:int,kind:string,value_json:string>>>")


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """Entities with a non-empty map: entity, fields, last_seq."""
    return (read_versioned(spark, table, STATE).filter(F.col("fields").isNotNull())
            .select("entity", "fields", "last_seq"))


def _with_stored_cells(stored: DataFrame, changes: DataFrame) -> DataFrame:
    # Dealt by entity, the rows stay where they are for both groupings.
    cells = (stored.select("entity", F.inline("cells")).unionByName(changes).repartition("entity")
             .groupBy("entity", "cell").agg(F.max("last").alias("last")))
    return entities_from_cells(cells)


def merge_facts(facts: DataFrame, table: str, rows_per_part: int = ROWS_PER_PART, upto: int | None = None) -> None:
    """Merge facts (seq, pos, kind, entity, name, value_json) into the state table at ``table``.

    Only the parts of the table that hold a touched entity are rewritten.
    """
    cells = fact_cells(facts).persist()
    try:
        merge_by_key(cells, table, STATE, "entity", _with_stored_cells, rows_per_part, upto)
    finally:
        cells.unpersist()
