"""One table of the current items of every log and of the legacy export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.operators import replay as rp
from eventfold.operators.decode import entity_field_map
from eventfold.operators.project import TODO_ITEM_TYPES, typed_field
from eventfold.operators.state import fold_state
from eventfold.plans.assembly import assembled_state
from eventfold.plans.changelog import latest_by_key
from eventfold.plans.replay import replay_inputs
from eventfold.plans.transactions import state_facts
from eventfold.sources import store, tables
from eventfold.sources.versioned import replace_table


def typed_items(entities: DataFrame) -> DataFrame:
    """Items (entity, text, completed) from field maps; values of another type are null."""
    return entities.select("entity", *[typed_field(F.col("fields"), name, kind).alias(name) for name, kind in TODO_ITEM_TYPES.items()])


def all_items_current(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The current items of each source, typed alike, replacing the previous table at ``out``.

    Entities with a title are lists and stay out.  Items of different sources
    are never merged.
    """
    out = out or store.run_folder(spark, "all_items_current")
    actions, lifecycle = replay_inputs(spark, folder, keep=True)
    states = {name: fold_state(state_facts(spark, folder, keep_copies=True, name=name)) for name in ("tx_log", "list_log")}
    states["fact_log"] = assembled_state(spark, folder)
    newest = latest_by_key(spark, folder).select("entity", entity_field_map(F.col("fields")).alias("fields"))
    items = {
        "action_log": rp.current_items(lifecycle, rp.target_outcomes(actions, lifecycle)),
        **{name: typed_items(state.filter(~F.map_contains_key("fields", "title"))) for name, state in states.items()},
        "entity_log": typed_items(newest),
        "legacy_todos": tables.legacy_todos(spark, folder).select(
            F.concat(F.lit("legacy-"), "legacy_id").alias("entity"), F.col("title").alias("text"), F.col("done").alias("completed")),
    }
    found = None
    for source, rows in items.items():
        rows = rows.select(F.lit(source).alias("source"), "entity", "text", "completed")
        found = rows if found is None else found.unionByName(rows)
    return replace_table(found, f"{out}/items")
