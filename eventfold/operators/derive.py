"""Stage 1: actions become transactions of facts.

A rule maps one action tag to the ARRAY<FACT> it asserts.  Rules read only the
action itself, never state, so deriving is one projection with no shuffle.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.operators.decode import FACT_TYPE
from eventfold.operators.facts import assertion, entity_retraction, json_string

# A rule receives the id drawn for a new entity and returns ARRAY<FACT>.
Rule = Callable[[Column], Column]

TODO_NAMESPACE = "todo-item"
STRING_CLASS = "java.lang.String"
BOOLEAN_CLASS = "java.lang.Boolean"


def add_todo(new_entity: Column) -> Column:
    """ADD_TODO asserts the text and completed=false on a new entity."""
    return F.array(
        assertion(new_entity, TODO_NAMESPACE, "text", STRING_CLASS, json_string(F.col("text"))),
        assertion(new_entity, TODO_NAMESPACE, "completed", BOOLEAN_CLASS, F.lit("false")),
    )


def delete_todo(new_entity: Column) -> Column:
    """DELETE_TODO retracts the entity named by id, whatever it is."""
    return F.array(entity_retraction(F.col("id")))


def edit_todo(new_entity: Column) -> Column:
    """EDIT_TODO asserts the new text on the named entity, without reading state."""
    return F.array(assertion(F.col("id"), TODO_NAMESPACE, "text", STRING_CLASS, json_string(F.col("text"))))


def complete_todo(new_entity: Column) -> Column:
    """COMPLETE_TODO asserts completed=true on the named entity, without reading state."""
    return F.array(assertion(F.col("id"), TODO_NAMESPACE, "completed", BOOLEAN_CLASS, F.lit("true")))


# The two rules of the original pipeline, and the stateless update rules.
TODO_RULES: dict[str, Rule] = {"ADD_TODO": add_todo, "DELETE_TODO": delete_todo}
UPDATE_RULES: dict[str, Rule] = {"EDIT_TODO": edit_todo, "COMPLETE_TODO": complete_todo}


def default_entity_id(seq: str = "seq") -> Column:
    """Entity id of an add: 'e-' || seq, stable across replays."""
    return F.concat(F.lit("e-"), F.col(seq).cast("string"))


def default_tx_id(seq: str = "seq") -> Column:
    """Transaction id of an action: 't-' || seq."""
    return F.concat(F.lit("t-"), F.col(seq).cast("string"))


def derive_with_rules(actions: DataFrame, rules: dict[str, Rule],
                      entity_id: Column | None = None, tx_id: Column | None = None,
                      keep: list[str] | None = None) -> DataFrame:
    """One transaction row per action whose ``type`` has a rule.

    Output: ``tx_id``, the ``keep`` columns (default seq, owner_id) and
    ``facts`` ARRAY<FACT>.  Ids are columns, so callers may supply their own.
    """
    entity_id = entity_id if entity_id is not None else default_entity_id()
    tx_id = tx_id if tx_id is not None else default_tx_id()
    keep = keep if keep is not None else ["seq", "owner_id"]
    facts = F.lit(None).cast(f"array<{FACT_TYPE}>")
    for tag, rule in rules.items():
        facts = F.when(F.col("type") == tag, rule(entity_id)).otherwise(facts)
    return (actions
            .filter(F.col("type").isin(*rules))
            .select(tx_id.alias("tx_id"), *keep, facts.alias("facts")))


def derive_transactions(actions: DataFrame, **kwargs) -> DataFrame:
    """Stage 1 with the to-do rules: adds and deletes become transactions."""
    return derive_with_rules(actions, TODO_RULES, **kwargs)


def derive_updates(actions: DataFrame, **kwargs) -> DataFrame:
    """Stateless edit and complete rules: each becomes one assertion."""
    return derive_with_rules(actions, UPDATE_RULES, **kwargs)
