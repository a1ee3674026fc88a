"""Stage 2: fold each transaction's facts per entity into a partial field map.

A transaction is one row, so grouping its facts by entity needs no shuffle:
array functions group and fold inside the row.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.functions.json import bind
from eventfold.operators.decode import ATTRIBUTE_RETRACTION, ENTITY_RETRACTION, VALUE_ASSERTION

FIELDS_TYPE = "map<string,string>"
# A fold rule maps (current field map, fact struct) to the new field map.
FoldRule = Callable[[Column, Column], Column]


def empty_fields() -> Column:
    return F.create_map().cast(FIELDS_TYPE)


def set_field(fields: Column, name: Column, value: Column) -> Column:
    """``fields`` with ``name`` set to ``value`` (map_concat rejects repeated keys)."""
    return F.map_concat(F.map_filter(fields, lambda k, v: k != name), F.create_map(name, value))


def drop_field(fields: Column, name: Column) -> Column:
    return F.map_filter(fields, lambda k, v: k != name)


# How each fact kind changes an entity's field map.  Names key the map;
# namespaces are ignored, so equal names in two namespaces share one field.
DEFAULT_FOLD: dict[str, FoldRule] = {
    VALUE_ASSERTION: lambda m, f: set_field(m, f["name"], f["value_json"]),
    ENTITY_RETRACTION: lambda m, f: empty_fields(),
    ATTRIBUTE_RETRACTION: lambda m, f: drop_field(m, f["name"]),
}


def fold_facts(facts: Column, rules: dict[str, FoldRule] | None = None) -> Column:
    """Fold an ARRAY<FACT> in order from an empty map; an empty result is null."""
    rules = rules if rules is not None else DEFAULT_FOLD

    def step(m: Column, f: Column) -> Column:
        out = m
        for kind, rule in rules.items():
            out = F.when(f["kind"] == kind, rule(m, f)).otherwise(out)
        return out

    return F.aggregate(facts, empty_fields(), step, lambda m: F.when(F.size(m) > 0, m))


def fold_entities(facts: Column, rules: dict[str, FoldRule] | None = None) -> Column:
    """ARRAY<STRUCT<entity, fields>>: the facts of each entity folded in their order.

    Facts are sorted by entity, so each entity's are side by side and are read
    once: the time is that of sorting, however many entities there are.
    """
    ordered = F.array_sort(F.transform(facts, lambda f, i: F.struct(f["entity"].alias("entity"), i.alias("pos"), f.alias("fact"))))

    def each(rows: Column) -> Column:
        starts = F.filter(F.transform(rows, lambda r, i: F.when(
            (i == 0) | ~r["entity"].eqNullSafe(F.get(rows, i - 1)["entity"]), i)), lambda i: i.isNotNull())
        return bind(starts, lambda first: F.transform(first, lambda begin, k: bind(
            F.slice(rows, begin + 1, F.coalesce(F.get(first, k + 1), F.size(rows)) - begin),
            lambda own: F.struct(own[0]["entity"].alias("entity"), fold_facts(own["fact"], rules).alias("fields")))))

    return bind(ordered, each)


def gather_with_rules(transactions: DataFrame, rules: dict[str, FoldRule] | None = None,
                      keep: list[str] | None = None) -> DataFrame:
    """One row per transaction and distinct entity among its facts, with the folded map.

    ``fields`` is null when the entity's map ends empty (a tombstone).
    Transactions without facts give no rows.
    """
    keep = keep if keep is not None else [c for c in transactions.columns if c != "facts"]
    return (transactions
            .select(*keep, F.inline(fold_entities(F.col("facts"), rules)))
            .select(*keep, "entity", "fields"))


def gather_entities(transactions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Stage 2 with the three standard fact kinds."""
    return gather_with_rules(transactions, DEFAULT_FOLD, keep)
