"""Spans of field values and whole maps: what they hold for odd facts, and how often they move their rows."""

import pytest
from pyspark.sql import functions as F

from eventfold.operators.decode import ATTRIBUTE_RETRACTION, ENTITY_RETRACTION, VALUE_ASSERTION
from eventfold.operators.spans import field_spans
from eventfold.operators.state import FACT_COLUMNS, full_updates, revivals
from eventfold.operators.upsert import _with_stored_cells

SCHEMA = "seq long, pos int, kind string, entity string, name string, value_json string"
# Made-up facts: copies, a value asserted again, fields cleared and restored in one transaction, an entity without fields.
FACTS = [
    (1, 0, VALUE_ASSERTION, "a", "text", '"x"'), (1, 0, VALUE_ASSERTION, "a", "text", '"x"'),
    (1, 1, VALUE_ASSERTION, "a", "done", "null"),
    (2, 0, VALUE_ASSERTION, "a", "text", '"x"'),
    (3, 0, ENTITY_RETRACTION, "a", None, None), (3, 1, VALUE_ASSERTION, "a", "text", '"x"'),
    (5, 0, VALUE_ASSERTION, "a", "text", '"y"'), (5, 1, ENTITY_RETRACTION, "a", None, None), (5, 1, ENTITY_RETRACTION, "a", None, None),
    (6, 0, ATTRIBUTE_RETRACTION, "a", "text", None),
    (8, 0, VALUE_ASSERTION, "a", "text", '"x"'),
    (4, 0, ENTITY_RETRACTION, "b", None, None),
    (7, 0, VALUE_ASSERTION, "", "", '""'),
]


@pytest.mark.parametrize("width", [1, 2, None])
def test_odd_facts(spark, width):
    facts = spark.createDataFrame(FACTS, SCHEMA)
    spans = field_spans(facts, width).select("entity", "name", "value_json", "from_seq", "to_seq").collect()
    assert sorted(map(tuple, spans), key=str) == sorted([
        ("a", "text", '"x"', 1, 5), ("a", "done", "null", 1, 3), ("a", "text", '"x"', 8, None), ("", "", '""', 7, None)], key=str)
    maps = full_updates(facts, width)
    both = {"done": "null", "text": '"x"'}
    assert {(r.entity, r.seq): r.fields for r in maps.collect()} == {
        ("a", 1): both, ("a", 2): both, ("a", 3): {"text": '"x"'}, ("a", 5): None, ("a", 6): None, ("a", 8): {"text": '"x"'},
        ("b", 4): None, ("", 7): {"": '""'}}
    assert revivals(maps, width).collect() == [("a", 2, 1, 1, 8)]
    assert full_updates(facts.filter(F.lit(False)), width).collect() == []


def test_maps_are_built_with_few_shuffles(spark):
    facts = spark.createDataFrame(FACTS, SCHEMA).select(*FACT_COLUMNS)
    for found in (full_updates(facts), revivals(full_updates(facts))):
        assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") < 15


def test_merged_cells_move_once(spark):
    # Made-up cells of one entity, of which only its retraction is newer than what is stored.
    last = "struct<seq:long,pos:int,kind:string,value_json:string>"
    stored = spark.createDataFrame([("a", [("text", (1, 0, VALUE_ASSERTION, '"x"')), (None, (0, 0, ENTITY_RETRACTION, None))])],
                                   f"entity string, cells array<struct<cell:string,last:{last}>>")
    changes = spark.createDataFrame([("a", None, (2, 0, ENTITY_RETRACTION, None)), ("b", "text", (3, 0, VALUE_ASSERTION, "null"))],
                                    f"entity string, cell string, last {last}")
    merged = _with_stored_cells(stored, changes)
    assert sorted(merged.select("entity", "fields", "last_seq").collect()) == [("a", None, 2), ("b", {"text": "null"}, 3)]
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
