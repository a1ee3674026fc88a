"""Single-transaction cases of both stages, and decoder edge cases, on rows built here."""

import json

from pyspark.sql import functions as F

from eventfold.operators.decode import classify_actions, classify_transactions, distinct_facts
from eventfold.operators.derive import TODO_RULES, derive_with_rules
from eventfold.operators.facts import explode_facts
from eventfold.operators.gather import gather_entities

E, T = "test-entity-id", "test-transaction-id"


def _actions(spark, payloads):
    rows = [(i, 1, p) for i, p in enumerate(payloads)]
    return classify_actions(spark.createDataFrame(rows, "seq long, owner_id long, payload string"))


def _txs(spark, facts_lists):
    rows = [(i, f"tx{i}", 1, json.dumps({"facts": facts})) for i, facts in enumerate(facts_lists)]
    return classify_transactions(spark.createDataFrame(rows, "seq long, tx_key string, owner_id long, payload string"))


def A(e, name, value, ns="todo-item"):
    return {"@type": "value-assertion", "entity": e, "attribute": {"namespace": ns, "name": name, "type": "T"},
            "value": value}


def X(e):
    return {"@type": "entity-retraction", "entity": e}


def _derive(spark, payload):
    actions = _actions(spark, [payload]).filter(F.col("reason").isNull())
    txs = derive_with_rules(actions, TODO_RULES, entity_id=F.lit(E), tx_id=F.lit(T))
    return explode_facts(txs, keep=["tx_id"]).collect()


def test_add_action_gives_two_assertions(spark):
    rows = _derive(spark, '{"type":"ADD_TODO","text":"test-todo-item-text"}')
    got = {(r.tx_id, r.kind, r.entity, r.name, r.value_json) for r in rows}
    assert got == {(T, "value-assertion", E, "text", '"test-todo-item-text"'),
                   (T, "value-assertion", E, "completed", "false")}


def test_delete_action_gives_one_retraction(spark):
    rows = _derive(spark, json.dumps({"type": "DELETE_TODO", "id": E}))
    assert [(r.tx_id, r.kind, r.entity, r.name, r.value_json) for r in rows] == \
        [(T, "entity-retraction", E, None, None)]


def _gather(spark, *facts_lists):
    txs = _txs(spark, list(facts_lists)).filter(F.col("reason").isNull())
    return gather_entities(txs.select("seq", "facts"))


def _fields(df):
    return {(r.seq, r.entity): r.fields for r in df.collect()}


def test_fold_edge_cases(spark):
    out = _fields(_gather(
        spark,
        [],
        [A("e1", "text", "a"), X("e2")],
        [A("e", "text", "a"), A("e", "text", "b"), A("e", "text", "a")],
        [A("e", "text", "a"), X("e")],
        [X("e"), A("e", "text", "a")],
        [A("e", "text", None)],
        [A("e", "text", "n1", ns="note"), A("e", "text", "t1")],
    ))
    assert out == {(1, "e1"): {"text": '"a"'}, (1, "e2"): None,
                   (2, "e"): {"text": '"a"'}, (3, "e"): None, (4, "e"): {"text": '"a"'},
                   (5, "e"): {"text": "null"}, (6, "e"): {"text": '"t1"'}}


def test_equal_facts_collapse_keeping_the_last_copy(spark):
    txs = _txs(spark, [[A("e", "text", "a"), A("e", "text", "b"), A("e", "text", "a")]])
    facts = txs.select(distinct_facts(F.col("facts")).alias("f")).first().f
    assert [f.value_json for f in facts] == ['"b"', '"a"']


def test_action_rejection_reasons(spark):
    # Made-up payloads, each broken in one way.
    payloads = {
        None: "null_payload", "{bad": "bad_json", "": "bad_json", '{"type":"ADD_TODO"} x': "bad_json",
        "null": "not_object", "[1]": "not_object", '"ADD_TODO"': "not_object",
        "{}": "unknown_type", '{"type":"add_todo"}': "unknown_type", '{"type":1}': "unknown_type",
        '{"type":"ADD_TODO","id":"x"}': "unknown_property", '{"type":"COMPLETE_ALL","text":"a"}': "unknown_property",
        '{"type":"ADD_TODO","text":1}': "bad_value", '{"type":"EDIT_TODO","id":{"a":1},"text":"t"}': "bad_value",
        '{"text":"\\u0061  b","type":"ADD_TODO"}': None, '{"type":"DELETE_TODO"}': None,
        '{"type":"EDIT_TODO","id":null,"text":null}': None, '{"type":"CLEAR_COMPLETED"}': None,
    }
    got = _actions(spark, list(payloads)).select("payload", "reason", "text").collect()
    assert {r.payload: r.reason for r in got} == payloads
    assert [r.text for r in got if r.payload and r.payload.startswith('{"text"')] == ["a  b"]


def test_transaction_rejection_reasons(spark):
    # Made-up transaction payloads, each broken in one way.
    bad = {
        '{"facts":[{"@type":"value-assertion","entity":"e"}]}': "bad_fact",
        '{"facts":[{"@type":"entity-retraction","entity":"e","attribute":{"name":"x"}}]}': "bad_fact",
        '{"facts":[{"@type":"other","entity":"e"}]}': "bad_fact",
        '{"facts":[{"@type":"entity-retraction"}]}': "bad_fact",
        '{"facts":[5]}': "bad_fact",
        '{"facts":{}}': "missing_facts", '{}': "missing_facts",
        '{"facts":[],"x":1}': "unknown_property",
        '{"facts":[]}': None,
        '{"facts":[{"@type":"attribute-retraction","entity":"e","attribute":{"name":"x"}}]}': None,
        '{"facts":[{"@type":"value-assertion","entity":"e","attribute":{"name":"x","type":"T"}}]}': None,
    }
    rows = [(i, "k", 1, p) for i, p in enumerate(bad)]
    df = classify_transactions(spark.createDataFrame(rows, "seq long, tx_key string, owner_id long, payload string"))
    assert {r.payload: r.reason for r in df.collect()} == bad
    missing_value = df.filter(F.col("seq") == len(bad) - 1).first().facts[0]
    assert missing_value.value_json == "null"


def test_new_fact_kind_through_decoder_and_fold(spark):
    from eventfold.operators.decode import FACT_PROPERTIES
    from eventfold.operators.gather import DEFAULT_FOLD, gather_with_rules, set_field
    kinds = {**FACT_PROPERTIES, "value-default": ["@type", "entity", "attribute", "value"]}
    rules = {**DEFAULT_FOLD,
             "value-default": lambda m, f: F.when(m[f["name"]].isNull(), set_field(m, f["name"], f["value_json"]))
             .otherwise(m)}
    default = {"@type": "value-default", "entity": "e", "attribute": {"name": "text"}, "value": "b"}
    payloads = [[A("e", "text", "a"), default, dict(default, attribute={"name": "done"}, value=True)]]
    rows = [(i, "k", 1, json.dumps({"facts": f})) for i, f in enumerate(payloads)]
    raw = spark.createDataFrame(rows, "seq long, tx_key string, owner_id long, payload string")
    assert classify_transactions(raw).first().reason == "bad_fact"
    txs = classify_transactions(raw, kinds)
    assert txs.first().reason is None
    out = gather_with_rules(txs.select("seq", "facts"), rules).first()
    assert out.fields == {"text": '"a"', "done": "true"}
