"""What held when, undoing, repairing and strict reading, against the sequential models."""

import tempfile

import pytest
from pyspark.sql import functions as F

from models import canonical, fold, replay
from test_models import _facts, _valid_actions
from eventfold.operators.state import fold_state
from eventfold.plans import actions, history, replay as replay_jobs, strict, transactions
from eventfold.plans.common import log_facts
from eventfold.sources import tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def plain_spans(facts):
    """Per (entity, name) the spans of equal values, from the maps after each transaction."""
    _, after, _ = fold(facts)
    spans, open_spans = {}, {}
    for seq, entity in sorted(after):
        now = after[seq, entity] or {}
        before = open_spans.setdefault(entity, {})
        for name in [n for n, (value, _) in before.items() if now.get(n) != value]:
            value, since = before.pop(name)
            spans[entity, name, since] = (value, seq)
        for name, value in now.items():
            before.setdefault(name, (value, seq))
    for entity, held in open_spans.items():
        spans |= {(entity, name, since): (value, None) for name, (value, since) in held.items()}
    return spans


def test_attribute_history(spark, folder):
    rows = history.attribute_history(spark, folder).collect()
    assert {(r.entity, r.name, r.from_seq): (canonical(r.value_json), r.to_seq) for r in rows} == plain_spans(_facts(folder))
    assert all((r.to_at is None) == (r.to_seq is None) and r.from_at and r.set_by for r in rows)


def test_list_membership_changes(spark, folder):
    wanted = {}
    for (entity, name, since), (value, until) in plain_spans(
            [f | {"value_json": f["value_json"] if (f["value_json"] or "").startswith('"') else None,
                  "kind": f["kind"] if f["kind"] != "value-assertion" or f["value_json"].startswith('"') else "attribute-retraction"}
             for f in _facts(folder)]).items():
        if name == "list":
            wanted.setdefault((since, entity), [None, None])[1] = value
            if until:
                wanted.setdefault((until, entity), [None, None])[0] = value
    rows = [r for r in history.list_membership_changes(spark, folder).collect() if r.log == "tx_log"]
    assert len(rows) == len(wanted) > 0
    quoted = spark.createDataFrame([(r.seq, r.entity, r.from_list, r.to_list) for r in rows], "seq long, entity string, f string, t string")
    found = quoted.select("seq", "entity", *[F.to_json(F.col(c).cast("variant")).alias(c) for c in ("f", "t")]).collect()
    assert {(r.seq, r.entity): [canonical(r.f), canonical(r.t)] for r in found} == wanted


def test_rollback_restores_the_earlier_state(spark, folder):
    out = scratch()
    low, high = tables.tx_log(spark, folder).agg(F.min("seq"), F.max("seq")).first()
    undo = history.rollback_facts(spark, folder, out=out)
    assert undo.count() > 0
    log = tables.tx_log(spark, folder).unionByName(spark.read.parquet(f"{out}/tx_log.parquet"))
    state = lambda df: {r.entity: r.fields for r in df.collect()}
    assert state(fold_state(log_facts(log))) == state(transactions.state_as_of(spark, folder, (low + high) // 2))


def test_past_items_and_texts(spark, folder):
    log = _valid_actions(folder)
    middle = sorted(a["seq"] for a in log)[len(log) // 2]
    items, _, _, _ = replay([a for a in log if a["seq"] <= middle])
    live = {e: (i.owner, i.text, i.done is not None, i.born) for e, i in items.items() if i.dead is None}
    rows = replay_jobs.owner_state_as_of(spark, folder, middle).collect()
    assert {r.entity: (r.owner_id, r.text, r.completed, r.added_seq) for r in rows} == live
    owner = max(live.values())[0]
    one = replay_jobs.owner_state_as_of(spark, folder, middle, owner).collect()
    assert sorted(one) == sorted(r for r in rows if r.owner_id == owner)

    texts = replay_jobs.item_text_history(spark, folder)
    last = {r.entity: r.text for r in texts.groupBy("entity").agg(F.max_by("text", "seq").alias("text")).collect()}
    current = replay_jobs.todo_items_current(spark, folder).collect()
    assert current and all(last[r.entity] == r.text for r in current)


def test_repaired_actions_take_part_in_the_replay(spark):
    # Made-up payloads, the second, third and fifth of which can be repaired.
    payloads = ['{"type":"ADD_TODO","text":"a"}', '{"type":"add_todo","text":" B\\u00e9 ","x":1}', '{"type":"Complete_Todo","id":"e-1","text":5}',
                '{"type":"ADD_TODO","text":7}', '{"type":"EDIT_TODO","id":"e-2","text":"c","seq":9}', "{", None, '{"type":"NO"}']
    folder = scratch()
    log = spark.createDataFrame([(i, 0, None, 1, p, None, None) for i, p in enumerate(payloads, 1)], tables.ACTION_LOG)
    log.union(log).write.parquet(f"{folder}/action_log.parquet")
    out = scratch()
    rows = replay_jobs.reprocess_dead_letters(spark, folder, out=out).collect()
    assert sorted((r.entity, r.text, r.completed, r.repaired) for r in rows) == [("e-1", "a", True, False), ("e-2", "c", False, True)]
    assert sorted((r.seq, r.payload, r.reason) for r in spark.read.parquet(f"{out}/dead_letters").collect()) == [
        (4, payloads[3], "bad_value"), (6, "{", "bad_json"), (7, None, "null_payload"), (8, payloads[7], "unknown_type")]


def test_strict_reading_halts_at_the_first_invalid_record(spark, folder):
    dead = actions.action_dead_letters(spark, folder).collect()
    log = {r.seq: r.log_partition for r in tables.action_log(spark, folder).collect()}
    rows = {r.log_partition: r for r in strict.strict_read_halts(spark, folder).collect() if r.log == "action_log"}
    assert rows.keys() == set(log.values())
    for partition, row in rows.items():
        first = min((d for d in dead if log[d.seq] == partition), key=lambda d: d.seq, default=None)
        assert (row.halt_seq, row.reason, row.payload) == ((first.seq, first.reason, first.payload) if first else (None, None, None))
        assert row.records_read == sum(p == partition and (not first or s < first.seq) for s, p in log.items())
    with pytest.raises(Exception, match="tx_log: "):
        strict.read_strictly(spark, folder, "tx_log").collect()
