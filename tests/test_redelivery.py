"""Copies that arrive in later batches, dead letters of the replay stream, and merged tables."""

import datetime
import tempfile

import pyarrow as pa

from eventfold.operators.upsert import current_table, merge_facts
from eventfold.plans import legacy
from eventfold.sources.versioned import last_commit, replace_table

START = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)
AT = pa.timestamp("us", tz="UTC")


def _folders():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return f"{scratch}/logs", f"{scratch}/out"


def _loose_fact(seq, key, minutes, count=1, pos=0):
    fact = '{"@type":"entity-retraction","entity":"e-1"}'
    return {"seq": seq, "tx_key": key, "owner_id": 1, "fact_count": count, "pos": pos, "fact": fact,
            "logged_at": START + datetime.timedelta(minutes=minutes)}


def _fact_chunk(*rows):
    return pa.Table.from_pylist(list(rows), pa.schema([
        ("seq", pa.int64()), ("tx_key", pa.string()), ("owner_id", pa.int64()), ("fact_count", pa.int32()),
        ("pos", pa.int32()), ("fact", pa.string()), ("logged_at", AT)]))


def _action(seq, payload):
    return {"log_partition": 0, "seq": seq, "owner_id": 1, "payload": payload,
            "sent_at": START, "logged_at": START + datetime.timedelta(minutes=seq)}


def _facts(spark, *rows):
    return spark.createDataFrame(list(rows), "seq long, pos int, kind string, entity string, name string, value_json string")


def test_merge_rewrites_only_touched_parts_and_keeps_retractions(spark):
    table = f"{_folders()[1]}/state"
    merge_facts(_facts(spark, *[(i, 0, "value-assertion", f"e-{i}", "text", "1") for i in range(40)]), table)
    before = last_commit(spark, table).folders
    clear = _facts(spark, (50, 0, "entity-retraction", "e-7", None, None))
    for _ in range(2):  # merging again changes nothing
        merge_facts(clear, table)
    merge_facts(_facts(spark, (49, 0, "value-assertion", "e-7", "text", "2")), table)
    after = last_commit(spark, table).folders
    assert sum(before[p] != after[p] for p in before) == 1
    assert {r.entity for r in current_table(spark, table).collect()} == {f"e-{i}" for i in range(40)} - {"e-7"}


def test_second_import_appends_nothing(spark, data_dir):
    out = _folders()[1]
    first = legacy.table_to_facts(spark, f"{data_dir}/sf0.001", out=out).count()
    assert first == legacy.table_to_facts(spark, f"{data_dir}/sf0.001", out=out).count() > 0


def test_replaced_table_stays_readable(spark):
    table = f"{_folders()[1]}/items"
    old = replace_table(spark.range(3), table)
    new = replace_table(spark.range(5), table)
    assert (old.count(), new.count(), last_commit(spark, table).version) == (3, 5, 2)
