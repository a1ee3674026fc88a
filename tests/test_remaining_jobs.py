"""The remaining jobs against brute-force Python versions over the same rows."""

import datetime as dt
import json
import re
import unicodedata
from collections import defaultdict

import pytest

from models import canonical, fold, replay
from oracle_compare import duckdb_rows
from eventfold.plans import action_sql, legacy, replay as replay_jobs, reports, transaction_sql
from eventfold.plans import transactions
from eventfold.streaming import jobs as streams


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def _norm(text):
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).lower().split()) or None


def _facts(folder):
    cols = ["seq", "pos", "kind", "entity", "namespace", "name", "value_type", "value_json"]
    return [dict(zip(cols, r)) for r in duckdb_rows(folder, f"SELECT {', '.join(cols)} FROM ({transaction_sql.FACTS})")]


def test_decode_transactions_collapses_equal_facts(spark, folder):
    by_tx = defaultdict(list)
    for f in _facts(folder):
        by_tx[f["seq"]].append(f)
    empty = duckdb_rows(folder, f"SELECT seq FROM ({transaction_sql.TX_CLASSIFIED}) "
                                f"WHERE reason IS NULL AND len(elems) = 0")
    want = {seq: (0, []) for (seq,) in empty}
    for seq, fs in by_tx.items():
        fs.sort(key=lambda f: f["pos"])
        keys = [(f["kind"], f["entity"], f["namespace"], f["name"], f["value_type"], canonical(f["value_json"]))
                for f in fs]
        kept = [k for i, k in enumerate(keys) if k not in keys[i + 1:]]
        want[seq] = (len(fs), kept)
    got = {r["seq"]: (r["fact_count"], [(f["kind"], f["entity"], f["namespace"], f["name"], f["value_type"],
                                          canonical(f["value_json"])) for f in r["facts"]])
           for r in transactions.decode_transactions(spark, folder).collect()}
    assert got == want


def test_duplicate_item_texts(spark, folder):
    rows = duckdb_rows(folder, f"SELECT seq, owner_id, type, text, id FROM ({action_sql.VALID_ACTIONS})")
    items, _, _, _ = replay([dict(zip(["seq", "owner_id", "type", "text", "id"], r)) for r in rows])
    groups = defaultdict(list)
    for e, it in items.items():
        if it.dead is None and _norm(it.text):
            groups[(it.owner, _norm(it.text))].append(e)
    want = {k: (len(v), sorted(v)) for k, v in groups.items() if len(v) >= 2}
    got = {(r["owner_id"], r["norm_text"]): (r["items"], list(r["entities"]))
           for r in replay_jobs.duplicate_item_texts(spark, folder).collect()}
    assert got == want


def test_legacy_duplicates_and_import_facts(spark, folder):
    rows = duckdb_rows(folder, "SELECT legacy_id, owner_id, title, done, priority, due_on FROM legacy_todos")
    groups = defaultdict(list)
    for legacy_id, owner, title, *_ in rows:
        if _norm(title):
            groups[(owner, _norm(title))].append(legacy_id)
    want = {k: (sorted(v), len(v)) for k, v in groups.items() if len(v) >= 2}
    got = {(r["owner_id"], r["norm_title"]): (list(r["legacy_ids"]), r["rows"])
           for r in legacy.legacy_duplicate_items(spark, folder).collect()}
    assert got == want
    facts = set()
    for legacy_id, owner, title, done, priority, due in rows:
        key = f"legacy-{legacy_id}"
        for name, vtype, value in (("text", "java.lang.String", title), ("completed", "java.lang.Boolean", done),
                                   ("priority", "java.lang.Integer", priority), ("due", "java.time.LocalDate", due)):
            if value is not None:
                facts.add((key, owner, key, "todo-item", name, vtype, canonical(json.dumps(value))))
    got_facts = {(r["tx_id"], r["owner_id"], r["entity"], r["namespace"], r["name"], r["value_type"],
                  canonical(r["value_json"])) for r in legacy.table_to_facts(spark, folder).collect()}
    assert got_facts == facts


def _fits(value_json, spark_type):
    v = json.loads(value_json)
    if v is None:
        return True
    if spark_type == "string":
        return isinstance(v, str)
    if spark_type == "boolean":
        return isinstance(v, bool)
    if spark_type == "int":
        return (isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
                and re.fullmatch(r"-?\d+", value_json.strip()) is not None)
    if spark_type == "date":
        if not isinstance(v, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    return False


def test_value_type_mismatches(spark, folder):
    catalog = {(ns, name): (vt, st) for ns, name, vt, st in duckdb_rows(
        folder, "SELECT namespace, name, value_type, spark_type FROM attribute_catalog")}
    want = {}
    for f in _facts(folder):
        if f["kind"] != "value-assertion":
            continue
        declared = catalog.get((f["namespace"], f["name"]))
        if declared is None:
            reason = "unknown_attribute"
        elif f["value_type"] != declared[0]:
            reason = "declared_type"
        elif not _fits(f["value_json"], declared[1]):
            reason = "bad_value"
        else:
            continue
        want[(f["seq"], f["pos"])] = reason
    got = {(r["seq"], r["pos"]): r["reason"] for r in reports.value_type_mismatches(spark, folder).collect()}
    assert got == want


def test_action_type_windows_within_bounds(spark, folder):
    rows = duckdb_rows(folder, f"SELECT seq, type, sent_at, logged_at FROM ({action_sql.VALID_ACTIONS}) "
                               f"WHERE sent_at IS NOT NULL ORDER BY logged_at, seq")
    total, on_time = defaultdict(int), defaultdict(int)
    newest = None
    for _, tag, sent, _ in rows:
        sent = dt.datetime.fromisoformat(sent)
        key = (sent.replace(minute=0, second=0, microsecond=0).isoformat(), tag)
        total[key] += 1
        if newest is None or sent >= newest - dt.timedelta(hours=2):
            on_time[key] += 1
        newest = sent if newest is None else max(newest, sent)
    got = {(r["window_start"].isoformat(), r["type"]): r["actions"]
           for r in streams.action_type_windows(spark, folder).collect()}
    assert got and set(got) <= set(total)
    assert all(on_time[k] <= n <= total[k] for k, n in got.items())
