"""Jobs checked against sequential models, exact counterparts or their stated laws."""

import datetime as dt
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from models import canonical, fold
from oracle_compare import duckdb_rows
from eventfold.plans import (action_sql, assembly, legacy, replay as replay_jobs, reports, rules,
                             transaction_sql, transactions)

FACT_COLS = ["seq", "pos", "kind", "entity", "name", "value_json", "logged_at", "tx_key"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def facts(folder):
    sql = f"SELECT {', '.join(FACT_COLS)} FROM ({transaction_sql.FACTS})"
    return [dict(zip(FACT_COLS, r)) for r in duckdb_rows(folder, sql)]


def _state_rows(df):
    return {r["entity"]: {k: canonical(v) for k, v in r["fields"].items()} for r in df.collect()}


def test_state_as_of_and_changes(spark, folder, facts):
    seqs = sorted({f["seq"] for f in facts})
    mid = seqs[len(seqs) // 2]
    want, _, _ = fold([f for f in facts if f["seq"] <= mid])
    assert _state_rows(transactions.state_as_of(spark, folder, as_of=mid)) == want
    lo, hi = seqs[len(seqs) // 4], seqs[3 * len(seqs) // 4]
    before, _, _ = fold([f for f in facts if f["seq"] <= lo])
    after, _, _ = fold([f for f in facts if f["seq"] <= hi])
    changes = {}
    for e in set(before) | set(after):
        if before.get(e) != after.get(e):
            changes[e] = "created" if e not in before else "removed" if e not in after else "changed"
    got = {r["entity"]: r["change"] for r in transactions.state_changes_between(spark, folder, lo, hi).collect()}
    assert got == changes


def test_entity_revivals(spark, folder, facts):
    _, after, _ = fold(facts)
    per_entity = defaultdict(list)
    for (seq, e), m in sorted(after.items()):
        per_entity[e].append((seq, m is not None))
    want = {}
    for e, states in per_entity.items():
        alive_before, lives, empties, first, last_rev = False, 0, 0, None, None
        for seq, alive in states:
            if alive and not alive_before:
                lives, last_rev = lives + 1, seq
            if not alive and alive_before:
                empties += 1
            if alive and first is None:
                first = seq
            alive_before = alive
        if lives >= 2:
            want[e] = (lives, empties, first, last_rev)
    got = {r["entity"]: (r["lives"], r["empties"], r["first_seq"], r["last_revival_seq"])
           for r in transactions.entity_revivals(spark, folder).collect()}
    assert got == want


def test_gather_entities_folds_each_transaction_alone(spark, folder, facts):
    by_tx = defaultdict(list)
    for f in facts:
        by_tx[f["seq"]].append(f)
    want = {}
    for seq, fs in by_tx.items():
        _, after, _ = fold(fs)
        want.update(after)
    got = {(r["seq"], r["entity"]): ({k: canonical(v) for k, v in r["fields"].items()} if r["fields"] else None)
           for r in transactions.gather_entities(spark, folder).collect()}
    assert got == want


def test_encode_log_round_trips(spark, folder):
    encoded = {(r["seq"], r["key"]): r["value"] for r in transactions.encode_log(spark, folder).collect()}
    changes = {(r["seq"], r["entity"]): r["fields"] for r in transactions.gather_entities(spark, folder).collect()}
    assert encoded.keys() == changes.keys()
    for key, fields in changes.items():
        if fields is None:
            assert encoded[key] is None
        else:
            decoded = json.loads(encoded[key])
            assert {k: canonical(json.dumps(v)) for k, v in decoded.items()} == \
                {k: canonical(v) for k, v in fields.items()}


def test_legacy_import_state(spark, data_dir, facts):
    folder = f"{data_dir}/sf0.01"
    rows = duckdb_rows(folder, "SELECT legacy_id, title, done, priority, due_on FROM legacy_todos")
    last = max(f["seq"] for f in facts)
    extra = []
    for legacy_id, title, done, priority, due in sorted(rows):
        e = f"legacy-{legacy_id}"
        values = [("text", title if title is None else json.dumps(title)), ("completed", done),
                  ("priority", priority), ("due", due)]
        pos = 0
        for name, v in values:
            if v is None:
                continue
            text = v if name == "text" else json.dumps(v if name != "due" else v)
            extra.append(dict(seq=last + 1 + legacy_id, pos=pos, kind="value-assertion", entity=e, name=name,
                              value_json=text))
            pos += 1
    want, _, _ = fold(facts + extra)
    got = legacy.legacy_import_state(spark, folder).collect()
    assert {r["entity"]: {k: canonical(v) for k, v in r["fields"].items()} for r in got} == want
    assert {r["entity"] for r in got if r["source"] == "legacy"} == {e for e in want if e.startswith("legacy-")}


def _norm(text):
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).lower().split()) or None


def test_text_reports(spark, folder):
    adds = duckdb_rows(folder, f"SELECT owner_id, text FROM ({action_sql.VALID_ACTIONS}) WHERE type = 'ADD_TODO'")
    counts, owners = Counter(), defaultdict(set)
    for owner, text in adds:
        t = _norm(text)
        if t:
            counts[t] += 1
            owners[t].add(owner)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [(r["rank"], r["norm_text"], r["adds"], r["owners"]) for r in reports.top_item_texts(spark, folder)
           .orderBy("rank").collect()]
    assert got == [(i + 1, t, n, len(owners[t])) for i, (t, n) in enumerate(ranked)]
    total = sum(counts.values())
    heavy = {r["norm_text"]: r["adds"] for r in reports.approx_top_item_texts(spark, folder, 0.0005, 0.0002).collect()}
    assert {t for t, n in counts.items() if n >= 0.0005 * total} <= set(heavy)
    assert all(counts[t] >= 0.0002 * total and n == counts[t] for t, n in heavy.items())


def test_owner_sessions(spark, folder):
    acts = duckdb_rows(folder, f"SELECT owner_id, logged_at, seq FROM ({action_sql.VALID_ACTIONS})")
    by_owner = defaultdict(list)
    for owner, at, seq in acts:
        by_owner[owner].append((dt.datetime.fromisoformat(at), seq))
    want = set()
    for owner, xs in by_owner.items():
        xs.sort()
        start = prev = xs[0][0]
        n = 1
        for at, _ in xs[1:]:
            if at - prev > dt.timedelta(minutes=30):
                want.add((owner, start.isoformat(), (prev + dt.timedelta(minutes=30)).isoformat(), n))
                start, n = at, 0
            prev, n = at, n + 1
        want.add((owner, start.isoformat(), (prev + dt.timedelta(minutes=30)).isoformat(), n))
    got = {(r["owner_id"], r["session_start"].isoformat(), r["session_end"].isoformat(), r["actions"])
           for r in reports.owner_sessions(spark, folder).collect()}
    assert got == want


def test_approximations_within_bounds(spark, folder):
    exact = {r["day"]: (r["owners"], r["actions"]) for r in reports.daily_active_owners(spark, folder).collect()}
    approx = {r["day"]: (r["owners"], r["actions"])
              for r in reports.approx_daily_active_owners(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d][0] - o) <= 0.05 * o and approx[d][1] == a for d, (o, a) in exact.items())
    q = reports.approx_distinct_entities_daily(spark, folder).collect()
    facts = duckdb_rows(folder, f"SELECT CAST(logged_at AS DATE), count(DISTINCT entity), count(*) "
                                f"FROM ({transaction_sql.FACTS}) GROUP BY ALL")
    want = {d: (n, m) for d, n, m in facts}
    assert {r["day"].isoformat() for r in q} == set(want)
    assert all(abs(r["entities"] - want[r["day"].isoformat()][0]) <= 0.05 * want[r["day"].isoformat()][0]
               and r["facts"] == want[r["day"].isoformat()][1] for r in q)


def test_completion_time_quantiles(spark, folder):
    life = replay_jobs.item_lifecycle(spark, folder).filter(F.col("done_at").isNotNull()).collect()
    hours = sorted((r["done_at"] - r["born_at"]).total_seconds() / 3600 for r in life)
    n = len(hours)
    for r in replay_jobs.completion_time_quantiles(spark, folder).collect():
        assert r["items"] == n
        target = max(1, math.ceil(r["q"] * n))
        ranks = [i + 1 for i, h in enumerate(hours) if abs(h - r["hours"]) < 1e-6]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_partition_by_owner_laws(spark, folder):
    rows = assembly.partition_by_owner(spark, folder, partitions=4).collect()
    valid = duckdb_rows(folder, f"SELECT seq FROM ({transaction_sql.TX_CLASSIFIED}) WHERE reason IS NULL")
    assert sorted(r["seq"] for r in rows) == sorted(s for (s,) in valid)
    owner_part = {}
    for r in rows:
        assert owner_part.setdefault(r["owner_id"], r["out_partition"]) == r["out_partition"]
    by_part = defaultdict(list)
    for r in rows:
        by_part[r["out_partition"]].append((r["seq"], r["out_offset"]))
    for xs in by_part.values():
        xs.sort()
        assert [o for _, o in xs] == list(range(len(xs)))


def test_random_keys_and_rules(spark, folder):
    keys = rules.with_random_key(spark, folder).collect()
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pattern.match(r["key"]) for r in keys)
    assert len({r["key"] for r in keys}) == len(keys) == len({r["seq"] for r in keys})
    derived = rules.derive_with_rules(spark, folder).groupBy("kind").count().collect()
    assert {r["kind"] for r in derived} == {"value-assertion", "entity-retraction"}
    folded = rules.fold_with_rules(spark, folder).count()
    assert folded == transactions.gather_entities(spark, folder).count()


def test_assembled_state_from_complete_groups(spark, folder):
    groups = duckdb_rows(folder, f"SELECT tx_key, released_seq FROM ({transaction_sql.FACT_GROUPS}) "
                                 f"WHERE reason IS NULL")
    released = dict(groups)
    recs = duckdb_rows(folder, "SELECT DISTINCT tx_key, pos, fact FROM fact_log")
    facts = []
    for tx_key, pos, text in recs:
        if tx_key in released:
            f = json.loads(text)
            kind = f["@type"]
            facts.append(dict(seq=released[tx_key], pos=pos, kind=kind, entity=f["entity"],
                              name=(f.get("attribute") or {}).get("name"),
                              value_json=json.dumps(f.get("value")) if kind == "value-assertion" else None))
    want, _, _ = fold(facts)
    assert _state_rows(assembly.assembled_state(spark, folder)) == want
    got = {r["tx_key"]: r["released_seq"] for r in assembly.assemble_transactions(spark, folder).collect()}
    assert got == released
