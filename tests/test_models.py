"""Jobs against sequential models of the replay and of the fact fold."""

import pytest

from models import canonical, fold, replay
from oracle_compare import duckdb_rows
from eventfold.plans import action_sql, replay as replay_jobs, transaction_sql, transactions


def _valid_actions(folder):
    rows = duckdb_rows(folder, f"SELECT seq, owner_id, type, text, id FROM ({action_sql.VALID_ACTIONS})")
    return [dict(zip(["seq", "owner_id", "type", "text", "id"], r)) for r in rows]


def _facts(folder):
    rows = duckdb_rows(folder, f"SELECT seq, pos, kind, entity, name, value_json FROM ({transaction_sql.FACTS})")
    return [dict(zip(["seq", "pos", "kind", "entity", "name", "value_json"], r)) for r in rows]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_replay_matches_sequential_model(spark, folder):
    items, facts, rejected, expansions = replay(_valid_actions(folder))
    life = {r["entity"]: (r["born_seq"], r["done_seq"], r["dead_seq"])
            for r in replay_jobs.item_lifecycle(spark, folder).collect()}
    assert life == {e: (it.born, it.done, it.dead) for e, it in items.items()}

    got = sorted(tuple(r) for r in replay_jobs.actions_to_transactions(spark, folder).collect())
    norm = lambda rows: sorted((a, b, c, d, e, f, canonical(g)) for a, b, c, d, e, f, g in rows)
    assert norm(got) == norm(facts)

    got_rejected = sorted(tuple(r) for r in replay_jobs.rejected_targets(spark, folder).collect())
    assert got_rejected == sorted(rejected)

    bulk = sorted(tuple(r) for r in replay_jobs.complete_all(spark, folder).collect())
    bulk += sorted(tuple(r) for r in replay_jobs.clear_completed(spark, folder).collect())
    assert sorted(bulk) == sorted(expansions)

    current = {r["entity"]: (r["owner_id"], r["text"], r["completed"], r["added_seq"], r["last_seq"])
               for r in replay_jobs.todo_items_current(spark, folder).collect()}
    assert current == {e: (it.owner, it.text, it.done is not None, it.born, it.last)
                       for e, it in items.items() if it.dead is None}


def _maps(rows, key):
    return {key(r): ({k: canonical(v) for k, v in r["fields"].items()} if r["fields"] is not None else None)
            for r in rows}


def test_fold_matches_sequential_model(spark, folder):
    final, after, expanded = fold(_facts(folder))
    state = transactions.current_state(spark, folder).collect()
    assert _maps(state, lambda r: r["entity"]) == final
    updates = transactions.full_updates(spark, folder).collect()
    assert _maps(updates, lambda r: (r["seq"], r["entity"])) == after
    got = sorted((r["seq"], r["pos"], r["sub"], r["kind"], r["entity"], r["name"], canonical(r["value_json"]))
                 for r in transactions.expand_retractions(spark, folder).collect())
    assert got == sorted(expanded)
