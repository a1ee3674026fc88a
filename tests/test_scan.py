"""The blocked scan equals a plain per-key window, whatever the block width."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from models import canonical, fold, replay
from eventfold.operators import replay as rp
from eventfold.operators import state as st
from eventfold.operators.scan import blocked_scan, numbered, seq_block
from eventfold.plans import action_sql, transaction_sql
from oracle_compare import duckdb_rows


def test_running_aggregates_match_plain_window(spark):
    # Made-up rows: key "hot" holds most of them, with gaps between positions.
    rows = [("hot", s, s % 7) for s in range(0, 400, 3)] + [("cold", s, s % 5) for s in (2, 50, 51, 300)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    for width in (1, 4, 64, 1 << 20):
        for forward in (True, False):
            for inclusive in (True, False):
                got = blocked_scan(df, ["k"], ["seq"], seq_block("seq", width),
                                   {"mx": ("max", F.col("v")), "mn": ("min", F.col("v")), "sm": ("sum", F.col("v"))},
                                   forward=forward, inclusive=inclusive, width=width)
                order = F.col("seq") if forward else F.col("seq").desc()
                w = Window.partitionBy("k").orderBy(order).rowsBetween(
                    Window.unboundedPreceding, 0 if inclusive else -1)
                want = df.select("k", "seq", F.max("v").over(w).alias("mx"), F.min("v").over(w).alias("mn"),
                                 F.coalesce(F.sum("v").over(w), F.lit(0)).alias("sm"))
                assert sorted(got.select("k", "seq", "mx", "mn", "sm").collect()) == sorted(want.collect())


@pytest.mark.parametrize("width", [3, 50])
def test_replay_with_small_blocks(spark, data_dir, width):
    folder = f"{data_dir}/sf0.001"
    rows = duckdb_rows(folder, f"SELECT seq, owner_id, type, text, id, logged_at FROM ({action_sql.VALID_ACTIONS})")
    cols = ["seq", "owner_id", "type", "text", "id", "logged_at"]
    actions = spark.createDataFrame([dict(zip(cols, r)) for r in rows]).select(*cols)
    items, _, _, _ = replay([dict(zip(cols, r)) for r in rows])
    life = rp.lifecycle_columns(rp.item_lifecycle(actions, width=width)).collect()
    assert {r["entity"]: (r["born_seq"], r["done_seq"], r["dead_seq"]) for r in life} == \
        {e: (it.born, it.done, it.dead) for e, it in items.items()}


@pytest.mark.parametrize("width", [2, 40])
def test_full_updates_with_small_blocks(spark, data_dir, width):
    folder = f"{data_dir}/sf0.001"
    cols = ["seq", "pos", "kind", "entity", "name", "value_json"]
    rows = [dict(zip(cols, r)) for r in duckdb_rows(
        folder, f"SELECT seq, pos, kind, entity, name, value_json FROM ({transaction_sql.FACTS})")]
    facts = spark.createDataFrame(rows, "seq long, pos int, kind string, entity string, name string, "
                                        "value_json string")
    _, after, expanded = fold(rows)
    got = {(r["seq"], r["entity"]): ({k: canonical(v) for k, v in r["fields"].items()} if r["fields"] else None)
           for r in st.full_updates(facts, width=width).collect()}
    assert got == after
    exp = sorted((r["seq"], r["pos"], r["sub"], r["kind"], r["entity"], r["name"], canonical(r["value_json"]))
                 for r in st.expand_retractions(facts, width=width).collect())
    assert exp == sorted(expanded)


def test_rows_are_numbered_however_sparse_their_positions(spark):
    rows = spark.range(3000).select((F.col("id") * F.col("id") * 10_007).alias("at"), (F.col("id") % 7 % 3).alias("key"))
    found = numbered(rows.repartition(5), "key", "at").collect()
    for key in range(3):
        ordered = sorted((r.at, r.position) for r in found if r.key == key)
        assert [position for _, position in ordered] == list(range(len(ordered)))
    assert len(found) == 3000
