"""Streaming jobs end equal to their batch counterparts."""

import datetime

import pytest

from models import canonical
from eventfold.plans import actions, replay
from eventfold.streaming import jobs


def _rows(df, json_cols=()):
    out = []
    for r in df.collect():
        d = r.asDict()
        for c in json_cols:
            v = d[c]
            d[c] = (tuple(sorted((k, canonical(x)) for k, x in v.items())) if isinstance(v, dict)
                    else canonical(v))
        out.append(tuple(sorted(d.items())))
    return sorted(out, key=repr)


def test_stream_bulk_expansions_equal_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = sorted(tuple(r) for r in jobs.stream_expand_bulk_actions(spark, folder).collect())
    want = sorted([tuple(r) for r in replay.complete_all(spark, folder).collect()]
                  + [tuple(r) for r in replay.clear_completed(spark, folder).collect()])
    assert got == want


def test_stream_assembly_releases_only_batch_assembled_rows(spark, data_dir):
    from eventfold.plans import assembly
    folder = f"{data_dir}/sf0.01"
    got = {r.tx_key: (r.owner_id, r.fact_count, tuple(r.facts), r.released_seq)
           for r in jobs.stream_assemble_transactions(spark, folder).collect()}
    want = {r.tx_key: (r.owner_id, r.fact_count, tuple(r.facts), r.released_seq)
            for r in assembly.assemble_transactions(spark, folder).collect()}
    assert got.items() <= want.items()
    quick = {r.tx_key for r in assembly.assembly_latency(spark, folder).collect() if r.latency_ms <= 3_600_000}
    assert quick <= set(got)


def test_stream_sessions_are_the_closed_batch_sessions(spark, data_dir):
    from eventfold.plans import reports
    folder = f"{data_dir}/sf0.01"
    streamed = {tuple(r) for r in jobs.stream_owner_sessions(spark, folder).collect()}
    batch = {tuple(r) for r in reports.owner_sessions(spark, folder).collect()}
    assert streamed <= batch
    newest = max(r[2] for r in batch)
    # Sessions missing from the stream are still open when input ends.
    assert all(r[2] > newest - datetime.timedelta(minutes=60) for r in batch - streamed)
