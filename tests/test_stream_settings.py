"""Keyed streams in a session that nobody prepared for them."""

import json
import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from eventfold.streaming.stateful import EntityFold, OwnerReplay

PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@pytest.fixture
def plain(spark):
    """The session with Spark's default state store."""
    settings = {PROVIDER: "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
                "spark.sql.shuffle.partitions": "2"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        spark.conf.set(key, value)


CASES = {
    "stream_actions_to_transactions": (["seq", "entity", "name", "value_json"], [
        (1, "e-1", "completed", "false"), (1, "e-1", "text", '"x"'), (2, "e-2", "completed", "false"),
        (2, "e-2", "text", '"y"'), (3, "e-1", "completed", "true"), (4, "e-1", None, None), (6, "e-2", "completed", "true")]),
    "stream_expand_bulk_actions": (["source_seq", "type", "id"], [(4, "DELETE_TODO", "e-1"), (6, "COMPLETE_TODO", "e-2")]),
    "stream_expand_retractions": (["seq", "pos", "sub", "kind", "name"], [
        (1, 0, 0, "value-assertion", "text"), (2, 0, 0, "attribute-retraction", "text")]),
    "stream_full_updates": (["seq", "entity", "fields"], [(1, "a", {"text": '"x"'}), (2, "a", None)]),
    "stream_owner_item_counts": (["owner_id", "added", "live", "active", "completed", "removed"], [(1, 2, 1, 0, 1, 1)]),
    "stream_rejected_targets": (["seq", "owner_id", "type", "id", "reason"], [(5, 1, "EDIT_TODO", "e-1", "not_live")]),
}


@pytest.mark.parametrize("processor", [OwnerReplay, EntityFold])
def test_processors_load_where_the_package_is_missing(processor):
    load = "import pickle, sys; sys.modules['eventfold'] = None; print(pickle.load(sys.stdin.buffer).__name__)"
    found = subprocess.run([sys.executable, "-c", load], input=cloudpickle.dumps(processor), capture_output=True, check=True)
    assert found.stdout.decode().strip() == processor.__name__
