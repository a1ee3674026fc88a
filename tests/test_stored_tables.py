"""Stored tables that grow, change their settings and take late batches."""

import tempfile

import pytest
from pyspark.sql import functions as F

from eventfold.operators.upsert import current_table, merge_facts
from eventfold.sources import versioned


@pytest.fixture
def table():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"


def facts(spark, seq, items):
    return spark.range(*items).select(F.lit(seq).cast("long").alias("seq"), F.lit(0).alias("pos"), F.lit("value-assertion").alias("kind"),
                                      F.concat(F.lit("e-"), "id").alias("entity"), F.lit("text").alias("name"), F.lit(str(seq)).alias("value_json"))


def test_parts_split_as_the_table_grows_and_settings_may_change(spark, table):
    for seq, (items, limit) in enumerate([((0, 50), 100), ((30, 400), 100), ((390, 395), 40), ((0, 500), 1000), ((7, 8), 1000)]):
        merge_facts(facts(spark, seq, items), table, rows_per_part=limit)
        if seq == 1:
            before = versioned.last_commit(spark, table).folders
            assert len(before) > 3
    expected = {f"e-{i}": {"text": "4" if i == 7 else "3"} for i in range(500)}
    rows = current_table(spark, table).collect()
    assert len(rows) == 500 and {r.entity: r.fields for r in rows} == expected


def test_one_change_rewrites_one_part(spark, table):
    merge_facts(facts(spark, 0, (0, 400)), table, rows_per_part=50)
    before = versioned.last_commit(spark, table).folders
    merge_facts(facts(spark, 1, (9, 10)), table, rows_per_part=50)
    after = versioned.last_commit(spark, table).folders
    assert len(before) >= 8 and sum(folder not in after.values() for folder in before.values()) == 1


def test_a_late_batch_opens_only_folders_with_its_range(spark, table, monkeypatch):
    schema = "seq long"
    for batch in range(6):
        versioned.append_new(spark.range(10 * batch, 10 * batch + 10).toDF("seq"), table, schema, "seq", batch)
    opened = []
    read = versioned._read
    monkeypatch.setattr(versioned, "_read", lambda spark, table, schema, folders: opened.append(folders) or read(spark, table, schema, folders))
    late = spark.range(25, 33).toDF("seq").union(spark.createDataFrame([(34,)], schema))
    versioned.append_new(late, table, schema, "seq", 6)
    versioned.append_new(spark.range(60, 70).toDF("seq"), table, schema, "seq", 7)
    versioned.append_new(spark.range(60, 70).toDF("seq"), table, schema, "seq", 7)  # the same batch after a restart
    versioned.append_new(spark.range(0).toDF("seq"), table, schema, "seq", 8)
    assert [len(folders) for folders in opened] == [2, 0, 0]
    assert sorted(r.seq for r in versioned.read_versioned(spark, table, schema).collect()) == list(range(70))
