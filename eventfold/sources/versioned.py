"""Tables that are replaced or merged while others read them.

A table is a folder with data folders and a small ``commits`` table.  A table
consists of parts, each held by one data folder.  A write puts the parts that
it changes into a data folder of its own; one appended commit then names these
parts, and readers take each part from its newest commit.  So a failed write
leaves the table as it was, and nothing that another run made is removed.  Data
folders that no reader needs any more are for the table's owner to delete.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventfold.sources.store import read_if_written

# Each commit lists the parts it changed; a part without a folder is empty, one without rows was split.
COMMITS = "version long, upto long, parts array<struct<part:string,folder:string,rows:long,low:long,high:long>>"
ROWS_PER_PART = 4_000_000


class Commit(NamedTuple):
    version: int
    upto: int | None
    folders: dict[str, str]  # by part


def _parts(commits: DataFrame) -> DataFrame:
    """The newest state of every part: part, folder, rows, low, high."""
    entries = commits.select("version", F.inline("parts"))
    newest = entries.groupBy("part").agg(F.max(F.struct("version", "folder", "rows", "low", "high")).alias("newest"))
    return newest.select("part", "newest.*").filter(F.col("rows").isNotNull()).drop("version")


def _commits(spark: SparkSession, table: str) -> DataFrame:
    return read_if_written(spark, f"{table}/commits", COMMITS)


def last_commit(spark: SparkSession, table: str) -> Commit | None:
    """The newest commit with the folders of all parts, or None for a table that nobody has written yet."""
    commits = _commits(spark, table)
    last = next(iter(commits.orderBy(F.col("version").desc()).select("version", "upto").take(1)), None)
    folders = {row.part: row.folder for row in _parts(commits).collect() if row.folder}
    return Commit(last.version, last.upto, folders) if last else None


def _commit(spark: SparkSession, table: str, parts: list[tuple], upto: int | None = None) -> None:
    """Append a commit of (part, folder, rows, low, high)."""
    version = (_commits(spark, table).agg(F.max("version")).first()[0] or 0) + 1
    spark.createDataFrame([(version, upto, parts)], COMMITS).coalesce(1).write.mode("append").parquet(f"{table}/commits")


def _read(spark: SparkSession, table: str, schema: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/{folder}" for folder in sorted(folders)])


def read_versioned(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """The table as its newest commit left it; empty before the first one.

    With ``before`` only commits whose ``upto`` is smaller count, so the table
    is read as it was then.
    """
    commits = _commits(spark, table)
    if before is not None:
        commits = commits.filter(F.col("upto") < before)
    return _read(spark, table, schema, [row.folder for row in _parts(commits).collect() if row.folder])


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Replace the whole table by ``df`` and return what was written."""
    spark, folder = df.sparkSession, f"data/{uuid.uuid4().hex}"
    df.write.parquet(f"{table}/{folder}")
    _commit(spark, table, [("all", folder, 0, None, None)])
    return spark.read.parquet(f"{table}/{folder}")


def _part(key: str, bits: int) -> Column:
    """Name of the part of a key if that part is told by the last ``bits`` bits of the key's hash."""
    return F.concat(F.lit(f"{bits}-"), F.xxhash64(key).bitwiseAND((1 << bits) - 1).cast("string"))


def _in_parts(rows: DataFrame, key: str, parts: list[str]) -> DataFrame:
    """``rows`` with the ``part`` of each: the one of ``parts`` that its hash ends with."""
    bits = sorted({int(part.split("-")[0]) for part in parts})
    if len(bits) == 1:
        return rows.withColumn("part", _part(key, bits[0]))
    known = rows.sparkSession.createDataFrame([(part,) for part in parts], "part string")
    return rows.withColumn("part", F.explode(F.array(*[_part(key, b) for b in bits]))).join(F.broadcast(known), "part", "left_semi")


def merge_by_key(changes: DataFrame, table: str, schema: str, key: str,
                 combine: Callable[[DataFrame, DataFrame], DataFrame], rows_per_part: int = ROWS_PER_PART,
                 upto: int | None = None) -> None:
    """Merge ``changes`` into a table whose parts are told by a hash of ``key``.

    Only parts that hold a changed key are read and written again:
    ``combine(stored, changes)`` gives their new rows, with the columns of
    ``schema``.  A part that would exceed ``rows_per_part`` rows is split as it
    is written, so a change costs the same however large the table grows.  The
    commits keep the layout; another ``rows_per_part`` takes effect as parts
    are rewritten.  ``changes`` is read several times, so keep it if it is dear
    to compute.  ``upto`` is stored with the commit, for callers that note how
    far they have read.
    """
    spark = changes.sparkSession
    stored = {row.part: row for row in _parts(_commits(spark, table)).collect()} or {"0-0": Row(folder=None, rows=0)}
    placed = _in_parts(changes, key, list(stored))
    touched = dict(placed.groupBy("part").count().collect())
    written = []
    if touched:
        split = {}  # the parts that each touched one becomes
        for part, added in touched.items():
            bits, ending = map(int, part.split("-"))
            more = max(0, -(-(stored[part].rows + added) // rows_per_part) - 1).bit_length()
            split[part] = [f"{bits + more}-{ending | i << bits}" for i in range(1 << more)]
        old = _read(spark, table, schema, [stored[part].folder for part in touched if stored[part].folder])
        folder = f"data/{uuid.uuid4().hex}"
        merged = _in_parts(combine(old, changes), key, [new for parts in split.values() for new in parts])
        merged.hint("rebalance", "part").write.partitionBy("part").parquet(f"{table}/{folder}")
        # Parquet files know their number of rows.
        names = spark.read.schema("part string").parquet(f"{table}/{folder}")
        rows = dict(names.groupBy("part").count().collect())
        for part, parts in split.items():
            written += [(new, f"{folder}/part={new}" if new in rows else None, rows.get(new, 0), None, None) for new in parts]
            if parts != [part]:
                written.append((part, None, None, None, None))
    _commit(spark, table, written, upto)


def merge_newest(rows: DataFrame, table: str, schema: str, key: str, upto: int | None = None) -> None:
    """Keep the row with the largest seq per key; ``schema`` names ``key`` and ``newest``, a struct led by seq."""
    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(F.max("newest").alias("newest"))

    changes = newest(rows).persist()
    try:
        merge_by_key(changes, table, schema, key, lambda stored, new: newest(stored.unionByName(new)), upto=upto)
    finally:
        changes.unpersist()


def append_new(rows: DataFrame, table: str, schema: str, key: str, batch: int) -> None:
    """Add to ``table``, as its batch number ``batch``, the rows whose ``key`` no other batch has.

    Adding a batch again replaces what it had added.  Of the stored rows only
    the keys are read, and only in folders whose range of keys meets that of
    ``rows``, so batches that follow the order of the key cost no look back.
    ``rows`` is read twice, so keep it if it is dear to compute.
    """
    spark, folder = rows.sparkSession, f"data/{uuid.uuid4().hex}"
    low, high, count = rows.agg(F.min(key), F.max(key), F.count("*")).first()
    if not count:
        return _commit(spark, table, [(str(batch), None, 0, None, None)])
    near = _parts(_commits(spark, table)).filter((F.col("part") != str(batch)) & (F.col("low") <= high) & (F.col("high") >= low))
    stored = _read(spark, table, schema, [row.folder for row in near.collect()])
    known = stored.select(key).filter(F.col(key).between(low, high))
    rows.join(known, key, "left_anti").write.parquet(f"{table}/{folder}")
    return _commit(spark, table, [(str(batch), folder, count, low, high)])
