"""Ordered scans within a key that stay balanced when one key is huge.

A running aggregate over ``Window.partitionBy(key).orderBy(seq)`` sends every
row of a key to one task, so a key holding a third of the log becomes one
giant task.  Here the order column is cut into blocks of ``width`` positions:

1. a window over (key, block) computes the aggregate within each block;
2. a per-(key, block) summary (one row per block, built with map-side partial
   aggregation) is scanned over the blocks of each key;
3. the carried value of the earlier (or later) blocks is joined back and
   combined with the in-block value.

Each window partition holds at most ``width`` order positions, and the summary
has one row per block, so no task grows with the size of a key.  The result
equals the plain per-key window for any data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfold.sources.store import cut_lineage

# Order positions per block: bounds one window partition to about a million rows.
DEFAULT_WIDTH = 1 << 20

_AGG = {"max": F.max, "min": F.min, "sum": F.sum}


def _combine(how: str, local: Column, carried: Column) -> Column:
    if how == "max":
        return F.greatest(local, carried)
    if how == "min":
        return F.least(local, carried)
    return F.coalesce(local, F.lit(0)) + F.coalesce(carried, F.lit(0))


def blocked_scan(df: DataFrame, keys: list[str], order: list[str], block_of: Column | str,
                 values: dict[str, tuple[str, Column]], forward: bool = True,
                 inclusive: bool = True, width: int | None = None, spread: str | None = None) -> DataFrame:
    """Add one scanned column per entry of ``values`` (name -> (max|min|sum, column)).

    ``forward`` scans from the start of each key (a running aggregate over the
    rows before the current one); otherwise from the end (over the rows after
    it).  ``inclusive`` includes the current row; exclusive scans need ``order``
    to be unique within a key.  ``block_of`` maps a row to its block number and
    must not decrease along ``order``; it may be the name of a column that holds
    it, and scans of the same keys and column then deal the rows out only once.
    ``spread`` may name one of ``keys`` that is false where all rows of a key
    are in one block, so that only the other keys are summed up.
    """
    named = isinstance(block_of, str)
    block = block_of if named else "_block"
    staged = df if named else df.withColumn(block, block_of)
    for name, (how, value) in values.items():
        staged = staged.withColumn(f"_in_{name}", value)

    ordering = [F.col(c) for c in order] if forward else [F.col(c).desc() for c in order]
    window = Window.partitionBy(*keys, block).orderBy(*ordering)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    for name, (how, _) in values.items():
        staged = staged.withColumn(f"_local_{name}", _AGG[how](f"_in_{name}").over(window))

    summary = (staged.filter(spread) if spread else staged).groupBy(*keys, block).agg(
        *[_AGG[how](f"_in_{name}").alias(f"_blk_{name}") for name, (how, _) in values.items()])
    block_order = F.col(block) if forward else F.col(block).desc()
    earlier = Window.partitionBy(*keys).orderBy(block_order).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, block, *[
        _AGG[how](f"_blk_{name}").over(earlier).alias(f"_carry_{name}")
        for name, (how, _) in values.items()])

    joined = staged.join(carried, on=[*keys, block], how="left")
    for name, (how, _) in values.items():
        joined = joined.withColumn(name, _combine(how, F.col(f"_local_{name}"), F.col(f"_carry_{name}")))
    drop = [block] * (not named) + [f"_{p}_{name}" for name in values for p in ("in", "local", "carry")]
    return joined.drop(*drop)


def seq_block(seq: str = "seq", width: int | None = None) -> Column:
    """Block number of a log position."""
    return F.floor(F.col(seq) / F.lit(width or DEFAULT_WIDTH)).cast("long")


def time_block(ts: str, seconds: int = 3600) -> Column:
    """Block number of a timestamp: whole periods of ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("long")


def numbered(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Add ``position``, the place of each row among those of its ``key`` (never null) by ``order``, from 0.

    Rows are dealt by ranges of key and order that a sample of them gives, so
    each task gets its share however unevenly the positions are spread, and a
    key may fill any number of tasks.  One small row per key and task then
    gives the offsets.  The result keeps this order, each range in a task of
    its own.
    """
    dealt = rows.repartitionByRange(key, order).sortWithinPartitions(key, order)
    dealt = cut_lineage(dealt.withColumn("_task", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()))
    runs = dealt.groupBy(key, "_task").agg(F.min("_at").alias("_start"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select(key, "_task", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_start")).alias("_shift"))
    # As many rows as there are tasks and keys.
    return dealt.join(F.broadcast(shifts), [key, "_task"]).withColumn("position", F.col("_at") + F.col("_shift")).drop("_task", "_at", "_shift")
