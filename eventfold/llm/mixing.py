"""Mixing sources to target weights: capped water-filling and seeded repetition.

Sources share a budget of words by weight.  A source may be repeated only so
often, so one whose share is above that is held there and the rest is shared
again among the others, until no share is above its cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold.sources.store import cut_lineage

BUCKETS = 1024
# Plans of at most so many sources, under ten megabytes, are sent to all tasks; larger ones are joined by shuffling.
SENT_SOURCES = 50_000


def fill_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with ``target``: their shares of ``budget`` under the caps.

    The water level is the number of words per unit of weight.  Every step holds
    back the sources that the level would overfill and raises the level for the
    others; only sums over the sources reach the driver.
    """
    cap, level, held = F.col("source_size") * F.lit(float(max_epochs)), 0.0, -1
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        sums = sources.agg(F.sum(full.cast("long")).alias("held"), F.sum(F.when(full, cap)).alias("filled"),
                           F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not sums["open"] or sums["held"] == held:
            return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")) if sums["open"] else cap)
        held = sums["held"]
        level = max(level, (budget - (sums["filled"] or 0.0)) / sums["open"])


def plan_mix(sized: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 0,
             id_col: str = "doc_id", source_col: str = "source", size_col: str = "size") -> DataFrame:
    """One row per source with its target and where its repetitions end.

    ``weights`` has ``source`` and ``weight``.  The budget is ``share`` times all
    sizes.  A source whose target is 1.3 times its size is taken whole once and
    in part once more: the part is the documents that come first by seeded hash,
    up to the target; the last one is cut so that the target is met.  Hash
    buckets are summed first, so that no task orders all documents of a source.
    """
    rows = sized.select(F.col(source_col).alias("source"), F.col(size_col).alias("size"), F.xxhash64(F.lit(seed), id_col).alias("h"))
    buckets = cut_lineage(rows.withColumn("bucket", F.pmod("h", F.lit(BUCKETS))).groupBy("source", "bucket").agg(F.sum("size").alias("size")))
    sizes = buckets.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = cut_lineage(sizes.join(weights.select(F.col("source").alias("s"), "weight"), F.col("source").eqNullSafe(F.col("s"))).drop("s"))
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = cut_lineage(fill_targets(weighted, share * total, max_epochs).withColumn("whole", whole).withColumn(
        "part", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")))

    def crossing(found: DataFrame, order: str) -> DataFrame:
        """The row of each source in which the running size reaches ``part``."""
        running = F.sum("size").over(Window.partitionBy("source").orderBy(order))
        return found.withColumn("before", running - F.col("size")).filter("before < part AND part <= before + size")

    parts = targets.filter("part > 0").select(F.col("source").alias("s"), "part")
    same_source = F.col("source").eqNullSafe(F.col("s"))
    last_bucket = crossing(buckets.join(parts, same_source).drop("s"), "bucket").select(
        F.col("source").alias("s"), F.col("bucket").alias("last_bucket"), (F.col("part") - F.col("before")).alias("part"))
    inside = rows.join(last_bucket, same_source & (F.pmod("h", F.lit(BUCKETS)) == F.col("last_bucket"))).drop("s")
    inside = inside.groupBy("source", "last_bucket", "part", "h").agg(F.sum("size").alias("size"))
    last = crossing(inside, "h").select(F.col("source").alias("s"), "last_bucket", F.col("h").alias("last_hash"),
                                        ((F.col("part") - F.col("before")) / F.col("size")).alias("last_share"))
    return cut_lineage(targets.join(last, same_source, "left").select(
        "source", "source_size", "target", "whole", "last_bucket", "last_hash", "last_share"))


def mix(sized: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 0,
        id_col: str = "doc_id", source_col: str = "source", size_col: str = "size") -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and ``taken``: the words that the mix takes of each document.

    ``taken`` counts repeats: a document taken twice counts twice its size.
    Rows that share an id are taken alike.  A null source is a source; sources
    without a weight give no rows; documents without words are taken 0 times
    their size.  Equal seeds give equal mixes.
    """
    plan = plan_mix(sized, weights, share, max_epochs, seed, id_col, source_col, size_col)
    clash = plan.select([F.col(c).alias(f"mix_{c}") for c in plan.columns])
    if len(plan.select("whole").head(SENT_SOURCES + 1)) <= SENT_SOURCES:
        clash = F.broadcast(clash)
    h, bucket = F.xxhash64(F.lit(seed), id_col), F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(BUCKETS))
    extra = (F.when((bucket < F.col("mix_last_bucket")) | ((bucket == F.col("mix_last_bucket")) & (h < F.col("mix_last_hash"))), F.col(size_col))
             .when(h == F.col("mix_last_hash"), F.round(F.col(size_col) * F.col("mix_last_share")).cast("long")).otherwise(0))
    kept = [c for c in sized.columns if c not in ("source_size", "target", "taken")]
    return sized.join(clash, F.col(source_col).eqNullSafe(F.col("mix_source"))).select(
        *kept, F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("mix_whole") * F.col(size_col) + extra).cast("long").alias("taken"))


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """Weights for every source in code point order, null last, repeating ``cycle``."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return docs.select(F.col(source_col).alias("source")).distinct().withColumn("weight", F.get(values, F.pmod(rank, F.lit(len(cycle)))))


def repeated_texts(mixed: DataFrame, size_col: str = "size", text_col: str = "text") -> DataFrame:
    """The mixed corpus itself: each document as often as it was taken, the last copy cut if it was taken in part.

    A partial copy is the exact beginning of its text, up to the end of the last word taken.
    """
    size = F.greatest(F.col(size_col), F.lit(1))
    whole, rest = F.floor(F.col("taken") / size), F.col("taken") % size
    words = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), rest.cast("string"), F.lit("}+"))
    start = F.regexp_substr(F.col(text_col), words)
    copies = F.concat(F.array_repeat(F.col(text_col), whole.cast("int")), F.when(rest > 0, F.array(start)).otherwise(F.array().cast("array<string>")))
    return mixed.withColumn(text_col, F.explode(copies))
