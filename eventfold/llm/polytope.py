"""Near-duplicate vectors by cross-polytope hashing after fast Hadamard rotations.

A random rotation is three rounds of random sign flips and a Walsh-Hadamard
transform.  The hash of a rotated vector is its largest coordinate with its
sign, the nearest corner of the cross-polytope.  A bucket joins the corners of
several rotations; a vector lies in its own bucket of each table and also looks
into the buckets that swap one corner for the second nearest.  Every pair that
meets is verified by its cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.llm.components import components, merge_groups
from eventfold.llm.groups import whole_groups
from eventfold.sources.store import cut_lineage

# Vectors of one bucket that are compared at once; larger buckets are split into pairs of blocks.
BLOCK = 1024


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate the rows of ``x``, whose width is a power of two, by sign flips and Hadamard transforms."""
    for flip in signs:
        x = x * flip
        step = 1
        while step < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
            step *= 2
        x = x / np.sqrt(x.shape[1])
    return x


def bucket_codes(vectors: np.ndarray, tables: int, corners: int, seed: int = 0) -> np.ndarray:
    """For each vector and table its own bucket and one further bucket per corner, shape (vectors, tables, 1 + corners)."""
    width = 1 << max(1, int(vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    random = np.random.default_rng(seed)
    codes = np.zeros((len(vectors), tables, 1 + corners), dtype=np.int64)
    row = np.arange(len(vectors))
    for table in range(tables):
        for corner in range(corners):
            turned = rotate(padded, random.choice([-1.0, 1.0], (3, width)))
            near = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            swap = np.abs(turned[row, near[:, 0]]) < np.abs(turned[row, near[:, 1]])
            near[swap] = near[swap][:, ::-1]
            value = 2 * near + (turned[row[:, None], near] < 0)
            codes[:, table] = codes[:, table] * 2 * width + value[:, :1]
            codes[:, table, 1 + corner] += value[:, 1] - value[:, 0]
    return codes


def _meet(codes: np.ndarray, i: np.ndarray, j: np.ndarray, table: int) -> np.ndarray:
    """Whether one vector's own bucket is among those that the other looks into."""
    a, b = codes[i, table], codes[j, table]
    return (a[:, :1] == b).any(axis=1) | (b[:, :1] == a).any(axis=1)


def block_links(vectors: np.ndarray, codes: np.ndarray, side: np.ndarray, table: int, bucket: int,
                min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with at least ``min_cosine``, without those that another bucket reports.

    A pair is reported by the first table in which it meets, there by the lower
    of the two buckets.  Rows of side 0 and 1 are compared with each other; rows
    of one side only, among themselves.
    """
    first = np.flatnonzero(side == 0)
    second = np.flatnonzero(side == 1)
    if len(first) and len(second):
        i, j = np.nonzero(vectors[first] @ vectors[second].T >= min_cosine)
        i, j = first[i], second[j]
    else:
        i, j = np.nonzero(np.triu(vectors @ vectors.T >= min_cosine, 1))
    for earlier in range(table):
        new = ~_meet(codes, i, j, earlier)
        i, j = i[new], j[new]
    own_i, own_j = codes[i, table, 0], codes[j, table, 0]
    other = np.where(own_i == bucket, own_j, own_i)
    elsewhere = ((own_i == bucket)[:, None] & (codes[i, table] == other[:, None])).any(axis=1) | (
        (own_j == bucket)[:, None] & (codes[j, table] == other[:, None])).any(axis=1)
    here = ((own_i == bucket) | (own_j == bucket)) & ((other == bucket) | ~elsewhere | (bucket < other))
    return i[here], j[here]


def vector_groups(vectors: DataFrame, min_cosine: float = 0.98, tables: int = 6, corners: int = 3, id_col: str = "vec_id",
                  vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: id, ``n_links`` (other vectors linked directly), ``component_id`` and ``kept``.

    Only vectors with equal labels are compared.  Vectors with a null label,
    null or non-finite components, of length zero or of different dimensions
    link with nothing.  Equal vectors count once in the search and link with
    each other.  ``component_id`` is the smallest id reachable through links.
    """
    vector, finite = F.col(vector_col).cast("array<double>"), F.lit(float("inf"))
    usable = (F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < finite)) & F.exists(vector, lambda x: x != 0))
    name = F.when(F.coalesce(usable, F.lit(False)), F.md5(F.concat_ws(" ", F.col(label_col).cast("string"), F.array_join(F.col(vector_col).cast("array<string>"), ","))))
    rows = cut_lineage(vectors.select(F.col(id_col), F.col(vector_col).alias("vector"), F.col(label_col).cast("string").alias("label"), name.alias("name")))
    distinct = rows.filter("name IS NOT NULL").groupBy("name").agg(
        F.min(id_col).alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["vector"].value_lengths())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = part["vector"].flatten().to_numpy().astype(float).reshape(-1, size)
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                codes = bucket_codes(x, tables, corners).reshape(len(x), -1)
                yield pa.record_batch({
                    "name": part["name"], "copies": part["copies"], "label": part["label"],
                    "unit": pa.array(list(x), pa.list_(pa.float64())), "codes": pa.array(list(codes), pa.list_(pa.int64()))})

    points = cut_lineage(distinct.select("name", "copies", "label", "vector").mapInArrow(
        hashed, "name string, copies long, label string, unit array<double>, codes array<long>"))
    spots = points.select("name", "label", F.size("unit").alias("width"), F.posexplode("codes").alias("place", "bucket"))
    spots = spots.withColumn("tab", F.floor(F.col("place") / (1 + corners)).cast("int"))
    group = F.xxhash64("label", "width", "tab", "bucket")
    spots = spots.select("name", "tab", "bucket", (F.col("place") % (1 + corners) == 0).alias("own"), group.alias("grp"))
    # Vectors that only look into a bucket do not meet there: it takes one whose own bucket it is.
    crowded = (spots.groupBy("grp").agg(F.count("*").alias("size"), F.max("own").alias("owned")).filter("size > 1 AND owned")
               .select("grp", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    mine = F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int")
    dealt = spots.join(crowded, "grp").withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("name", "tab", "bucket", "grp", F.least("mine", "other").alias("lo"), F.greatest("mine", "other").alias("hi"),
                         (F.col("mine") > F.col("other")).cast("int").alias("side"))
    dealt = dealt.join(points.drop("label"), "name")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["grp", "lo", "hi"], 10 * BLOCK):
            names, copies = table["name"].to_numpy(), table["copies"].to_numpy()
            side, tab, bucket = (table[c].to_numpy() for c in ("side", "tab", "bucket"))
            codes = np.array(table["codes"].to_pylist(), dtype=np.int64).reshape(table.num_rows, tables, 1 + corners)
            links, parent = np.zeros(table.num_rows, dtype=np.int64), np.arange(table.num_rows)
            width = np.asarray(table["unit"].combine_chunks().value_lengths())
            offset = np.concatenate([[0], np.cumsum(width)])
            values = table["unit"].combine_chunks().flatten().to_numpy()
            for start, end in zip(starts[:-1], starts[1:]):
                if end - start > 1:
                    x = values[offset[start]:offset[end]].reshape(end - start, -1)
                    i, j = block_links(x, codes[start:end], side[start:end], tab[start], bucket[start], min_cosine)
                    if len(i):
                        i, j = i + start, j + start
                        links += np.bincount(i, copies[j], len(links)).astype(np.int64) + np.bincount(j, copies[i], len(links)).astype(np.int64)
                        parent = merge_groups(parent, i, j)
            found = np.flatnonzero(links)
            yield pa.record_batch({"name": pa.array(names[found], pa.string()), "links": links[found], "root": pa.array(names[parent[found]], pa.string())})

    found = cut_lineage(dealt.repartition("grp", "lo", "hi").sortWithinPartitions("grp", "lo", "hi", "side").mapInArrow(
        linked, "name string, links long, root string"))
    counted = found.groupBy("name").agg(F.sum("links").alias("links"))
    groups = components(found, "name", "root").withColumnRenamed("node", "name")
    placed = distinct.select("name", "first", "copies").join(groups, "name", "left").withColumn("root", F.coalesce("root", "name"))
    least = placed.groupBy("root").agg(F.min("first").alias("least"))
    named = placed.join(least, "root").join(counted, "name", "left").select(
        "name", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce(F.col("least"), F.col(id_col))
    return rows.join(named, "name", "left").select(
        F.col(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col(id_col) == component).alias("kept"))
