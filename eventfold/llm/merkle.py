"""A Merkle manifest: one digest for a whole table, and for each row a short proof that it is in it.

Rows form one binary hash tree per group, and the groups' roots form a tree of
their own.  Trees are kept as append logs: a builder takes a segment of leaves
and writes every node as soon as its children are there.  So a finished
subtree of n leaves lies in 2n - 1 places side by side, and the place of any
node follows from its height and number alone.  Builders of segments whose
bounds are aligned work independently; the roots of their segments are the
leaves of the next round.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from eventfold.sources.store import cut_lineage

WIDTH = 4096  # leaves in a segment, a power of two
DIGEST = 32
SEGMENT = "tree string, segment long, size long, nodes binary"
PROOF = "steps string, siblings binary, roots array<binary>"


def row_digest(columns: Iterable[Column]) -> Column:
    """SHA-256 of values, each preceded by its length in bytes; null is a dash.  The result is binary."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def join_digests(*digests: bytes) -> bytes:
    """The digest of a node: that of its children's digests written in hexadecimal."""
    return sha256(b"".join(digests).hex().encode()).digest()


def place(height: int, number: np.ndarray | int, leaves: int) -> np.ndarray | int:
    """Where the log of a segment of ``leaves`` leaves holds node ``number`` of those at ``height``.

    A node whose last leaf is there is written after it and the nodes below
    it.  The others, one per height, follow at the end.
    """
    last = (np.asarray(number) + 1 << height) - 1
    before = 2 * last - np.bitwise_count(last)
    lowest = (leaves & -leaves).bit_length()  # of the heights with an unfinished node
    return np.where(last < leaves, before + height, 2 * leaves - leaves.bit_count() + height - lowest)


def segment_height(size: int, width: int) -> int:
    """Height of the segments of a tree of ``size`` leaves."""
    return (min(size, width) - 1).bit_length()


def write_segment(leaves: list[bytes], height: int) -> list[bytes]:
    """All nodes over ``leaves`` up to the one at ``height``, in order of completion."""
    log: list[bytes] = []
    for count, leaf in enumerate(leaves, 1):
        log.append(leaf)
        nodes = 1
        while not count & 1:  # the last subtree completes its parent; its sibling lies right before it
            log.append(join_digests(log[-1 - nodes], log[-1]))
            count >>= 1
            nodes = 2 * nodes + 1
    for low in range((len(leaves) & -len(leaves)).bit_length() - 1, height):
        number = len(leaves) - 1 >> low
        left = [log[int(place(low, number - 1, len(leaves)))]] if number & 1 else []
        log.append(join_digests(*left, log[-1]))
    return log


def _build(leaves: pa.Table, width: int) -> pa.Table:
    leaves = leaves.sort_by("position")
    first = leaves.slice(0, 1).to_pylist()[0]
    log = write_segment(leaves["digest"].to_pylist(), segment_height(first["size"], width))
    return pa.table({"tree": [first["tree"]], "segment": [first["segment"]], "size": [first["size"]], "nodes": [b"".join(log)]})


def _segment(width: int) -> Column:
    return F.floor(F.col("position") / width).cast("long").alias("segment")


def _root() -> Column:
    return F.substring("nodes", -DIGEST, DIGEST)


def build_log(leaves: DataFrame, width: int = WIDTH) -> list[DataFrame]:
    """Segments of the trees over leaves (``tree``, ``position``, ``size`` of the tree, ``digest``), round by round."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    rounds = []
    while True:
        parts = leaves.select("tree", _segment(width), "position", "size", "digest").groupBy("tree", "segment")
        rounds.append(cut_lineage(parts.applyInArrow(lambda part: _build(part, width), SEGMENT)))
        if largest <= width:
            return rounds
        largest = -(-largest // width)
        leaves = _parents(rounds[-1], width)


def _parents(segments: DataFrame, width: int) -> DataFrame:
    """The roots of the segments of larger trees, as leaves of the next round."""
    return segments.filter(F.col("size") > width).select(
        "tree", F.col("segment").alias("position"), F.ceil(F.col("size") / width).alias("size"), _root().alias("digest"))


def _read(leaves: pa.Table, segments: pa.Table, width: int) -> pa.Table:
    """Add to leaves of one segment their siblings from its log, then what stands above the segment."""
    segment = segments.to_pylist()[0]
    count = min(width, segment["size"] - segment["segment"] * width)
    nodes = np.frombuffer(segment["nodes"], dtype=f"V{DIGEST}")
    number = leaves["position"].to_numpy() % width
    height = segment_height(segment["size"], width)
    siblings = np.zeros((len(number), height), dtype=nodes.dtype)
    steps = np.full((len(number), height), b"-", dtype="S1")
    for level in range(height):
        other = (number >> level) ^ 1
        there = other << level < count
        siblings[there, level] = nodes[place(level, other[there], count)]
        steps[there, level] = np.where(other[there] & 1, b"R", b"L")
    rows = range(len(number))
    there = steps != b"-"
    added = {
        "steps": pa.array([steps[i].tobytes().decode() + segment["steps"] for i in rows], pa.string()),
        "siblings": pa.array([siblings[i, there[i]].tobytes() + segment["siblings"] for i in rows], pa.binary()),
        "roots": pa.array([segment["roots"]] * len(number), pa.list_(pa.binary())),
    }
    for name, values in added.items():
        leaves = leaves.append_column(name, values)
    return leaves.drop_columns("segment")


def read_proofs(leaves: DataFrame, rounds: list[DataFrame], above: DataFrame | None = None, width: int = WIDTH) -> DataFrame:
    """Leaves with their proofs, as the columns of ``PROOF``.

    ``steps`` says for every node on the way up whether its sibling is to the
    left (L), to the right (R) or missing (-), ``siblings`` holds their digests
    side by side and ``roots`` the root of the tree, followed by the roots in
    ``above``: the proofs of the trees' own roots in a tree over them.
    """
    spark = leaves.sparkSession
    above = above if above is not None else spark.createDataFrame([], f"tree string, {PROOF}")
    found = None
    for level in reversed(range(len(rounds))):
        whole = rounds[level].filter(F.col("size") <= width).join(above, "tree", "left").select(
            "tree", "segment", "size", "nodes", F.coalesce("steps", F.lit("")).alias("steps"),
            F.coalesce("siblings", F.lit(b"")).alias("siblings"),
            F.concat(F.array(_root()), F.coalesce("roots", F.array().cast("array<binary>"))).alias("roots"))
        if found is not None:
            path = found.select("tree", F.col("position").alias("segment"), "steps", "siblings", "roots")
            whole = whole.unionByName(rounds[level].filter(F.col("size") > width).join(path, ["tree", "segment"]))
        rows = leaves if level == 0 else _parents(rounds[level - 1], width)
        rows = rows.withColumn("segment", _segment(width))
        schema = StructType([*rows.drop("segment").schema, *above.select("steps", "siblings", "roots").schema])
        found = rows.groupBy("tree", "segment").cogroup(whole.groupBy("tree", "segment")).applyInArrow(
            lambda leaves, segments: _read(leaves, segments, width), schema)
    return found


def numbered(rows: DataFrame, tree: Column, order: list[str]) -> DataFrame:
    """Add ``tree``, the ``position`` of each row in its tree and the tree's ``size``.

    Rows are dealt by ranges of tree and ``order``, so that a tree may fill any
    number of tasks; one small row per tree and task then gives the offsets.
    """
    rows = rows.withColumn("tree", tree)
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = cut_lineage(dealt.withColumn("task", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()))
    parts = dealt.groupBy("tree", "task").agg(F.min("at").alias("start"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "task", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("start")).alias("shift"),
                         F.sum("rows").over(Window.partitionBy("tree")).alias("size"))
    return dealt.join(parts, ["tree", "task"]).withColumn("position", F.col("at") + F.col("shift")).drop("task", "at", "shift")


def prove_rows(rows: DataFrame, group_col: str, order_col: str, digest_col: str = "digest", width: int = WIDTH) -> DataFrame:
    """Each row with its proof in the manifest of the whole table.

    ``digest_col`` holds the rows' digests (see :func:`row_digest`).  Leaves are
    ordered by ``order_col`` within each value of ``group_col``, then by digest,
    so repeated rows and ids give the same manifest in any order of arrival; nulls
    come first, and a null group is a group.  ``roots`` are those of the group and
    of the table.  An empty table gives an empty one.
    """
    leaves = rows.select(F.struct("*").alias("row"), F.col(order_col).alias("rank"), F.col(group_col).alias("of"),
                         F.col(digest_col).alias("digest"))
    # Before any other group comes the null one.
    tree = F.coalesce(F.concat(F.lit("="), F.col("of").cast("string")), F.lit(""))
    leaves = numbered(cut_lineage(leaves), tree, ["rank", "digest"]).drop("rank", "of")
    rounds = build_log(leaves, width)
    tops = [r.filter(F.col("size") <= width).select(F.col("tree").alias("member"), _root().alias("digest")) for r in rounds]
    roots = tops[0]
    for more in tops[1:]:
        roots = roots.unionByName(more)
    roots = numbered(roots, F.lit("groups"), ["member"])
    above = read_proofs(roots, build_log(roots, width), width=width).select(F.col("member").alias("tree"), "steps", "siblings", "roots")
    return read_proofs(leaves, rounds, above, width).select("row.*", "steps", "siblings", "roots")


def fold(digest: bytes, steps: str, siblings: bytes) -> bytes:
    """The root that a leaf's digest and its proof lead to."""
    at = 0
    for step in steps:
        other = [siblings[at:at + DIGEST]] if step != "-" else []
        at += DIGEST * len(other)
        digest = join_digests(*other, digest) if step == "L" else join_digests(digest, *other)
    return digest


@F.pandas_udf(BinaryType())
def folded_root(digests: pd.Series, steps: pd.Series, siblings: pd.Series) -> pd.Series:
    """Column form of :func:`fold`."""
    return pd.Series(list(map(fold, digests, steps, siblings)), dtype=object)
