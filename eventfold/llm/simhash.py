"""SimHash near-duplicates: fingerprints joined with themselves by a binary trie.

Two fingerprints that differ in few bits agree exactly in at least one of a few
blocks of bits.  The fingerprints are dealt out once per block, rotated so that
the block comes first: what agrees there is one node of a binary trie.  Within
each node the trie is joined with itself: pairs of nodes are walked together,
each step down adds a differing bit or none, and a pair over the bit budget is
dropped with everything below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.llm.components import components, merge_groups
from eventfold.llm.groups import whole_groups
from eventfold.sources.store import cut_lineage

BITS = 64
SEED = 42
# Node pairs walked at once, and fingerprint pairs below which they are compared outright.
PAIRS_AT_ONCE = 100_000
COMPARE_BELOW = 32
# Fingerprints of one trie node that a task takes whole; larger nodes are split.
NODE_LIMIT = 1_000_000
SPLIT_BITS = 8


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    Only A-Z are lower-cased; words are separated by ASCII white space.  A text
    shorter than a shingle counts as one shingle, one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fp`` of every document."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col), simhash(F.col(text_col)).alias("fp"))


def trie_links(codes: np.ndarray, sides: np.ndarray, starts: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code the smallest index of the codes it links to, directly or through others.

    ``codes`` are unsigned and ascending within each trie node; ``starts`` holds
    where the nodes begin, then the length.  Within a node, rows of side 0 and 1
    (which come in this order) are compared with each other; a node of one side
    only is compared with itself.
    """
    parent = np.arange(len(codes))
    if len(codes) < 2:
        return parent
    firsts, ends = starts[:-1], starts[1:]
    seconds = firsts + np.add.reduceat(sides == 0, firsts)
    two = (seconds > firsts) & (seconds < ends)
    a0, a1 = firsts, np.where(two, seconds, ends)
    b0, b1 = np.where(two, seconds, firsts), ends
    counts: dict[int, np.ndarray] = {}
    stack = [(0, np.stack([a0, a1, b0, b1, np.zeros_like(a0)]))]
    while stack:
        depth, nodes = stack.pop()
        if nodes.shape[1] > PAIRS_AT_ONCE:
            stack += [(depth, part) for part in np.array_split(nodes, 2, axis=1)]
            continue
        a0, a1, b0, b1, used = nodes
        alone = (a0 == b0) & (a1 - a0 < 2)
        few = ((a1 - a0) * (b1 - b0) <= COMPARE_BELOW) | (depth == BITS)
        i, j = _all_pairs(nodes[:, few & ~alone])
        near = np.bitwise_count(codes[i] ^ codes[j]) <= max_bits
        parent = merge_groups(parent, i[near], j[near])
        a0, a1, b0, b1, used = nodes = nodes[:, ~few & ~alone]
        if not nodes.shape[1]:
            continue
        if depth not in counts:
            bit = (codes >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            counts[depth] = np.concatenate([[0], np.cumsum(bit, dtype=np.int64)])
        ones = counts[depth]
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        below = np.concatenate([np.stack([a0, am, b0, bm, used]), np.stack([am, a1, bm, b1, used]),
                                np.stack([a0, am, bm, b1, used + 1]),
                                np.stack([am, a1, b0, bm, used + 1])[:, ~same]], axis=1)
        a0, a1, b0, b1, used = below
        stack.append((depth + 1, below[:, (a0 < a1) & (b0 < b1) & (used <= max_bits)]))
    return parent


def _all_pairs(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    a0, a1, b0, b1, _ = nodes
    wide, sizes = b1 - b0, (a1 - a0) * (b1 - b0)
    of = np.repeat(np.arange(len(sizes)), sizes)
    k = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    i, j = a0[of] + k // wide[of], b0[of] + k % wide[of]
    return i[i < j], j[i < j]


def near_links(codes: DataFrame, max_bits: int = 3, node_limit: int = NODE_LIMIT) -> DataFrame:
    """Links (``a``, ``b``) that connect every two of the distinct fingerprints ``fp`` within ``max_bits`` bits.

    The links are those needed to connect each group, not all of its pairs.
    Fingerprints are dealt out ``max_bits + 1`` times.  A node over
    ``node_limit`` is split by its next bits into pairs of smaller nodes, each
    of which is a task's work of its own.
    """
    width = BITS // (max_bits + 1)

    def rotated(by: int):
        fp = F.col("fp")
        return F.shiftleft(fp, by).bitwiseOR(F.shiftrightunsigned(fp, BITS - by)) if by else fp

    turned = codes.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), rotated(k * width).alias("code")) for k in range(max_bits + 1)])).alias("x"))
    turned = turned.select("x.block", "x.code").withColumn(
        "node", F.shiftrightunsigned("code", BITS - width) * (max_bits + 1) + F.col("block"))
    large = turned.groupBy("node").count().filter(F.col("count") > node_limit).select("node", F.lit(True).alias("large"))
    sized = turned.join(large, "node", "left")
    part = F.shiftrightunsigned("code", BITS - width - SPLIT_BITS).bitwiseAND((1 << SPLIT_BITS) - 1)
    masks = [m for m in range(1 << SPLIT_BITS) if m.bit_count() <= max_bits]
    other = part.bitwiseXOR(F.col("mask"))
    whole = sized.filter("large IS NULL").select("node", F.lit(-1).cast("long").alias("pair"), F.lit(0).alias("side"), "code")
    split = sized.filter("large").withColumn("mask", F.explode(F.array(*map(F.lit, masks)))).select(
        "node", (F.least(part, other) * (1 << SPLIT_BITS) + F.greatest(part, other)).cast("long").alias("pair"),
        (part > other).cast("int").alias("side"), "code")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["node", "pair"]):
            node, side = table["node"].to_numpy(), table["side"].to_numpy()
            code = table["code"].to_numpy().view(np.uint64)
            root = trie_links(code, side, starts, max_bits)
            linked = np.flatnonzero(root != np.arange(len(root)))
            by = (node[linked] % (max_bits + 1) * width).astype(np.uint64)
            back = [(c >> by) | (c << ((np.uint64(BITS) - by) % np.uint64(BITS))) for c in (code[linked], code[root[linked]])]
            back = [np.where(by == 0, c, r) for c, r in zip((code[linked], code[root[linked]]), back)]
            yield pa.record_batch({"a": back[0].view(np.int64), "b": back[1].view(np.int64)})

    # Unsigned order within a node: all its codes share the first bit, so signed order is the same.
    dealt = whole.unionByName(split).repartition("node", "pair").sortWithinPartitions("node", "pair", "side", "code")
    return dealt.mapInArrow(joined, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable through links between
    fingerprints at most ``max_bits`` bits apart.  Equal fingerprints count once
    in the join, so large groups of copies cost what one document costs.  Null,
    empty and blank texts have fingerprint 0 and link like any other.  Rows with
    a null id keep a null component unless their group has another id.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words, id_col, text_col))
    firsts = prints.groupBy("fp").agg(F.min(id_col).alias("first"))
    groups = components(near_links(firsts.select("fp"), max_bits), "a", "b")
    placed = firsts.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(least, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(id_col, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
