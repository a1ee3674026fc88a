"""Repeated passages removed word by word, found by fixed-block anchors.

Every document is cut into non-overlapping blocks of half a window, the
anchors.  Whatever repeats over a whole window contains an anchor of each
document that has it, so each document's rolling blocks are looked up among the
anchors of all others.  Around the hits, whole windows are compared, and those
that also stand in an earlier document are joined to maximal repeats and
removed.

Documents are handled in chunks of about a thousand, fewer if they are long.  A chunk sends each of its
distinct block hashes once, so a passage that very many documents share costs
one entry per chunk, and only hashes travel: packed, to the shard that compares
them, and back.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_DOCUMENTS = 1000
CHUNK_BYTES = 8 << 20
# Anchor hashes travel as 38 bits beside the shard's number, with two marks; a chance hit only costs a comparison.
SUFFIX = np.uint64((1 << 38) - 1)
ANCHOR, SHARED = np.uint64(1 << 38), np.uint64(1 << 39)
BASE = 0x9E3779B97F4A7C15
LAST = np.iinfo(np.int64).max


class Chunk:
    """The words of some documents, with hashes of all their windows."""

    def __init__(self, table: pa.Table):
        self.ids = table["id"].to_pylist()
        self.rank = np.array([LAST if i is None else i for i in self.ids], dtype=np.int64)
        self.words = [(text or "").encode().split() for text in table["text"].to_pylist()]
        self.sizes = np.array([len(w) for w in self.words], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        total = int(self.sizes.sum())
        words = (w for words in self.words for w in words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), dtype=np.uint64, count=total)
        power = np.full(total + 1, BASE, dtype=np.uint64)
        power[0] = 1
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(power)[:-1], dtype=np.uint64)])
        power[1:] = pow(BASE, -1, 1 << 64)
        self.inverse = np.cumprod(power)
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)

    def windows(self, length: int, at_least: int) -> tuple[np.ndarray, np.ndarray]:
        """Where windows of ``length`` words start, in documents of ``at_least`` words, and their hashes."""
        place = np.arange(len(self.doc))
        end = (self.starts + self.sizes)[self.doc]
        start = np.flatnonzero((place + length <= end) & (self.sizes[self.doc] >= at_least))
        key = (self.sums[start + length] - self.sums[start]) * self.inverse[start]
        key ^= key >> np.uint64(32)
        key *= np.uint64(0xD6E8FEB86659FD93)
        return start, key ^ (key >> np.uint64(32))


def _groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])) if len(sorted_keys) else np.zeros(0, np.int64)


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(40)) % np.uint64(shards)).astype(np.int64)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bytes of each value."""
    return np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width]


def _unpack(data: bytes, width: int) -> np.ndarray:
    wide = np.zeros((len(data) // width, 8), dtype=np.uint8)
    wide[:, :width] = np.frombuffer(data, dtype=np.uint8).reshape(-1, width)
    return wide.view("<u8").ravel()


def _planes(values: np.ndarray) -> bytes:
    """Numbers by byte position: the high bytes, mostly equal, compress to nothing."""
    return _pack(values.view(np.uint64), 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _by_shard(shard: np.ndarray, shards: int) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(shard, kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(shards + 1))
    return [(s, order[bounds[s]:bounds[s + 1]]) for s in range(shards) if bounds[s] < bounds[s + 1]]


def remove_repeats(docs: DataFrame, window: int = 50, chunk_documents: int = CHUNK_DOCUMENTS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.

    A word is removed if a window of ``window`` words that covers it also stands
    in a document with a smaller id.  Windows are judged on the input, not on
    what is left.  Documents with fewer words lose nothing.  Rows that share an
    id do not remove each other's words; rows without an id come last.  Null
    texts have no words.
    """
    block = window // 2
    count, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()
    shards = chunks = max(1, -(-count // chunk_documents), -(-size // CHUNK_BYTES))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.pmod(F.xxhash64(id_col, text_col), F.lit(chunks)).cast("int").alias("chunk"))

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        chunk = Chunk(table)
        start, keys = chunk.windows(block, window)
        order = np.argsort(keys, kind="stable")
        doc, start, keys = chunk.doc[start][order], start[order], keys[order]
        first = _groups(keys)
        if not len(first):
            return pa.table({"shard": pa.array([], pa.int32()), "chunk": pa.array([], pa.int32()), "data": pa.array([], pa.binary())})
        rank = chunk.rank[doc]
        anchor = np.bitwise_or.reduceat((start - chunk.starts[doc]) % block == 0, first)
        value = (keys[first] & SUFFIX) | anchor * ANCHOR | (np.minimum.reduceat(rank, first) != np.maximum.reduceat(rank, first)) * SHARED
        packed, parts = _pack(value, 5), _by_shard(_shard(keys[first], shards), shards)
        return pa.table({"shard": pa.array([s for s, _ in parts], pa.int32()), "chunk": pa.array([key[0].as_py()] * len(parts), pa.int32()),
                         "data": pa.array([packed[rows_].tobytes() for _, rows_ in parts], pa.binary())})

    def anchor_hits(key: tuple, table: pa.Table) -> pa.Table:
        parts = [_unpack(d, 5) for d in table["data"].to_pylist()]
        value = np.concatenate(parts)
        of = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        order = np.argsort(value & SUFFIX, kind="stable")
        value, of = value[order], of[order]
        first = _groups(value & SUFFIX)
        count = np.diff(first, append=len(value))
        marks = np.bitwise_or.reduceat(value, first)
        hit = np.repeat(((marks & ANCHOR) > 0) & ((count > 1) | ((marks & SHARED) > 0)), count)
        packed, hits = _pack(value[hit] & SUFFIX, 5), _by_shard(of[hit], len(parts))
        names = table["chunk"].to_pylist()
        return pa.table({"shard": pa.array([key[0].as_py()] * len(hits), pa.int32()), "chunk": pa.array([names[i] for i, _ in hits], pa.int32()),
                         "data": pa.array([packed[rows_].tobytes() for _, rows_ in hits], pa.binary())})

    def candidates(key: tuple, table: pa.Table, hits: pa.Table) -> pa.Table:
        """Whole windows around the hits, each distinct one with the smallest and whether several documents have it."""
        none = pa.table({"shard": pa.array([], pa.int32()), "chunk": pa.array([], pa.int32()), "data": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())})
        if not table.num_rows or not hits.num_rows:
            return none
        chunk = Chunk(table)
        start, keys = chunk.windows(block, window)
        known = np.concatenate([_unpack(d, 5) | np.uint64(s << 38) for s, d in zip(hits["shard"].to_pylist(), hits["data"].to_pylist())])
        found = np.isin((keys & SUFFIX) | (_shard(keys, shards).astype(np.uint64) << np.uint64(38)), known)
        near = np.zeros(len(chunk.doc) + 1, dtype=np.int64)
        near[start[found] + 1] = 1
        near = np.cumsum(near)
        start, keys = chunk.windows(window, window)
        # A window of twice the block length holds the blocks that start in its first half.
        kept = near[start + window - block + 1] > near[start]
        start, keys = start[kept], keys[kept]
        if not len(keys):
            return none
        rank = chunk.rank[chunk.doc[start]]
        order = np.lexsort((rank, keys))
        keys, rank = keys[order], rank[order]
        first = _groups(keys)
        most = rank[np.concatenate([first[1:], [len(keys)]]) - 1]
        keys, least = keys[first], rank[first]
        parts = _by_shard(_shard(keys, shards), shards)
        packed = _pack(keys, 8)
        return pa.table({"shard": pa.array([s for s, _ in parts], pa.int32()), "chunk": pa.array([key[0].as_py()] * len(parts), pa.int32()),
                         "data": pa.array([packed[rows_].tobytes() for _, rows_ in parts], pa.binary()),
                         "ids": pa.array([_planes(least[rows_]) + np.packbits(most[rows_] > least[rows_]).tobytes() for _, rows_ in parts], pa.binary())})

    def earliest(key: tuple, table: pa.Table) -> pa.Table:
        """For each chunk the windows that some document before its last one has, with the first such document."""
        data, ids = table["data"].to_pylist(), table["ids"].to_pylist()
        keys = np.concatenate([np.frombuffer(d, dtype="<u8") for d in data])
        least = np.concatenate([_from_planes(i[:len(d)]) for d, i in zip(data, ids)])
        several = np.concatenate([np.unpackbits(np.frombuffer(i[len(d):], np.uint8), count=len(d) // 8) for d, i in zip(data, ids)]) > 0
        of = np.repeat(np.arange(len(data)), [len(d) // 8 for d in data])
        order = np.lexsort((least, keys))
        keys, least, several, of = keys[order], least[order], several[order], of[order]
        first = _groups(keys)
        before = np.repeat(least[first], np.diff(first, append=len(keys)))
        told = several | (before < least)
        keys, before, parts = keys[told], before[told], _by_shard(of[told], len(data))
        names = table["chunk"].to_pylist()
        packed = _pack(keys, 8)
        return pa.table({"chunk": pa.array([names[i] for i, _ in parts], pa.int32()), "data": pa.array([packed[r].tobytes() for _, r in parts], pa.binary()),
                         "ids": pa.array([_planes(before[r]) for _, r in parts], pa.binary())})

    def cleaned(key: tuple, table: pa.Table, repeats: pa.Table) -> pa.Table:
        chunk = Chunk(table)
        removed = np.zeros(len(chunk.doc), dtype=bool)
        if repeats.num_rows and len(chunk.doc):
            keys = np.concatenate([np.frombuffer(d, dtype="<u8") for d in repeats["data"].to_pylist()])
            before = np.concatenate([_from_planes(i) for i in repeats["ids"].to_pylist()])
            order = np.argsort(keys)
            keys, before = keys[order], before[order]
            start, own = chunk.windows(window, window)
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            start = start[(keys[at] == own) & (before[at] < chunk.rank[chunk.doc[start]])]
            cover = np.zeros(len(removed) + 1, dtype=np.int64)
            np.add.at(cover, start, 1)
            np.add.at(cover, start + window, -1)
            removed = np.cumsum(cover[:-1]) > 0
        kept = []
        for words, start, size in zip(chunk.words, chunk.starts.tolist(), chunk.sizes.tolist()):
            gone = removed[start:start + size]
            kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words))
        lost = np.bincount(chunk.doc[removed], minlength=len(chunk.sizes))
        return pa.table({id_col: pa.array(chunk.ids, pa.int64()), "n_words": chunk.sizes, "n_removed": lost.astype(np.int64),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    sent = "shard int, chunk int, data binary"
    by_chunk = rows.groupBy("chunk")
    hits = by_chunk.applyInArrow(anchors, sent).groupBy("shard").applyInArrow(anchor_hits, sent)
    near = by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(candidates, f"{sent}, ids binary")
    repeats = near.groupBy("shard").applyInArrow(earliest, "chunk int, data binary, ids binary")
    return by_chunk.cogroup(repeats.groupBy("chunk")).applyInArrow(cleaned, f"`{id_col}` long, n_words long, n_removed long, kept string")
