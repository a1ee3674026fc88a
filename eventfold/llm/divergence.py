"""How far the vocabularies of a corpus's sources lie apart, and which terms set each source off.

Each term's share of a source is compared with its share of every other source
of the language.  Terms that a source lacks still have a small share, so a
plain comparison would touch every term for every pair of sources.  Instead the
terms of a source are looked up in an index from term to sources, and what
each peer adds is summed in one array over all peers; terms that one or both
sides lack are accounted for together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold.sources.store import cut_lineage

# Terms are runs of ASCII letters and of all characters beyond ASCII; only A to Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
UNIT = 1_000_000_000  # shares are whole billionths
SMOOTHING = 5  # occurrences added to every term of a source
TERMS_AT_ONCE = 1_000_000
POSTINGS_AT_ONCE = 500_000


def _flush(groups: dict[tuple[str, str], tuple[Counter, Counter]]) -> pa.RecordBatch:
    rows = [(lang, source, term, n, docs[term]) for (lang, source), (uses, docs) in groups.items() for term, n in uses.items()]
    # Every source has a row, even without terms.
    rows += [(lang, source, b"", 0, 0) for lang, source in groups]
    columns = list(zip(*rows)) or [[]] * 5
    types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
    arrays = [pa.array(values, kind) for values, kind in zip(columns, types)]
    arrays[2] = arrays[2].cast(pa.string())
    groups.clear()
    return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "uses", "docs"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents by language, source and term, summed over as much of the task as memory allows."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0
    for batch in batches:
        for lang, source, text in zip(*[column.to_pylist() for column in batch.columns]):
            uses, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            terms = text.translate(TERM_BYTES).split()
            held -= len(uses)
            uses.update(terms)
            docs.update(set(terms))
            held += len(uses)
            if held >= TERMS_AT_ONCE:
                yield _flush(groups)
                held = 0
    yield _flush(groups)


def share(uses: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + the whole billionths that ``uses`` are of ``total``, both smoothed; exact by long division."""
    rest, whole = uses + SMOOTHING, total + SMOOTHING * terms
    result = np.zeros_like(rest)
    for _ in range(3):
        rest = rest * 1000
        result = result * 1000 + rest // whole
        rest = rest % whole
    return 1 + result


def distances(values: np.ndarray, points: np.ndarray) -> np.ndarray:
    """For each point, the sum of its distances to all values."""
    values = np.sort(values)
    sums = np.concatenate([[0], np.cumsum(values)])
    below = np.searchsorted(values, points)
    return points * (2 * below - len(values)) + sums[-1] - 2 * sums[below]


def divergences(term: np.ndarray, peer: np.ndarray, shares: np.ndarray, absent: np.ndarray, n_terms: int) -> np.ndarray:
    """Sum over all terms of the difference in share, for every pair of peers.

    ``term``, ``peer`` and ``shares`` are the postings, sorted by term;
    ``absent`` is each peer's share of a term that it lacks.
    """
    starts = np.searchsorted(term, np.arange(n_terms + 1))
    rows = np.split(np.argsort(peer, kind="stable"), np.cumsum(np.bincount(peer, minlength=len(absent)))[:-1])
    alone = np.array([distances(shares[row], absent) for row in rows])
    held = np.array([len(row) for row in rows])
    result = np.zeros((len(absent), len(absent)), dtype=np.int64)
    for i, row in enumerate(rows):
        first, length = starts[term[row]], np.diff(starts)[term[row]]
        met = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
        own, other, theirs = np.repeat(shares[row], length), peer[met], shares[met]
        # Shared terms count by their true difference, not as lacking on either side.
        change = (np.abs(own - theirs) - np.abs(own - absent[other]) - np.abs(absent[i] - theirs)
                  + np.abs(absent[i] - absent[other]))
        # Sums of so few whole numbers of this size are exact in floating point.
        result[i] = np.bincount(other, weights=change, minlength=len(absent)).astype(np.int64)
        result[i] += (n_terms - held[i] - held) * np.abs(absent[i] - absent)
    return result + alone + alone.T


def _compare(top: int, index: pa.Table, peers: pa.Table) -> pa.Table:
    """Part of the divergence of every pair of peers, and each peer's leading terms, from some terms of a language."""
    peers, index = peers.sort_by("source"), index.sort_by("term")
    names, total = peers["source"].combine_chunks(), peers["total"].to_numpy()
    n_terms = peers["terms"][0].as_py()
    low, high = np.triu_indices(len(names), 1)
    parts = [(low, "pair", names.take(pa.array(high)), np.zeros(len(low), dtype=np.int64))]
    if index.num_rows:
        postings = pa.concat_arrays(index["postings"].chunks)
        term = np.repeat(np.arange(index.num_rows), pc.list_value_length(postings).to_numpy(zero_copy_only=False))
        flat = postings.flatten()
        peer = pc.index_in(flat.field("source"), names).to_numpy(zero_copy_only=False)
        uses = flat.field("uses").to_numpy(zero_copy_only=False)
        shares = share(uses, total[peer], n_terms)
        apart = divergences(term, peer, shares, share(np.zeros_like(total), total, n_terms), index.num_rows)
        parts[0] = (*parts[0][:3], apart[low, high])

        everywhere = np.zeros(index.num_rows, dtype=np.int64)
        np.add.at(everywhere, term, uses)
        excess = shares - share(everywhere, total.sum(), n_terms)[term]
        order = np.lexsort((term, -excess, peer))
        order = order[excess[order] > 0]
        ranks = np.arange(len(order)) - np.searchsorted(peer[order], peer[order])
        order = order[ranks < top]
        parts.append((peer[order], "term", index["term"].combine_chunks().take(pa.array(term[order])), excess[order]))
    lang = peers["lang"][0].as_py()
    return pa.concat_tables([pa.table({
        "lang": pa.array([lang] * len(value), pa.string()), "source": names.take(pa.array(source)),
        "part": pa.array([part] * len(value), pa.string()), "item": item, "value": value})
        for source, part, item, value in parts])


def compare_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                    least_docs: int = 30, top: int = 50) -> DataFrame:
    """Rows (``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``), the largest values first.

    Part ``pair`` has for each other source of the language the summed
    difference in the shares of all kept terms, in billionths; part ``term``
    the ``top`` terms whose share exceeds that in the whole language most.
    Terms in fewer than ``least_docs`` documents of a language are left out.
    Nulls are read as empty texts; sources and languages without terms take part.
    The result has a row for every pair of sources, so sources should number in
    the thousands at most.  An empty table gives an empty one.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for name, c in (("lang", lang_col), ("source", source_col))],
                        F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term string, uses long, docs long")
    index = (counted.repartition("lang", "term").groupBy("lang", "term", "source")
             .agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")).groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "uses")).alias("postings"))
             .filter((F.col("docs") >= least_docs) | (F.col("term") == "")))
    index = cut_lineage(index.drop("docs"))
    kept = index.filter("term <> ''")

    postings = index.select("lang", F.inline("postings"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    peers = (postings.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
             .join(terms, "lang", "left").na.fill(0, ["terms"]))
    rows = kept.agg(F.sum(F.size("postings"))).first()[0] or 0
    shards = 1 + rows // POSTINGS_AT_ONCE
    peers = peers.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    index = kept.select(F.col("lang").alias("index_lang"), "term", "postings", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"))

    def compare(terms: pa.Table, peers: pa.Table) -> pa.Table:
        return _compare(top, terms, peers)

    compared = index.groupBy("index_lang", "shard").cogroup(peers.groupBy("lang", "shard")).applyInArrow(
        compare, "lang string, source string, part string, item string, value long")
    compared = cut_lineage(compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    # Each pair was compared once and counts for both of its sources.
    mirrored = compared.filter("part = 'pair'").select("lang", F.col("item").alias("source"), "part", F.col("source").alias("item"), "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = compared.unionByName(mirrored).withColumn("rank", F.row_number().over(order)).filter((F.col("part") == "pair") | (F.col("rank") <= top))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
