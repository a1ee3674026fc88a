"""Benchmark decontamination: every training passage searches an inverted index of test items.

Items are indexed by BM25 weights of their word pairs, scaled so that an item
found whole scores 1.  Pairs tell much more than words do: passages that share
only a language with an item stay far below the threshold.
A document is read as overlapping passages, each twice as long as the longest
item, so that every copy of an item lies whole in one of them.  Each passage
retrieves all items above the threshold by block-max WAND; an item counts as
leaked if both its question and its answer overlap the passage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, repeat
from math import log

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
BLOCK = 64
SHINGLE_WORDS = 5
LEAK = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


def tokens(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(words: list[str], length: int = SHINGLE_WORDS) -> set[tuple[str, ...]]:
    """Runs of ``length`` words; a shorter text is one shingle."""
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


class Passage:
    """Some words of a text, with their runs of each length that was asked for."""

    def __init__(self, words: list[str]):
        self.words, self.runs = words, {}

    def overlap(self, part: set[tuple[str, ...]]) -> float:
        """The share of an item's shingles that the passage holds; 1 for a part without words."""
        if not part:
            return 1.0
        length = len(next(iter(part)))
        if length not in self.runs:
            self.runs[length] = shingles(self.words, length)
        return len(part & self.runs[length]) / len(part)


@dataclass
class Postings:
    """The items that hold a term, ascending, with their weights and the largest weight of each block."""
    items: list[int]
    weights: list[float]
    block_max: list[float]
    most: float


class ItemIndex:
    """A bounded number of test items, given as (id, question, answer)."""

    def __init__(self, items: list[tuple[int, str | None, str | None]]):
        texts = [(key, tokens(question), tokens(answer)) for key, question, answer in items]
        # One word makes no pair: such items are looked up by their word.
        self.single: dict[str, list[int]] = defaultdict(list)
        for key, question, answer in texts:
            if len(question) + len(answer) == 1:
                self.single[(question + answer)[0]].append(key)
        texts = [t for t in texts if len(t[1]) + len(t[2]) > 1]
        self.ids = [key for key, _, _ in texts]
        self.parts = [(shingles(question), shingles(answer)) for _, question, answer in texts]
        self.words = {w: k for k, w in enumerate(dict.fromkeys(w for _, question, answer in texts for w in question + answer))}
        counts = [Counter(self.pairs(question + answer).tolist()) for _, question, answer in texts]
        sizes = [sum(c.values()) for c in counts]
        self.longest = max(sizes, default=0) + 1
        mean = sum(sizes) / max(1, len(sizes))
        holding = Counter(term for c in counts for term in c)
        lists: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for item, (count, size) in enumerate(zip(counts, sizes)):
            weights = {t: log(1 + (len(texts) - holding[t] + 0.5) / (holding[t] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * size / mean))
                       for t, n in count.items()}
            whole = sum(weights.values())
            for term, weight in weights.items():
                lists[term].append((item, weight / whole))
        self.terms = np.array(sorted(lists), dtype=np.int64)
        self.postings = []
        for found in map(lists.get, self.terms.tolist()):
            items_, weights_ = [i for i, _ in found], [w for _, w in found]
            self.postings.append(Postings(items_, weights_, [max(weights_[k:k + BLOCK]) for k in range(0, len(weights_), BLOCK)], max(weights_)))
        # The last place stands for all pairs that no item holds.
        self.most = np.array([p.most for p in self.postings] + [0.0])

    def pairs(self, words: list[str]) -> np.ndarray:
        """A number for each pair of neighbouring words; pairs with a word that no item holds are negative."""
        known = np.fromiter(map(self.words.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        first, second = known[:-1], known[1:]
        return np.where((first < 0) | (second < 0), -1, first * len(self.words) + second)

    def term_places(self, words: list[str]) -> np.ndarray:
        """Where the postings of each word pair are; the place after the last one if no item holds the pair."""
        pairs = self.pairs(words)
        places = np.minimum(np.searchsorted(self.terms, pairs), len(self.terms) - 1)
        return np.where(self.terms[places] == pairs, places, len(self.terms))

    def search(self, terms: list[int], threshold: float) -> Iterator[tuple[int, float]]:
        """All items whose weights of ``terms`` add up to ``threshold``, by block-max WAND."""
        cursors = [[self.postings[t].items[0], 0, self.postings[t]] for t in terms]
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for place, (item, _, postings) in enumerate(cursors):
                bound += postings.most
                if bound >= threshold:
                    pivot = item
                    break
            if pivot is None:
                return
            while place + 1 < len(cursors) and cursors[place + 1][0] == pivot:
                place += 1
            ahead = cursors[:place + 1]
            for cursor in ahead:
                cursor[1] = bisect_left(cursor[2].items, pivot, cursor[1])
            inside = [c for c in ahead if c[1] < len(c[2].items)]
            if sum(c[2].block_max[c[1] // BLOCK] for c in inside) >= threshold:
                score = sum(c[2].weights[c[1]] for c in inside if c[2].items[c[1]] == pivot)
                if score >= threshold:
                    yield pivot, score
                beyond = pivot + 1
            else:
                # No item up to the nearest block end, or to the next cursor, can reach the threshold.
                ends = [c[2].items[min(len(c[2].items), (c[1] // BLOCK + 1) * BLOCK) - 1] + 1 for c in inside]
                beyond = max(pivot + 1, min(ends + [c[0] for c in cursors[place + 1:place + 2]], default=pivot + 1))
            for cursor in ahead:
                cursor[1] = bisect_left(cursor[2].items, beyond, cursor[1])
                cursor[0] = cursor[2].items[cursor[1]] if cursor[1] < len(cursor[2].items) else -1
            cursors = [c for c in cursors if c[0] >= 0]

    def leaks(self, text: str | None, threshold: float, min_overlap: float) -> list[dict]:
        """The items that ``text`` gives away, each with its best passage's score and overlaps."""
        words = tokens(text)
        whole = [{"item_id": key, "score": 1.0, "question_overlap": 1.0, "answer_overlap": 1.0}
                 for word in sorted(self.single.keys() & set(words)) for key in self.single[word]] if self.single else []
        if not words or not self.ids:
            return whole
        step, known = self.longest, self.term_places(words)
        sums = np.concatenate([[0.0], np.cumsum(self.most[known])])
        starts = np.arange(0, max(1, len(known)), step)
        # No passage scores more than all its pairs' largest weights together.
        able = starts[sums[np.minimum(starts + 2 * step, len(known))] - sums[starts] >= threshold - 1e-9]
        found: dict[int, dict] = {}
        for start in able.tolist():
            terms = np.unique(known[start:start + 2 * step])
            passage = Passage(words[start:start + 2 * step])
            for item, score in self.search(terms[terms < len(self.terms)].tolist(), threshold):
                question, answer = map(passage.overlap, self.parts[item])
                if min(question, answer) >= min_overlap and score > found.get(item, {"score": 0.0})["score"]:
                    found[item] = {"item_id": self.ids[item], "score": score, "question_overlap": question, "answer_overlap": answer}
        return whole + list(found.values())


def split_items(items: DataFrame, text_col: str = "text", question_share: float = 2 / 3) -> DataFrame:
    """``items`` with ``question`` and ``answer`` where both stand in one text: the last third of its words is the answer."""
    words = F.split(F.trim(F.coalesce(F.col(text_col), F.lit(""))), r"\s+")
    cut = F.ceil(F.size(words) * F.lit(question_share)).cast("int")
    return (items.withColumn("question", F.array_join(F.slice(words, F.lit(1), cut), " "))
            .withColumn("answer", F.array_join(F.slice(words, cut + 1, F.size(words)), " ")))


def _searched(index: Broadcast, threshold: float, min_overlap: float) -> Callable[[Column], Column]:
    @F.pandas_udf(LEAK)
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([index.value.leaks(t, threshold, min_overlap) for t in texts], dtype=object)

    return leaks


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, min_overlap: float = 0.5, shard_items: int = 20_000,
               text_col: str = "text", leaks_col: str = "leaks") -> DataFrame:
    """``docs`` with ``leaks_col``: the test items that each whole text gives away, an empty list for clean texts.

    ``items`` has ``item_id``, ``question`` and ``answer``.  Items are sent to
    the tasks ``shard_items`` at a time, shortest first, so an index of any size
    is searched in bounded memory.  Items without words match nothing, items of
    one word every text that has it; null texts are clean.
    """
    sized = items.select("item_id", "question", "answer").orderBy(F.length("question") + F.length("answer"), "item_id")
    rows, found = (tuple(r) for r in sized.toLocalIterator()), []
    while shard := list(islice(rows, shard_items)):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(shard))
        found.append(_searched(index, threshold, min_overlap)(F.col(text_col)))
    return docs.withColumn(leaks_col, F.concat(*found) if found else F.array().cast(LEAK))
