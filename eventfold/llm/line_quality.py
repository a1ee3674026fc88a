"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  The field scores a line by its own features and
those of the lines next to it, and scores how often good and bad lines follow
one another.  Forward-backward gives each line's chance of being good, and the
mean of these chances weighted by line length is the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Byte classes: 0 other symbols, 1 lower-case and non-ASCII letters, 2 upper case, 3 digits, 4 white space,
# 5 sentence punctuation.
BYTE_CLASS = np.zeros(256, dtype=np.uint8)
BYTE_CLASS[[*range(97, 123), *range(128, 256)]] = 1
BYTE_CLASS[65:91] = 2
BYTE_CLASS[48:58] = 3
BYTE_CLASS[[32, *range(9, 14)]] = 4
BYTE_CLASS[[ord(c) for c in ".,;:?'\"-()"]] = 5
BYTE_HASH = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
OWN_FEATURES = 11
BYTES_AT_ONCE = 1_000_000


@dataclass(frozen=True)
class LineModel:
    """Log-odds weights of a good line, log-odds gained by keeping the label, and how features are scaled."""
    weights: np.ndarray
    keep: float
    center: np.ndarray
    scale: np.ndarray


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature rows of all lines, bytes of each line, and lines of each text (one at least, empty texts too)."""
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", dtype=np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    counts = np.diff(np.searchsorted(ends, text_ends - 1, side="right"), prepend=0)
    size = ends - starts
    kinds = BYTE_CLASS[data]
    # Each sum runs up to the next line's start and so also holds the line end, which is white space.
    share = [np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(6)]
    share[4] -= 1
    begins = (kinds != 4) & np.concatenate([[True], kinds[:-1] == 4])
    words = np.add.reduceat(begins, starts, dtype=np.int64)
    echoes = np.add.reduceat(_echoes(data, kinds, np.flatnonzero(begins)), starts, dtype=np.int64)
    runs = np.add.reduceat((data[:-1] == data[1:]) & (kinds[1:] == 0), np.minimum(starts, len(data) - 2), dtype=np.int64) if len(data) > 1 else size * 0
    offset = np.arange(len(data), dtype=np.uint64) - np.repeat(starts, size + 1).astype(np.uint64)
    key = np.add.reduceat(BYTE_HASH[data] * (2 * offset + np.uint64(1)), starts)
    text = np.repeat(np.arange(len(raw)), counts)
    order = np.lexsort((key, text))
    same = (key[order][1:] == key[order][:-1]) & (text[order][1:] == text[order][:-1]) & (size[order][1:] > 0)
    repeated = np.zeros(len(size))
    repeated[order[1:][same]] = 1
    repeated[order[:-1][same]] = 1
    length = np.maximum(size, 1)
    own = np.stack([*(s / length for s in share), np.log1p(size), np.minimum(size / np.maximum(words, 1), 30), runs / length,
                    echoes / np.maximum(words, 1), repeated], axis=1)
    first, last = np.zeros(len(size), bool), np.zeros(len(size), bool)
    borders = np.cumsum(counts)
    first[np.concatenate([[0], borders[:-1]])], last[borders - 1] = True, True
    # The first and last line stand in for the neighbour they lack.
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[last] = own[first], own[last]
    return np.concatenate([own, before, after, first[:, None], last[:, None]], axis=1), size, counts


def _echoes(data: np.ndarray, kinds: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Marks the first byte of every word that repeats the word before it."""
    marks = np.zeros(len(data), dtype=bool)
    if len(begins) > 1:
        word = np.zeros(len(data), dtype=np.int64)
        word[begins] = begins
        place = (np.arange(len(data)) - np.maximum.accumulate(word)).astype(np.uint64)
        key = np.add.reduceat(np.where(kinds == 4, np.uint64(0), BYTE_HASH[data] * (2 * place + np.uint64(1))), begins)
        marks[begins[1:][key[1:] == key[:-1]]] = True
    return marks


def forward_backward(odds: np.ndarray, keep: float, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's chance of being good, the chance that it has the label of the line before, and each text's log partition.

    ``odds`` are the lines' own log-odds.  Texts are walked side by side, line
    by line, so a step handles all texts that still have a line.
    """
    starts = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    longest = int(counts.max())
    still = np.searchsorted(-counts[order], -np.arange(longest), side="left")
    good, bad = odds.copy(), np.zeros_like(odds)
    back_good, back_bad = np.zeros_like(odds), np.zeros_like(odds)
    for t in range(1, longest):
        i = starts[order[:still[t]]] + t
        g, b = good[i - 1], bad[i - 1]
        good[i], bad[i] = odds[i] + np.logaddexp(g + keep, b), np.logaddexp(g, b + keep)
    for t in range(longest - 1, 0, -1):
        i = starts[order[:still[t]]] + t
        g, b = odds[i] + back_good[i], back_bad[i]
        back_good[i - 1], back_bad[i - 1] = np.logaddexp(g + keep, b), np.logaddexp(g, b + keep)
    ends = starts + counts - 1
    total = np.logaddexp(good[ends], bad[ends])
    whole = np.repeat(total, counts)
    chance = np.exp(np.minimum(good + back_good - whole, 0))
    same = np.zeros_like(odds)
    i = np.setdiff1d(np.arange(len(odds)), starts)
    same[i] = np.exp(np.logaddexp(good[i - 1] + keep + odds[i] + back_good[i], bad[i - 1] + keep + back_bad[i]) - whole[i])
    return chance, same, total


def fit(features: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 250, rate: float = 0.1,
        decay: float = 1e-3) -> LineModel:
    """Maximize the likelihood that all lines of a text carry the text's label, by gradient steps (Adam)."""
    center, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = np.concatenate([(features - center) / scale, np.ones((len(features), 1))], axis=1)
    y = np.repeat(labels, counts).astype(float)
    follows = np.ones(len(x))
    follows[np.cumsum(counts) - counts] = 0
    theta, first, second = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        chance, same, _ = forward_backward(x @ theta[:-1], theta[-1], counts)
        slope = np.append(x.T @ (y - chance), (follows - same).sum()) / len(counts) - decay * theta
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta = theta + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return LineModel(theta[:-1], float(theta[-1]), center, scale)


def text_scores(texts: list[str | None], model: LineModel) -> np.ndarray:
    """Length-weighted mean chance of a good line, for each text."""
    features, size, counts = line_features(texts)
    odds = (features - model.center) / model.scale @ model.weights[:-1] + model.weights[-1]
    chance, _, _ = forward_backward(odds, model.keep, counts)
    weight = size + 1.0
    starts = np.cumsum(counts) - counts
    return np.clip(np.add.reduceat(chance * weight, starts) / np.add.reduceat(weight, starts), 0, 1)


def _portions(texts: list[str | None]) -> Iterator[list[str | None]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size > BYTES_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_chars: int = 20_000, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> LineModel:
    """Fit the field on labelled documents.

    The sample is bounded: the ``max_documents`` labelled ids that come first by
    hash, of texts up to ``max_chars`` characters.  Only it reaches the driver.
    Rows without an id or label are ignored; of an id with two labels the lower
    one holds.  Without any labelled document every text scores one half.
    """
    labelled = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(label_col).alias("label"))
    chosen = labelled.orderBy(F.xxhash64(id_col), id_col).limit(max_documents)
    rows = (docs.select(id_col, F.col(text_col).alias("body")).filter(F.coalesce(F.length("body"), F.lit(0)) <= max_chars)
            .join(F.broadcast(chosen), id_col).dropDuplicates([id_col]).orderBy(id_col).select("body", "label").toPandas())
    if not len(rows):
        width = 3 * OWN_FEATURES + 2
        return LineModel(np.zeros(width + 1), 0.0, np.zeros(width), np.ones(width))
    parts = [line_features(part) for part in _portions(rows["body"].tolist())]
    return fit(np.concatenate([p[0] for p in parts]), np.concatenate([p[2] for p in parts]), rows["label"].to_numpy() > 0)


def score(docs: DataFrame, model: LineModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the quality of each whole text, from 0 to 1, in ``score_col``; null counts as empty."""
    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        parts = [text_scores(part, model) for part in _portions(texts.tolist())]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return docs.withColumn(score_col, quality(F.col(text_col)))
