"""Token counts of whole texts for byte-level BPE tokenizers, mostly without merging.

A byte-level BPE tokenizer first splits text into pre-tokens and then merges
each one on its own.  Most pre-tokens of ordinary text are vocabulary strings
that merge into exactly one token.  :func:`single_tokens` proves once, by
encoding the vocabulary, for which strings that holds; those are counted by a
lookup and only the others are merged.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# The split pattern of byte-level BPE tokenizers.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Characters on whose class (letter, number, space, other) every Unicode
# version in use agrees.  Texts with others are encoded whole.
UNSETTLED = regex.compile(
    r"[^\x00-՗Ḁ-⁯₠-₿←-⏿☀-➿、-〠ぁ-ゖァ-ヺ"
    r"一-鿯가-힣！-～\U0001f300-\U0001f64f]")

CACHED_PIECES = 200_000


def single_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings that are one pre-token and encode alone as one token."""
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    texts = [t for t in dict.fromkeys(texts) if t and t not in special and "�" not in t
             and PRE_TOKEN.fullmatch(t) and PRE_TOKEN.match(t).end() == len(t) and not UNSETTLED.search(t)]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [t for t, e in zip(texts, encoded) if len(e.ids) == 1]


class PieceCounts(dict):
    """Tokens by pre-token: 1 for the proven ones; others are merged on first use."""

    def __init__(self, tokenizer: Tokenizer, singles: list[str]):
        super().__init__(dict.fromkeys(singles, 1))
        self.tokenizer, self.limit = tokenizer, len(singles) + CACHED_PIECES

    def __missing__(self, piece: str) -> int:
        count = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(self) < self.limit:
            self[piece] = count
        return count


class TextCounter:
    """Counts the tokens of one text as the tokenizer itself would."""

    def __init__(self, definition: str, singles: list[str]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = PieceCounts(self.tokenizer, singles)

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        if UNSETTLED.search(text) or any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.pieces.__getitem__, PRE_TOKEN.findall(text)))


@lru_cache(maxsize=2)
def text_counter(definition: str, singles: tuple[str, ...]) -> TextCounter:
    return TextCounter(definition, list(singles))


def load_tokenizer(path: str) -> str:
    """The definition of a byte-level BPE tokenizer without normalizer; others are refused."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    parts = json.loads(definition)
    splitter = parts.get("pre_tokenizer") or {}
    if (parts.get("normalizer") or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space")
            or not splitter.get("use_regex", True)):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Null and empty texts count 0.  Special strings inside a text count as the
    tokenizer's own default has it.  Repeated rows stay repeated; an empty table
    gives an empty one.  The driver reads the tokenizer file and sends its
    definition, whose size is that of the vocabulary, to the tasks.
    """
    definition = load_tokenizer(tokenizer_path)
    singles = tuple(single_tokens(Tokenizer.from_str(definition)))
    shared = docs.sparkSession.sparkContext.broadcast((definition, singles))

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(text_counter(*shared.value), na_action=None).astype("int64")

    counted = docs.select(F.col(id_col), F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_bytes"),
                          tokens(F.col(text_col)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
