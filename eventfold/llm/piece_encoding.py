"""Encoding to and decoding from the ids of SentencePiece BPE models.

A BPE encoding is the only way to cut a text into tokens of which every two
neighbours stay apart when they are merged on their own.  So a text is encoded
from left to right: take the longest token that begins here and stays apart
from the last one; when none does, mark the position as failed, go back one
token and try a shorter one.  An Aho-Corasick automaton finds the tokens, and
each pair of neighbours is re-merged once and remembered.

No token reaches over certain places of a text, such as the space before a
word.  The text is cut there first, so each distinct word is encoded once.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable
from functools import lru_cache
from operator import add
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # stands for a space in pieces
NO_PIECE = float("-inf")
CACHED_UNITS = 500_000
CACHED_LENGTH = 64


class Vocabulary(NamedTuple):
    """What a model file holds that encoding needs."""
    ids: dict[str, int]  # by piece
    scores: dict[str, float]  # by piece; the best scored pair is merged first
    whole: list[str]  # pieces that merging their characters gives as one token
    controls: list[int]
    bytes: list[int]  # ids of the 256 byte pieces, by byte
    unknown: int
    begin: int
    end: int


def merge(text: str, scores: dict[str, float]) -> list[str]:
    """Merge the characters of a short text, always the best scored pair first, the leftmost if tied."""
    parts = list(text)
    pairs = [scores.get(pair, NO_PIECE) for pair in map(add, parts, parts[1:])]
    while pairs and (best := max(pairs)) != NO_PIECE:
        at = pairs.index(best)
        del pairs[at]
        parts[at] += parts.pop(at + 1)
        if at:
            pairs[at - 1] = scores.get(parts[at - 1] + parts[at], NO_PIECE)
        if at < len(pairs):
            pairs[at] = scores.get(parts[at] + parts[at + 1], NO_PIECE)
    return parts


def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a BPE model with byte pieces that leaves texts as they are but for a space in front.

    Models that normalize texts or have pieces of other kinds are refused.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    controls = [i for i in ids if model.is_control(i)]
    in_bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
    special = {*controls, *in_bytes.values(), model.unk_id()}
    pieces = {model.id_to_piece(i): i for i in ids if i not in special}
    scores = {piece: model.get_score(i) for piece, i in pieces.items()}
    probe = " ﬁ  é Ａ "
    if len(in_bytes) != 256 or model.normalize(probe) != SPACE + probe.replace(" ", SPACE) or any(map(model.is_unused, ids)):
        raise ValueError(f"{path} is not a plain BPE model with byte pieces")
    whole = [piece for piece in pieces if len(merge(piece, scores)) == 1]
    return Vocabulary(pieces, scores, whole, controls, [in_bytes[b] for b in range(256)], model.unk_id(), model.bos_id(), model.eos_id())


def _units(pieces: Iterable[str]) -> re.Pattern[str]:
    """Cuts a text where no piece reaches over, such as between words, letters and signs, or different scripts.

    Characters that stand side by side in a piece, directly or through others, are one kind; only
    spaces may stand before any kind, and nowhere else if no piece has them there.
    """
    kinds: dict[str, set[str]] = {}
    for piece in pieces:
        if len(found := set(piece) - {SPACE}) > 1 or len(piece) > 1 and found:
            kind = set.union(found, *[kinds[c] for c in found if c in kinds])
            kinds |= dict.fromkeys(kind, kind)
    classes = sorted({"".join(sorted(kind)) for kind in kinds.values()})
    joined = re.escape("".join(classes))
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
        return re.compile(f"[{SPACE}{joined}]+|[^{SPACE}{joined}]")
    runs = "|".join(f"[{re.escape(kind)}]+" for kind in sorted(classes, key=len, reverse=True))
    return re.compile(f"{SPACE}*(?:{runs})|{SPACE}+|[^{SPACE}{joined}]")


def _pack(ids: Iterable[int]) -> bytes:
    return np.array(list(ids), dtype="<u4").tobytes()


class Neighbours(dict):
    """Whether merging two tokens together gives just these two; each pair is merged on first use."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= CACHED_UNITS:
            self.clear()
        stays = self[pair] = merge(pair[0] + pair[1], self.scores) == [*pair]
        return stays


class Encoder(dict):
    """Packed ids by unit of text; units are encoded on first use."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.bytes = [_pack([i]) for i in vocabulary.bytes]
        self.begin, self.end = _pack([vocabulary.begin]), _pack([vocabulary.end])
        self.packed = {piece: _pack([i]) for piece, i in vocabulary.ids.items()}
        self.find_units = _units(vocabulary.ids).findall
        self.apart = Neighbours(vocabulary.scores)
        self.tokens = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        longer = [token for token in vocabulary.whole if len(token) > 1]  # any single character is a token too
        for token in longer:
            self.tokens.add_word(token)
        self.tokens.make_automaton()
        known = set(longer)
        # The next shorter token with which a token begins.
        self.shorter = {t: next((t[:n] for n in range(len(t) - 1, 1, -1) if t[:n] in known), t[0]) for t in longer}

    def __call__(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids of a text, between the begin and end ids; null is empty."""
        units = self.find_units(SPACE + text.replace(" ", SPACE)) if text else []
        return self.begin + b"".join(map(self.__getitem__, units)) + self.end

    def __missing__(self, unit: str) -> bytes:
        tokens = self.split(unit) if len(unit) > 1 else [unit]
        packed = b"".join([self.packed.get(token) or self.in_bytes(token) for token in tokens])
        if len(unit) <= CACHED_LENGTH:
            if len(self) >= CACHED_UNITS:
                self.clear()
            self[unit] = packed
        return packed

    def in_bytes(self, character: str) -> bytes:
        """The ids of a character without a piece, one for each of its bytes."""
        return b"".join([self.bytes[b] for b in character.encode()])

    def longest(self, text: str, begin: int) -> str:
        """The longest token that begins at ``begin``."""
        for last, length in self.tokens.iter_long(text, begin):
            if last + 1 - length == begin:
                return text[begin:last + 1]
            break
        return text[begin]

    def split(self, unit: str) -> list[str]:
        """The tokens of a text."""
        failed = bytearray(len(unit) + 1)
        taken: list[str] = []
        begin, token = 0, self.longest(unit, 0)
        while True:
            while token and (failed[begin + len(token)] or taken and not self.apart[taken[-1], token]):
                token = self.shorter.get(token)
            if token:
                taken.append(token)
                begin += len(token)
                if begin == len(unit):
                    return taken
                token = self.longest(unit, begin)
            else:
                failed[begin] = 1
                token = taken.pop()
                begin -= len(token)
                token = self.shorter.get(token)


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("each-byte", _each_byte)


class Decoder:
    """Texts from packed ids."""

    def __init__(self, vocabulary: Vocabulary):
        texts = {i: piece.replace(SPACE, " ") for piece, i in vocabulary.ids.items()}
        texts |= dict.fromkeys(vocabulary.controls, "") | {vocabulary.unknown: " ⁇ "}
        # Bytes of characters without a piece stand as lone surrogates until the whole text is known.
        texts |= {i: bytes([b]).decode("ascii", "surrogateescape") for b, i in enumerate(vocabulary.bytes)}
        self.texts = [texts[i] for i in range(len(texts))]
        self.spaced = {i for piece, i in vocabulary.ids.items() if piece.startswith(SPACE)}
        self.controls = set(vocabulary.controls)

    def __call__(self, packed: bytes | None) -> str:
        """The text of ids without the space that encoding puts in front; broken characters become U+FFFD."""
        ids = np.frombuffer(packed or b"", dtype="<u4").tolist()
        text = "".join(map(self.texts.__getitem__, ids))
        if next((i for i in ids if i not in self.controls), None) in self.spaced:
            text = text[1:]
        try:
            text.encode()
        except UnicodeEncodeError:
            return text.encode("utf-8", "surrogateescape").decode("utf-8", "each-byte")
        return text


@lru_cache(maxsize=2)
def _tools(shared: Broadcast) -> tuple[Encoder, Decoder]:
    return Encoder(shared.value), Decoder(shared.value)


class PieceCodec:
    """Columns of ids from columns of text, and back, for one model.

    The driver reads the model file and sends its vocabulary, whose size does
    not depend on the data, to the tasks.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        shared = spark.sparkContext.broadcast(load_vocabulary(model_path))

        @F.pandas_udf("binary")
        def encoded(texts: pd.Series) -> pd.Series:
            return pd.Series(list(map(_tools(shared)[0], texts)), dtype=object)

        @F.pandas_udf("string")
        def decoded(packed: pd.Series) -> pd.Series:
            return pd.Series(list(map(_tools(shared)[1], packed)), dtype=object)

        self._encoded, self._decoded = encoded, decoded

    def encode(self, text: Column | str) -> Column:
        """Ids of whole texts with begin and end ids, packed as little-endian 32-bit numbers.

        Null and empty texts have the begin and end ids alone.
        """
        return self._encoded(text)

    def decode(self, ids: Column | str) -> Column:
        """Texts of packed ids, never null; control ids have no text."""
        return self._decoded(ids)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, packed ``ids``, their number ``n_tokens`` and the text ``decoded`` from them.

    Repeated rows stay repeated, null ids stay null and an empty table gives an empty one.
    """
    codec = PieceCodec(docs.sparkSession, model_path)
    encoded = docs.select(F.col(id_col), codec.encode(text_col).alias("ids"))
    return encoded.select(id_col, "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          codec.decode("ids").alias("decoded"))
