"""Piece encoding, the Merkle manifest and the comparison of sources, each against a plain version."""

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventfold.llm import divergence, merkle, mixing, piece_encoding, repeats

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def codec():
    vocabulary = piece_encoding.load_vocabulary(MODEL)
    return piece_encoding.Encoder(vocabulary), piece_encoding.Decoder(vocabulary), SentencePieceProcessor(model_file=MODEL)


# Made-up texts: letters that merge often, spaces, control strings, line ends and characters without a piece.
TEXTS = st.text(st.sampled_from("aehinrtd é▁\n\t\x00<s>/0取日👍🏽ЀЁ"), max_size=60) | st.text(max_size=30)


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_encoding_and_decoding_equal_the_library(codec, text):
    encode, decode, library = codec
    ids = library.encode(text, add_bos=True, add_eos=True)
    assert np.frombuffer(encode(text), "<u4").tolist() == ids
    assert decode(encode(text)) == library.decode(ids)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 400), max_size=12))
def test_any_ids_decode_as_in_the_library(codec, ids):
    _, decode, library = codec
    assert decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_long_words_and_neighbours(codec):
    encode, _, library = codec
    for text in ("a" * 3000, " " * 3001, "ab" * 2000 + " ", "the" * 1500):
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_documents_are_encoded_whole(documents):
    texts = [None, "", "two words", "two words", "x" * 100_000]
    docs = documents([(i, text, "a") for i, text in enumerate(texts)])
    rows = sorted(piece_encoding.encode_documents(docs, MODEL).collect())
    library = SentencePieceProcessor(model_file=MODEL)
    wanted = [library.encode(text or "", add_bos=True, add_eos=True) for text in texts]
    assert [(r.n_tokens, r.decoded) for r in rows] == [(len(ids), text or "") for ids, text in zip(wanted, texts)]
    assert piece_encoding.encode_documents(docs.limit(0), MODEL).collect() == []


def digest_of(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def tree_levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest_of(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


@pytest.mark.parametrize("size", [1, 2, 3, 5, 6, 7, 8, 13, 64, 100])
def test_nodes_lie_where_the_formula_says(size):
    leaves = [sha256(bytes([i])).digest() for i in range(size)]
    log = merkle.write_segment(leaves, (size - 1).bit_length())
    levels = tree_levels([leaf.hex() for leaf in leaves])
    assert len(log) == sum(map(len, levels))
    for height, level in enumerate(levels):
        assert [log[int(merkle.place(height, i, size))].hex() for i in range(len(level))] == level


def test_every_row_is_proven_by_the_root(spark):
    rows = [(i, "en", f"text {i}") for i in range(23)] + [(5, "en", "text 5"), (None, "en", None), (1, None, ""), (2, "", "x"), (3, "de", "y")]
    table = spark.createDataFrame(rows, "id long, lang string, steps string")  # a name that proofs have too
    leaves = table.select("id", "lang", F.lit(1).alias("size"), merkle.row_digest([F.col("id"), F.col("steps")]).alias("digest"))
    proven = merkle.prove_rows(leaves, "lang", "id", width=4).collect()  # so narrow that a few rows fill several rounds

    def leaf(i, text):
        return digest_of(*["-" if v is None else f"{len(str(v))}:{v}" for v in (i, text)])

    trees = defaultdict(list)
    for i, lang, text in rows:
        trees[lang is not None, lang or ""].append((i is not None, i or 0, leaf(i, text)))
    tops = {lang: tree_levels([row[2] for row in sorted(tree)])[-1][0] for lang, tree in sorted(trees.items())}
    root = tree_levels(list(tops.values()))[-1][0]
    assert len(proven) == len(rows)
    for row in proven:
        assert row.digest.hex() in [found[2] for found in trees[row.lang is not None, row.lang or ""]]
        assert [r.hex() for r in row.roots] == [tops[row.lang is not None, row.lang or ""], root]
        assert merkle.fold(row.digest, row.steps, row.siblings).hex() == root
        assert merkle.fold(bytes(32), row.steps, row.siblings).hex() != root
    assert merkle.prove_rows(leaves.limit(0), "lang", "id").collect() == []


def plain_comparison(docs, least, top):
    uses, found = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang or "", source or ""].update(terms)
        found[lang or ""].update(set(terms))
    rows = set()
    for lang, in_docs in found.items():
        kept = [term for term, n in in_docs.items() if n >= least]
        sources = {source: count for (of, source), count in uses.items() if of == lang}

        def shares(count):
            total = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 5) // (total + 5 * len(kept)) for term in kept}

        share = {source: shares(count) for source, count in sources.items()}
        overall = shares(sum(sources.values(), Counter()))
        for source, own in share.items():
            pairs = sorted((-sum(abs(own[t] - other[t]) for t in kept), name) for name, other in share.items() if name != source)
            terms = sorted((overall[t] - own[t], t) for t in kept if sources[source][t] and own[t] > overall[t])[:top]
            for part, items in (("pair", pairs), ("term", terms)):
                rows |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return rows


@pytest.mark.parametrize("at_once", [500_000, 5])
def test_sources_are_compared_exactly(spark, monkeypatch, at_once):
    monkeypatch.setattr(divergence, "POSTINGS_AT_ONCE", at_once)
    words = "The the tree Über über naïve x1y zebra rare1 日本 a-b".split()
    docs = [("en" if i % 3 else None, f"s{i % 5}" if i % 7 else None, " ".join(words[j % 11] for j in range(i % 13, i % 29, 1 + i % 3)))
            for i in range(120)]
    docs += [("fr", "alone", "mot"), ("de", "a", None), ("de", "b", ""), ("en", "silent", "...")]
    table = spark.createDataFrame([(*doc, 1, "x") for doc in docs], "lang string, source string, text string, uses int, term string")
    found = divergence.compare_sources(table, least_docs=9, top=4).collect()
    assert {tuple(row) for row in found} == plain_comparison(docs, 9, 4)
    assert len(found) == len(set(found))
    assert divergence.compare_sources(table.limit(0)).collect() == []


def test_shares_are_exact_for_large_counts():
    uses, total = np.array([0, 7, 10**13, 4 * 10**13]), 5 * 10**13 + 3
    exact = [1 + 10**9 * (int(u) + 5) // (total + 5 * 1000) for u in uses]
    assert divergence.share(uses, total, 1000).tolist() == exact


def test_partial_copies_are_exact_beginnings(spark):
    text = "\n\tone  two\r\nthree x four " + "w " * 20_000
    mixed = spark.createDataFrame([(1, text, 20_004, 3), (2, text, 20_004, 20_004 + 20_003), (3, None, 0, 0)], "doc_id long, text string, size long, taken long")
    rows = sorted((r.doc_id, r.text) for r in mixing.repeated_texts(mixed).collect())
    assert rows == sorted([(1, "\n\tone  two\r\nthree x"), (2, text), (2, text.rstrip()[:-2])])


def test_rows_without_id_share_no_chunk(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, f"{passage} n{i}") for i in range(30)] + [(4, passage)], "doc_id long, text string")
    rows = repeats.remove_repeats(docs, chunk_documents=5).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 60)] * 30 + [(4, 0)]
