"""Each operator applied to the tables of one folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm import (decontaminate, divergence, html_text, line_quality, merkle, mixing, personal_data, piece_encoding,
                           polytope, repeats, simhash, token_counts)
from eventfold.llm.words import word_count
from eventfold.sources.store import cut_lineage

SOURCE_WEIGHTS = (3, 1, 2)
QUALITY_THRESHOLD = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    """Marks the quarter of the documents whose labels are kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> line_quality.LineModel:
    """The quality classifier, learned from ``docs`` and three quarters of the labels."""
    return line_quality.train(docs, _table(spark, folder, "labels").filter(~_held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; ``held_out`` marks those whose label the classifier never saw."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = line_quality.score(docs, quality_model(spark, docs, folder)).select("doc_id", _held_out().alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of each document when the sources share one and a half times the corpus by weight."""
    sized = cut_lineage(_table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size")))
    mixed = mixing.mix(sized, mixing.cycled_weights(sized, SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies that it belongs to."""
    return simhash.simhash_groups(_table(spark, folder, "documents"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, counted with the byte-level BPE tokenizer in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_table(spark, folder, "documents"), path)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item."""
    items = decontaminate.split_items(_table(spark, folder, "benchmark"))
    found = decontaminate.find_leaks(_table(spark, folder, "documents").select("doc_id", "text"), items)
    return found.select("doc_id", F.inline("leaks"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the base patterns, and all spans found."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.personal_spans(cut_lineage(personal_data.with_spans(docs).drop("text")))
    base = F.filter("spans", lambda s: s["signature"].isNull())
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list(base), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of equal label: links of every vector and the group that it belongs to."""
    return polytope.vector_groups(_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a passage of 50 words or more that an earlier document has."""
    cleaned = repeats.remove_repeats(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the SentencePiece model in TOKENIZER_DIR and decoded again, as digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_encoding.encode_documents(_table(spark, folder, "documents"), path)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_manifest(docs: DataFrame, received_chars: Column) -> DataFrame:
    """Proofs of all documents in one manifest, checked with each document as a reader received it.

    ``received_chars`` is the length that the reader was told; all else is as in ``docs``.
    """
    def digest(n_chars: Column) -> Column:
        return merkle.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])

    received = F.when(~received_chars.eqNullSafe(F.col("n_chars")), digest(received_chars))
    leaves = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("digest"), received.alias("received"))
    proven = merkle.prove_rows(leaves, "lang", "doc_id")
    folded = proven.withColumn("folded", merkle.folded_root(F.coalesce("received", "digest"), "steps", "siblings"))

    def text(digests: Column) -> Column:
        return F.lower(F.hex(digests))

    subroot, root = F.col("roots")[0], F.col("roots")[1]
    return folded.select(
        "doc_id", text(F.col("digest")).alias("leaf"), text(subroot).alias("subroot"), text(root).alias("root"),
        F.sha2(text(F.col("siblings")), 256).alias("proof_sha256"), text(F.col("folded")).alias("folded_root"),
        (F.col("folded") == root).alias("verified"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distance between the vocabularies of all sources of each language, and the terms that set each source off."""
    return divergence.compare_sources(_table(spark, folder, "documents"))
