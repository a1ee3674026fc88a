"""From raw documents to a training mix: filter, de-duplicate, decontaminate, mask and mix.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables
``labels`` and ``benchmark``, and works on all that the stage before it kept.
:func:`run` writes each stage's result as Parquet and reads it again for the
next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm import decontaminate, jobs, line_quality, mixing, personal_data, simhash
from eventfold.llm.words import word_count
from eventfold.sources.store import read_table, run_folder, write_table


def _whole(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns beside the whole row, so that results never clash with columns of ``docs``."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *columns)


def _with_text(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with ``text`` as it is now, and its length where they have one."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = line_quality.score(_whole(docs, "text"), jobs.quality_model(spark, docs, folder))
    return scored.filter(F.col("score") >= jobs.QUALITY_THRESHOLD).select("row.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies; rows that repeat are kept once.

    Ids may be null or repeat, so rows are told apart by id and text; those without an id come last.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    groups = simhash.simhash_groups(docs.select(key.alias("key"), "text"), id_col="key")
    first = groups.filter(F.col("key") == F.col("component_id")).select(F.col("key").alias("first")).distinct()
    return docs.join(first, key == F.col("first"), "left_semi").dropDuplicates(["doc_id", "text"])


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that give no benchmark item away."""
    items = decontaminate.split_items(spark.read.parquet(f"{folder}/benchmark.parquet"))
    return decontaminate.find_leaks(_whole(docs, "text"), items).filter(F.size("leaks") == 0).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = personal_data.with_spans(_whole(docs, "text"))
    return _with_text(personal_data.mask(personal_data.personal_spans(found)), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents repeated or left out so that each source meets its share."""
    sized = _whole(docs, "doc_id", "source", "text").withColumn("size", word_count("text"))
    mixed = mixing.mix(sized, mixing.cycled_weights(docs, jobs.SOURCE_WEIGHTS))
    return _with_text(mixing.repeated_texts(mixed), docs.columns)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_first_copies),
    ("benchmark leaks", keep_unleaked),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the last one's result is returned unwritten."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        write_table(stage(spark, docs, folder), f"{place}/{number}")
        docs = read_table(spark, f"{place}/{number}")
    return STAGES[-1][1](spark, docs, folder)
