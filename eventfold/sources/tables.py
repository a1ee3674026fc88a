"""The raw logs of the to-do service, read with fixed schemas.

Nothing is inferred: each log has one declared schema, so a producer that
changes a column type fails the scan instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACTION_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
])

TX_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("tx_key", T.StringType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

FACT_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("tx_key", T.StringType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("fact_count", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("fact", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

ENTITY_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("fields", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

LEGACY_TODOS = T.StructType([
    T.StructField("legacy_id", T.LongType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("done", T.BooleanType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("due_on", T.DateType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

ATTRIBUTE_CATALOG = T.StructType([
    T.StructField("attribute", T.StringType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("value_type", T.StringType()),
    T.StructField("spark_type", T.StringType()),
    T.StructField("doc", T.StringType()),
])

SCHEMAS = {
    "action_log": ACTION_LOG,
    "tx_log": TX_LOG,
    "list_log": TX_LOG,
    "fact_log": FACT_LOG,
    "entity_log": ENTITY_LOG,
    "legacy_todos": LEGACY_TODOS,
    "attribute_catalog": ATTRIBUTE_CATALOG,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the service's logs from ``folder/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def on_all_cores(log: DataFrame) -> DataFrame:
    """A log of transactions, dealt to all cores if its files are fewer than these.

    A transaction may hold hundreds of facts, so parsing takes far longer than
    reading.  A log of many files is left where it is read; one of few files is
    small enough to move.
    """
    cores = log.sparkSession.sparkContext.defaultParallelism
    return log.repartition(cores) if log.rdd.getNumPartitions() < cores else log


def action_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "action_log")


def tx_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "tx_log")


def fact_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "fact_log")


def entity_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "entity_log")


def legacy_todos(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "legacy_todos")


def attribute_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "attribute_catalog")
