"""Reading logs as streams and running a query until the available input is consumed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from eventfold.session import ROCKSDB
from eventfold.sources.tables import SCHEMAS


# Input of one micro-batch where the caller sets no number of files: a first run over a long log takes many batches.
BYTES_PER_BATCH = 8 * 1024**3


def log_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A log as a stream of Parquet files at ``path`` (a folder or a glob), with its fixed schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The table ``<folder>/<name>.parquet`` as a stream: one file, or a folder of part files.

    The path is a glob so a single file works as well as a folder; with
    ``files_per_batch`` each micro-batch takes at most that many new files.
    """
    return log_stream(spark, f"{folder.rstrip('/')}/{name}.parque[t]", name, files_per_batch)


# What a query with keyed state over sorted micro-batches needs when it starts.  Spark keeps state of several entries
# a key only in RocksDB.  It refuses any sort in a stream, since a stream as a whole cannot be sorted, and has no check
# that lets only sorts within a batch pass.
KEYED_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.unsupportedOperationCheck": "false",
}


@contextmanager
def sorted_batches(spark: SparkSession) -> Iterator[None]:
    """Lets queries start that keep keyed state and sort within each micro-batch, whatever the session's settings."""
    before = {key: spark.conf.get(key) for key in KEYED_STATE_CONF}
    for key, value in KEYED_STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Start ``writer`` with its checkpoint, process all available input, then stop."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()


def batch_writer(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a per-batch writer so each micro-batch is computed once for all its sinks."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()
    return run
