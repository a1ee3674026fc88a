"""Redelivered copies: rows of a log with equal ``seq`` are one record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_records(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per ``key``.  Copies are equal in every column, so any copy will do.

    Parse the log and select the columns a job needs before calling this: the
    records are then parsed where they are read, and only those columns are
    shuffled, never the payload.
    Only ``key`` is grouped on, so a filter on another column (such as a
    rejection reason) stays above the aggregate and is not copied into the
    parse below it.
    """
    return df.dropDuplicates([key])


def require_valid(records: DataFrame, log: str, payload: str = "payload") -> DataFrame:
    """Classified records without their ``reason``; the job fails on the first invalid one.

    For jobs that must not go on past an unreadable record.  The error names
    the log, the reason and the record's text.
    """
    message = F.concat(F.lit(f"{log}: "), "reason", F.lit(": "), F.coalesce(payload, F.lit("null")))
    return records.filter(F.when(F.col("reason").isNull(), True).otherwise(F.raise_error(message))).drop("reason")
