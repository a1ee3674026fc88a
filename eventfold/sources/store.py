"""Where job outputs go, and how tables are written and read back."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventfold.session import ensure_checkpoint_dir


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    Each run gets its own folder, so runs never overwrite each other and
    nothing has to be removed between them.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/eventfold-runs/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: StructType | str, source: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    """The table at ``path``, or no rows if nobody has written it yet; other read errors are raised."""
    try:
        return spark.read.schema(schema).format(source).options(**(options or {})).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder (survives lost executors)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
