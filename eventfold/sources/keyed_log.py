"""Keyed logs in any format and place that Spark can append to and read back."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventfold.operators.records import distinct_records
from eventfold.sources.store import cut_lineage, read_if_written

# Text formats round times, trim texts and end records at line ends unless told otherwise.
# CSV has no nulls, so a text that no record holds stands for them.
EXACT = {
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
    "csv": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC", "escape": '"', "multiLine": "true",
            "nullValue": "␀␀", "emptyValue": "", "quoteAll": "true", "maxCharsPerColumn": "-1",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
}


@dataclass(frozen=True)
class KeyedLog:
    """Where a log is, how it is stored, and further options of that format's reader and writer."""

    path: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def _options(self) -> dict[str, str]:
        return EXACT.get(self.format, {}) | self.options

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """The log's records; none if nobody has written it yet."""
        return read_if_written(spark, self.path, schema, self.format, self._options())

    def append(self, records: DataFrame) -> None:
        records.write.mode("append").format(self.format).options(**self._options()).save(self.path)

    def append_missing(self, records: DataFrame, key: str = "seq") -> None:
        """Append those of ``records`` whose ``key`` the log lacks, each once.

        Only keys are compared, so no other column of the log is read.  A run
        that was stopped while it appended is completed by the next one.
        """
        known = self.read(records.sparkSession, StructType([records.schema[key]]))
        missing = cut_lineage(records.select(key).distinct().join(known, key, "left_anti"))
        if not missing.isEmpty():
            self.append(distinct_records(records.join(missing, key, "left_semi"), key))
