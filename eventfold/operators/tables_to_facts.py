"""Importing an ordinary table as fact transactions, one per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.operators.decode import FACT_TYPE
from eventfold.operators.facts import assertion, json_scalar


def table_to_facts(df: DataFrame, entity: Column, tx_id: Column,
                   attributes: dict[str, tuple[str, str, str]], keep: list[str] | None = None) -> DataFrame:
    """One transaction per row asserting each non-null declared column.

    ``attributes`` maps a column to (namespace, name, value_type); values are
    stored as JSON text of the column (dates as ISO text).  Output: tx_id,
    the ``keep`` columns and facts ARRAY<FACT>.
    """
    keep = keep or []
    facts = [F.when(F.col(c).isNotNull(),
                    assertion(entity, ns, name, vtype, json_scalar(F.col(c))))
             for c, (ns, name, vtype) in attributes.items()]
    arr = F.filter(F.array(*facts), lambda f: f.isNotNull()) if facts else F.array().cast(f"array<{FACT_TYPE}>")
    return df.select(tx_id.alias("tx_id"), *keep, arr.alias("facts"))
