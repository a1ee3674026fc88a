"""Building fact structs and flattening transactions into fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.operators.decode import (ATTRIBUTE_RETRACTION, ENTITY_RETRACTION, FACT_TYPE,
                                        VALUE_ASSERTION)

FACT_FIELDS = ["kind", "entity", "namespace", "name", "value_type", "value_json"]


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def json_string(text: Column) -> Column:
    """A string column as JSON text; SQL null becomes the JSON text null."""
    return F.coalesce(F.to_json(text.cast("variant")), F.lit("null"))


def json_scalar(value: Column) -> Column:
    """Any scalar column as JSON text via VARIANT; SQL null becomes the text null."""
    return F.coalesce(F.to_json(value.cast("variant")), F.lit("null"))


def assertion(entity, namespace, name, value_type, value_json) -> Column:
    """A value-assertion fact."""
    return F.struct(F.lit(VALUE_ASSERTION).alias("kind"), _lit(entity).alias("entity"),
                    _lit(namespace).alias("namespace"), _lit(name).alias("name"),
                    _lit(value_type).alias("value_type"),
                    _lit(value_json).alias("value_json")).cast(FACT_TYPE)


def entity_retraction(entity) -> Column:
    """An entity-retraction fact: attribute and value are null."""
    none = F.lit(None).cast("string")
    return F.struct(F.lit(ENTITY_RETRACTION).alias("kind"), _lit(entity).alias("entity"),
                    none.alias("namespace"), none.alias("name"), none.alias("value_type"),
                    none.alias("value_json")).cast(FACT_TYPE)


def attribute_retraction(entity, namespace, name, value_type=None) -> Column:
    """An attribute-retraction fact: removes one field."""
    return F.struct(F.lit(ATTRIBUTE_RETRACTION).alias("kind"), _lit(entity).alias("entity"),
                    _lit(namespace).alias("namespace"), _lit(name).alias("name"),
                    _lit(value_type).cast("string").alias("value_type"),
                    F.lit(None).cast("string").alias("value_json")).cast(FACT_TYPE)


def explode_facts(transactions: DataFrame, keep: list[str] | None = None,
                  facts_col: str = "facts") -> DataFrame:
    """One row per element of ``facts`` with its 0-based ``pos``; empty arrays give no rows.

    A projection plus a generator: no shuffle.
    """
    keep = keep if keep is not None else [c for c in transactions.columns if c != facts_col]
    return (transactions
            .select(*keep, F.posexplode(facts_col).alias("pos", "_fact"))
            .select(*keep, F.col("pos").cast("int").alias("pos"),
                    *[F.col(f"_fact.{name}").alias(name) for name in FACT_FIELDS]))
