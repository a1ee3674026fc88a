"""Encoding typed rows back into keyed JSON logs that the decoders read.

Encoding is a projection (no shuffle).  Nulls are kept where they carry
meaning: an action's null text stays ``"text":null``, an asserted JSON null
stays ``"value":null``, and a tombstone is a SQL null value, never the text
null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.operators.decode import ACTION_PROPERTIES, ENTITY_RETRACTION, VALUE_ASSERTION

KEEP_NULLS = {"ignoreNullFields": "false"}


def action_json(tag: Column) -> Column:
    """JSON text of a typed action: its tag and exactly the properties the tag allows."""
    out = F.lit(None).cast("string")
    for name, props in ACTION_PROPERTIES.items():
        body = F.struct(F.lit(name).alias("type"), *[F.col(p).alias(p) for p in props])
        out = F.when(tag == name, F.to_json(body, KEEP_NULLS)).otherwise(out)
    return out


def encode_actions(actions: DataFrame) -> DataFrame:
    """Typed actions (seq, owner_id, type, text, id) as a log of (seq, owner_id, payload)."""
    return actions.select("seq", "owner_id", action_json(F.col("type")).alias("payload"))


def _json_string(text: Column) -> Column:
    return F.to_json(text.cast("variant"))


def fact_text(f: Column) -> Column:
    """JSON text of one FACT struct, with the properties its kind has."""
    head = F.concat(F.lit('{"@type":'), _json_string(f["kind"]), F.lit(',"entity":'), _json_string(f["entity"]))
    attribute = F.to_json(F.struct(f["namespace"].alias("namespace"), f["name"].alias("name"),
                                   f["value_type"].alias("type")))
    with_attribute = F.concat(head, F.lit(',"attribute":'), attribute)
    return (F.when(f["kind"] == ENTITY_RETRACTION, F.concat(head, F.lit("}")))
            .when(f["kind"] == VALUE_ASSERTION,
                  F.concat(with_attribute, F.lit(',"value":'), F.coalesce(f["value_json"], F.lit("null")), F.lit("}")))
            .otherwise(F.concat(with_attribute, F.lit("}"))))


def encode_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions (seq, tx_key, owner_id, facts ARRAY<FACT>) as a log of {"facts":[...]} payloads."""
    payload = F.concat(F.lit('{"facts":['), F.array_join(F.transform("facts", fact_text), ","), F.lit("]}"))
    return transactions.select("seq", "tx_key", "owner_id", payload.alias("payload"))
