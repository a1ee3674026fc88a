"""Typing raw JSON logs, with a reason code for every record that is rejected.

Each decoder adds typed columns and a ``reason`` column (null when the record
is valid) in one projection, so valid rows and dead letters come from the same
scan and every record lands on exactly one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.functions.json import bind, field, json_kind, json_text, object_as_json_map, object_keys, parse_strict

# Action tags and the payload properties each one allows besides "type".
ACTION_PROPERTIES = {
    "ADD_TODO": ["text"],
    "DELETE_TODO": ["id"],
    "EDIT_TODO": ["id", "text"],
    "COMPLETE_TODO": ["id"],
    "COMPLETE_ALL": [],
    "CLEAR_COMPLETED": [],
}
ACTION_TYPES = list(ACTION_PROPERTIES)

# Fact tags and the properties each one allows.
VALUE_ASSERTION = "value-assertion"
ENTITY_RETRACTION = "entity-retraction"
ATTRIBUTE_RETRACTION = "attribute-retraction"
FACT_PROPERTIES = {
    VALUE_ASSERTION: ["@type", "entity", "attribute", "value"],
    ENTITY_RETRACTION: ["@type", "entity"],
    ATTRIBUTE_RETRACTION: ["@type", "entity", "attribute"],
}
ATTRIBUTE_PROPERTIES = ["namespace", "name", "type"]

FACT_TYPE = ("struct<kind:string,entity:string,namespace:string,name:string,"
             "value_type:string,value_json:string>")


def _allowed(mapping: dict[str, list[str]], tag: Column) -> Column:
    """ARRAY<STRING> of the properties ``tag`` allows (null for unknown tags)."""
    out = F.lit(None).cast("array<string>")
    for name, props in mapping.items():
        out = F.when(tag == name, F.array(*[F.lit(p) for p in props]).cast("array<string>")).otherwise(out)
    return out


def _parsed_once(columns: list[str], **parsed: Column) -> list[Column]:
    """``columns`` and the ``parsed`` ones, as a generator of one row.

    Spark copies an expression into every filter and projection above it that
    uses it.  It does not do so across a generator, so what is parsed here is
    parsed once per record, whatever later steps do with it.
    """
    return [*map(F.col, columns), F.inline(F.array(F.struct(*[value.alias(name) for name, value in parsed.items()])))]


def classify_actions(raw: DataFrame) -> DataFrame:
    """Add ``type``, ``text``, ``id`` and ``reason`` to the raw action log.

    Valid records are JSON objects whose ``type`` is one of the six exact tags
    and whose other properties are those of the tag, each a string or null.
    ``reason`` is the first failed check: null_payload, bad_json, not_object,
    unknown_type, unknown_property, bad_value.

    The payload is parsed once; later steps read the parsed column, so each
    check is evaluated once per record.
    """
    v = F.col("_v")
    parsed = raw.withColumn("_v", parse_strict(F.col("payload")))
    tag_value = field(v, "$.type")
    parts = parsed.select(
        "*",
        F.when(json_kind(tag_value) == "string", F.try_variant_get(tag_value, "$", "string")).alias("_tag"),
        object_keys(v).alias("_keys"),
        json_kind(field(v, "$.text")).alias("_text_kind"),
        json_kind(field(v, "$.id")).alias("_id_kind"),
    )
    tag = F.col("_tag")
    allowed = F.array_union(F.array(F.lit("type")), _allowed(ACTION_PROPERTIES, tag))
    unknown_property = F.size(F.array_except(F.col("_keys"), allowed)) > 0
    bad_value = (F.coalesce(~F.col("_text_kind").isin("string", "null"), F.lit(False))
                 | F.coalesce(~F.col("_id_kind").isin("string", "null"), F.lit(False)))
    reason = (F.when(F.col("payload").isNull(), "null_payload")
              .when(v.isNull(), "bad_json")
              .when(F.col("_keys").isNull(), "not_object")
              .when(~F.coalesce(tag.isin(*ACTION_TYPES), F.lit(False)), "unknown_type")
              .when(unknown_property, "unknown_property")
              .when(bad_value, "bad_value"))
    checked = parts.withColumn("_reason", reason)
    valid = F.col("_reason").isNull()
    return checked.select(_parsed_once(
        raw.columns,
        reason=F.col("_reason"),
        type=F.when(valid, tag),
        text=F.when(valid & (F.col("_text_kind") == "string"), F.try_variant_get(v, "$.text", "string")),
        id=F.when(valid & (F.col("_id_kind") == "string"), F.try_variant_get(v, "$.id", "string")),
    ))


def repair_actions(rejected: DataFrame) -> DataFrame:
    """Rejected actions with the ``payload`` that was probably meant.

    The letters A to Z of the type become capitals, and properties that the type does
    not allow go; text and id stay exactly as sent.  Payloads that cannot be
    repaired this way become null.
    """
    v = F.col("_v")
    lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    tag = F.translate(F.try_variant_get(v, "$.type", "string"), lower, upper)
    kept = F.map_filter(F.try_variant_get(v, "$", "map<string,variant>"), lambda name, _: F.array_contains(F.col("_allowed"), name))
    typed = F.map_concat(kept, F.create_map(F.lit("type"), F.col("_tag").cast("variant")))
    return (rejected.withColumn("_v", parse_strict(F.col("payload")))
            .withColumn("_tag", F.when(json_kind(field(v, "$.type")) == "string", tag))
            .withColumn("_allowed", _allowed(ACTION_PROPERTIES, F.col("_tag")))
            .withColumn("payload", F.when(F.col("_allowed").isNotNull(), F.to_json(typed))).drop("_v", "_tag", "_allowed"))


def _with_attribute(kinds: dict[str, list[str]]) -> list[str]:
    return [k for k, props in kinds.items() if "attribute" in props]


def _with_value(kinds: dict[str, list[str]]) -> list[str]:
    return [k for k, props in kinds.items() if "value" in props]


def _fact_is_valid(f: Column, kinds: dict[str, list[str]] | None = None) -> Column:
    """Whether one element of a transaction's facts array is a well-formed fact.

    Only objects have keys, so the checks of keys also reject every other kind of value.
    """
    tag_value = field(f, '$["@type"]')
    tag = F.when(json_kind(tag_value) == "string", F.try_variant_get(tag_value, "$", "string"))
    keys = object_keys(f)
    kinds = kinds or FACT_PROPERTIES
    allowed = _allowed(kinds, tag)
    attribute = field(f, "$.attribute")
    attr_keys = object_keys(attribute)
    attr_ok = ((json_kind(field(attribute, "$.name")) == "string")
               & (F.size(F.array_except(attr_keys, F.array(*[F.lit(p) for p in ATTRIBUTE_PROPERTIES]))) == 0))
    needs_attribute = tag.isin(*_with_attribute(kinds))
    ok = (tag.isin(*kinds)
          & (json_kind(field(f, "$.entity")) == "string")
          & (F.size(F.array_except(keys, allowed)) == 0)
          & (~needs_attribute | attr_ok))
    return F.coalesce(ok, F.lit(False))


def fact_struct(f: Column, kinds: dict[str, list[str]] | None = None) -> Column:
    """One valid fact VARIANT as the FACT struct.

    ``value_json`` is canonical JSON text for assertions (an absent value is
    the text null) and SQL null for both kinds of retraction.
    """
    tag = F.try_variant_get(f, '$["@type"]', "string")
    kinds = kinds or FACT_PROPERTIES
    is_assertion = tag.isin(*_with_value(kinds))
    keeps_attribute = tag.isin(*_with_attribute(kinds))
    return F.struct(
        tag.alias("kind"),
        F.try_variant_get(f, "$.entity", "string").alias("entity"),
        F.when(keeps_attribute, F.try_variant_get(f, "$.attribute.namespace", "string")).alias("namespace"),
        F.when(keeps_attribute, F.try_variant_get(f, "$.attribute.name", "string")).alias("name"),
        F.when(keeps_attribute, F.try_variant_get(f, "$.attribute.type", "string")).alias("value_type"),
        F.when(is_assertion, F.coalesce(json_text(field(f, "$.value")), F.lit("null"))).alias("value_json"),
    )


def parse_fact(text: Column, kinds: dict[str, list[str]] | None = None) -> Column:
    """A single fact's JSON text as the FACT struct; null when it is not a valid fact."""
    return bind(parse_strict(text), lambda v: F.when(_fact_is_valid(v, kinds), fact_struct(v, kinds)))


def is_fact(text: Column, kinds: dict[str, list[str]] | None = None) -> Column:
    """Whether a JSON text is a valid fact."""
    return bind(parse_strict(text), lambda v: _fact_is_valid(v, kinds))


def classify_transactions(raw: DataFrame, kinds: dict[str, list[str]] | None = None) -> DataFrame:
    """Add ``facts`` (ARRAY<FACT>, all elements in order) and ``reason`` to the raw tx log.

    ``reason`` is the first failed check: null_payload, bad_json, not_object,
    unknown_property (a top-level property other than facts), missing_facts
    (absent or not an array), bad_fact (any element not a well-formed fact).
    ``kinds`` maps each accepted fact tag to its allowed properties (default:
    the three standard kinds); a kind listing "attribute" must carry an
    attribute object, and one listing "value" keeps its value as JSON text.
    """
    v = F.col("_v")
    parsed = raw.withColumn("_v", parse_strict(F.col("payload")))
    parts = parsed.select(
        "*",
        object_keys(v).alias("_keys"),
        F.try_variant_get(v, "$.facts", "array<variant>").alias("_elements"),
    )
    checked = parts.withColumn("_bad_fact", F.exists(F.col("_elements"), lambda f: ~_fact_is_valid(f, kinds)))
    reason = (F.when(F.col("payload").isNull(), "null_payload")
              .when(v.isNull(), "bad_json")
              .when(F.col("_keys").isNull(), "not_object")
              .when(F.size(F.array_remove(F.col("_keys"), "facts")) > 0, "unknown_property")
              .when(F.col("_elements").isNull(), "missing_facts")
              .when(F.col("_bad_fact"), "bad_fact"))
    return checked.withColumn("_reason", reason).select(_parsed_once(
        raw.columns,
        reason=F.col("_reason"),
        facts=F.when(F.col("_reason").isNull(), F.transform(F.col("_elements"), lambda f: fact_struct(f, kinds)))))


def distinct_facts(facts: Column) -> Column:
    """Remove facts equal in every field, keeping the last copy at its position."""
    return F.reverse(F.array_distinct(F.reverse(facts)))


def classify_entity_records(raw: DataFrame) -> DataFrame:
    """Add ``reason`` (null_entity, bad_json, not_object) to the changelog.

    A null ``fields`` is a tombstone and valid.
    """
    v = F.col("_v")
    parsed = raw.withColumn("_v", parse_strict(F.col("fields")))
    kinds = parsed.withColumn("_kind", json_kind(v))
    reason = (F.when(F.col("entity").isNull(), "null_entity")
              .when(F.col("fields").isNull(), F.lit(None).cast("string"))
              .when(v.isNull(), "bad_json")
              .when(F.col("_kind") != "object", "not_object"))
    return kinds.select(_parsed_once(raw.columns, reason=reason))


def entity_field_map(fields: Column) -> Column:
    """A valid changelog record's JSON object as MAP<name, canonical JSON text>; null for tombstones."""
    return F.when(fields.isNotNull(), object_as_json_map(parse_strict(fields)))
