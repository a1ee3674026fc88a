"""Strict JSON reading as Spark column expressions.

Payloads are parsed once into Spark's VARIANT type.  Values that have to be
grouped, compared or stored are turned back into canonical JSON text with
``to_json`` (object keys sorted, numbers normalized), so two texts are equal
exactly when they hold the same parsed JSON.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_strict(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON value, else null.

    ``try_parse_json`` stops after the first value and ignores what follows;
    wrapping the text as the first of two array elements makes any trailing
    characters a syntax error or a third element.
    """
    whole = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.when(whole, F.try_parse_json(text))


def json_kind(value: Column) -> Column:
    """JSON kind of a VARIANT: object, array, string, number, boolean or null.

    SQL null (an absent value) gives SQL null.  The kind comes from the first
    two letters of ``schema_of_variant``, so the schema is computed once.
    """
    head = F.substring(F.schema_of_variant(value), 1, 2)
    kinds = F.create_map(*[F.lit(x) for x in (
        "OB", "object", "AR", "array", "ST", "string", "BO", "boolean", "VO", "null")])
    return F.when(value.isNotNull(), F.coalesce(kinds[head], F.lit("number")))


def field(value: Column, path: str) -> Column:
    """The VARIANT at ``path`` inside ``value``; SQL null when absent."""
    return F.try_variant_get(value, path, "variant")


def object_keys(value: Column) -> Column:
    """Keys of a JSON object VARIANT as ARRAY<STRING>; null for other kinds."""
    return F.map_keys(F.try_variant_get(value, "$", "map<string,variant>"))


# The parts of JSON text: strings, numbers, and whatever lies between them.
JSON_PARTS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][-+.0-9eE]*|[^"0-9-]+'


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _number_text(written: Column) -> Column:
    """A number as text: one text per whole number, else as it is."""
    number = written.try_cast("double")
    whole = (number == F.floor(number)) & (F.abs(number) <= 2**53)
    return F.when(whole, number.cast("decimal(20,0)").cast("string")).otherwise(written)


def json_text(value: Column) -> Column:
    """Canonical JSON text of a VARIANT (SQL null stays SQL null).

    A whole number has one text however it is written, also inside objects and
    arrays: 100, 100.0 and 1e2 are all ``100``.  (Numbers with an exponent are
    doubles, exact up to 2^53.)
    """
    def canonical(text: Column) -> Column:
        parts = F.transform(F.regexp_extract_all(text, F.lit(JSON_PARTS), F.lit(0)), lambda part: F.when(
            part.rlike("^-?[0-9].*[.E]"), _number_text(part)).otherwise(part))
        return (F.when(text.rlike("^-?[0-9].*[.E]"), _number_text(text))
                .when(text.rlike(r"^[\[{]") & text.rlike("[0-9][.E]"), F.array_join(parts, "")).otherwise(text))

    return bind(F.to_json(value), canonical)


def object_as_json_map(value: Column) -> Column:
    """A JSON object VARIANT as MAP<STRING, canonical JSON text>."""
    as_map = F.try_variant_get(value, "$", "map<string,variant>")
    return F.transform_values(as_map, lambda k, v: json_text(v))


def _fits(v: Column, spark_type: Column) -> Column:
    kind = json_kind(v)
    number = F.when(kind == "number", F.try_variant_get(v, "$", "decimal(38,10)"))
    as_text = F.try_variant_get(v, "$", "string")
    int_ok = (number == F.floor(number)) & number.between(-2147483648, 2147483647)
    date_ok = (kind == "string") & as_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & \
        F.try_to_date(as_text, "yyyy-MM-dd").isNotNull()
    return (F.when(kind == "null", True)
            .when(spark_type == "string", kind == "string")
            .when(spark_type == "boolean", kind == "boolean")
            .when(spark_type == "int", F.coalesce(int_ok, F.lit(False)))
            .when(spark_type == "date", F.coalesce(date_ok, F.lit(False)))
            .otherwise(False))


def fits_type(value_json: Column, spark_type: Column) -> Column:
    """Whether non-null JSON text fits a catalog ``spark_type``.

    string needs a JSON string, boolean true or false, int a whole JSON number
    within INT range (3 and 3.0 alike), date a JSON string holding a valid YYYY-MM-DD day.
    JSON null fits every type; an unknown type fits nothing.
    """
    return bind(F.try_parse_json(value_json), lambda v: _fits(v, spark_type))


def typed_value(value_json: Column, spark_type: str) -> Column:
    """JSON text typed as ``spark_type`` when it fits, else null."""
    readers = {
        "string": lambda v: F.try_variant_get(v, "$", "string"),
        "boolean": lambda v: F.try_variant_get(v, "$", "boolean"),
        "int": lambda v: F.try_variant_get(v, "$", "int"),
        "date": lambda v: F.try_to_date(F.try_variant_get(v, "$", "string"), "yyyy-MM-dd"),
    }
    if spark_type not in readers:
        raise ValueError(f"unknown spark_type {spark_type!r}")
    return bind(F.try_parse_json(value_json), lambda v: F.when(
        _fits(v, F.lit(spark_type)) & (json_kind(v) != "null"), readers[spark_type](v)))
