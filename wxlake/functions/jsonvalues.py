"""Typing JSON values parsed without a schema (Spark's VARIANT)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(text: Column) -> Column:
    """``text`` when it may be one JSON value, else null.

    Spark's readers stop after the first value and accept unquoted NaN.  An
    object without inner braces that fills the text can hide neither; any
    other text must stay valid inside an array and inside an object, which
    text after the value breaks in at least one of them.
    """
    flat = text.rlike(r"^\s*\{[^{}]*\}\s*$") & ~text.rlike(r":\s*[-+]?[NI]")
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(flat | (in_array & in_object), text)


def parse_json_value(text: Column) -> Column:
    """The one JSON value that ``text`` holds, as a variant, else null."""
    return F.try_parse_json(whole_json(text))


def json_type(variant: Column) -> Column:
    """JSON type name of a variant: string, number, boolean, null, object or array."""
    kind = F.schema_of_variant(variant)
    return (
        F.when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .when(kind.isNotNull(), "number")
    )


def is_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def object_fields(variant: Column) -> Column:
    """Map of top-level key to value for an object variant, else null."""
    return F.when(is_object(variant), variant.try_cast("map<string,variant>"))
