"""Strict reading of JSON message payloads.

Payloads are parsed into Spark's VARIANT type, which keeps the JSON type of
every value, so a quoted or fractional number can be told apart from a JSON
integer and a number from a string. The payload is parsed as the first element
of an array whose second and last is the payload's hash. The parser stops at the end of
the first value, so the hash only comes out where the payload is one whole
value with nothing after it. Single quotes, truncated text and duplicate keys are
rejected by the parser itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.events import col


def json_object(value: str | Column) -> Column:
    """The payload as a VARIANT object, or null when it is not one standard JSON object."""
    end = F.xxhash64(col(value))
    wrapped = F.try_parse_json(F.concat(F.lit("["), col(value), F.lit(","), end.cast("string"), F.lit("]")))
    first = F.variant_get(wrapped, "$[0]", "variant")
    whole = F.try_variant_get(wrapped, "$[1]", "bigint") == end
    return F.when(whole & F.schema_of_variant(first).startswith("OBJECT"), first)


def with_json_object(df: DataFrame, value: str = "value", name: str = "_obj") -> DataFrame:
    """Adds the parsed payload as column ``name``, parsed exactly once per row.

    The object comes out of a one-element ``explode``: filters on it cannot be
    pushed below the generator, so the optimizer never copies the parse into
    each predicate and projection that reads a field.
    """
    return df.select("*", F.explode(F.array(json_object(value))).alias(name))


def field(obj: Column, name: str) -> Column:
    """A key's value as VARIANT; SQL null when the key is absent, a variant null for JSON null."""
    return F.variant_get(obj, f"$.{name}", "variant")


def field_type(obj: Column, name: str) -> Column:
    """The JSON type of a key's value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, ..."""
    return F.schema_of_variant(field(obj, name))


def has_key(obj: Column, name: str) -> Column:
    return field(obj, name).isNotNull()


def is_string(obj: Column, name: str) -> Column:
    return F.coalesce(field_type(obj, name) == F.lit("STRING"), F.lit(False))


def is_number(obj: Column, name: str) -> Column:
    t = field_type(obj, name)
    return F.coalesce(
        (t == F.lit("BIGINT")) | (t == F.lit("DOUBLE")) | t.startswith("DECIMAL"), F.lit(False)
    )


def is_integer(obj: Column, name: str) -> Column:
    """A JSON integer that fits 64 bits: no quotes, fraction or exponent."""
    return F.coalesce(field_type(obj, name) == F.lit("BIGINT"), F.lit(False))


def is_null_or_absent(obj: Column, name: str) -> Column:
    f = field(obj, name)
    return f.isNull() | F.is_variant_null(f)


def string_value(obj: Column, name: str) -> Column:
    """A key's value as text; null when absent or JSON null."""
    return F.try_variant_get(obj, f"$.{name}", "string")


def long_value(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "bigint")


def double_value(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "double")
