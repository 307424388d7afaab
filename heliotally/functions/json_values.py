"""Strict JSON parsing and field extraction using Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_with_sentinel(body: Column) -> Column:
    """Parse ``[body, hash of body]``, to be unpacked by :func:`validated_object`.

    Spark stops parsing after the first JSON value and ignores trailing content. The sentinel
    hash is the second array element only if the body was exactly one value.
    """
    sentinel = F.xxhash64(body).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(","), sentinel, F.lit("]"))
    )


def validated_object(body: Column, parsed: Column) -> Column:
    """Return the parsed body if it is exactly one well-formed JSON object, otherwise null."""
    sentinel_matches = F.try_variant_get(parsed, "$[1]", "long") == F.xxhash64(body)
    return F.when(
        sentinel_matches & body.rlike(r"\A\s*\{"),
        F.variant_get(parsed, "$[0]", "variant"),
    )


def get_field(document: Column, name: str) -> Column:
    """Return the top-level field with this exact name as a variant, or null if it is absent."""
    return F.variant_get(document, f"$['{name}']", "variant")


def value_kind(value: Column) -> Column:
    """Return the JSON type: string, number, boolean, null, array or object."""
    type_name = F.schema_of_variant(value)
    return (
        F.when(type_name == "STRING", "string")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name == "VOID", "null")
        .when(type_name.startswith("ARRAY"), "array")
        .when(type_name.startswith("OBJECT"), "object")
        .when(type_name.isNotNull(), "number")
    )


def string_value(value: Column) -> Column:
    """Extract a JSON string. Other types return null instead of being coerced."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def number_value(value: Column) -> Column:
    """Extract a JSON number as a double. Other types return null instead of being coerced."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
