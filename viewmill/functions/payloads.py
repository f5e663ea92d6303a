"""Strict JSON parsing and validation.

The host sends truncated bodies, quoted numbers and fractional counts. These must not be accepted
as valid data or fail a job, so the helpers return null or false instead of coercing or raising.
Arguments named ``text`` are JSON strings; those named ``value`` are parsed variants.

Variants are used only for structure and numbers. Spark decodes variant strings with the JVM's default
charset, which corrupts them if that is not UTF-8, so strings are always extracted with ``decode``.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Options that make Spark's JSON reader accept standard JSON only.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
UNKNOWN = "unknown"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure variant parsing to accept duplicate keys, which JSON allows. The last value is kept."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_with_checksum(
    text: Column, schema: str, checksum_template: str = "%s"
) -> tuple[Column, Column]:
    """Parse ``[text, checksum]`` and return the parsed array and the expected checksum.

    Spark's parser ignores trailing content after the first value. Finding the checksum
    in the second element confirms that the input was exactly one JSON value.
    """
    checksum = F.xxhash64(text)
    prefix, suffix = checksum_template.split("%s")
    wrapped_json = F.concat(
        F.lit("["),
        text,
        F.lit(f",{prefix}"),
        checksum.cast("string"),
        F.lit(f"{suffix}]"),
    )
    return decode(wrapped_json, f"array<{schema}>"), checksum


def parse_json_value(text: Column) -> Column:
    """Parse a string as a variant, returning null unless it is exactly one JSON value."""
    parsed, checksum = _parse_with_checksum(text, "variant")
    return F.get(parsed, F.when(F.get(parsed, 1).try_cast("bigint") == checksum, 0))


def parse_json_array(text: Column) -> Column:
    """Parse a string as an array of variants, returning null unless it is exactly one JSON array."""
    parsed, checksum = _parse_with_checksum(text, "array<variant>", "[%s]")
    return F.get(
        parsed, F.when(F.get(F.get(parsed, 1), 0).try_cast("bigint") == checksum, 0)
    )


def is_json_object(text: Column) -> Column:
    """Check whether a string is exactly one JSON object without fully parsing its fields; false for null."""
    parsed, checksum = _parse_with_checksum(text, "struct<seal: bigint>", '{"seal":%s}')
    return F.get(parsed, 1)["seal"].eqNullSafe(checksum) & text.rlike(r"\A\s*\{")


def _at(value: Column, path: str, data_type: str) -> Column:
    return F.try_variant_get(value, f"$.{path}" if path else "$", data_type)


def get_variant_field(value: Column, path: str) -> Column:
    """Return the variant at a dotted path. A missing key is SQL null; a JSON null is a variant null."""
    return _at(value, path, "variant")


def is_object(value: Column, path: str = "") -> Column:
    """Check whether the value at the path is an object, without inspecting its fields."""
    return _at(value, path, "struct<_: int>").isNotNull()


def key_count(value: Column, path: str = "") -> Column:
    """Return the number of keys in the object at the path, or null if it is not an object."""
    return F.array_size(F.map_keys(_at(value, path, "map<string, struct<_: int>>")))


def element_count(value: Column, path: str = "") -> Column:
    """Return the length of the array at the path, or null if it is not an array."""
    return F.array_size(_at(value, path, "array<struct<_: int>>"))


def json_type(value: Column) -> Column:
    """Return 'object', 'array', 'null', 'boolean', 'string' or 'number', or null for a missing value."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(is_object(value), "object")
        .when(element_count(value).isNotNull(), "array")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )


def json_integer(value: Column) -> Column:
    """Cast an in-range JSON integer to bigint. Anything else, including ``"7"`` and ``7.0``, returns null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def field_or_unknown(text: Column, key: str) -> Column:
    """Extract a field as a string, defaulting to 'unknown' if the key is missing. Explicit nulls stay null."""
    is_missing = ~F.array_contains(F.json_object_keys(text), key)
    return F.coalesce(decode(text, f"{key} string")[key], F.when(is_missing, UNKNOWN))


def decode(text: Column, schema: str) -> Column:
    """Parse JSON with an explicit schema. Fields with a type mismatch become null; the rest are preserved."""
    if "variant" in schema:
        allow_duplicate_json_keys(SparkSession.active())
    return F.from_json(text, schema, STRICT_JSON_OPTIONS)


def build_json_payload(fields: Column, **raw_json_fields: Column) -> Column:
    """Build a JSON object from a struct's fields, including nulls, and any already serialised JSON fields.

    Embedding the JSON verbatim preserves undeclared fields and exact numeric types.
    """
    struct_json = F.to_json(fields, {"ignoreNullFields": "false"})
    if not raw_json_fields:
        return struct_json
    parts = [
        F.concat(F.lit(f'"{key}":'), text, F.lit(","))
        for key, text in raw_json_fields.items()
    ]
    return F.concat(F.lit("{"), *parts, F.substr(struct_json, F.lit(2)))


def to_single_line_json(text: Column) -> Column:
    """Strip line breaks and indentation from valid JSON. Safe because JSON strings cannot contain raw line breaks."""
    is_multiline = text.contains("\n") | text.contains("\r")
    return F.when(is_multiline, F.regexp_replace(text, r"[\r\n]\s*", "")).otherwise(
        text
    )
