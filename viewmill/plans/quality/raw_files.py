"""Validation of raw zone files against their paths and the declared schema."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewmill.functions.paths import extract_partition_keys
from viewmill.functions.payloads import (
    decode,
    is_object,
    json_integer,
    json_type,
    parse_json_value,
    get_variant_field,
)
from viewmill.functions.times import utc_now
from viewmill.operators.evaluation import with_pushdown_barrier
from viewmill.schemas import DATE_COLUMN, ENVELOPE_SCHEMA
from viewmill.sources.partitioned import write_timestamped_output
from viewmill.sources.raw_zone import filter_data_files
from viewmill.sources.scratch import materialise

_COUNTS = ("load_count", "play_count", "visitors")
_NESTED_OBJECTS = ("media_info", "media_info.project", "stats")
# Matches the end of a JSON key, starting at its last escape sequence or non-ASCII character.
_NON_ASCII_KEY_PATTERN = r'(?:\\.|\P{ASCII})[\p{ASCII}&&[^"\\]]*+"\s*:'


def _rejection_reason(document: Column) -> Column:
    media_id = json_integer(get_variant_field(document, "media_id"))
    has_invalid_stats = ~is_object(document, "stats")
    for count_field in (
        get_variant_field(document, f"stats.{name}") for name in _COUNTS
    ):
        has_invalid_stats |= count_field.isNotNull() & ~F.schema_of_variant(
            count_field
        ).isin("BIGINT", "VOID")
    return (
        F.when(F.col("folder_id").isNull(), "stray")
        .when(F.col("content").rlike(r"\A[ \t\r\n]*\z"), "empty")
        .when(document.isNull(), "not_json")
        .when(~is_object(document), "not_object")
        .when(media_id.isNull(), "bad_id")
        .when(media_id.cast("string") != F.col("folder_id"), "id_mismatch")
        .when(has_invalid_stats, "bad_stats")
    )


def split_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split files into valid and invalid DataFrames, tagging invalid files with the first matching ``reason``.

    Every file appears in exactly one of the two.
    """
    keyed_df = files.withColumns(extract_partition_keys(F.col("path")))
    parsed_df = keyed_df.withColumn("document", parse_json_value(F.col("content")))
    validated_df = with_pushdown_barrier(
        parsed_df, "reason", _rejection_reason(F.col("document"))
    ).drop("document")
    is_valid = F.col("reason").isNull()
    return validated_df.filter(is_valid).select(files.columns), validated_df.filter(
        ~is_valid
    )


def quarantine_files(
    files: DataFrame, root: str, now: datetime | None = None
) -> DataFrame:
    """Copy invalid files to quarantine, unchanged and with their rejection reasons, and return their metadata."""
    _, invalid_df = split_files(files)
    with_size_df = invalid_df.withColumn(
        "content_bytes", F.octet_length("content").cast("bigint")
    )
    quarantined_df = write_timestamped_output(with_size_df, root, now or utc_now())
    return quarantined_df.select(
        "path", "reason", DATE_COLUMN, "folder_id", "content_bytes"
    )


def _declared_fields(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        yield prefix + field.name
        if isinstance(field.dataType, StructType):
            yield from _declared_fields(field.dataType, f"{prefix}{field.name}.")


def _typed_field_paths(json_text: Column, prefix: str) -> Column:
    def describe_field(entry: Column) -> Column:
        field_path = F.concat(F.lit(prefix), entry["key"])
        return F.struct(
            field_path.alias("field"), json_type(entry["value"]).alias("json_type")
        )

    return F.coalesce(
        F.transform(
            F.map_entries(decode(json_text, "map<string, variant>")), describe_field
        ),
        F.array(),
    )


def profile_fields(files: DataFrame) -> DataFrame:
    """Count documents per date, field and JSON type, and flag whether each field is in the declared schema.

    Most documents share one of a few schemas, so they are grouped by schema first and fields
    are extracted from only one sample per group.
    """
    document = F.col("document")
    parsed_df = with_pushdown_barrier(
        filter_data_files(files), "document", parse_json_value(F.col("content"))
    )
    # Variants only preserve ASCII keys reliably, so documents with other keys are grouped by raw content.
    content = F.col("content")
    is_plain_ascii = (F.octet_length(content) == F.length(content)) & ~content.contains(
        "\\"
    )
    schema_key = F.when(
        is_plain_ascii | ~content.rlike(_NON_ASCII_KEY_PATTERN),
        F.schema_of_variant(document),
    ).otherwise(content)
    schemas_df = materialise(
        parsed_df.filter(is_object(document))
        .groupBy(DATE_COLUMN, schema_key.alias("shape"))
        .agg(F.count("*").alias("documents"), F.any_value("content").alias("example"))
    )
    nested_fields = (
        _typed_field_paths(
            F.when(
                is_object(document, path), F.get_json_object("example", f"$.{path}")
            ),
            f"{path}.",
        )
        for path in _NESTED_OBJECTS
    )
    fields = F.array_distinct(
        F.concat(_typed_field_paths(F.col("example"), ""), *nested_fields)
    )
    field_counts_df = (
        schemas_df.withColumn("document", parse_json_value(F.col("example")))
        .select(DATE_COLUMN, "documents", F.inline(fields))
        .groupBy(DATE_COLUMN, "field", "json_type")
        .agg(F.sum("documents").alias("documents"))
    )
    daily_totals_df = schemas_df.groupBy(DATE_COLUMN).agg(
        F.sum("documents").alias("taken")
    )
    return field_counts_df.join(daily_totals_df, DATE_COLUMN).select(
        *field_counts_df.columns,
        (F.col("documents") / F.col("taken")).alias("share"),
        F.col("field")
        .isin(*_declared_fields(StructType.fromDDL(ENVELOPE_SCHEMA)))
        .alias("declared"),
    )
