"""Row counts before and after curation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.numbers import total
from viewmill.functions.payloads import (
    is_object,
    json_integer,
    parse_json_value,
    key_count,
    get_variant_field,
)
from viewmill.schemas import DATE_COLUMN, FAILED, SUCCESS
from viewmill.sources.raw_zone import filter_data_files


def with_status(counts: DataFrame) -> DataFrame:
    """Add a ``status`` column, marking dates with no records to curate as failed."""
    return counts.withColumn(
        "status", F.when(F.col("raw_rows") > 0, SUCCESS).otherwise(FAILED)
    )


def count_documents(documents: DataFrame) -> DataFrame:
    """Count valid (``raw_rows``) and ``rejected`` documents per date."""
    return documents.groupBy(DATE_COLUMN).agg(
        F.count_if(~F.col("rejected")).alias("raw_rows"),
        F.count_if("rejected").alias("rejected"),
    )


def count_rows_by_stage(
    raw_counts: DataFrame, dim: DataFrame, fact: DataFrame
) -> DataFrame:
    """Combine raw zone counts with dimension and fact row counts for each date present in any stage."""
    counts = raw_counts
    for name, table in {"dim_rows": dim, "fact_rows": fact}.items():
        counts = counts.unionByName(
            table.groupBy(DATE_COLUMN).agg(F.count("*").alias(name)),
            allowMissingColumns=True,
        )
    return counts.groupBy(DATE_COLUMN).agg(
        *(total(name).alias(name) for name in counts.columns if name != DATE_COLUMN)
    )


def compute_expected_counts(files: DataFrame) -> DataFrame:
    """Compute the per-date counts that curating the files would produce, without writing any output."""
    document = F.col("document")
    parsed = filter_data_files(files).select(
        DATE_COLUMN, parse_json_value(F.col("content")).alias("document")
    )
    parsed = parsed.select(
        DATE_COLUMN,
        is_object(document).alias("sound"),
        json_integer(get_variant_field(document, "media_id")).alias("media_id"),
        F.coalesce(key_count(document, "stats") > 0, F.lit(False)).alias("has_stats"),
    )
    per_media = parsed.groupBy(DATE_COLUMN, "media_id").agg(
        F.count("*").alias("files"),
        F.count_if("sound").alias("raw_rows"),
        F.count_if("has_stats").alias("with_stats"),
    )
    raw_rows = F.sum("raw_rows")
    per_date = per_media.groupBy(DATE_COLUMN).agg(
        F.sum("files").alias("files"),
        raw_rows.alias("raw_rows"),
        (F.sum("files") - raw_rows).alias("rejected"),
        F.count_if(F.col("raw_rows") > 0).alias("dim_rows"),
        raw_rows.alias("fact_rows"),
        (raw_rows - F.sum("with_stats")).alias("without_stats"),
    )
    return with_status(per_date)


def compute_warehouse_totals(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute row counts, distinct projects, total plays and total hours for each date in either table."""
    dim_totals = dim.groupBy(DATE_COLUMN).agg(
        F.count("*").alias("dim_rows"), F.count_distinct("project_id").alias("projects")
    )
    fact_totals = fact.groupBy(DATE_COLUMN).agg(
        F.count("*").alias("fact_rows"),
        F.sum("plays").alias("total_plays"),
        F.sum("hours_watched").alias("total_hours"),
    )
    joined = dim_totals.join(fact_totals, DATE_COLUMN, "full").fillna(0)
    return joined.select(
        DATE_COLUMN, "dim_rows", "fact_rows", "projects", "total_plays", "total_hours"
    )
