"""Schema evolution for the dimension: add host fields that the declared schema omits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewmill.plans.curate.job import curate, curate_documents
from viewmill.sources.added_columns import AddedColumn
from viewmill.sources.lake import Lake
from viewmill.sources.raw_zone import FILES_LAYOUT, parse_files
from viewmill.sources.warehouse import Warehouse

# Additional media fields returned by the host.
HOST_EXTRAS = (
    AddedColumn("progress", "progress", "double"),
    AddedColumn("section", "section", "string"),
    AddedColumn("thumbnail_url", "thumbnail.url", "string"),
    AddedColumn("tags", "tags", "array<string>"),
)


def widen_dimension(
    spark: SparkSession,
    lake: Lake,
    columns: Sequence[AddedColumn],
    files: DataFrame | None = None,
) -> DataFrame:
    """Add columns to the dimension, backfill them for every raw date, and return per-date counts.

    Raw dates come from ``files`` (path, content) if given, otherwise from the lake's raw lines, and are
    reprocessed in both tables. Other dates are not rewritten and read as null in the new columns, as do
    missing fields and type mismatches. The warehouse persists the column definitions, so later curation
    jobs and streams also populate them. Safe to rerun, including after an interruption.
    """
    added_columns = Warehouse(spark, lake.warehouse).add_columns(columns).added_columns
    return (
        curate(spark, lake)
        if files is None
        else curate_documents(parse_files(files, added_columns), lake, FILES_LAYOUT)
    )
