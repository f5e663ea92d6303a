"""The raw zone: JSON envelopes under ``root/execution_date=<date>/``, in one of two layouts.

``lines``
    Many envelopes per file, one per line. The ingest only adds files; a later write of the same
    date and media replaces the earlier one when the zone is read. Only an erasure rewrites a date.
    Files are plain or gzipped, and both kinds are read alike.
``files``
    One indented envelope per file, at ``execution_date=<date>/media_id=<id>/data.json``. This
    older layout is read and migrated, but never written.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewmill.functions.paths import extract_document_date
from viewmill.functions.payloads import STRICT_JSON_OPTIONS, decode, is_json_object
from viewmill.operators.envelopes import last_write
from viewmill.operators.evaluation import with_pushdown_barrier
from viewmill.schemas import (
    DATE_COLUMN,
    ENVELOPE_SCHEMA,
    MEDIA_INFO_TYPE,
    RAW_FILES_SCHEMA,
)
from viewmill.sources.added_columns import AddedColumn, build_envelope_schema
from viewmill.sources.files import (
    NO_FILE_AGE_LIMIT_OPTIONS,
    StoragePath,
    list_input_files,
)
from viewmill.sources.partitioned import MergedTable, PartitionedTable

LINES_LAYOUT = "lines"
FILES_LAYOUT = "files"

# Break timestamp ties in favour of the later run. Migrated lines have no run ID, so fall back to
# a content hash to keep deduplication deterministic.
LINE_TIEBREAKERS = ("run_id", "content_hash")
FILE_TIEBREAKERS = ("path",)

_LINE_SCHEMA = f"{ENVELOPE_SCHEMA}, run_id bigint, execution_date string"
_TEXT_LINE_SCHEMA = "line string, execution_date string"
_WRITE_FIELDS = (
    DATE_COLUMN,
    "media_id",
    "name",
    "media_info",
    "stats",
    "ingestion_timestamp",
)
_CORRUPT_RECORD_COLUMN = "unparsed"
# Missing files are safe to ignore: if an erasure replaces an unread file, its remaining lines arrive in a new one.
_STREAM_OPTIONS = {**NO_FILE_AGE_LIMIT_OPTIONS, "ignoreMissingFiles": "true"}


def raw_lines_table(
    spark: SparkSession, root: str, gzipped: bool = False
) -> MergedTable:
    """Return the lines layout as a text table of ``line`` and ``execution_date``; ``gzipped`` compresses writes."""
    return MergedTable(
        spark,
        root,
        _TEXT_LINE_SCHEMA,
        file_format="text",
        compression="gzip" if gzipped else None,
    )


def has_gzipped_lines(spark: SparkSession, root: str) -> bool:
    """Return whether any file in the lines layout is gzipped."""
    return StoragePath(spark, root).holds(f"{DATE_COLUMN}=*/*.gz")


def raw_write(
    lines: DataFrame, root: str, dates: list[str] | None = None, gzipped: bool = False
) -> None:
    """Append single-line JSON envelopes to their date partitions, optionally ``gzipped``. Safe to retry."""
    raw_lines_table(lines.sparkSession, root, gzipped).append(lines, dates)


def parse_lines(
    lines: DataFrame, added: Sequence[AddedColumn] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each non-blank line using the declared schema plus the fields of the ``added`` columns.

    Lines that are not JSON objects are flagged as ``rejected``, with their raw text in ``content``.
    Columns listed in ``keep`` are passed through.
    """
    schema = f"{_CORRUPT_RECORD_COLUMN} string, {build_envelope_schema(added)}, run_id bigint"
    fields = F.from_json(
        "line",
        schema,
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN, **STRICT_JSON_OPTIONS},
    )
    parsed_df = with_pushdown_barrier(
        lines.filter(F.col("line").rlike(r"\S")), "fields", fields
    )
    parsed_df = parsed_df.select("fields.*", DATE_COLUMN, *keep)
    # The parser also flags well-formed objects as corrupt when a field has the wrong type.
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    is_rejected = F.when(corrupt_record.isNull(), False).otherwise(
        ~is_json_object(corrupt_record)
    )
    declared_fields = (
        F.col("media_info")[name] for name in StructType.fromDDL(MEDIA_INFO_TYPE).names
    )
    return parsed_df.withColumns(
        {
            "path": F.lit(None).cast("string"),
            "rejected": is_rejected,
            "content": F.when(is_rejected, corrupt_record),
            "content_hash": F.xxhash64("name", *declared_fields, "stats"),
        }
    ).drop(_CORRUPT_RECORD_COLUMN)


def scan_lines(
    spark: SparkSession,
    root: str,
    dates: list[str] | None = None,
    added: Sequence[AddedColumn] = (),
) -> DataFrame:
    """Read and parse the lines layout without deduplicating; see ``parse_lines``."""
    return parse_lines(raw_lines_table(spark, root).read(dates), added)


def read_latest_envelopes(
    spark: SparkSession, root: str, dates: list[str] | None = None
) -> DataFrame:
    """Return the latest envelope for each date and media."""
    envelopes_df = scan_lines(spark, root, dates).filter(~F.col("rejected"))
    return last_write(envelopes_df, LINE_TIEBREAKERS).select("run_id", *_WRITE_FIELDS)


def _as_writes(lines: DataFrame) -> DataFrame:
    """Select timestamped writes, using the run ID as ``write_id`` since a run writes each media only once."""
    timestamped_df = lines.filter(F.col("ingestion_timestamp").isNotNull())
    return timestamped_df.select(
        F.coalesce("run_id", F.lit(0)).alias("write_id"), *_WRITE_FIELDS
    )


def read_writes(spark: SparkSession, root: str) -> DataFrame:
    """Read all timestamped writes in the lines layout, with the ``raw_envelopes`` table schema."""
    return _as_writes(scan_lines(spark, root))


def stream_writes(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Stream timestamped writes as files arrive; the streaming equivalent of ``read_writes``."""
    return _as_writes(
        spark.readStream.schema(_LINE_SCHEMA)
        .options(**STRICT_JSON_OPTIONS, **_STREAM_OPTIONS, **options)
        .json(root)
    )


def stream_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stream the lines layout as plain text, with ``line`` and ``execution_date`` columns."""
    return (
        spark.readStream.schema(_TEXT_LINE_SCHEMA)
        .options(**_STREAM_OPTIONS)
        .format("text")
        .load(root)
    )


def _relative_path(url: str) -> Column:
    """Extract a file's URL-decoded path, starting at its date partition directory."""
    path = F.regexp_extract(url, r"/(execution_date=(?!.*/execution_date=).*)\z", 1)
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))).alias("path")


def read_raw_files(
    spark: SparkSession, root: str, dates: list[str] | None = None
) -> DataFrame:
    """Read the files layout as rows of ``path`` (relative to the root) and ``content``.

    Spark returns no row for a zero-byte file, which is what an early write failure leaves behind. These
    files are found by anti-joining the scan's file listing with its rows, and returned with empty content.
    Names starting with '_' or '.' are not listed.
    """
    table = PartitionedTable(spark, root, RAW_FILES_SCHEMA)
    partition_dirs = [
        path for date, path in table.folders().items() if dates is None or date in dates
    ]
    if not partition_dirs:
        return table.read([])
    files_df = spark.read.load(partition_dirs, "binaryFile", recursiveFileLookup=True)
    content_df = files_df.select(
        _relative_path("_metadata.file_path"), F.col("content").cast("string")
    )
    # The binaryFile source does not open files when only their paths are selected.
    empty_files_df = (
        list_input_files(files_df)
        .select(_relative_path("url"))
        .join(content_df.select("path"), "path", "left_anti")
    )
    return content_df.union(empty_files_df.withColumn("content", F.lit("")))


def filter_data_files(files_df: DataFrame) -> DataFrame:
    """Keep ``data.json`` files and add their ``execution_date``, excluding markers and backups."""
    return files_df.withColumn(
        DATE_COLUMN, extract_document_date(F.col("path"))
    ).filter(F.col(DATE_COLUMN).isNotNull())


def parse_files(files_df: DataFrame, added: Sequence[AddedColumn] = ()) -> DataFrame:
    """Parse each ``data.json`` file using the declared schema plus the fields of the ``added`` columns.

    Files that are not a single JSON object are flagged as ``rejected``, with their raw text in ``content``.
    """
    flagged_df = filter_data_files(files_df).withColumn(
        "rejected", ~is_json_object(F.col("content"))
    )
    is_rejected = F.col("rejected")
    content = F.col("content")
    return flagged_df.select(
        DATE_COLUMN,
        "path",
        "rejected",
        F.when(is_rejected, content).alias("content"),
        decode(F.when(~is_rejected, content), build_envelope_schema(added)).alias(
            "envelope"
        ),
    ).select(DATE_COLUMN, "path", "rejected", "content", "envelope.*")


def scan_raw_zone(
    spark: SparkSession,
    root: str,
    dates: list[str] | None = None,
    layout: str = LINES_LAYOUT,
    added: Sequence[AddedColumn] = (),
) -> DataFrame:
    """Read the envelope fields, ``rejected`` and ``content`` for the given dates, or all dates by default."""
    if layout == LINES_LAYOUT:
        return scan_lines(spark, root, dates, added)
    if layout == FILES_LAYOUT:
        return parse_files(read_raw_files(spark, root, dates), added)
    raise ValueError(
        f"layout must be {LINES_LAYOUT!r} or {FILES_LAYOUT!r}, not {layout!r}"
    )
