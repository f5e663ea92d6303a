"""Raw zone maintenance: compaction and migration to the JSON Lines layout."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.paths import extract_document_date
from viewmill.functions.payloads import (
    decode,
    element_count,
    is_json_object,
    parse_json_value,
    key_count,
    to_single_line_json,
)
from viewmill.functions.times import utc_now
from viewmill.operators.envelopes import last_write
from viewmill.schemas import DATE_COLUMN, RAW_ENVELOPES_SCHEMA, SNAPSHOT_KEY
from viewmill.sources.barred import BLOCKLIST_DIR, MediaBlocklist
from viewmill.sources.partitioned import (
    PartitionedTable,
    partition_values,
    write_timestamped_output,
)
from viewmill.sources.raw_zone import raw_lines_table
from viewmill.sources.scratch import staged

log = logging.getLogger(__name__)

_INVENTORY_FIELDS = """
    media_id bigint, name string, ingestion_timestamp string,
    media_info struct<thumbnail: struct<url: string>>"""


def compact(envelopes: DataFrame, root: str) -> DataFrame:
    """Write the latest full envelope per date and media, partitioned by date, and read the table back."""
    compacted_table = PartitionedTable(
        envelopes.sparkSession, root, RAW_ENVELOPES_SCHEMA
    )
    compacted_table.replace(last_write(envelopes))
    return compacted_table.read()


def build_compaction_report(envelopes: DataFrame, compacted: DataFrame) -> DataFrame:
    """Report each retained envelope, the write count for its key, and whether earlier stats were lost."""
    plays = F.col("stats.play_count")
    writes = envelopes.select(
        *SNAPSHOT_KEY, "write_id", plays.isNotNull().alias("has_plays")
    ).distinct()
    history = writes.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("writes"), F.bool_or("has_plays").alias("had_plays")
    )
    return compacted.join(
        history, [compacted[key].eqNullSafe(history[key]) for key in SNAPSHOT_KEY]
    ).select(
        compacted[DATE_COLUMN],
        compacted["media_id"],
        "write_id",
        "name",
        "ingestion_timestamp",
        plays.alias("plays"),
        "writes",
        (plays.isNull() & F.col("had_plays")).alias("lost_stats"),
    )


def migrate_layout(
    files: DataFrame,
    root: str,
    report_root: str,
    now: datetime | None = None,
    barred: MediaBlocklist | None = None,
) -> DataFrame:
    """Rewrite pretty-printed JSON files as JSON Lines under ``root`` and return the skipped files with reasons.

    Only line breaks and indentation are removed, so all fields and types are preserved. Only lines missing
    from their date partition are appended, so existing lines are kept and reruns are idempotent.
    Files for media on the ``barred`` blocklist are skipped.
    """
    content = F.col("content")
    skip_reason = F.when(F.col(DATE_COLUMN).isNull(), "not_a_data_file").when(
        ~is_json_object(content), "not_an_object"
    )
    if barred is not None:
        files = barred.marked(
            files.withColumn("media_id", decode(content, "media_id bigint")["media_id"])
        )
        skip_reason = skip_reason.when(F.col(BLOCKLIST_DIR), "barred")
    classified = files.withColumn(
        DATE_COLUMN, extract_document_date(F.col("path"))
    ).withColumn("reason", skip_reason)
    is_valid = F.col("reason").isNull()
    with staged(
        classified.select(
            DATE_COLUMN,
            "path",
            "reason",
            F.when(is_valid, to_single_line_json(content)).alias("line"),
        )
    ) as lines:
        raw_table = raw_lines_table(files.sparkSession, root)
        incoming = lines.filter(is_valid).select("line", DATE_COLUMN)
        overlapping_dates = raw_table.folders().keys() & partition_values(incoming)
        raw_table.append(
            incoming.exceptAll(raw_table.read(overlapping_dates))
            if overlapping_dates
            else incoming
        )
        skipped = write_timestamped_output(
            lines.filter(~is_valid).select("path", "reason"),
            report_root,
            now or utc_now(),
        )
    log.info("the files left out of the migration are listed under %s", report_root)
    return skipped


def build_line_inventory(lines: DataFrame) -> DataFrame:
    """Return each stored line's identifiers and selected undeclared fields that a migration must preserve."""
    line, document = F.col("line"), F.col("document")
    fields = decode(line, _INVENTORY_FIELDS).alias("fields")
    return lines.select(
        DATE_COLUMN, fields, parse_json_value(line).alias("document")
    ).select(
        DATE_COLUMN,
        "fields.media_id",
        "fields.name",
        "fields.ingestion_timestamp",
        key_count(document, "media_info").alias("media_fields"),
        F.col("fields.media_info.thumbnail.url").alias("thumbnail_url"),
        element_count(document, "media_info.tags").alias("tag_count"),
    )
