"""Schema definitions as Spark DDL. Every read passes an explicit schema, so none is inferred."""

DIM_TABLE = "dim_media"
FACT_TABLE = "fact_engagement"

# Dates are YYYY-MM-DD strings in every table, so lexicographic order is chronological.
DATE_COLUMN = "execution_date"

# Composite key of a media snapshot row. The id comes first because sorts start by comparing an
# eight-byte key prefix, and date prefixes have very low cardinality.
SNAPSHOT_KEY = ["media_id", DATE_COLUMN]

# The status of an ingest run, or of a date in a curate job.
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# The fields of the host's media and stats objects that the warehouse uses.
MEDIA_INFO_TYPE = """struct<
    id: bigint, hashed_id: string, name: string, description: string, type: string,
    status: string, archived: boolean, duration: double, created: string, updated: string,
    project: struct<id: bigint, name: string, hashed_id: string>>"""
STATS_TYPE = """struct<
    load_count: bigint, play_count: bigint, play_rate: double, hours_watched: double,
    engagement: double, visitors: bigint>"""

ENVELOPE_SCHEMA = (
    f"media_id bigint, name string, media_info {MEDIA_INFO_TYPE}, stats {STATS_TYPE},"
    " ingestion_timestamp string"
)

DIM_MEDIA_SCHEMA = """
    media_id bigint, title string, hashed_id string, description string, created_at string,
    updated_at string, duration_seconds double, media_type string, status string,
    archived boolean, project_id bigint, project_name string, load_timestamp timestamp,
    execution_date string"""
FACT_ENGAGEMENT_SCHEMA = """
    media_id bigint, media_name string, page_loads bigint, plays bigint, play_rate double,
    hours_watched double, engagement_pct double, unique_visitors bigint,
    load_timestamp timestamp, execution_date string"""
# Ordering key stored with each curated row but hidden from readers. A greater value means the
# envelope was written later.
WRITE_ORDER_COLUMN = "written"
WRITE_ORDER_TYPE = "struct<ingestion_timestamp: string, ties: array<bigint>>"

MEASURES = (
    "page_loads",
    "plays",
    "play_rate",
    "hours_watched",
    "engagement_pct",
    "unique_visitors",
)

INGEST_RUNS_SCHEMA = """
    run_id bigint, execution_date string, started_at timestamp, ended_at timestamp,
    token_error string"""
MEDIA_PAGES_SCHEMA = "run_id bigint, page_no int, http_status int, body string"
STATS_REPLIES_SCHEMA = """
    run_id bigint, media_ref string, fetched_at timestamp, http_status int, body string"""
HOST_CATALOGUE_SCHEMA = """
    entry_id bigint, page_no bigint, media string, media_ref string, stats_status int,
    stats_body string"""
RAW_FILES_SCHEMA = "path string, content string"
RAW_ENVELOPES_SCHEMA = f"write_id bigint, execution_date string, {ENVELOPE_SCHEMA}"
RUN_LEDGER_SCHEMA = """
    run_id bigint, execution_date string, start_time string, status string,
    media_processed bigint, records_ingested bigint, errors array<string>, end_time string,
    duration_seconds double"""

CURATED_SCHEMAS = {DIM_TABLE: DIM_MEDIA_SCHEMA, FACT_TABLE: FACT_ENGAGEMENT_SCHEMA}
TABLE_SCHEMAS = {
    "ingest_runs": INGEST_RUNS_SCHEMA,
    "media_pages": MEDIA_PAGES_SCHEMA,
    "stats_replies": STATS_REPLIES_SCHEMA,
    "host_catalogue": HOST_CATALOGUE_SCHEMA,
    "raw_files": RAW_FILES_SCHEMA,
    "raw_envelopes": RAW_ENVELOPES_SCHEMA,
    "run_ledger": RUN_LEDGER_SCHEMA,
    **CURATED_SCHEMAS,
}
