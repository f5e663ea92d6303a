"""Command-line interface with one subcommand per job."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.times import checked_date, utc_now
from viewmill.plans.curate.job import NoRecordsError, curate
from viewmill.plans.curate.widening import widen_dimension
from viewmill.plans.curate.zone import migrate_layout
from viewmill.plans.daily import run_daily
from viewmill.plans.dashboard.refresh import refresh
from viewmill.plans.dashboard.reporting import ReportingTable
from viewmill.plans.history.audit import LoadAuditor
from viewmill.plans.history.erasure import erase_media, unblock_media
from viewmill.plans.history.feed import get_row_changes
from viewmill.plans.history.loads import summarise_version_changes
from viewmill.plans.history.retention import apply_retention
from viewmill.plans.ingest.job import ingest
from viewmill.plans.ingest.repair import (
    from_earlier_writes,
    from_host,
    from_recording,
    repair_stats,
)
from viewmill.plans.ingest.sync import build_sync_report
from viewmill.registry import discover_queries
from viewmill.schemas import CURATED_SCHEMAS, FAILED, HOST_CATALOGUE_SCHEMA
from viewmill.session import build_session
from viewmill.sources.added_columns import AddedColumn
from viewmill.sources.barred import MediaBlocklist
from viewmill.sources.catalog import Catalog, register_curated_views, run_sql
from viewmill.sources.export import build_export_pull
from viewmill.sources.host import Pull, run_live_pull, read_recorded_pull
from viewmill.sources.host_api import HostApi
from viewmill.sources.lake import Lake
from viewmill.sources.raw_zone import (
    FILES_LAYOUT,
    LINES_LAYOUT,
    read_raw_files,
    read_writes,
    stream_lines,
)
from viewmill.sources.scratch import cleanup_scratch
from viewmill.sources.tables import stream_table
from viewmill.sources.warehouse import (
    ALL_SNAPSHOTS,
    LATEST_SNAPSHOT,
    ConflictError,
    Warehouse,
    import_snapshots,
    resolve_snapshot_dates,
)
from viewmill.streaming.curation import EnvelopeCuration, RawZoneCuration
from viewmill.streaming.lookups import ErrorWindows, ListingResponseJoin
from viewmill.streaming.media_state import LatestMediaState, PlayGains
from viewmill.streaming.sessions import LandingSessions
from viewmill.streaming.snapshots import DailyMetrics, TopVideos

log = logging.getLogger(__name__)

STREAM_JOBS = {
    "curation": EnvelopeCuration,
    "daily-metrics": DailyMetrics,
    "top-videos": TopVideos,
    "media-state": LatestMediaState,
    "play-gains": PlayGains,
    "sessions": LandingSessions,
    "listing-matches": ListingResponseJoin,
    "error-windows": ErrorWindows,
}

# Each command returns its result DataFrames by name and a success flag.
CommandResult = tuple[dict[str, DataFrame], bool]
Command = Callable[[SparkSession, Namespace], CommandResult]


def _configure_host_api(args: Namespace) -> tuple[HostApi, Callable[[], str]]:
    api = HostApi(
        args.host, concurrency=args.concurrency, requests_per_second=args.rate
    )
    return api, lambda: Path(args.token_file).read_text(encoding="utf-8")


def _read_catalogue_export(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(HOST_CATALOGUE_SCHEMA).parquet(args.export)


def _pull_from_host(spark: SparkSession, args: Namespace) -> Pull:
    if args.recording:
        return read_recorded_pull(spark, args.recording, args.date)
    if args.export:
        return build_export_pull(_read_catalogue_export(spark, args), args.date)
    return run_live_pull(spark, *_configure_host_api(args), args.date, args.lake.pulls)


def _has_no_failures(status_df: DataFrame) -> bool:
    return status_df.filter(F.col("status") == FAILED).isEmpty()


def _run_ingest(spark: SparkSession, args: Namespace) -> CommandResult:
    runs = ingest(
        _pull_from_host(spark, args),
        args.lake.raw,
        args.lake.ledger,
        MediaBlocklist(spark, args.lake.barred),
    )
    return {"runs": runs}, _has_no_failures(runs)


def _run_repair(spark: SparkSession, args: Namespace) -> CommandResult:
    date = args.date or f"{utc_now():%Y-%m-%d}"
    sources = {}
    if args.host:
        sources["host"] = from_host(*_configure_host_api(args), date)
    if args.recording:
        sources["recording"] = from_recording(
            read_recorded_pull(spark, args.recording, date)
        )
    sources["earlier_write"] = from_earlier_writes(args.lake.raw)
    return {"repairs": repair_stats(spark, args.lake.raw, sources, [date])}, True


def _run_sync(spark: SparkSession, args: Namespace) -> CommandResult:
    return {
        "sync": build_sync_report(
            _read_catalogue_export(spark, args), read_writes(spark, args.lake.raw)
        )
    }, True


def _run_curate(spark: SparkSession, args: Namespace) -> CommandResult:
    if args.new_files:
        job = RawZoneCuration(spark, args.lake)
        job.run(stream_lines(spark, args.lake.raw))
        return {}, not job.failed_dates
    report = curate(spark, args.lake, args.date, args.layout, gate=args.audit)
    return {"counts": report}, _has_no_failures(report)


def _run_daily(spark: SparkSession, args: Namespace) -> CommandResult:
    catalog = Catalog(spark, args.database) if args.database else None
    result = run_daily(
        _pull_from_host(spark, args), args.lake, catalog, gate=args.audit
    )
    return result._asdict(), _has_no_failures(result.runs) and _has_no_failures(
        result.counts
    )


def _run_migrate(spark: SparkSession, args: Namespace) -> CommandResult:
    lake = args.lake
    blocklist = MediaBlocklist(spark, args.lake.barred)
    if args.curated:
        import_snapshots(spark, args.curated, lake.warehouse, blocklist)
        return {}, True
    skipped_df = migrate_layout(
        read_raw_files(spark, args.raw),
        lake.raw,
        f"{lake.quarantine}/migration",
        barred=blocklist,
    )
    return {"left_out": skipped_df}, True


def _run_publish(spark: SparkSession, args: Namespace) -> CommandResult:
    Catalog(spark, args.database).register(args.lake.warehouse, args.version)
    return {}, True


def _run_retention(spark: SparkSession, args: Namespace) -> CommandResult:
    return {
        "dates": apply_retention(Catalog(spark, args.database), args.whole_days)
    }, True


def _versions(spark: SparkSession, args: Namespace) -> CommandResult:
    warehouse = Warehouse(spark, args.lake.warehouse)
    if args.unused_since is not None:
        folders = [(folder,) for folder in warehouse.unused_folders(args.unused_since)]
        return {"unused": spark.createDataFrame(folders, "folder string")}, True
    if args.changes is not None:
        return {"changes": summarise_version_changes(warehouse, args.changes)}, True
    return {"versions": warehouse.history().orderBy(F.desc("number"))}, True


def _run_changes(spark: SparkSession, args: Namespace) -> CommandResult:
    warehouse = Warehouse(spark, args.lake.warehouse)
    version_range = args.since, warehouse.version(args.version).number
    versions = (
        spark.range(0, 1, 1, 1)
        .select(*map(F.lit, version_range))
        .toDF("since", "until")
    )
    return {
        **{
            table: get_row_changes(warehouse, table, *version_range)
            for table in CURATED_SCHEMAS
        },
        "versions": versions,
    }, True


def _run_undo(spark: SparkSession, args: Namespace) -> CommandResult:
    log.info(
        "published version %d",
        Warehouse(spark, args.lake.warehouse).undo(args.version).number,
    )
    return {}, True


def _run_compact(spark: SparkSession, args: Namespace) -> CommandResult:
    Warehouse(spark, args.lake.warehouse).compact([args.date] if args.date else None)
    return {}, True


def _load_media_ids(spark: SparkSession, args: Namespace) -> DataFrame | list[int]:
    return (
        spark.read.csv(args.ids_file, "media_id bigint", mode="FAILFAST")
        if args.ids_file
        else args.ids
    )


def _run_erase(spark: SparkSession, args: Namespace) -> CommandResult:
    return {"erased": erase_media(spark, args.lake, _load_media_ids(spark, args))}, True


def _run_readmit(spark: SparkSession, args: Namespace) -> CommandResult:
    return {
        "barred": unblock_media(spark, args.lake, _load_media_ids(spark, args))
    }, True


def _run_widen(spark: SparkSession, args: Namespace) -> CommandResult:
    raw_files = (
        read_raw_files(spark, args.lake.raw) if args.layout == FILES_LAYOUT else None
    )
    report = widen_dimension(spark, args.lake, args.columns, raw_files)
    return {"counts": report}, _has_no_failures(report)


def _register_snapshot_views(
    spark: SparkSession, args: Namespace, snapshot: str
) -> list[str | None] | None:
    """Register both curated tables as views for the requested version and snapshot, and return the snapshot dates."""
    warehouse = Warehouse(spark, args.lake.warehouse)
    version = warehouse.version(args.version)
    register_curated_views(
        *warehouse.read_both(resolve_snapshot_dates(version, snapshot), version)
    )
    return resolve_snapshot_dates(version, snapshot)


def _run_dashboard(spark: SparkSession, args: Namespace) -> CommandResult:
    [snapshot] = _register_snapshot_views(spark, args, args.date or LATEST_SNAPSHOT)
    return refresh(spark, snapshot=snapshot), True


def _run_reporting(spark: SparkSession, args: Namespace) -> CommandResult:
    table = ReportingTable(Warehouse(spark, args.lake.warehouse), args.lake.reporting)
    version = table.warehouse.version(args.version)
    log.info("joined the dates %s", table.refresh(version))
    return {"reporting": table.read(version)}, True


def _run_sql(spark: SparkSession, args: Namespace) -> CommandResult:
    if args.database:
        Catalog(spark, args.database).register(args.lake.warehouse)
    _register_snapshot_views(spark, args, args.snapshot)
    return {"result": run_sql(spark, args.text, args.values)}, True


def _run_query(spark: SparkSession, args: Namespace) -> CommandResult:
    return {args.name: discover_queries()[args.name](spark, args.data)}, True


def _run_stream(spark: SparkSession, args: Namespace) -> CommandResult:
    job = STREAM_JOBS[args.job](spark, args.state)
    streams = (
        stream_table(spark, args.data, name, args.files_per_batch)
        for name in job.inputs
    )
    job.start(*streams, interval=args.every).awaitTermination()
    return {args.job: job.result()}, True


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="viewmill", description="Video engagement analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the queries and say what each returns")

    def add_command(
        name: str,
        handler: Command,
        help_text: str,
        lake: bool = True,
        date: bool = False,
        version: bool = False,
    ) -> ArgumentParser:
        sub = subparsers.add_parser(name, help=help_text, description=help_text)
        sub.set_defaults(run=handler)
        sub.add_argument(
            "--output",
            help="write the results as Parquet under this new folder, instead of showing them",
        )
        if lake:
            sub.add_argument(
                "--lake",
                type=Lake,
                required=True,
                help="root of the raw zone, ledger and warehouse",
            )
        if date:
            sub.add_argument(
                "--date", type=checked_date, help="execution date, YYYY-MM-DD"
            )
        if version:
            sub.add_argument(
                "--version",
                type=int,
                help="an earlier version of the warehouse, by its number",
            )
        return sub

    ingest_parsers = [
        add_command(
            "ingest",
            _run_ingest,
            "land the host's media and stats in the raw zone",
            date=True,
        ),
        add_command(
            "daily", _run_daily, "ingest, curate and report in one go", date=True
        ),
    ]
    repair_parser = add_command(
        "repair",
        _run_repair,
        "find stats for the media of one date that landed without any",
        date=True,
    )
    for sub in (*ingest_parsers, repair_parser):
        source_group = sub.add_mutually_exclusive_group(
            required=sub is not repair_parser
        )
        source_group.add_argument("--host", help="base URL of the video host's API")
        source_group.add_argument(
            "--recording", help="data folder with recorded runs, pages and replies"
        )
        if sub is not repair_parser:
            source_group.add_argument(
                "--export", help="bulk export of the host's catalogue, as Parquet"
            )
        sub.add_argument("--token-file", help="file that holds the host's access token")
        sub.add_argument(
            "--concurrency", type=int, default=8, help="requests under way at once"
        )
        sub.add_argument(
            "--rate",
            type=float,
            default=HostApi.requests_per_second,
            help="most requests a second",
        )
    ingest_parsers[1].add_argument(
        "--database", help="also publish the new dates in this catalog database"
    )

    sub = add_command(
        "sync", _run_sync, "report how the raw zone differs from the host's catalogue"
    )
    sub.add_argument(
        "--export",
        required=True,
        help="bulk export of the host's catalogue, as Parquet",
    )
    sub = add_command(
        "curate",
        _run_curate,
        "turn the raw zone into the two curated tables",
        date=True,
    )
    sub.add_argument(
        "--layout", choices=(LINES_LAYOUT, FILES_LAYOUT), default=LINES_LAYOUT
    )
    mode_group = sub.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--new-files",
        action="store_true",
        help="curate the lines that have landed since the last time",
    )
    for parser_or_group in (mode_group, ingest_parsers[1]):
        parser_or_group.add_argument(
            "--audit",
            action="store_const",
            const=LoadAuditor(),
            help="hold back dates that look wrong",
        )
    sub = add_command(
        "migrate", _run_migrate, "copy data of the older layouts into the lake"
    )
    source_group = sub.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--raw", help="root of a raw zone with one file per media"
    )
    source_group.add_argument(
        "--curated", help="root of a warehouse with the date folders above the tables"
    )
    sub = add_command(
        "publish",
        _run_publish,
        "register the curated tables in the catalog",
        version=True,
    )
    sub.add_argument("--database", required=True)
    sub = add_command(
        "retention",
        _run_retention,
        "thin the published snapshots out to one a week",
        lake=False,
    )
    sub.add_argument("--database", required=True)
    sub.add_argument(
        "--whole-days",
        type=int,
        default=30,
        help="recent days that keep every snapshot",
    )
    sub = add_command("versions", _versions, "list the warehouse's versions")
    report_group = sub.add_mutually_exclusive_group()
    report_group.add_argument(
        "--changes",
        type=int,
        metavar="VERSION",
        help="what this version did to each of its dates",
    )
    report_group.add_argument(
        "--unused-since",
        type=int,
        metavar="VERSION",
        help="the folders that only earlier ones read",
    )
    sub = add_command(
        "changes",
        _run_changes,
        "the rows to add to and remove from a copy of both tables",
        version=True,
    )
    sub.add_argument(
        "--since",
        type=int,
        required=True,
        metavar="VERSION",
        help="the version that the copy has",
    )
    sub = add_command(
        "undo",
        _run_undo,
        "give the dates that one version changed their earlier rows back",
    )
    sub.add_argument("version", type=int)
    add_command(
        "compact",
        _run_compact,
        "fold the patches of streamed dates into one layer",
        date=True,
    )
    erase_parser = add_command(
        "erase",
        _run_erase,
        "take media out of the raw zone and of every version of both tables, for good",
    )
    for sub in (
        erase_parser,
        add_command(
            "readmit", _run_readmit, "let later ingests land media that were erased"
        ),
    ):
        source_group = sub.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--ids", type=int, nargs="+")
        source_group.add_argument(
            "--ids-file", help="text file with one media id per line"
        )
    sub = add_command(
        "widen",
        _run_widen,
        "add columns to the dimension, and fill them from the raw zone",
    )
    sub.add_argument(
        "columns", type=AddedColumn.parse, nargs="+", metavar="NAME:FIELD:TYPE"
    )
    sub.add_argument(
        "--layout", choices=(LINES_LAYOUT, FILES_LAYOUT), default=LINES_LAYOUT
    )
    add_command(
        "dashboard",
        _run_dashboard,
        "compute every dashboard panel from one snapshot",
        date=True,
        version=True,
    )
    add_command(
        "reporting",
        _run_reporting,
        "join the changed dates into the analysts' wide table",
        version=True,
    )
    sub = add_command(
        "sql", _run_sql, "run SQL over dim_media and fact_engagement", version=True
    )
    sub.add_argument("text")
    sub.add_argument(
        "--values",
        type=json.loads,
        default={},
        help="JSON object of values for the :name markers",
    )
    sub.add_argument(
        "--snapshot",
        default=LATEST_SNAPSHOT,
        help=f"'{LATEST_SNAPSHOT}', '{ALL_SNAPSHOTS}' or a date",
    )
    sub.add_argument(
        "--database",
        help="first publish all dates, as DATABASE.dim_media and DATABASE.fact_engagement",
    )
    sub = add_command("query", _run_query, "run one of the queries", lake=False)
    sub.add_argument("name", choices=discover_queries(), metavar="name")
    sub.add_argument("--data", required=True, help="data folder, or the root of a lake")
    sub = add_command(
        "stream", _run_stream, "run or resume a streaming job", lake=False
    )
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument("--data", required=True, help="data folder, or the root of a lake")
    sub.add_argument(
        "--state", required=True, help="folder for the job's tables and checkpoint"
    )
    sub.add_argument(
        "--every",
        help="keep running, and look for files at this interval, such as '5 minutes'",
    )
    sub.add_argument("--files-per-batch", type=int)
    return parser


def _output_results(results: dict[str, DataFrame], output_dir: str | None) -> None:
    for name, result in results.items():
        if output_dir:
            result.write.parquet(f"{output_dir}/{name}")
        else:
            print(name)
            result.show(100, truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 if any run or date failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "host", None) and not args.token_file:
        parser.error("--host needs --token-file")
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("viewmill").setLevel(logging.INFO)
    spark = build_session(f"viewmill {args.command}")
    try:
        results, succeeded = args.run(spark, args)
        _output_results(results, args.output)
    except (NoRecordsError, ConflictError, PermissionError) as error:
        log.error("%s", error)
        succeeded = False
    finally:
        cleanup_scratch(spark)
    return 0 if succeeded else 1
