"""The two curated tables, published together as numbered versions.

A write stages its files in new folders, ``root/<table>/load=<load>/execution_date=<date>/``, invisible to readers.
It then commits both tables atomically by adding one entry to the log in ``root/_versions``. As a result, an
interrupted write is never visible, a running query keeps its files, and earlier versions stay readable.

A date partition is either overwritten or *patched*: a patch adds a layer with only the upserted media, and
readers take each media from the layer that has its latest write (merge-on-read).
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewmill.concurrency import run_concurrently
from viewmill.functions.times import utc_now
from viewmill.schemas import (
    CURATED_SCHEMAS,
    DATE_COLUMN,
    DIM_TABLE,
    FACT_TABLE,
    SNAPSHOT_KEY,
    WRITE_ORDER_COLUMN,
    WRITE_ORDER_TYPE,
)
from viewmill.sources.added_columns import AddedColumn, build_envelope_schema
from viewmill.sources.barred import MediaBlocklist
from viewmill.sources.bucketed import (
    BucketedTable,
    bucket_count,
    is_clustered_by_date,
    read_buckets,
)
from viewmill.sources.files import StoragePath
from viewmill.sources.partitioned import MergedTable, empty_df
from viewmill.sources.versions import (
    LOAD_COLUMN,
    UNVERSIONED_LOAD,
    Layer,
    Version,
    VersionLog,
    date_folder,
    get_load_bucket_count,
    load_folder,
    new_load_id,
)

LATEST_SNAPSHOT = "latest"
ALL_SNAPSHOTS = "all"

# Rank 1 marks the current rows of a patched date. Duplicates within a load tie, so they are kept or dropped together.
PRECEDENCE_RANK_SQL = f"rank() OVER (PARTITION BY media_id, {DATE_COLUMN} ORDER BY {WRITE_ORDER_COLUMN} DESC NULLS LAST, {LOAD_COLUMN} DESC NULLS LAST)"

# Approximate row count for each date in a write.
RowCountsByDate = Mapping[str, int]
# Takes the published version and a load's candidate version; returns the rejected dates, each with a reason.
PublishValidator = Callable[["Warehouse", Version, Version], Mapping[str, str]]


class ConflictError(RuntimeError):
    """Another version has changed the same dates. Nothing has been published."""


def max_row_counts_by_date(*tables: DataFrame) -> dict[str, int]:
    """Return the maximum row count across the tables for each date present in any of them."""
    counts_df = reduce(
        DataFrame.union, (df.groupBy(DATE_COLUMN).count() for df in tables)
    )
    return dict(sorted(counts_df.collect()))


def _deduplicate_layers(rows: DataFrame) -> DataFrame:
    """Keep the rows of the latest write for each date and media across layers."""
    return (
        rows.withColumn("_rank", F.expr(PRECEDENCE_RANK_SQL))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


class Warehouse:
    """The versioned tables under ``root``. Supports concurrent writes to different dates."""

    def __init__(
        self, spark: SparkSession, root: str, rows_per_bucket: int = 1_000_000
    ):
        self.spark = spark
        self.rows_per_bucket = rows_per_bucket
        self._folder = StoragePath(spark, root).qualified()
        self.root = self._folder.location
        self.log = VersionLog(self._folder / "_versions")

    def version(self, number: int | None = None) -> Version:
        """Return the current version, or an earlier one. Version 0 is the data that predates the first commit."""
        latest_number = self.log.newest()
        current = self._stored(latest_number)
        return (
            current
            if number in (None, latest_number)
            else self._stored(number).without(current.emptied)
        )

    def _stored(self, number: int) -> Version:
        if number:
            return self.log.read(number)
        layers = {}
        for table in CURATED_SCHEMAS:
            dates = self.files(table, UNVERSIONED_LOAD).folders()
            expiry_markers = {
                date: self._folder
                / date_folder(table, UNVERSIONED_LOAD, date)
                / "_EXPIRED"
                for date in dates
            }
            layers[table] = {
                date: (Layer(UNVERSIONED_LOAD),)
                for date, marker in expiry_markers.items()
                if not marker.exists()
            }
        return Version(layers=layers)

    def history(self) -> DataFrame:
        """Return one row per version: its ``number``, ``label``, ``committed_at``, and the dates ``changed`` and ``held``."""
        schema = "number int, label string, committed_at string, changed array<string>, held map<string, string>"
        return (
            self.spark.read.json(self.log.files, schema)
            if self.log.newest()
            else empty_df(self.spark, schema)
        )

    def schema(self, table: str, version: Version) -> str:
        """Return a table's DDL schema at a version. Added columns read as null from files that predate them."""
        added_columns = version.added_columns if table == DIM_TABLE else ()
        return ", ".join(
            [
                CURATED_SCHEMAS[table],
                *(f"`{column.name}` {column.type}" for column in added_columns),
            ]
        )

    def files(self, table: str, load: str, version: Version = Version()) -> MergedTable:
        """Return the data that one load wrote to a table, whether or not it was published."""
        root = f"{self.root}/{load_folder(table, load)}"
        num_buckets = get_load_bucket_count(load)
        schema = (
            f"{self.schema(table, version)}, {WRITE_ORDER_COLUMN} {WRITE_ORDER_TYPE}"
        )
        return (
            BucketedTable(self.spark, root, schema, num_buckets)
            if num_buckets
            else MergedTable(self.spark, root, schema)
        )

    def loads(self, table: str) -> list[str]:
        """List every load that has a folder, including interrupted, replaced and reverted loads."""
        names = (self._folder / table).names()
        return [
            UNVERSIONED_LOAD,
            *(
                name.removeprefix(f"{LOAD_COLUMN}=")
                for name in names
                if name.startswith(f"{LOAD_COLUMN}=")
            ),
        ]

    def scan(
        self, table: str, partitions: Iterable[tuple[str, str]], version: Version
    ) -> DataFrame:
        """Read all rows in the given (load, date) partitions, including the ``load`` and ``written`` columns."""
        schema = f"{self.schema(table, version)}, {WRITE_ORDER_COLUMN} {WRITE_ORDER_TYPE}, {LOAD_COLUMN} string"
        paths_by_layout = {}
        for load, date in partitions:
            paths_by_layout.setdefault(load == UNVERSIONED_LOAD, []).append(
                f"{self.root}/{date_folder(table, load, date)}"
            )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table}"
        )
        scans = [reader.parquet(*paths) for paths in paths_by_layout.values()]
        return reduce(DataFrame.unionByName, scans or [empty_df(self.spark, schema)])

    def _resolved(
        self, table: str, layers: Mapping[str, Sequence[Layer]], version: Version
    ) -> DataFrame:
        """Merge each date's layers into its current rows. Only patched dates are shuffled."""
        unpatched = [
            (date_layers[0].load, date)
            for date, date_layers in layers.items()
            if len(date_layers) == 1
        ]
        patched = [
            (layer.load, date)
            for date, date_layers in layers.items()
            if len(date_layers) > 1
            for layer in date_layers
        ]
        df = self.scan(table, unpatched, version)
        return (
            df.unionByName(_deduplicate_layers(self.scan(table, patched, version)))
            if patched
            else df
        )

    def read(
        self,
        table: str,
        dates: Iterable[str | None] | None = None,
        version: Version | None = None,
    ) -> DataFrame:
        """Read one table for the given dates, or all dates. A single date uses a bucketed scan when possible."""
        version = version or self.version()
        all_layers = version.layers[table]
        schema = StructType.fromDDL(self.schema(table, version))
        layers = (
            all_layers
            if dates is None
            else {date: all_layers[date] for date in dates if date in all_layers}
        )
        if len(layers) == 1 and self._evenly_bucketed(
            version, table, date := min(layers)
        ):
            [layer], file_schema = layers[date], StructType(
                [field for field in schema if field.name != DATE_COLUMN]
            )
            folder = f"{self.root}/{date_folder(table, layer.load, date)}"
            # A literal date is optimised out of the join keys, so the remaining keys match the bucket columns.
            df = read_buckets(
                self.spark, folder, file_schema, get_load_bucket_count(layer.load)
            ).withColumn(DATE_COLUMN, F.lit(date))
        else:
            df = self._resolved(table, layers, version)
        return df.select(schema.names)

    def read_media(
        self, table: str, keys_df: DataFrame, dates: Iterable[str], version: Version
    ) -> DataFrame:
        """Read the rows of the given dates that match ``keys_df`` on date and media id (null-safe on the id).

        Rows are filtered before the layers are ranked, so if Spark can broadcast the keys, only matches are shuffled.
        """
        partitions = [
            (layer.load, date)
            for date in set(dates)
            for layer in version.of_date(date)[table]
        ]
        lookup_df = keys_df.select(SNAPSHOT_KEY).toDF("_id", "_date")
        join_condition = F.col("media_id").eqNullSafe(F.col("_id")) & (
            F.col(DATE_COLUMN) == F.col("_date")
        )
        df = _deduplicate_layers(
            self.scan(table, partitions, version).join(
                lookup_df, join_condition, "left_semi"
            )
        )
        return df.select(StructType.fromDDL(self.schema(table, version)).names)

    def _evenly_bucketed(self, version: Version, table: str, date: str) -> bool:
        """Check whether a date has a single bucketed layer that is not skewed by duplicate ids.

        One task reads a whole bucket, so facts with more duplicates than fit in one need a join that can split them.
        """
        layer, *patches = version.layers[table][date]
        duplicate_count = version.rows(table, date) - version.rows(DIM_TABLE, date)
        return (
            not patches
            and get_load_bucket_count(layer.load) > 0
            and duplicate_count <= self.rows_per_bucket
        )

    def read_both(
        self, dates: Sequence[str | None] | None = None, version: Version | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Read the dimension and fact tables at the same version."""
        version = version or self.version()
        return self.read(DIM_TABLE, dates, version), self.read(
            FACT_TABLE, dates, version
        )

    def load(
        self,
        dim_df: DataFrame,
        fact_df: DataFrame,
        sizes: RowCountsByDate | None = None,
        label: str = "load",
        gate: PublishValidator | None = None,
    ) -> Version:
        """Overwrite, in both tables, each date present in either input. Passing ``sizes`` avoids a count.

        ``gate`` validates the staged rows before they are published. The dates that it rejects stay unchanged.
        """
        draft = Draft(self, label).replace(
            {DIM_TABLE: dim_df, FACT_TABLE: fact_df}, sizes
        )
        return (draft.screen(gate) if gate else draft).commit()

    def patch(
        self,
        dim_df: DataFrame,
        fact_df: DataFrame,
        sizes: RowCountsByDate | None = None,
        label: str = "patch",
    ) -> Version:
        """Upsert rows, one per date and media. Existing rows that were ``written`` later take precedence.

        A stored row with a null ``written`` counts as the oldest. Patching is idempotent. Small layers
        are compacted as they accumulate, so both the rewrites per row and the layers per date are
        logarithmic in the date's size.
        """
        draft = Draft(self, label).lay_over(
            {DIM_TABLE: dim_df, FACT_TABLE: fact_df}, sizes
        )
        return draft.fold(draft.dates, whole=False).commit()

    def compact(self, dates: Iterable[str] | None = None) -> Version:
        """Compact each patched date into a single layer, so that reading it no longer needs a shuffle."""
        draft = Draft(self, "compact")
        draft.fold(
            set().union(*draft.base.layers.values()) if dates is None else dates,
            whole=True,
        )
        return draft.commit() if draft.dates else draft.base

    def undo(self, number: int, label: str | None = None) -> Version:
        """Revert the dates that a version changed by committing a new version. No data files are modified.

        Later changes to other dates are preserved. If one of the same dates has changed again,
        ``ConflictError`` is raised; undo that change first.
        """
        draft = Draft(self, label or f"undo {number}")
        target = self.version(number)
        previous = self.version(max(number - 1, 0))
        for date in target.changed:
            if draft.base.of_date(date) not in (
                target.of_date(date),
                previous.of_date(date),
            ):
                raise ConflictError(f"{date} has changed again since version {number}")
            draft.dates[date] = previous.of_date(date)
        return draft.commit()

    def expire(self, dates: Iterable[str]) -> Version:
        """Soft-delete dates from both tables. Their files are retained for earlier versions and for ``undo``."""
        draft = Draft(self, "expire")
        draft.dates.update({date: dict.fromkeys(CURATED_SCHEMAS, ()) for date in dates})
        return draft.commit()

    def add_columns(self, columns: Sequence[AddedColumn]) -> Version:
        """Add columns to the dimension schema without rewriting files. Re-adding an identical column is a no-op."""
        draft = Draft(self, "add columns")
        draft.added_columns = tuple(
            dict.fromkeys([*draft.base.added_columns, *columns])
        )
        build_envelope_schema(draft.added_columns)
        names = [
            *StructType.fromDDL(CURATED_SCHEMAS[DIM_TABLE]).names,
            WRITE_ORDER_COLUMN,
            LOAD_COLUMN,
            *(name for name, *_ in draft.added_columns),
        ]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise ValueError(f"the dimension has other columns named {duplicates}")
        return (
            draft.base
            if draft.added_columns == draft.base.added_columns
            else draft.commit()
        )

    def unused_folders(self, since: int) -> list[str]:
        """List the partition folders that no version from ``since`` onwards references, for external clean-up.

        Folders of in-progress writes are included, so call this only when no writer is active.
        """
        latest_number = self.log.newest()
        referenced = {
            date_folder(table, layer.load, date)
            for number in range(min(since, latest_number), latest_number + 1)
            for table, dates in self._stored(number).layers.items()
            for date, date_layers in dates.items()
            for layer in date_layers
        }
        stored = {
            date_folder(table, load, date)
            for table in CURATED_SCHEMAS
            for load in self.loads(table)
            for date in self.files(table, load).folders()
        }
        return [f"{self.root}/{folder}" for folder in sorted(stored - referenced)]


class Draft:
    """A transaction that stages the next version. Its changes are invisible to readers until ``commit``."""

    def __init__(self, warehouse: Warehouse, label: str):
        self.warehouse = warehouse
        self.label = label
        self.base = warehouse.version()
        self.dates: dict[str, dict[str, tuple[Layer, ...]]] = {}
        self.added_columns = self.base.added_columns
        self.emptied = ()
        self.held = {}

    def _layers(self, table: str, date: str) -> tuple[Layer, ...]:
        return (self.dates.get(date) or self.base.of_date(date))[table]

    def _set(self, table: str, date: str, layers: tuple[Layer, ...]) -> None:
        self.dates.setdefault(date, self.base.of_date(date))[table] = layers

    def _write(
        self, tables: Mapping[str, DataFrame], sizes: RowCountsByDate | None
    ) -> dict[tuple[str, str], tuple[Layer, ...]]:
        """Write the tables concurrently with the same bucket count. Return the new layer, if any, by table and date.

        When ``sizes`` is given, the input is read only once, so it is shuffled without checking its clustering.
        """
        read_once = sizes is not None
        sizes = sizes if read_once else max_row_counts_by_date(*tables.values())
        num_buckets = bucket_count(
            max(sizes.values(), default=0), self.warehouse.rows_per_bucket
        )
        load = new_load_id(self.base.number + 1, num_buckets)
        written_layers = {}

        def write_table(table: str, rows: DataFrame) -> None:
            target = self.warehouse.files(table, load, self.base)
            optional_columns = [
                WRITE_ORDER_COLUMN,
                *(column.name for column in self.base.added_columns),
            ]
            filled_df = rows.withColumns(
                {
                    name: F.lit(None)
                    for name in optional_columns
                    if name not in rows.columns
                }
            )
            typed_df = filled_df.select(
                [F.col(field.name).cast(field.dataType) for field in target.schema]
            )
            if not read_once and is_clustered_by_date(typed_df, sizes, num_buckets):
                target = target.without_shuffle()
            for date, count in target.create(typed_df, list(sizes)).items():
                written_layers[table, date] = (
                    (Layer(load, count, WRITE_ORDER_COLUMN in rows.columns),)
                    if count
                    else ()
                )

        if sizes:
            run_concurrently(
                self.warehouse.spark,
                *(partial(write_table, *item) for item in tables.items()),
            )
        return written_layers

    def replace(
        self, tables: Mapping[str, DataFrame], sizes: RowCountsByDate | None = None
    ) -> "Draft":
        """Stage rows that overwrite their date partitions in the given tables."""
        for (table, date), new_layers in self._write(tables, sizes).items():
            self._set(table, date, new_layers)
        return self

    def lay_over(
        self, tables: Mapping[str, DataFrame], sizes: RowCountsByDate | None = None
    ) -> "Draft":
        """Stage rows as an additional layer on their date partitions."""
        for (table, date), new_layers in self._write(tables, sizes).items():
            self._set(table, date, self._layers(table, date) + new_layers)
        return self

    def fold(self, dates: Iterable[str], whole: bool) -> "Draft":
        """Compact each date's layers: all of them if ``whole``, otherwise until each is over twice the size of the next."""
        to_compact = {table: {} for table in CURATED_SCHEMAS}
        sizes = {}
        for date in list(dates):
            for table in CURATED_SCHEMAS:
                layers = self._layers(table, date)
                num_layers = 0
                num_rows = 0
                while num_layers < len(layers) and (
                    whole
                    or not num_layers
                    or layers[-num_layers - 1].rows <= 2 * num_rows
                ):
                    num_layers, num_rows = (
                        num_layers + 1,
                        num_rows + layers[-num_layers - 1].rows,
                    )
                if num_layers > 1:
                    to_compact[table][date], sizes[date] = layers[-num_layers:], max(
                        num_rows, sizes.get(date, 0)
                    )
        tables = {
            table: self.warehouse._resolved(table, by_date, self.base)
            for table, by_date in to_compact.items()
            if by_date
        }
        for (table, date), new_layers in self._write(tables, sizes).items():
            if old_layers := to_compact[table].get(date):
                compacted = tuple(
                    replace(layer, ordered=all(old.ordered for old in old_layers))
                    for layer in new_layers
                )
                self._set(
                    table,
                    date,
                    self._layers(table, date)[: -len(old_layers)] + compacted,
                )
        return self

    def screen(self, gate: PublishValidator) -> "Draft":
        """Validate the candidate version with ``gate`` and drop the rejected dates from the draft."""
        candidate = replace(
            self.base.with_dates(self.dates), changed=tuple(sorted(self.dates))
        )
        self.held = dict(gate(self.warehouse, self.base, candidate))
        self.dates = {
            date: tables for date, tables in self.dates.items() if date not in self.held
        }
        return self

    def commit(self) -> Version:
        """Publish the draft on top of the latest version. Fails on concurrent changes to its dates or to the schema."""
        while True:
            latest = self.warehouse.version()
            if conflicts := [
                date
                for date in self.dates
                if latest.of_date(date) != self.base.of_date(date)
            ]:
                raise ConflictError(
                    f"{conflicts} changed while {self.label!r} was being written; run it again"
                )
            if latest.added_columns != self.base.added_columns:
                raise ConflictError(
                    f"columns were added while {self.label!r} was being written; run it again"
                )
            version = replace(
                latest.with_dates(self.dates).without(self.emptied),
                number=latest.number + 1,
                label=self.label,
                committed_at=utc_now().isoformat(),
                changed=tuple(sorted(self.dates)),
                added_columns=self.added_columns,
                emptied=tuple(sorted({*latest.emptied, *self.emptied})),
                held=self.held,
            )
            if self.warehouse.log.add(version):
                return version


def write_curated(rows: DataFrame, root: str, table: str) -> Version:
    """Overwrite the date partitions present in ``rows`` in one table. Other dates keep their files."""
    return (
        Draft(Warehouse(rows.sparkSession, root), f"load {table}")
        .replace({table: rows})
        .commit()
    )


def write_snapshots(
    dim_df: DataFrame,
    fact_df: DataFrame,
    root: str,
    sizes: RowCountsByDate | None = None,
    gate: PublishValidator | None = None,
) -> Version:
    """Atomically overwrite the inputs' date partitions in both tables; see ``Warehouse.load``."""
    return Warehouse(dim_df.sparkSession, root).load(dim_df, fact_df, sizes, gate=gate)


def latest_stored_date(spark: SparkSession, root: str) -> str | None:
    """Return the latest date present in both tables, using only the version log."""
    return Warehouse(spark, root).version().latest_date


def resolve_snapshot_dates(version: Version, snapshot: str) -> list[str | None] | None:
    """Resolve 'latest', 'all' or a date to the dates to read from a version. ``None`` means all dates."""
    return (
        None
        if snapshot == ALL_SNAPSHOTS
        else [version.latest_date if snapshot == LATEST_SNAPSHOT else snapshot]
    )


def scan_curated(
    spark: SparkSession, root: str, table: str, snapshot: str = LATEST_SNAPSHOT
) -> DataFrame:
    """Read one table for the 'latest' snapshot, for one date, or for 'all' dates."""
    warehouse = Warehouse(spark, root)
    version = warehouse.version()
    return warehouse.read(table, resolve_snapshot_dates(version, snapshot), version)


def read_warehouse(
    spark: SparkSession, root: str, dates: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the current dimension and fact tables for the given dates, or all dates."""
    return Warehouse(spark, root).read_both(dates)


def import_snapshots(
    spark: SparkSession, source: str, root: str, barred: MediaBlocklist | None = None
) -> Version:
    """Copy in a warehouse of the older layout, ``source/execution_date=<date>/<table>/``, as one version.

    There the date is also a column of the files. A date that has one table only is copied as it is.
    The rows of ``barred`` media are left out.
    """

    def read_legacy_table(table: str) -> DataFrame:
        folders = StoragePath(spark, source).matching(f"{DATE_COLUMN}=*/{table}")
        df = (
            spark.read.schema(CURATED_SCHEMAS[table]).parquet(*folders)
            if folders
            else empty_df(spark, CURATED_SCHEMAS[table])
        )
        return df if barred is None else barred.admitted(df)

    return Warehouse(spark, root).load(
        read_legacy_table(DIM_TABLE), read_legacy_table(FACT_TABLE), label="import"
    )
