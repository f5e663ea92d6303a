"""Expose the curated tables in the Spark catalog for SQL users and dashboards."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewmill.concurrency import run_concurrently
from viewmill.operators.snapshots import filter_snapshot
from viewmill.schemas import (
    CURATED_SCHEMAS,
    DATE_COLUMN,
    DIM_TABLE,
    FACT_TABLE,
    WRITE_ORDER_COLUMN,
    WRITE_ORDER_TYPE,
)
from viewmill.sources.bucketed import sql_text
from viewmill.sources.partitioned import partition_writer
from viewmill.sources.scratch import new_scratch_path
from viewmill.sources.versions import LOAD_COLUMN, Version, date_folder
from viewmill.sources.warehouse import (
    ALL_SNAPSHOTS,
    LATEST_SNAPSHOT,
    PRECEDENCE_RANK_SQL,
    Warehouse,
)


def register_curated_views(dim_df: DataFrame, fact_df: DataFrame) -> None:
    """Register the DataFrames as the ``dim_media`` and ``fact_engagement`` temp views."""
    dim_df.createOrReplaceTempView(DIM_TABLE)
    fact_df.createOrReplaceTempView(FACT_TABLE)


@contextmanager
def named(*dfs: DataFrame) -> Iterator[list[str]]:
    """Yield a unique temp view name for each DataFrame and drop the views on exit. Other views are unaffected."""
    views = {f"viewmill_{uuid4().hex}": df for df in dfs}
    try:
        for name, df in views.items():
            df.createTempView(name)
        yield list(views)
    finally:
        for name, df in views.items():
            df.sparkSession.catalog.dropTempView(name)


def run_sql(
    spark: SparkSession, query: str, args: Mapping[str, object] | None = None
) -> DataFrame:
    """Run SQL over the exposed tables, binding ``:name`` markers to the values in ``args``.

    Values are never interpreted as SQL. An invalid statement raises; an empty result keeps its schema.
    """
    return spark.sql(query, args=dict(args or {}))


def new_scratch_database_name() -> str:
    """Generate a unique scratch database name."""
    return f"viewmill_{uuid4().hex}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _in_predicate(column: str, values: Iterable[str]) -> str:
    literals = ", ".join(map(sql_text, sorted(set(values))))
    return f"{column} IN ({literals})" if literals else "false"


def _build_version_sql(external_table: str, table: str, version: Version) -> str:
    """Build a query that selects a version's rows from ``external_table``, using partition pruning."""

    def build_from_clause(patched: bool) -> str:
        date_layers = version.layers[table].items()
        partitions = [
            (layer.load, date)
            for date, layers in date_layers
            if (len(layers) > 1) == patched
            for layer in layers
        ]
        partition_filter = _in_predicate(
            f"concat({LOAD_COLUMN}, '/', {DATE_COLUMN})", map("/".join, partitions)
        )
        return f"FROM {external_table} WHERE {_in_predicate(LOAD_COLUMN, (load for load, _ in partitions))} AND {partition_filter}"

    ranked_sql = (
        f"SELECT *, {PRECEDENCE_RANK_SQL} AS _rank {build_from_clause(patched=True)}"
    )
    return f"SELECT * {build_from_clause(patched=False)} UNION ALL SELECT * EXCEPT (_rank) FROM ({ranked_sql}) WHERE _rank = 1"


class Catalog:
    """A database containing ``dim_media`` and ``fact_engagement``, partitioned by date."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database
        self._backstage = _quote_identifier(f"{database}_files")
        self._switch = f"{self._backstage}.published"
        self._holds_own_copies = False

    @classmethod
    def of_copies(cls, dim_df: DataFrame, fact_df: DataFrame) -> "Catalog":
        """Create a scratch database with managed copies of both tables that are safe to modify or delete from."""
        catalog = cls(dim_df.sparkSession, new_scratch_database_name())
        catalog._holds_own_copies = True
        catalog._create_database(
            _quote_identifier(catalog.database),
            new_scratch_path(catalog.spark, "copies"),
        )
        run_concurrently(
            catalog.spark,
            partial(
                partition_writer(dim_df).saveAsTable, catalog.name(DIM_TABLE), "parquet"
            ),
            partial(
                partition_writer(fact_df).saveAsTable,
                catalog.name(FACT_TABLE),
                "parquet",
            ),
        )
        return catalog

    def register(self, root: str, version_number: int | None = None) -> None:
        """Publish a version of the warehouse at ``root``, defaulting to the current one.

        Both public views select from a single view in the ``<name>_files`` database, so one ALTER VIEW
        switches them atomically. The underlying tables are external, so catalog operations never
        delete their files. Registering the same version is idempotent.
        """
        warehouse = Warehouse(self.spark, root)
        version = warehouse.version(version_number)
        current_version = warehouse.version()
        # Dropping a database deletes its directory, so it must not be located at the warehouse root.
        self._create_database(
            _quote_identifier(self.database), f"{warehouse.root}/_database"
        )
        self._create_database(self._backstage, f"{warehouse.root}/_database_files")
        schemas = {
            table: StructType.fromDDL(warehouse.schema(table, current_version))
            for table in CURATED_SCHEMAS
        }
        run_concurrently(
            self.spark,
            *(
                partial(self._list_files, warehouse, version, *item)
                for item in schemas.items()
            ),
        )

        columns = [
            (table, name) for table, schema in schemas.items() for name in schema.names
        ]

        def build_select_clause(source: str) -> str:
            select_exprs = (
                f"{_quote_identifier(name) if table == source else 'NULL'} AS `{table}__{name}`"
                for table, name in columns
            )
            metadata_sql = f"{sql_text(source)} AS source, {sql_text(warehouse.root)} AS root, {version.number} AS version"
            return f"SELECT {metadata_sql}, {', '.join(select_exprs)}"

        queries = {
            table: _build_version_sql(f"{self._backstage}.{table}", table, version)
            for table in CURATED_SCHEMAS
        }
        union_branches = [
            build_select_clause("version"),
            *(
                f"{build_select_clause(table)} FROM ({queries[table]})"
                for table in CURATED_SCHEMAS
            ),
        ]
        ddl_command = (
            "ALTER" if self.spark.catalog.tableExists(self._switch) else "CREATE"
        )
        self.spark.sql(
            f"{ddl_command} VIEW {self._switch} AS {' UNION ALL '.join(union_branches)}"
        )
        for table, schema in schemas.items():
            self._name(table, schema.names)

    def _list_files(
        self, warehouse: Warehouse, version: Version, table: str, schema: StructType
    ) -> None:
        external_table = f"{self._backstage}.{table}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({schema.toDDL()}, {WRITE_ORDER_COLUMN} {WRITE_ORDER_TYPE}, {LOAD_COLUMN} string)"
            f" USING parquet PARTITIONED BY ({LOAD_COLUMN}, {DATE_COLUMN}) LOCATION {sql_text(f'{warehouse.root}/{table}')}"
        )
        existing_columns = self.spark.table(external_table).columns
        if new_fields := [
            field for field in schema if field.name not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {external_table} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        partition_specs = [
            f"PARTITION ({LOAD_COLUMN} = {sql_text(layer.load)}, {DATE_COLUMN} = {sql_text(date)})"
            f" LOCATION {sql_text(f'{warehouse.root}/{date_folder(table, layer.load, date)}')}"
            for date, layers in version.layers[table].items()
            for layer in layers
        ]
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        self.spark.catalog.refreshTable(external_table)

    def _name(self, table: str, columns: list[str]) -> None:
        """Create or update a table's public view. An external table of the same name is dropped; its files are kept."""
        view_name = self.name(table)
        table_type = (
            self.spark.catalog.tableExists(view_name)
            and self.spark.catalog.getTable(view_name).tableType
        )
        if table_type == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {view_name}")
        select_list = ", ".join(
            f"`{table}__{column}` AS {_quote_identifier(column)}" for column in columns
        )
        query = (
            f"SELECT {select_list} FROM {self._switch} WHERE source = {sql_text(table)}"
        )
        self.spark.sql(
            f"{'ALTER' if table_type == 'VIEW' else 'CREATE'} VIEW {view_name} AS {query}"
        )

    def _published(self) -> tuple[Warehouse, Version] | None:
        if not self.spark.catalog.tableExists(self._switch):
            return None
        root, version_number = self.spark.sql(
            f"SELECT root, version FROM {self._switch} WHERE source = 'version'"
        ).first()
        warehouse = Warehouse(self.spark, root)
        return warehouse, warehouse.version(version_number)

    def name(self, table: str) -> str:
        """Return the table's qualified name."""
        return f"{_quote_identifier(self.database)}.{table}"

    def dates(self, table: str) -> set[str]:
        """Return the table's dates from the published version or partition metadata, without scanning data."""
        if published := self._published():
            return set(published[1].layers[table])
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return {
            partition.removeprefix(f"{DATE_COLUMN}=") for (partition,) in partitions
        }

    def latest_date(self) -> str | None:
        """Return the latest date present in both tables, ignoring dates loaded into only one."""
        return max(self.dates(DIM_TABLE) & self.dates(FACT_TABLE), default=None)

    def scan(self, table: str, snapshot: str | None = LATEST_SNAPSHOT) -> DataFrame:
        """Read a table for the 'latest' snapshot, a specific date, or 'all' dates."""
        df = self.spark.table(self.name(table))
        if snapshot == ALL_SNAPSHOTS:
            return df
        return filter_snapshot(
            df, self.latest_date() if snapshot == LATEST_SNAPSHOT else snapshot
        )

    def drop(self, dates: list[str]) -> None:
        """Drop date partitions from both tables, ignoring any that do not exist.

        For a published warehouse, this creates a version without those dates, which affects all its readers.
        Dropping a managed table's partitions also deletes their files, so it is allowed only for scratch copies.
        """
        published = self._published()
        if not published and not self._holds_own_copies:
            raise ValueError(
                f"{self.database} publishes no warehouse, and managed tables would lose their files"
            )
        if dates and published:
            published[0].expire(dates)
            self.register(published[0].root)
        elif dates:
            partition_specs = ", ".join(
                f"PARTITION ({DATE_COLUMN} = {sql_text(date)})" for date in dates
            )
            for table in CURATED_SCHEMAS:
                self.spark.sql(
                    f"ALTER TABLE {self.name(table)} DROP IF EXISTS {partition_specs}"
                )

    def _create_database(self, database: str, location: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_text(location)}"
        )
