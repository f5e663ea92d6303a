"""Helpers for building small test tables from rows that specify only the relevant columns."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewmill.schemas import DIM_TABLE, FACT_TABLE, TABLE_SCHEMAS

NOON = datetime(2025, 10, 1, 12, tzinfo=UTC)


def day(number: int) -> str:
    """Return the ISO date ``number`` days after Monday, 2025-09-01."""
    return (datetime(2025, 9, 1) + timedelta(number)).date().isoformat()


def create_arrow_table(name_or_ddl: str, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(name_or_ddl, name_or_ddl))
    )
    return pa.Table.from_pylist(rows, schema)


def create_df(spark: SparkSession, name_or_ddl: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name_or_ddl, rows))


def create_curated_dfs(
    spark: SparkSession, dims: list[dict], facts: list[dict]
) -> tuple[DataFrame, DataFrame]:
    return create_df(spark, DIM_TABLE, dims), create_df(spark, FACT_TABLE, facts)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def make_snapshot_row(date: int, media_id: int | None, **columns: object) -> dict:
    """Build a row for the curated dimension or fact table."""
    return {
        "execution_date": day(date),
        "media_id": media_id,
        "load_timestamp": NOON,
        **columns,
    }


def envelope(
    write_id: int,
    date: int,
    media_id: int | None,
    plays: int | None,
    at: str = "02:00:00",
    **media_info,
) -> dict:
    """Build a raw record ingested on its execution date."""
    return {
        "write_id": write_id,
        "execution_date": day(date),
        "media_id": media_id,
        "name": f"write {write_id}",
        "media_info": media_info or None,
        "stats": None if plays is None else {"play_count": plays},
        "ingestion_timestamp": f"{day(date)}T{at}",
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_file_mtimes(root: str | Path) -> dict[str, int]:
    """Map each data file under ``root`` to its modification time, so tests can check it was not rewritten."""
    return {str(path): path.stat().st_mtime_ns for path in Path(root).rglob("part-*")}
