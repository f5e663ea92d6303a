"""Denormalised reporting table, refreshed incrementally for the warehouse dates that change.

Each date is stored in a partition keyed by its source loads. Partitions therefore never go stale or need
replacing, the table needs no commit log of its own, and a rollback reuses the earlier partitions.
"""

import json
from collections.abc import Mapping
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.plans.dashboard.publishing import build_reporting_rows
from viewmill.schemas import CURATED_SCHEMAS, DIM_TABLE, FACT_TABLE
from viewmill.sources.partitioned import MergedTable, empty_df
from viewmill.sources.versions import Version
from viewmill.sources.warehouse import Warehouse

SOURCE = "source"


def _get_source_folders(version: Version) -> dict[str, str]:
    """Map each date present in both tables to its partition name."""

    def get_partition_name(date: str) -> str:
        loads = [
            [layer.load for layer in version.layers[table][date]]
            for table in CURATED_SCHEMAS
        ]
        return f"{date}_{sha256(json.dumps(loads).encode()).hexdigest()[:16]}"

    return {
        date: get_partition_name(date)
        for date in version.layers[DIM_TABLE]
        if date in version.layers[FACT_TABLE]
    }


class ReportingTable:
    """Fact rows joined with same-day media attributes, stored under ``root``. Supports one writer at a time."""

    def __init__(self, warehouse: Warehouse, root: str):
        self.warehouse = warehouse
        template_df = build_reporting_rows(
            *(empty_df(warehouse.spark, schema) for schema in CURATED_SCHEMAS.values())
        )
        self.files = MergedTable(
            warehouse.spark,
            root,
            template_df.withColumn(SOURCE, F.lit("")).schema,
            SOURCE,
        )

    def missing(self, version: Version) -> dict[str, str]:
        """Map the version's unmaterialised dates to their partition names, without reading any data."""
        existing = self.files.folders()
        return {
            date: source
            for date, source in _get_source_folders(version).items()
            if source not in existing
        }

    def joined(self, sources: Mapping[str, str], version: Version) -> DataFrame:
        """Build the rows for the given dates, using one bucketed join per date to avoid a shuffle.

        Only patched dates and dates with a skewed id are shuffled; see ``Warehouse.read``.
        """

        def join_snapshot(date: str) -> DataFrame:
            dim, fact = self.warehouse.read_both([date], version)
            return build_reporting_rows(dim.hint("merge"), fact).withColumn(
                SOURCE, F.lit(sources[date])
            )

        return reduce(DataFrame.union, map(join_snapshot, sources))

    def refresh(
        self, version: Version | None = None, dates_per_job: int = 8
    ) -> list[str]:
        """Write the missing partitions for a version (default: current) and return their dates.

        A partition is visible only once fully written, so the next call resumes an interrupted refresh.
        """
        version = version or self.warehouse.version()
        missing = list(self.missing(version).items())
        for start in range(0, len(missing), dates_per_job):
            writer = self.joined(
                dict(missing[start : start + dates_per_job]), version
            ).write.partitionBy(SOURCE)
            writer.save(
                self.files.root,
                self.files.file_format,
                "overwrite",
                partitionOverwriteMode="dynamic",
            )
        return [date for date, _ in missing]

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table at a version (default: current). Unmaterialised dates are joined at read time."""
        version = version or self.warehouse.version()
        missing = self.missing(version)
        stored_df = self.files.read(
            name
            for date, name in _get_source_folders(version).items()
            if date not in missing
        ).drop(SOURCE)
        return (
            stored_df.union(
                build_reporting_rows(*self.warehouse.read_both(list(missing), version))
            )
            if missing
            else stored_df
        )
