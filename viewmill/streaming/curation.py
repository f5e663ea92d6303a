"""Incremental curation as envelopes land, at a cost proportional to the batch size.

Each stored row records its write order, so a batch need not read existing data: its latest writes are
applied to their dates as a patch, atomically across both tables. Other dates are unaffected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.plans.curate.job import (
    curate_documents,
    patch_documents,
    patch_writes,
    read_raw_documents,
)
from viewmill.plans.curate.tables import facts_with_dimension
from viewmill.schemas import DATE_COLUMN, FAILED
from viewmill.sources.lake import Lake
from viewmill.sources.partitioned import partition_values
from viewmill.sources.raw_zone import LINES_LAYOUT, parse_lines, stream_lines
from viewmill.sources.warehouse import Warehouse, read_warehouse
from viewmill.streaming.base import StreamJob


class EnvelopeCuration(StreamJob):
    """Keeps both curated tables up to date from any stream of envelopes."""

    def __init__(self, spark: SparkSession, root: str, warehouse: str | None = None):
        super().__init__(spark, root)
        self.warehouse = warehouse or Lake(root).warehouse

    def prepare(self, envelopes_df: DataFrame) -> DataFrame:
        return envelopes_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        patch_writes(batch_df, self.warehouse)

    def result(self) -> DataFrame:
        return facts_with_dimension(*read_warehouse(self.spark, self.warehouse))


class RawZoneCuration(StreamJob):
    """Streams a lake's raw zone and curates each date that gets new lines, with the same result as the curate job.

    A date that was already loaded from the raw zone's lines is patched. One that is new, has expired or
    came from another source is built in full from the raw zone once. ``failed_dates`` holds the dates
    that this job could not curate since it was started.
    """

    def __init__(self, spark: SparkSession, lake: Lake):
        super().__init__(spark, f"{lake.root}/streams/curation")
        self.lake = lake
        self.failed_dates: set[str] = set()

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        return lines_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dates = partition_values(batch_df)
        version = Warehouse(self.spark, self.lake.warehouse).version()
        self.failed_dates.difference_update(dates)
        if patch_dates := [date for date in dates if version.is_ordered(date)]:
            patch_documents(
                parse_lines(
                    batch_df.filter(F.col(DATE_COLUMN).isin(patch_dates)),
                    version.added_columns,
                ),
                self.lake,
            )
        if rebuild_dates := [date for date in dates if date not in patch_dates]:
            report_df = curate_documents(
                read_raw_documents(self.spark, self.lake, rebuild_dates),
                self.lake,
                LINES_LAYOUT,
            )
            self.failed_dates.update(
                row[DATE_COLUMN]
                for row in report_df.collect()
                if row["status"] == FAILED
            )

    def result(self) -> DataFrame:
        return facts_with_dimension(*read_warehouse(self.spark, self.lake.warehouse))


def curate_incremental(spark: SparkSession, lake: Lake) -> DataFrame:
    """Curate the lines that have landed since the last call and return the warehouse's rows."""
    return RawZoneCuration(spark, lake).run(stream_lines(spark, lake.raw))
