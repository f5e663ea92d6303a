"""Write-audit-publish checks that prevent invalid dates from reaching readers.

Each date is validated against the published data. Plays are cumulative, so a media item's count must lie
between its counts on the previous and next published dates. This detects stale exports, and backfills
that record the host's current totals under a past date.
"""

import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.operators.readings import get_readings
from viewmill.operators.snapshots import drop_null_media_ids
from viewmill.schemas import DATE_COLUMN, DIM_TABLE, FACT_TABLE, SNAPSHOT_KEY
from viewmill.sources.scratch import materialise
from viewmill.sources.versions import Version
from viewmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REFERENCE_DATES_SCHEMA = pa.schema(
    dict.fromkeys((DATE_COLUMN, "usual", "earlier", "later"), pa.string())
)


@dataclass(frozen=True)
class AuditThresholds:
    """Maximum percentages of a date's media that may be missing, lack a play count, or have a non-monotonic one."""

    gone: int = 20
    unmeasured: int = 20
    out_of_order: int = 10


def _get_reference_dates(published: Version, date: str) -> dict[str, str | None]:
    """Return the published dates to validate ``date`` against."""
    return {
        DATE_COLUMN: date,
        "usual": max(
            (other for other in published.layers[DIM_TABLE] if other <= date),
            default=None,
        ),
        "earlier": max(
            (other for other in published.layers[FACT_TABLE] if other < date),
            default=None,
        ),
        "later": min(
            (other for other in published.layers[FACT_TABLE] if other > date),
            default=None,
        ),
    }


def _failed_checks(thresholds: AuditThresholds) -> Column:
    media_count = F.col("media")
    baseline_count = F.col("usual_media")
    failure_conditions = {
        "shrunk": (media_count == 0)
        | (100 * (baseline_count - media_count) > thresholds.gone * baseline_count),
        "unmeasured": 100 * (media_count - F.col("measured"))
        > thresholds.unmeasured * media_count,
        "behind": 100 * F.col("below_earlier")
        > thresholds.out_of_order * F.col("with_earlier"),
        "ahead": 100 * F.col("above_later")
        > thresholds.out_of_order * F.col("with_later"),
    }
    return F.nullif(
        F.concat_ws(
            ",",
            *(
                F.when(condition, name)
                for name, condition in failure_conditions.items()
            ),
        ),
        F.lit(""),
    )


def audit_load(
    warehouse: Warehouse,
    published: Version,
    staged: Version,
    thresholds: AuditThresholds = AuditThresholds(),
) -> DataFrame:
    """Return one row per date changed by ``staged``, with its counts and ``faults`` (null if all checks pass).

    ``shrunk``: ``media`` is zero or far below ``usual_media``, the count for the latest published date on or
    before this one. ``unmeasured``: too few media have a play count (``measured``). ``behind`` and ``ahead``:
    too many counts are below the previous published date's or above the next one's, among media with a
    count on both dates. Rows with a null id are ignored, and a percentage equal to its threshold passes.
    Only the changed dates and their reference dates are read.
    """
    reference_dates = [_get_reference_dates(published, date) for date in staged.changed]
    dates_df = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(reference_dates, _REFERENCE_DATES_SCHEMA)
    )
    dim, fact = warehouse.read_both(staged.changed, staged)

    def read_reference(table: str, role: str) -> DataFrame:
        return warehouse.read(
            table, {dates[role] for dates in reference_dates}, published
        )

    # The date lookup has one row per date, so it is small enough to broadcast.
    comparison_df = (
        get_readings(fact)
        .select(*SNAPSHOT_KEY, "plays")
        .join(F.broadcast(dates_df), DATE_COLUMN)
    )
    for role in ("earlier", "later"):
        reference_df = (
            get_readings(read_reference(FACT_TABLE, role))
            .select(*SNAPSHOT_KEY, "plays")
            .toDF("media_id", role, f"{role}_plays")
        )
        comparison_df = comparison_df.join(reference_df, ["media_id", role], "left")
    play_stats_df = comparison_df.groupBy(DATE_COLUMN).agg(
        F.count("*").alias("measured"),
        F.count("earlier_plays").alias("with_earlier"),
        F.count_if(F.col("plays") < F.col("earlier_plays")).alias("below_earlier"),
        F.count("later_plays").alias("with_later"),
        F.count_if(F.col("plays") > F.col("later_plays")).alias("above_later"),
    )
    counts_df = (
        drop_null_media_ids(dim).groupBy(DATE_COLUMN).count().toDF(DATE_COLUMN, "media")
    )
    baseline_df = (
        drop_null_media_ids(read_reference(DIM_TABLE, "usual"))
        .groupBy(DATE_COLUMN)
        .count()
        .toDF("usual", "usual_media")
    )
    audit_df = (
        dates_df.join(counts_df, DATE_COLUMN, "left")
        .join(baseline_df, "usual", "left")
        .join(play_stats_df, DATE_COLUMN, "left")
        .fillna(0)
    )
    return audit_df.select(
        DATE_COLUMN,
        "media",
        "usual_media",
        *play_stats_df.columns[1:],
        _failed_checks(thresholds).alias("faults"),
    )


class LoadAuditor:
    """Data quality gate that withholds dates failing the audit. ``findings`` holds the latest load's results."""

    def __init__(self, thresholds: AuditThresholds = AuditThresholds()):
        self.limits = thresholds
        self.findings: DataFrame | None = None

    def __call__(
        self, warehouse: Warehouse, published: Version, staged: Version
    ) -> dict[str, str]:
        self.findings = materialise(
            audit_load(warehouse, published, staged, self.limits)
        )
        failures = sorted(self.findings.filter(F.col("faults").isNotNull()).collect())
        for finding in failures:
            log.warning("held back: %s", finding.asDict())
        return {finding[DATE_COLUMN]: finding["faults"] for finding in failures}
