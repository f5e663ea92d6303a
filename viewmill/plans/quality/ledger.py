"""Ingestion health metrics from the run ledger, and reconciliation against the stored data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.numbers import total
from viewmill.operators.distribution import exact_quantiles
from viewmill.operators.ranking import descending, first_per_key
from viewmill.schemas import DATE_COLUMN, FAILED, SUCCESS


def get_latest_run_records(ledger: DataFrame) -> DataFrame:
    """Deduplicate the ledger by ``run_id``, keeping the record with the latest ``end_time``."""
    return first_per_key(ledger, ["run_id"], descending("end_time"))


def summarise_daily_health(ledger: DataFrame) -> DataFrame:
    """Summarise runs, failures, successful runs with errors, late runs, durations and throughput per date."""
    status = F.col("status")
    error_count = (
        F.col("error_count") if "error_count" in ledger.columns else F.size("errors")
    )
    flags = {
        "failed_runs": status == FAILED,
        "runs_with_errors": (status == SUCCESS) & (error_count > 0),
        "late_runs": F.substring("start_time", 1, 10) > F.col(DATE_COLUMN),
    }
    sums = {name: flag.cast("int") for name, flag in flags.items()}
    sums |= {"records": F.col("records_ingested"), "seconds": F.col("duration_seconds")}
    quantiles = {"median_seconds": 0.5, "p95_seconds": 0.95}
    return exact_quantiles(
        get_latest_run_records(ledger),
        [DATE_COLUMN],
        "duration_seconds",
        quantiles,
        sums,
    ).select(
        DATE_COLUMN,
        F.col("n").alias("runs"),
        *flags,
        "records",
        *quantiles,
        F.try_divide("records", "seconds").alias("records_per_second"),
    )


def group_error_patterns(
    ledger: DataFrame, messages: DataFrame | None = None
) -> DataFrame:
    """Group error messages by their text with numbers masked, reporting counts and first and last dates.

    Uses ``messages`` if errors are stored separately, otherwise the ledger's ``errors`` column.
    """
    pattern, latest_runs = F.regexp_replace("message", "[0-9]+", "#").alias(
        "pattern"
    ), get_latest_run_records(ledger)
    if messages is None:
        run_errors = latest_runs.withColumn("message", F.explode("errors")).filter(
            F.col("message").isNotNull()
        )
        per_run = run_errors.groupBy(pattern, "run_id", DATE_COLUMN, "status").agg(
            F.count("*").alias("messages")
        )
    else:
        per_run = (
            messages.groupBy(pattern, "run_id")
            .agg(F.count("*").alias("messages"))
            .join(latest_runs, "run_id")
        )
    return per_run.groupBy("pattern").agg(
        F.substring_index("pattern", ":", 1).alias("kind"),
        F.sum("messages").alias("messages"),
        F.count("*").alias("runs"),
        F.count_if(F.col("status") == FAILED).alias("failed_runs"),
        F.min(F.col(DATE_COLUMN).cast("date")).cast("string").alias("first_date"),
        F.max(F.col(DATE_COLUMN).cast("date")).cast("string").alias("last_date"),
    )


def reconcile_ledger(
    ledger: DataFrame, envelopes: DataFrame, fact: DataFrame
) -> DataFrame:
    """Reconcile the ledger's record counts with the raw zone and the fact table per date."""
    ledger_counts = (
        get_latest_run_records(ledger)
        .groupBy(DATE_COLUMN)
        .agg(F.sum("records_ingested").alias("reported"))
    )
    writes = envelopes.select(DATE_COLUMN, "media_id", "write_id").distinct()
    raw_counts = writes.groupBy(DATE_COLUMN).agg(F.count("*").alias("raw_writes"))
    fact_counts = fact.groupBy(DATE_COLUMN).agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("media_id").alias("fact_media"),
    )
    metrics = [
        total(name).alias(name)
        for name in ("reported", "raw_writes", "fact_rows", "fact_media")
    ]
    state = (
        F.when(F.col("fact_rows") > 0, "curated")
        .when(F.col("raw_writes") > 0, "awaiting_curation")
        .when(F.col("reported") > 0, "unaccounted")
        .otherwise("nothing_ingested")
    )
    return (
        ledger_counts.unionByName(raw_counts, allowMissingColumns=True)
        .unionByName(fact_counts, allowMissingColumns=True)
        .groupBy(DATE_COLUMN)
        .agg(*metrics)
        .withColumns(
            {"difference": F.col("reported") - F.col("fact_media"), "state": state}
        )
    )
