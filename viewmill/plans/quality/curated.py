"""Data quality checks for the curated dimension and fact tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.functions.numbers import total
from viewmill.functions.times import utc_now
from viewmill.operators.readings import DAY, media_date_window, with_day
from viewmill.operators.snapshots import deduplicate_measures
from viewmill.schemas import DATE_COLUMN, MEASURES, SNAPSHOT_KEY
from viewmill.sources.partitioned import write_timestamped_output

RUNNING_TOTALS = ("page_loads", "plays", "unique_visitors", "hours_watched")
TEXT_COLUMNS = (
    "title",
    "hashed_id",
    "description",
    "created_at",
    "updated_at",
    "media_type",
    "status",
    "project_name",
)


def integrity_audit(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Report row counts, duplicate keys, unmatched IDs and completeness for each day in the tables' date range."""
    tagged_keys = dim.select(*SNAPSHOT_KEY, F.lit(True).alias("in_dim")).union(
        fact.select(*SNAPSHOT_KEY, F.lit(False))
    )
    per_key = tagged_keys.groupBy(SNAPSHOT_KEY).agg(
        F.count_if("in_dim").alias("dims"), F.count_if(~F.col("in_dim")).alias("facts")
    )
    has_id = F.col("media_id").isNotNull()
    dim_count = F.col("dims")
    fact_count = F.col("facts")
    counts = {
        "dim_rows": F.sum(dim_count),
        "fact_rows": F.sum(fact_count),
        "null_id_facts": total(F.when(~has_id, fact_count)),
        "repeated_facts": total(F.when(has_id & (fact_count > 0), fact_count - 1)),
        "facts_without_dim": F.count_if(has_id & (dim_count == 0)),
        "dims_without_fact": F.count_if(has_id & (fact_count == 0)),
    }
    per_day = with_day(
        per_key.groupBy(DATE_COLUMN).agg(
            *(count.alias(name) for name, count in counts.items())
        )
    )

    # Build a date spine by expanding each stored day over the gap that follows it.
    gap_end = F.coalesce(F.date_sub(F.lead(DAY).over(Window.orderBy(DAY)), 1), DAY)
    date_spine = per_day.withColumn("until", gap_end).withColumn(
        "date", F.explode(F.sequence(DAY, "until"))
    )
    has_data = F.col("date") == F.col(DAY)
    has_dim = F.col("dim_rows") > 0
    has_fact = F.col("fact_rows") > 0
    state = (
        F.when(has_dim & has_fact, "complete")
        .when(has_dim, "dim_only")
        .when(has_fact, "fact_only")
    )
    return date_spine.select(
        F.col("date").cast("string").alias(DATE_COLUMN),
        *(F.when(has_data, F.col(name)).otherwise(0).alias(name) for name in counts),
    ).withColumn("state", state.otherwise("missing"))


def fact_rules() -> dict[str, Column]:
    """Return the violation predicate for each fact validation rule. Comparisons with null are not violations."""
    null_count = sum(F.col(name).isNull().cast("int") for name in MEASURES)
    return {
        "null_id": F.col("media_id").isNull(),
        "no_stats": null_count == len(MEASURES),
        "partial_stats": null_count.between(1, len(MEASURES) - 1),
        "negative": F.least(*MEASURES) < 0,
        "plays_over_loads": F.col("plays") > F.col("page_loads"),
        "visitors_over_loads": F.col("unique_visitors") > F.col("page_loads"),
        "ratio_over_one": F.greatest("play_rate", "engagement_pct") > 1,
    }


def quarantine_facts(
    fact: DataFrame, quarantine_dir: str, now: datetime | None = None
) -> DataFrame:
    """Copy invalid rows to the quarantine directory with their ``broken_rules``, and read them back."""
    rules = fact_rules()
    invalid_rows = fact.filter(F.greatest(*rules.values()))
    violated_rules = F.array_compact(
        F.array(*(F.when(predicate, name) for name, predicate in rules.items()))
    )
    return write_timestamped_output(
        invalid_rows.withColumn("broken_rules", violated_rules),
        quarantine_dir,
        now or utc_now(),
    )


def count_violations(fact: DataFrame) -> DataFrame:
    """Count violations per date and rule, including rules with zero violations."""
    rules = fact_rules()
    per_date = fact.groupBy(DATE_COLUMN).agg(
        F.count("*").alias("checked"),
        *(F.count_if(predicate).alias(name) for name, predicate in rules.items()),
    )
    return per_date.unpivot(
        [DATE_COLUMN, "checked"], list(rules), "rule_name", "violations"
    ).select(
        DATE_COLUMN,
        "rule_name",
        "violations",
        "checked",
        (F.col("violations") / F.col("checked")).alias("share"),
    )


def find_decreasing_totals(fact: DataFrame) -> DataFrame:
    """Find running totals that are below the media item's previous non-null value, regardless of its age."""
    preceding_window = media_date_window().rowsBetween(Window.unboundedPreceding, -1)
    previous_cols, decreases = {}, []
    for name in RUNNING_TOTALS:
        value = F.col(name)
        previous_value = F.col(f"{name}_before")
        previous_cols[f"{name}_before"] = F.last(value, ignorenulls=True).over(
            preceding_window
        )
        previous_cols[f"{name}_day"] = F.max(
            F.when(value.isNotNull(), F.col(DAY))
        ).over(preceding_window)
        decrease = F.struct(
            F.lit(name).alias("measure"),
            DATE_COLUMN,
            F.col(f"{name}_day").cast("string").alias("previous_date"),
            previous_value.cast("double").alias("previous_value"),
            value.cast("double").alias("current_value"),
            (previous_value - value).cast("double").alias("fall"),
        )
        decreases.append(F.when(value < previous_value, decrease))
    series = with_day(deduplicate_measures(fact)).withColumns(previous_cols)
    return series.select("media_id", F.inline(F.array(*decreases))).filter(
        F.col("measure").isNotNull()
    )


def profile_text_columns(dim: DataFrame) -> DataFrame:
    """Profile each text column per date: null, blank and distinct counts, maximum length and most frequent value."""
    # Encode the date and column index as a single integer key, which is cheap to hash and sort.
    num_columns = len(TEXT_COLUMNS)
    unpivoted = with_day(dim).select(
        DAY, F.posexplode(F.array(*TEXT_COLUMNS)).alias("column", "value")
    )
    profile_key = F.col("profile")
    value = F.col("value")
    frequency = F.col("n")
    key_expr = (F.unix_date(DAY) * num_columns + F.col("column")).alias("profile")
    frequencies = unpivoted.groupBy(key_expr, value).agg(F.count("*").alias("n"))
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("rarity"), value))
    )
    return (
        frequencies.groupBy(profile_key)
        .agg(
            F.date_from_unix_date(F.floor(profile_key / num_columns).cast("int"))
            .cast("string")
            .alias(DATE_COLUMN),
            F.get(
                F.lit(list(TEXT_COLUMNS)), F.pmod(profile_key, F.lit(num_columns))
            ).alias("column_name"),
            F.sum(frequency).alias("row_count"),
            total(F.when(value.isNull(), frequency)).alias("nulls"),
            total(F.when(F.trim(value) == "", frequency)).alias("blanks"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
        )
        .drop("profile")
    )
