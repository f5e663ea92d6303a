"""Exact running totals, ranks and quantiles over groups that are too large for one task.

A window over a whole snapshot would sort it in one task, and Spark's exact ``percentile`` holds
a whole group in memory. Instead, each group is split into narrow range buckets. Buckets are sorted
independently, and only the small set of bucket subtotals is shuffled to a single task.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.operators.skew import SALT, with_salt
from viewmill.sources.scratch import materialise

_RANGE_BUCKET = "_band"
_BUCKETS_PER_DOUBLING = 1024
_MIN_EXPONENT = -1075


def magnitude_bucket(value: Column) -> Column:
    """Map a value to a monotonically non-decreasing, log-scale bucket id. Buckets are about 0.07% wide.

    No sampling is needed, so the result is deterministic across tasks and retries.
    """
    bucket = F.floor(
        (F.log2(F.abs(value.cast("double"))) - _MIN_EXPONENT) * _BUCKETS_PER_DOUBLING
    )
    return F.when(value > 0, bucket).when(value < 0, -bucket).otherwise(0)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_key: str,
    sum_cols: Sequence[str],
    bucket: Column | None = None,
) -> DataFrame:
    """Add columns suffixed ``_before``, ``_tied`` and ``_total`` for each of ``sum_cols``.

    These are the sums over the group's rows with a smaller sort key, an equal key and any key. The
    key must be non-null with few ties. ``bucket`` must be monotonically non-decreasing in the key.
    ``df`` is read twice, so it should be materialised or cheap to recompute.
    """
    bucketed = df.withColumn(
        _RANGE_BUCKET, magnitude_bucket(F.col(sort_key)) if bucket is None else bucket
    )
    group_window = Window.partitionBy(*group_cols).orderBy(_RANGE_BUCKET)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # One extra row per bucket, with a null sort key, carries the sum of all preceding buckets.
    bucket_offsets = (
        bucketed.groupBy(*group_cols, _RANGE_BUCKET)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *group_cols,
            _RANGE_BUCKET,
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
                for name in sum_cols
            ),
            *(
                F.sum(name).over(full_window).alias(f"{name}_total")
                for name in sum_cols
            ),
        )
    )
    bucket_window = Window.partitionBy(_RANGE_BUCKET, *group_cols).orderBy(
        F.asc_nulls_first(sort_key)
    )
    tie_window = bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    totals = {}
    for name in sum_cols:
        tied_sum = F.sum(name).over(tie_window)
        totals[f"{name}_before"] = F.sum(name).over(bucket_window) - tied_sum
        totals[f"{name}_tied"] = tied_sum
        totals[f"{name}_total"] = F.max(f"{name}_total").over(bucket_window)
    return (
        bucketed.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns(totals)
        .filter(F.col(sort_key).isNotNull())
        .drop(_RANGE_BUCKET)
    )


def with_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str, spread_by: str
) -> DataFrame:
    """Add counts of the group's rows with a lower (``below``), equal (``tied``) and higher (``above``) value.

    ``tied`` includes the row itself. Group keys and values must not be null.
    """
    salted = materialise(with_salt(df, spread_by))
    join_keys = [*group_cols, value_col, SALT]
    counts = salted.groupBy(*join_keys).agg(F.count("*").alias("n"))
    ranks = with_running_totals(counts, group_cols, value_col, ["n"]).select(
        *join_keys,
        F.col("n_before").alias("below"),
        F.col("n_tied").alias("tied"),
        (F.col("n_total") - F.col("n_before") - F.col("n_tied")).alias("above"),
    )
    return salted.join(ranks, join_keys).drop(SALT)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the row count ``n``, the named quantiles of ``value_col`` and optional sums per group.

    Quantile q is linearly interpolated at position q * (n - 1) of the sorted values. Values must
    not be null. Computing the sums here saves the caller a second pass and a join.

    Per-bucket row counts identify the buckets containing a target position. Only those are sorted.
    """
    sums = sums or {}
    bucketed = materialise(
        df.select(
            *group_cols,
            value_col,
            *(column.alias(name) for name, column in sums.items()),
        )
    )
    bucketed = bucketed.withColumn(_RANGE_BUCKET, magnitude_bucket(F.col(value_col)))
    offset, count = F.col("_before"), F.col("_rows")
    positions = {name: (F.col("n") - 1) * q for name, q in quantiles.items()}

    def contains_index(index: Column) -> Column:
        return (offset <= index) & (index < offset + count)

    group_window = Window.partitionBy(*group_cols).orderBy(_RANGE_BUCKET)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_buckets = materialise(
        bucketed.groupBy(_RANGE_BUCKET, *group_cols)
        .agg(F.count("*").alias("_rows"), *(F.sum(name).alias(name) for name in sums))
        .withColumns(
            {
                "_before": F.sum(count).over(group_window) - count,
                "n": F.sum(count).over(full_window),
            }
        )
        .withColumns({name: F.sum(name).over(full_window) for name in sums})
        .filter(
            reduce(
                or_,
                (
                    contains_index(F.floor(pos)) | contains_index(F.ceil(pos))
                    for pos in positions.values()
                ),
            )
        )
    )

    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(_RANGE_BUCKET, *group_cols).alias("_place")
    candidates = bucketed.select(join_key, value_col).join(
        target_buckets.select(join_key, "_before", "n", *sums), "_place"
    )
    value_counts = candidates.groupBy(value_col, "_place", "_before").agg(
        F.count("*").alias("_rows"), *(F.max(name).alias(name) for name in ("n", *sums))
    )
    bucket_window = Window.partitionBy("_place").orderBy(value_col)

    def interpolate_quantile(pos: Column) -> Column:
        lower, upper = (
            F.max(F.when(contains_index(index), F.col(value_col)))
            for index in (F.floor(pos), F.ceil(pos))
        )
        return lower + (upper - lower) * F.max(pos - F.floor(pos))

    return (
        value_counts.withColumn(
            "_before", offset + F.sum(count).over(bucket_window) - count
        )
        .groupBy(*(F.col("_place")[name].alias(name) for name in group_cols))
        .agg(
            F.max("n").alias("n"),
            *(interpolate_quantile(pos).alias(name) for name, pos in positions.items()),
            *(F.max(name).alias(name) for name in sums),
        )
    )
