"""Salting helpers that add group aggregates to each row without shuffling a whole group to one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT = "_salt"
_SALTS_PER_PARTITION = 4


def with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add a salt column with enough buckets to distribute any group across the cluster.

    The salt is a hash of a well-distributed column, so it is deterministic across task retries.
    """
    num_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.withColumn(SALT, F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, tuple[Callable[[Column], Column], Column]],
    spread_by: str,
) -> DataFrame:
    """Add group-level aggregates, specified as ``name: (agg_func, column)``, to each row.

    Each function must be able to merge its own partial results, like sum, min and max. Keys must
    not be null. ``df`` is read twice, so it should be materialised or cheap to recompute.
    """
    salted = with_salt(df, spread_by)
    partial_aggs = salted.groupBy(*keys, SALT).agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregations.items()
        )
    )
    group_window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_func(F.col(name)).over(group_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted.join(group_aggs, [*keys, SALT]).drop(SALT)
