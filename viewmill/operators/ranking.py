"""Top-N selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.operators.skew import SALT, with_salt

POSITION = "position"


def descending(*columns: Column | str) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [F.desc_nulls_last(column) for column in columns]


def ascending(*columns: Column | str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def top(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(POSITION, F.row_number().over(Window.orderBy(*order_by)))


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``position``.

    For ``n`` up to 1,000, Spark applies the limit in each task before the shuffle, so a hot key
    shuffles at most ``n`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(POSITION, position).filter(F.col(POSITION) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Null keys are grouped together."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def top_with_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    sum_col: str,
    spread_by: str,
) -> DataFrame:
    """Like ``top_per_group``, but also add ``group_total``, the sum of ``sum_col`` over the whole group.

    The input is read once. Each salt bucket of a group emits its top ``n`` rows and its subtotal.
    """
    salted_window = Window.partitionBy(*group_cols, SALT).orderBy(*order_by)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    candidates = (
        with_salt(df, spread_by)
        .withColumns(
            {
                "_rank": F.row_number().over(salted_window),
                "_subtotal": F.sum(sum_col).over(
                    salted_window.rowsBetween(*full_frame)
                ),
            }
        )
        .filter(F.col("_rank") <= n)
    )
    group_window = Window.partitionBy(*group_cols).orderBy(*order_by)
    first_row_subtotal = F.when(F.col("_rank") == 1, F.col("_subtotal"))
    return (
        candidates.withColumns(
            {
                POSITION: F.row_number().over(group_window),
                "group_total": F.sum(first_row_subtotal).over(
                    group_window.rowsBetween(*full_frame)
                ),
            }
        )
        .filter(F.col(POSITION) <= n)
        .drop(SALT, "_rank", "_subtotal")
    )
