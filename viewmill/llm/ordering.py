"""Running totals in a seeded order, without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BANDS_PER_PARTITION = 16


def with_cumulative_offset(
    df: DataFrame,
    keys: Sequence[str],
    hash_col: str,
    amount: Column,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``offset``, the sum of ``amount`` over the preceding rows with the same keys.

    Rows are ordered by the low-cardinality ``first_by`` columns, then by ``hash_col``, a 64-bit hash.
    The hash range is split into bands that are sorted independently, and only their totals are combined.
    The number of bands does not affect the result. Keys must not be null. ``df`` is scanned twice.
    """
    num_bands = _BANDS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    banded = df.withColumn("band", F.shiftright(hash_col, 64 - num_bands.bit_length()))
    band_keys = [*keys, *first_by, "band"]
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_bands = (
        Window.partitionBy(*keys)
        .orderBy(*first_by, "band")
        .rowsBetween(*preceding_frame)
    )
    band_starts = (
        banded.groupBy(*band_keys)
        .agg(F.sum(amount).alias("total"))
        .select(
            *band_keys,
            F.coalesce(F.sum("total").over(preceding_bands), F.lit(0)).alias(
                "band_start"
            )
        )
    )
    offset_in_band = F.sum(amount).over(
        Window.partitionBy(*band_keys).orderBy(hash_col).rowsBetween(*preceding_frame)
    )
    with_offsets = banded.withColumn(
        "offset", F.coalesce(offset_in_band, F.lit(0))
    ).join(band_starts, band_keys)
    return with_offsets.withColumn(
        "offset", F.col("offset") + F.col("band_start")
    ).drop("band", "band_start")
