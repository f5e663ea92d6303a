"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown so later filters do not recompute it.

    Spark pushes a filter below a projection by inlining the expression at every reference to
    the column. It does not push the filter below a generator, even one that emits a single row.
    """
    return df.withColumn(name, column).withColumn(name, F.explode(F.array(name)))
