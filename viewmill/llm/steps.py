"""Split a long job into checkpointed steps and clean up their files as soon as they are no longer needed."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from viewmill.sources.scratch import staged

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


@contextmanager
def written_steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that checkpoints a DataFrame to shared storage until the context exits.

    Losing an executor then only requires recomputing part of one step. Shuffle files are deleted after
    each write, so local disks hold one step's data rather than the whole job's. Checkpointing an aggregate
    also lets Spark split skewed keys when joining with it, which it cannot do within a single step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with ExitStack() as stack:
            yield lambda df: stack.enter_context(staged(df))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
