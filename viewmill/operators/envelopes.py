"""Last-write-wins deduplication of raw zone envelopes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from viewmill.operators.ranking import descending, first_per_key
from viewmill.schemas import SNAPSHOT_KEY

WRITE_TIEBREAKERS = ("write_id",)


def last_write(
    envelopes: DataFrame, ties: Sequence[str] = WRITE_TIEBREAKERS
) -> DataFrame:
    """Return the latest envelope per date and media in full, even if its stats are empty.

    Null ids are grouped together. ``ties`` lists the tiebreaker columns for equal ingestion timestamps.
    """
    return first_per_key(
        envelopes, SNAPSHOT_KEY, descending("ingestion_timestamp", *ties)
    )
