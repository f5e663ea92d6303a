"""Summary metrics for the dashboard's date ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.numbers import non_negative_delta, total
from viewmill.operators.readings import DAY, get_readings
from viewmill.operators.snapshots import DATE_RANGES, in_date_range, latest_date
from viewmill.schemas import DATE_COLUMN
from viewmill.sources.scratch import materialise


def compute_range_metrics(fact: DataFrame) -> DataFrame:
    """Return one row of metrics per date range, with each range ending on the table's latest date.

    Plays are cumulative, so totals use each media's last reading in the range, and gains are the
    last reading minus the first. All ranges are computed in a single pass over the readings.
    """
    counts_by_date = materialise(
        fact.groupBy(DATE_COLUMN).agg(F.count("*").alias("rows"))
    )
    as_of = latest_date(counts_by_date)
    boundary_aggs, range_structs = [], []
    for index, (name, days) in enumerate(DATE_RANGES.items()):
        in_range = in_date_range(F.col(DATE_COLUMN), days, as_of)
        first_plays = F.col(f"first_{index}")
        last_plays = F.col(f"last_{index}")
        boundary_aggs += [
            F.min_by("plays", F.when(in_range, F.col(DAY))).alias(f"first_{index}"),
            F.max_by("plays", F.when(in_range, F.col(DAY))).alias(f"last_{index}"),
        ]
        range_structs.append(
            F.struct(
                F.lit(name).alias("date_range"),
                F.count_if(in_range).alias("snapshots"),
                total(F.when(in_range, F.col("rows"))).alias("fact_rows"),
                F.count(last_plays).alias("videos"),
                total(last_plays).alias("total_plays"),
                total(non_negative_delta(first_plays, last_plays)).alias(
                    "plays_gained"
                ),
            )
        )
    plays_by_media = get_readings(fact).groupBy("media_id").agg(*boundary_aggs)
    combined = plays_by_media.unionByName(counts_by_date, allowMissingColumns=True)
    return combined.agg(F.array(*range_structs).alias("ranges")).select(
        F.inline("ranges")
    )
