"""Gap-based sessionization that avoids sorting all of a hot key's events in one task."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor

from depotkit.functions.flags import holds
from depotkit.functions.times import epoch_seconds, seconds_between


def sessionize_spans(
    spans: DataFrame,
    key: str,
    start: str,
    end: str,
    gap: timedelta,
    **aggregates: Callable[[str], Column],
) -> DataFrame:
    """Merge each key's time spans into sessions wherever they are at most `gap` apart.

    A single event is a span whose start equals its end. The output can be passed back in with new
    events for incremental processing. `aggregates` maps other columns to their aggregate functions.

    Spans that start in the same time bucket of width `gap` always share a session, so they are
    pre-aggregated map-side. The window then sees at most one row per bucket, even for a hot key.
    """
    gap_seconds = gap.total_seconds()
    if gap_seconds <= 0:
        raise ValueError(f"the gap must be positive, but is {gap}")
    agg_exprs = [
        aggregate(name).alias(name)
        for name, aggregate in {start: F.min, end: F.max, **aggregates}.items()
    ]
    buckets_df = spans.groupBy(
        key, floor(epoch_seconds(start) / gap_seconds).alias("_slot")
    ).agg(*agg_exprs)

    key_window = Window.partitionBy(key).orderBy("_slot")
    previous_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets_df.withColumn(
            "_opens", holds(seconds_between(previous_end, col(start)) > gap_seconds)
        )
        .withColumn("_session", count_if("_opens").over(key_window))
        .groupBy(key, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
