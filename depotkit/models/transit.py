"""Transit time prediction, trained on received shipments.

The estimate is the median by lane and shipping weekday, since weekends delay trucks.
Medians of small groups are shrunk towards an additive estimate from lane and weekday effects.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    dayofweek,
    greatest,
    grouping_id,
    lit,
    percentile_approx,
    struct,
    when,
)

from depotkit.functions.decimals import zero_if_null
from depotkit.functions.flags import holds
from depotkit.functions.times import day_of, hours_between, timestamp_literal
from depotkit.operators.transfers.shipments import (
    LANE_KEY,
    get_lane_shipments,
    transit_hours,
)
from depotkit.plans.staging import stage
from depotkit.sources import Snapshot

GROUPING_LEVELS = {
    "overall": [],
    "day": ["weekday"],
    "lane": LANE_KEY,
    "lane_day": [*LANE_KEY, "weekday"],
}

# The shipment count at which a group's median and the prior estimate have equal weight.
SHRINKAGE_PRIOR_SHIPMENTS = 3


def predict_transit(erp: Snapshot, learn_before: datetime) -> DataFrame:
    """Predict hours for shipments not yet received ('open') or sent since `learn_before` ('test')."""
    shipments = (
        get_lane_shipments(erp)
        .withColumns(
            {
                "weekday": dayofweek(day_of("ship_date")),
                "planned_hours": hours_between("ship_date", "planned_recpt_date"),
                "actual_hours": transit_hours(),
            }
        )
        .where(col("ship_date").isNotNull() & ~holds(col("actual_hours") < 0))
    )
    medians = stage(
        _compute_level_medians(
            shipments.where(
                col("shipment_recpt_date") < timestamp_literal(learn_before)
            )
        )
    )

    is_open = col("shipment_recpt_date").isNull()
    scoring_df = shipments.where(
        is_open | (col("ship_date") >= timestamp_literal(learn_before))
    )
    for level, keys in GROUPING_LEVELS.items():
        level_stats = medians.where(col("key_count") == len(keys)).select(
            *keys, "stats"
        )
        if keys:
            scoring_df = scoring_df.join(
                level_stats.withColumnRenamed("stats", level), keys, "left"
            )
        else:
            scoring_df = scoring_df.withColumn(level, level_stats.scalar())

    overall_median = col("overall.median")
    prior = (
        overall_median
        + _shrinkage_adjustment("lane", overall_median)
        + _shrinkage_adjustment("day", overall_median)
    )
    estimate = coalesce(
        prior + _shrinkage_adjustment("lane_day", prior), "planned_hours"
    )
    return scoring_df.select(
        "transfer_no",
        "transfer_shipment_no",
        *LANE_KEY,
        "ship_date",
        when(is_open, "open").otherwise("test").alias("shipment_use"),
        "planned_hours",
        "actual_hours",
        greatest(estimate, lit(0.0)).alias("predicted_hours"),
        overall_median.alias("median_hours"),
    )


def transit_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the test MAE in hours for the model and the planned-time and median baselines."""
    test_df = predictions.where(
        (col("shipment_use") == "test") & col("planned_hours").isNotNull()
    )
    estimate_cols = {
        "model": "predicted_hours",
        "plan": "planned_hours",
        "median": "median_hours",
    }
    return test_df.agg(
        count("*").alias("test_rows"),
        *[
            avg(F.abs(col(column) - col("actual_hours"))).alias(f"{name}_error")
            for name, column in estimate_cols.items()
        ],
    )


def _compute_level_medians(history: DataFrame) -> DataFrame:
    """Compute counts and medians for all levels in one pass; `key_count` identifies the level."""
    keys = GROUPING_LEVELS["lane_day"]
    stats = struct(
        count("*").alias("shipments"),
        percentile_approx("actual_hours", 0.5).alias("median"),
    )
    key_count = len(keys) - bit_count(grouping_id())
    return history.groupingSets(list(GROUPING_LEVELS.values()), *keys).agg(
        key_count.alias("key_count"), stats.alias("stats")
    )


def _shrinkage_adjustment(level: str, prior: Column) -> Column:
    """Return the count-weighted shift from `prior` towards the group median; 0 for unseen groups."""
    shipment_count = col(level)["shipments"]
    median = col(level)["median"]
    return zero_if_null(
        (median - prior) * shipment_count / (shipment_count + SHRINKAGE_PRIOR_SHIPMENTS)
    )
