"""Entry points for the models. Holdout metrics are published as `<table>_accuracy` and logged."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from depotkit.defaults import LOCATION_THRESHOLD
from depotkit.models import demand, duplicates, transit, weights
from depotkit.models.fitting import publish_predictions
from depotkit.sources import open_store


def demand_forecast(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    first_month: date = date(2024, 4, 1),
    location_threshold: int = LOCATION_THRESHOLD,
) -> DataFrame:
    """Forecast three months of demand per item and location, including inherited history."""
    return publish_predictions(
        open_store(spark, folder, output),
        "demand_forecasts",
        lambda erp: demand.forecast_demand(erp, first_month, location_threshold),
        demand.forecast_accuracy,
    ).drop("last_month_usage")


def duplicate_customer_model(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    test_from: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Score every candidate pair of accounts to prioritize likely duplicates for manual review."""
    return publish_predictions(
        open_store(spark, folder, output),
        "duplicate_scores",
        partial(duplicates.score_pairs, test_from=test_from),
        duplicates.ranking_quality,
    )


def transfer_arrival_model(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    learn_before: datetime = datetime(2024, 5, 1),
) -> DataFrame:
    """Predict transit times for shipments still on a manifest."""
    return publish_predictions(
        open_store(spark, folder, output),
        "transit_predictions",
        partial(transit.predict_transit, learn_before=learn_before),
        transit.transit_accuracy,
    ).drop("median_hours")


def item_weight_model(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Estimate missing item weights, which otherwise count as zero in a truck's load."""
    store = open_store(spark, folder, output)
    return publish_predictions(
        store, "weight_estimates", weights.estimate_weights, weights.weight_accuracy
    )
