"""Demand forecasts per item and location, from history that includes inherited demand.

Most series are short and sparse, so one regression is fitted across all of them. It predicts
ln(1 + demand) and is trained on the same forecasting task shifted back by one horizon.
"""

from datetime import date
from functools import reduce
from operator import add

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expm1,
    get,
    lit,
    log1p,
    substring,
    try_divide,
    when,
)

from depotkit.functions.decimals import QUANTITY_TYPE, zero_if_null
from depotkit.functions.lists import length
from depotkit.functions.times import to_demand_period
from depotkit.models.fitting import clamp, fit_and_predict, ridge_regression
from depotkit.operators.supersession.candidates import LABEL_COLUMNS, find_candidates
from depotkit.operators.supersession.links import (
    ACTIVE_MODES,
    get_branch_usage,
    substitute_ids_for_modes,
)
from depotkit.operators.supersession.usage import inherited_demand
from depotkit.plans.staging import stage
from depotkit.sources import Snapshot

SERIES_KEYS = ["inv_mast_uid", "location_id"]

HORIZON_MONTHS = 3
MONTHS_PER_YEAR = 12
# A series covers a year of feature history, the training horizon and the forecast horizon.
WINDOW_MONTHS = MONTHS_PER_YEAR + 2 * HORIZON_MONTHS
# Natural log of the largest quantity that the ERP can store.
MAX_LOG_DEMAND = 23.0


def forecast_demand(
    erp: Snapshot, first_month: date, location_threshold: int
) -> DataFrame:
    """Forecast three months from `first_month` for each series with demand in the preceding year."""
    periods = [
        to_demand_period(first_month, offset)
        for offset in range(HORIZON_MONTHS - WINDOW_MONTHS, HORIZON_MONTHS)
    ]
    series = stage(_build_demand_series(erp, periods, location_threshold))
    family_totals = stage(
        series.groupBy("family").agg(
            array(
                *[
                    F.sum(col("level")[month])
                    for month in range(WINDOW_MONTHS - HORIZON_MONTHS)
                ]
            ).alias("family_level")
        )
    )
    series = series.join(family_totals, "family")

    train_df, feature_cols = _build_forecast_features(
        series, known_months=MONTHS_PER_YEAR
    )
    scoring_df, _ = _build_forecast_features(
        series, known_months=MONTHS_PER_YEAR + HORIZON_MONTHS
    )
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        ridge_regression(1e-3),
    ]
    month = col("month")
    return fit_and_predict(
        stages, train_df, scoring_df, fallback=col("last_year")
    ).select(
        *SERIES_KEYS,
        get(lit(periods), month).cast("long").alias("demand_period"),
        get("actual", month - (WINDOW_MONTHS - HORIZON_MONTHS)).alias("actual_usage"),
        expm1(clamp(col("prediction"), 0.0, MAX_LOG_DEMAND)).alias("forecast_usage"),
        expm1("last_month").alias("last_month_usage"),
    )


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Compute the MSE of ln(1 + demand) for the model and the last-month and zero baselines."""

    def mean_squared_log_error(forecast: Column) -> Column:
        return avg((log1p(forecast) - log1p("actual_usage")) ** 2)

    return forecasts.agg(
        count("*").alias("test_rows"),
        mean_squared_log_error(col("forecast_usage")).alias("model_error"),
        mean_squared_log_error(col("last_month_usage")).alias("last_month_error"),
        mean_squared_log_error(lit(0)).alias("zero_error"),
    )


def _build_demand_series(
    erp: Snapshot, periods: list[int], location_threshold: int
) -> DataFrame:
    """Build one row per item and location, with log demand per period in the `level` array."""
    in_range = col("demand_period").between(periods[0], periods[-1])
    erp = erp.with_tables(
        inv_period_usage=get_branch_usage(erp, location_threshold).where(in_range)
    )
    candidates = stage(
        find_candidates(erp, location_threshold).drop(*LABEL_COLUMNS, "ledger_entry")
    )
    demand = col("inv_period_usage")

    def sum_for_period(period: int, value: Column) -> Column:
        return zero_if_null(F.sum(when(col("demand_period") == period, value)))

    items = erp.inv_mast.select(
        "inv_mast_uid",
        substring("product_group_id", 1, 1).alias("family"),
        (length(substitute_ids_for_modes(ACTIVE_MODES)) > 0)
        .cast("int")
        .alias("replaced"),
    )
    log_demands = [
        log1p(sum_for_period(period, demand.cast("double"))) for period in periods
    ]
    actuals = [
        sum_for_period(period, demand).cast(QUANTITY_TYPE)
        for period in periods[-HORIZON_MONTHS:]
    ]
    return (
        inherited_demand(erp, candidates)
        .where(demand > 0)
        .groupBy(SERIES_KEYS)
        .agg(array(*log_demands).alias("level"), array(*actuals).alias("actual"))
        .join(items, "inv_mast_uid", "left")
        .fillna({"family": "", "replaced": 0})
    )


def _build_forecast_features(
    series: DataFrame, known_months: int
) -> tuple[DataFrame, list[str]]:
    """Build one row per active series and forecast month, with features from known months only."""

    def trailing_mean(array_col: str, window_months: int) -> Column:
        month_indices = range(known_months - window_months, known_months)
        return (
            reduce(add, [col(array_col)[month] for month in month_indices])
            / window_months
        )

    month = col("month")
    last_year_mean = trailing_mean("level", MONTHS_PER_YEAR)
    seasonal_index = try_divide(
        get("family_level", month - MONTHS_PER_YEAR),
        trailing_mean("family_level", MONTHS_PER_YEAR),
    )
    features = {
        "last_month": trailing_mean("level", 1),
        "last_quarter": trailing_mean("level", 3),
        "last_half_year": trailing_mean("level", 6),
        "last_year": last_year_mean,
        "year_ago": get("level", month - MONTHS_PER_YEAR),
        "in_season": last_year_mean * zero_if_null(seasonal_index),
        "fading": last_year_mean * col("replaced"),
    }
    features_df = (
        series.where(last_year_mean > 0)
        .withColumn(
            "month",
            explode(lit(list(range(known_months, known_months + HORIZON_MONTHS)))),
        )
        .withColumns({**features, "label": get("level", month)})
    )
    return features_df, list(features)
