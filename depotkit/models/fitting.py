"""Shared model helpers for fitting with a fallback and publishing predictions with metrics."""

import logging
from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, least, lit

from depotkit.sources import Draft, Snapshot, TableStore

log = logging.getLogger(__name__)


def ridge_regression(reg_param: float) -> LinearRegression:
    """Create a ridge regression of `label` on `features`, solved in one distributed pass."""
    return LinearRegression(solver="normal", regParam=reg_param)


def fit_and_predict(
    stages: Sequence[Estimator | Transformer],
    train_df: DataFrame,
    scoring_df: DataFrame,
    fallback: Column,
) -> DataFrame:
    """Fit a pipeline and add `prediction` to `scoring_df`; use `fallback` if `train_df` is empty."""
    if train_df.isEmpty():
        log.warning(
            "there are no rows to learn from, so the prediction is just %s", fallback
        )
        return scoring_df.withColumn("prediction", fallback)
    return Pipeline(stages=list(stages)).fit(train_df).transform(scoring_df)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [low, high]."""
    return greatest(least(value, lit(high)), lit(low))


def publish_predictions(
    store: TableStore,
    table_name: str,
    predict: Callable[[Snapshot], DataFrame],
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Publish predictions as `table_name` and one row of metrics as `<table_name>_accuracy`."""
    accuracy_table = f"{table_name}_accuracy"

    def write_tables(draft: Draft) -> None:
        draft.replace(**{table_name: predict(draft.start.snapshot())})
        draft.replace(**{accuracy_table: evaluate(draft.written(table_name))})

    version = store.publish(write_tables)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s: %s", accuracy_table, version.written(accuracy_table).first().asDict()
        )
    return version.written(table_name)
