"""Imputation of missing net weights from item descriptions and prices."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    concat_ws,
    count,
    exp,
    explode,
    get,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    percentile_approx,
    regexp_extract_all,
    struct,
    substring,
    upper,
    var_pop,
    when,
)

from depotkit.functions.decimals import zero_if_null
from depotkit.functions.flags import holds
from depotkit.functions.lists import empty_if_null
from depotkit.models.fitting import clamp, fit_and_predict, ridge_regression
from depotkit.plans.joins import join_summary
from depotkit.plans.staging import restage, stage, stage_measured
from depotkit.sources import Snapshot

OUTPUT_COLUMNS = ["inv_mast_uid", "item_use", "net_weight"]

# One in this many items with a known weight is held out for evaluation.
TEST_SPLIT_MODULUS = 5
# Number of hash buckets for word features; per-word effects later correct for collisions.
WORD_BUCKETS = 1_024
# Pseudo-count that shrinks each word's effect (the mean residual of its items) towards zero.
SHRINKAGE = 0.5
# Backfitting stops once an iteration explains at most this fraction of the label variance.
MIN_GAIN = 0.001
# Natural log of the smallest and largest weights that the ERP can store.
LOG_WEIGHT_RANGE = (-20.7, 23.0)


def estimate_weights(erp: Snapshot) -> DataFrame:
    """Estimate every item's weight by regressing ln(net_weight) on words and prices.

    Predictions are then corrected with one effect per word, so the model can distinguish any
    number of item types. These effects stay in Spark tables and are not collected to the driver.
    """
    weight = col("net_weight")
    split = (
        when(~holds(weight > 0), "fill")
        .when(col("inv_mast_uid") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    price_features = {**_price_features("unit_cost"), **_price_features("list_price")}
    label = when(col("item_use") == "train", log(weight))
    items, total_sum_of_squares = stage_measured(
        erp.inv_mast.withColumns(
            {**price_features, "item_use": split, "words": _item_tokens()}
        )
        .select(*OUTPUT_COLUMNS, "words", *price_features)
        .withColumns({"label": label, "row_id": monotonically_increasing_id()}),
        var_pop("label") * count("label"),
    )
    stages = [
        HashingTF(inputCol="words", outputCol="has_word", numFeatures=WORD_BUCKETS),
        VectorAssembler(inputCols=["has_word", *price_features], outputCol="features"),
        ridge_regression(1e-2),
    ]
    estimates = fit_and_predict(
        stages, items.dropna(subset="label"), items, fallback=lit(0.0)
    )
    if total_sum_of_squares:
        base_estimates = estimates.select(
            *OUTPUT_COLUMNS, "row_id", "words", "label", "prediction"
        )
        estimates = _backfit_word_effects(
            base_estimates, MIN_GAIN * total_sum_of_squares
        )
    estimate = exp(clamp(col("prediction"), *LOG_WEIGHT_RANGE))
    return estimates.select(*OUTPUT_COLUMNS, estimate.alias("estimated_weight"))


def _backfit_word_effects(items: DataFrame, min_gain: float) -> DataFrame:
    """Iteratively adjust `prediction` by per-word mean residuals, using a least-squares step size."""
    residual = col("label") - col("prediction")
    shift = col("shift")
    line_search_sums = struct(
        F.sum(residual * shift), F.sum(when(residual.isNotNull(), shift * shift))
    )
    staged = items = stage(items)
    while True:
        word_residuals = items.select(
            "row_id", residual.alias("error"), explode("words").alias("word")
        )
        word_effects = word_residuals.groupBy("word").agg(
            (F.sum("error") / (count("error") + SHRINKAGE)).alias("effect")
        )
        effects_by_item = join_summary(word_residuals, word_effects, "word").groupBy(
            "row_id"
        )
        items_with_shift = items.join(
            effects_by_item.agg(zero_if_null(F.sum("effect")).alias("shift")), "row_id"
        )
        staged, (dot_product, squared_norm) = restage(
            staged, items_with_shift, line_search_sums
        )
        step_size = dot_product / squared_norm if squared_norm else 0.0
        items = staged.withColumn(
            "prediction", col("prediction") + step_size * shift
        ).drop("shift")
        if step_size * dot_product <= min_gain:
            return items


def weight_accuracy(estimates: DataFrame) -> DataFrame:
    """Compute the test MAE of ln(weight) for the model and the median-weight baseline."""
    weight = col("net_weight").cast("double")
    median = estimates.where(col("item_use") == "train").agg(
        percentile_approx(weight, 0.5)
    )
    return (
        estimates.where(col("item_use") == "test")
        .withColumn("median_weight", median.scalar())
        .agg(
            count("*").alias("test_rows"),
            avg(F.abs(log(col("estimated_weight") / weight))).alias("model_error"),
            avg(F.abs(log(col("median_weight") / weight))).alias("median_error"),
        )
    )


def _item_tokens() -> Column:
    """Return the distinct words of the item description, plus a product family token."""
    words = regexp_extract_all(lower(upper("item_desc")), lit(r"\S+"), 0)
    family_token = concat_ws(" ", lit("family"), substring("product_group_id", 1, 1))
    return array_union(empty_if_null(words), array(family_token))


def _price_features(field: str) -> dict[str, Column]:
    """Return the log of the first positive supplier value, and a missing-value indicator."""
    price = get(F.filter(col("suppliers")[field], lambda amount: amount > 0), 0)
    return {
        f"log_{field}": zero_if_null(log(price)),
        f"no_{field}": price.isNull().cast("double"),
    }
