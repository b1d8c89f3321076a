"""Duplicate customer account scoring, trained on manually reviewed pairs."""

from datetime import datetime
import logging
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    lower,
    max_by,
    some,
    struct,
    substring_index,
    try_divide,
    when,
)

from depotkit.functions.decimals import zero_if_null
from depotkit.functions.flags import holds
from depotkit.functions.names import normalize_name, trim_to_null, normalize_phone
from depotkit.functions.times import timestamp_literal
from depotkit.operators.customers.matching import duplicate_pairs, seniority
from depotkit.operators.masters import get_customers
from depotkit.plans.ordered import running_sum, with_running_aggregates
from depotkit.plans.staging import stage_measured
from depotkit.sources import Snapshot

PAIR_KEYS = ["customer_id", "earlier_id"]
# Fields compared by edit distance and by exact match, respectively.
FUZZY_FIELDS = ["name", "street"]
EXACT_FIELDS = ["street", "city", "postal", "phone", "email", "mailbox", "domain"]

log = logging.getLogger(__name__)


def score_pairs(erp: Snapshot, test_from: datetime) -> DataFrame:
    """Score matched or reviewed pairs, holding out labels for accounts created since `test_from`."""
    features = _similarity_features()
    split = (
        when(col("verdict").isNull(), "score")
        .when(col("later.date_created") >= timestamp_literal(test_from), "test")
        .otherwise("train")
    )
    is_training = col("pair_use") == "train"
    profiles = _build_customer_profiles(erp)
    pairs, has_both_classes = stage_measured(
        duplicate_pairs(erp)
        .join(_get_pair_labels(erp), PAIR_KEYS, "full")
        .join(profiles.toDF("customer_id", "later"), "customer_id")
        .join(profiles.toDF("earlier_id", "earlier"), "earlier_id")
        .withColumns({**features, "pair_use": split})
        .select(*PAIR_KEYS, "pair_use", "verdict", *features),
        some(is_training & col("verdict")) & some(is_training & ~col("verdict")),
    )
    if has_both_classes:
        score = _fit_match_score(pairs.where(is_training), list(features))
    else:
        log.warning(
            "both verdicts are needed to learn from, so a score is the mean similarity"
        )
        score = reduce(add, map(col, features)) / len(features)
    return pairs.select(
        *PAIR_KEYS, "pair_use", "verdict", score.alias("duplicate_score")
    )


def _fit_match_score(labelled_pairs: DataFrame, feature_cols: list[str]) -> Column:
    """Fit a logistic regression and return its probability as a plain column expression."""
    train_df = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        labelled_pairs
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        train_df.withColumn("label", col("verdict").cast("double"))
    )
    terms = [
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    ]
    return 1 / (1 + exp(-reduce(add, terms, lit(model.intercept))))


def ranking_quality(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC on the test pairs, giving tied scores half credit."""
    counts_by_score = (
        scores.where(col("pair_use") == "test")
        .groupBy("duplicate_score")
        .agg(
            count_if("verdict").alias("real"), count_if(~col("verdict")).alias("other")
        )
    )
    cumulative_counts = with_running_aggregates(
        counts_by_score, [], ["duplicate_score"], below=running_sum(col("other"))
    )
    concordant_count = F.sum(col("real") * (col("below") + col("other") / 2))
    return cumulative_counts.agg(
        zero_if_null(F.sum("real")).alias("true_pairs"),
        zero_if_null(F.sum("other")).alias("false_pairs"),
        try_divide(
            concordant_count, F.sum("real").cast("double") * F.sum("other")
        ).alias("auc"),
    )


def _get_pair_labels(erp: Snapshot) -> DataFrame:
    """Return one label per reviewed pair, preferring the newer account's if both have one."""
    other_customers = (
        get_customers(erp).select("customer_id", seniority()).toDF("other_id", "other")
    )
    own_key, other_key = col("own"), col("other")
    return (
        get_customers(erp)
        .select(seniority().alias("own"), inline("reviews"))
        .join(other_customers, "other_id")
        .where(own_key != other_key)
        .groupBy(
            greatest(own_key, other_key)["customer_id"].alias("customer_id"),
            least(own_key, other_key)["customer_id"].alias("earlier_id"),
        )
        .agg(max_by("is_duplicate", own_key > other_key).alias("verdict"))
    )


def _build_customer_profiles(erp: Snapshot) -> DataFrame:
    email = lower(trim_to_null("email"))
    profile = struct(
        "date_created",
        normalize_name("address_name").alias("name"),
        normalize_name("phys_address1").alias("street"),
        normalize_name("phys_city").alias("city"),
        substring_index(trim_to_null("phys_postal_code"), "-", 1).alias("postal"),
        normalize_phone("central_phone_number").alias("phone"),
        email.alias("email"),
        substring_index(email, "@", 1).alias("mailbox"),
        substring_index(email, "@", -1).alias("domain"),
    )
    return get_customers(erp).select("customer_id", profile)


def _similarity_features() -> dict[str, Column]:
    """Build per-field similarity scores from 0 to 1 for two profiles; missing values score 0."""
    later, earlier = col("later"), col("earlier")
    features = {
        f"same_{field}": holds(later[field] == earlier[field]).cast("double")
        for field in EXACT_FIELDS
    }
    for field in FUZZY_FIELDS:
        max_length = greatest(length(later[field]), length(earlier[field]))
        edit_distance = levenshtein(later[field], earlier[field])
        features[f"{field}_likeness"] = zero_if_null(1 - edit_distance / max_length)
    return features
