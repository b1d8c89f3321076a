"""Fuzzy matching of account names, regardless of address or phone number."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, length, lit

from depotkit.functions.names import normalize_name
from depotkit.operators.masters import get_customers
from depotkit.plans.joins import tiled_join
from depotkit.plans.similarity import trigram_pairs
from depotkit.plans.staging import stage
from depotkit.sources import Snapshot

MIN_SIMILARITY = Fraction(7, 10)


def find_similar_name_pairs(
    snapshot: Snapshot, min_similarity: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Find all customer pairs whose names have a trigram similarity of at least `min_similarity`.

    Names are deduplicated before matching, so each distinct name is matched only once.
    """
    accounts = stage(
        get_customers(snapshot)
        .select("customer_id", normalize_name("address_name").alias("text"))
        .where(length("text") >= 3)
    )
    name_pairs = stage(
        trigram_pairs(accounts.select("text").distinct(), min_similarity)
    )
    exact_matches = accounts.withColumns({"other": col("text"), "similarity": lit(1.0)})
    name_matches = accounts.join(name_pairs, "text").unionByName(exact_matches)
    other_accounts = accounts.toDF("other_id", "other")
    pairs = tiled_join(
        name_matches, other_accounts, "other", row_ids=("customer_id", "other_id")
    )
    return pairs.where(
        (col("text") != col("other")) | (col("customer_id") < col("other_id"))
    ).select(
        least("customer_id", "other_id").alias("customer_id"),
        greatest("customer_id", "other_id").alias("other_id"),
        "similarity",
    )
