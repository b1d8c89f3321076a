"""Streaming duplicate detection for new customer accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from depotkit.operators.customers.matching import (
    account_keys,
    by_phone_and_postal_code,
    earlier_matches,
    memberships,
    similar_names,
    visits,
)
from depotkit.plans.staging import stage
from depotkit.sources import Draft
from depotkit.streaming.runner import StreamRun
from depotkit.streaming.tables import (
    KeyedTable,
    AppendOnlyTable,
    bucket_filter,
    with_bucket,
)

# Each account is stored once per blocking key: phone number and postal code.
KNOWN_ACCOUNTS = AppendOnlyTable("known_accounts", sorted_by="bucket")
DUPLICATE_ALERTS = KeyedTable(
    "duplicate_alerts", ["bucket", "account"], sorted_by="bucket"
)


def track_duplicate_alerts(run: StreamRun) -> DataFrame:
    """Maintain each account's count of older matching accounts and its oldest match.

    Each micro-batch adds only the matches involving its own accounts, so a late-arriving older
    account increments the counts of newer accounts that were already processed.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_df = stage(batch_df, run.store.spark)
        indexed_df = KNOWN_ACCOUNTS.add(
            draft, with_bucket(by_phone_and_postal_code(new_df), "filed_under")
        )
        if not KNOWN_ACCOUNTS.exists(draft.start):
            initial_alerts = earlier_matches(_probe_rows(new_df, similar_names(new_df)))
            DUPLICATE_ALERTS.upsert(draft, with_bucket(initial_alerts, "account"))
            return
        known_df = KNOWN_ACCOUNTS.rows(draft.start).where(bucket_filter(indexed_df))
        candidates = (
            known_df.join(indexed_df, "filed_under", "left_semi")
            .select(new_df.columns)
            .distinct()
        )
        new_matches = stage(
            with_bucket(_find_new_matches(new_df, stage(candidates)), "account")
        )
        alerts = (
            DUPLICATE_ALERTS.rows(draft.start, only=bucket_filter(new_matches))
            .join(new_matches, "account", "left_semi")
            .unionByName(new_matches)
            .groupBy("bucket", "account")
            .agg(
                F.sum("match_count").alias("match_count"),
                F.min("first_match").alias("first_match"),
            )
        )
        DUPLICATE_ALERTS.upsert(draft, alerts)

    version = run.publish(
        DUPLICATE_ALERTS.name, account_keys(run.arriving("address")), process_batch
    )
    return DUPLICATE_ALERTS.rows(version).select(
        "account.customer_id",
        "account.date_created",
        "match_count",
        col("first_match.customer_id").alias("first_match_id"),
    )


def _find_new_matches(new_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Match new accounts against all older accounts, and known accounts against older new ones."""
    name_pairs = similar_names(new_df.unionByName(known_df), of_interest=new_df)
    new_vs_all = _probe_rows(new_df, name_pairs).unionByName(_index_rows(known_df))
    known_probes = _probe_rows(known_df, name_pairs).withColumn("is_member", lit(False))
    return earlier_matches(new_vs_all).unionByName(
        earlier_matches(known_probes.unionByName(_index_rows(new_df)))
    )


def _probe_rows(accounts: DataFrame, name_pairs: DataFrame) -> DataFrame:
    return visits(accounts, name_pairs).withColumn("is_visitor", lit(True))


def _index_rows(accounts: DataFrame) -> DataFrame:
    return memberships(accounts).withColumns(
        {"is_member": lit(True), "is_visitor": lit(False)}
    )
