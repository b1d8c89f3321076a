"""Group suspected duplicate accounts and merge those confirmed by manual review."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline, when

from depotkit.operators.customers.matching import (
    account_keys,
    seniority,
    similar_names,
    visits,
)
from depotkit.operators.masters import get_customers
from depotkit.plans.graphs import connected_components
from depotkit.plans.joins import join_summary
from depotkit.plans.staging import stage
from depotkit.sources import Draft, Snapshot, TableStore, Version

MERGE_MAP_TABLE = "merged_accounts"

# Tables whose documents are reassigned in a merge, each mapped to
# (customer ID column, predicate selecting customer documents, output count column).
DOCUMENT_TABLES = {
    "oe_hdr": ("customer_id", "true", "orders_moved"),
    "invoice_hdr": ("customer_id", "true", "invoices_moved"),
    "payments": ("address_id", "payment_type = 'R'", "receipts_moved"),
}


def _group_linked_accounts(snapshot: Snapshot, edges: DataFrame) -> DataFrame:
    """Return accounts linked by (src, dst) edges, with each component's oldest account and size."""
    members = connected_components(edges).toDF("customer_id", "component")
    members = members.join(get_customers(snapshot), "customer_id")
    groups = members.groupBy("component").agg(
        F.min(seniority())["customer_id"].alias("group_id"),
        F.count("*").alias("group_size"),
    )
    return join_summary(members, groups, "component")


def find_duplicate_groups(snapshot: Snapshot) -> DataFrame:
    """Group accounts that match each other directly or transitively.

    All members of a block match each other, so one edge from each account probing the block to its
    lowest member ID gives the same connected components as generating all pairs.
    """
    accounts = stage(account_keys(snapshot))
    block_entries = visits(accounts, similar_names(accounts)).select(
        "block", "sign", "is_member", "account.customer_id"
    )
    blocks = (
        block_entries.where("is_member")
        .groupBy("block")
        .agg(F.count("*").alias("members"), F.min("customer_id").alias("lowest_id"))
    )
    matches = stage(
        join_summary(block_entries, blocks, "block")
        .withColumn("others", col("members") - col("is_member").cast("int"))
        .where(col("others") > 0)
        .select(
            "customer_id", "lowest_id", (col("sign") * col("others")).alias("matches")
        )
    )
    edges = matches.select("customer_id", "lowest_id").toDF("src", "dst")
    match_counts = matches.groupBy("customer_id").agg(
        F.sum("matches").alias("direct_matches")
    )
    return (
        _group_linked_accounts(snapshot, edges)
        .join(match_counts, "customer_id")
        .select(
            "customer_id",
            col("address_name").alias("customer_name"),
            "date_created",
            "group_id",
            "group_size",
            "direct_matches",
        )
    )


def build_survivor_map(snapshot: Snapshot) -> DataFrame:
    """Return (customer_id, survivor_id), mapping confirmed duplicates to their oldest account."""
    confirmed_edges = (
        get_customers(snapshot)
        .select(col("customer_id").alias("src"), inline("reviews"))
        .where("is_duplicate")
        .select("src", col("other_id").alias("dst"))
        .join(
            get_customers(snapshot).select(col("customer_id").alias("dst")),
            "dst",
            "left_semi",
        )
    )
    return (
        _group_linked_accounts(snapshot, confirmed_edges)
        .where(col("customer_id") != col("group_id"))
        .select("customer_id", col("group_id").alias("survivor_id"))
    )


def merge_accounts(store: TableStore) -> Version:
    """Publish orders, invoices and payments reassigned to surviving accounts, plus the merge map.

    Tables with no reassigned documents are not rewritten.
    """

    def apply_merge(draft: Draft) -> None:
        snapshot = draft.start.snapshot().for_rewriting(*DOCUMENT_TABLES)
        snapshot.verify("address")
        survivor_map = stage(build_survivor_map(snapshot))
        tables, counts = {}, []
        for name, (id_column, predicate, count_column) in DOCUMENT_TABLES.items():
            documents = snapshot[name].withColumn(
                "owner", when(expr(predicate), col(id_column))
            )
            tables[name] = (
                documents.join(
                    survivor_map.toDF("owner", "survivor_id"), "owner", "left"
                )
                .withColumn(id_column, coalesce("survivor_id", id_column))
                .select(snapshot[name].columns)
            )
            counts.append(
                documents.groupBy("owner").count().toDF("customer_id", count_column)
            )
        report = reduce(
            lambda left, right: left.join(right, "customer_id", "left"),
            counts,
            survivor_map,
        )
        draft.replace(**{MERGE_MAP_TABLE: report.fillna(0)})
        totals = [
            F.sum(count_column) for _, _, count_column in DOCUMENT_TABLES.values()
        ]
        moved_counts = draft.written(MERGE_MAP_TABLE).agg(*totals).first()
        draft.replace(
            **{
                name: df
                for (name, df), count in zip(tables.items(), moved_counts)
                if count
            }
        )

    return store.publish(apply_merge)
