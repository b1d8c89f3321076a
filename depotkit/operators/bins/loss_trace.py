"""Trace inventory count shortages to the bins the missing stock could have reached.

Movements form a graph whose nodes (`place`) are bins and in-transit moves, and whose edges are
move legs. Modelling a move as a node avoids a cross product of its outgoing and incoming legs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    inline,
    lit,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from depotkit.functions.flags import all_not_null, holds
from depotkit.functions.lists import group_entries
from depotkit.functions.times import epoch_seconds
from depotkit.operators.bins.activity import BIN_KEYS, get_move_legs
from depotkit.plans.ordered import with_row_number
from depotkit.plans.staging import restage, stage
from depotkit.sources import Snapshot

STOCK_KEY = ["inv_mast_uid", "location_id"]

# A shortage's legs are split into chunks of this size, each traversed within a single row.
MAX_LEGS_PER_SWEEP = 1_000
BIN_PREFIX = "bin "


def bin_loss_trace(
    snapshot: Snapshot, max_swept_legs: int = MAX_LEGS_PER_SWEEP
) -> DataFrame:
    """Return the bins reachable from each shortage, with the earliest arrival time.

    A path starts in the shortage bin after that bin's previous count, and each move departs no
    earlier than the previous one arrived. Each iteration processes only the shortages with new or
    earlier arrivals, extending each path to the end of its chunk of legs. Iteration stops when no
    arrival improves.
    """
    shortages = stage(get_latest_shortages(snapshot))
    legs = stage(_get_legs_since_last_count(snapshot, shortages))
    # Seed the shortage bin with a null timestamp, which sorts before every arrival.
    reached = shortages.select(
        *STOCK_KEY,
        _bin_label("short_bin").alias("place"),
        lit(None).cast("timestamp_ntz").alias("reached_at"),
        lit(True).alias("improved"),
    )
    improved = True
    while improved:
        arrivals = _sweep_reachable_nodes(
            legs, reached.where("improved"), max_swept_legs
        )
        reached, improved = restage(
            reached, _merge_earliest_arrivals(reached, arrivals), count_if("improved")
        )
    return (
        reached.where(
            col("reached_at").isNotNull() & col("place").startswith(BIN_PREFIX)
        )
        .withColumn("bin_id", substr("place", lit(len(BIN_PREFIX) + 1)))
        .join(shortages, STOCK_KEY)
        .select(*BIN_KEYS, "short_bin", "short_at", "reached_at")
    )


def get_latest_shortages(snapshot: Snapshot) -> DataFrame:
    """Return the latest shortage per item and location, with that bin's previous count time."""
    adjustments = snapshot.document_line_bin.where(
        (col("document_type") == "AJ")
        & all_not_null(*BIN_KEYS, "quantity", "date_created")
    )
    shortage = struct(
        (-epoch_seconds("date_created")).alias("age"),
        col("bin_id"),
        col("date_created").alias("short_at"),
    )
    latest_shortages = (
        adjustments.where(col("quantity") < 0)
        .groupBy(STOCK_KEY)
        .agg(F.min(shortage).alias("shortage"))
        .select(*STOCK_KEY, "shortage.bin_id", "shortage.short_at")
    )
    prior_count_time = when(col("date_created") < col("short_at"), col("date_created"))
    return (
        adjustments.join(latest_shortages, BIN_KEYS)
        .groupBy(STOCK_KEY)
        .agg(
            F.min("bin_id").alias("short_bin"),
            F.min("short_at").alias("short_at"),
            F.max(prior_count_time).alias("counted_at"),
        )
    )


def _bin_label(bin_column: str) -> Column:
    return concat(lit(BIN_PREFIX), bin_column)


def _get_legs_since_last_count(snapshot: Snapshot, shortages: DataFrame) -> DataFrame:
    """Return each shortage's legs as (`source`, `target`) edges, numbered chronologically."""
    scanned_at = col("date_created")
    is_outgoing = col("quantity") < 0
    bin_node = _bin_label("bin_id")
    move_node = concat_ws("/", "document_no", "line_no")
    legs = (
        get_move_legs(snapshot)
        .where(col("bin_id").isNotNull())
        .join(shortages, STOCK_KEY)
        .where(col("counted_at").isNull() | (scanned_at > col("counted_at")))
        .where(scanned_at <= col("short_at"))
        .select(
            *STOCK_KEY,
            scanned_at.alias("at"),
            struct("document_no", "line_no", (~is_outgoing).alias("arrives")).alias(
                "leg"
            ),
            when(is_outgoing, bin_node).otherwise(move_node).alias("source"),
            when(is_outgoing, move_node).otherwise(bin_node).alias("target"),
        )
        .distinct()
    )
    return with_row_number(
        legs, STOCK_KEY, ["at", "leg", "source", "target"], "position"
    ).drop("leg")


def _sweep_reachable_nodes(
    legs: DataFrame, frontier: DataFrame, chunk_size: int
) -> DataFrame:
    """Return (place, reached_at) for nodes reachable from `frontier` within one chunk of legs."""
    is_time_valid = col("reached_at").isNull() | (col("at") >= col("reached_at"))
    leg = struct("position", "at", "source", "target", "from_start")
    chunks = (
        legs.join(frontier, STOCK_KEY, "left_semi")
        .join(
            frontier.withColumnRenamed("place", "source"),
            [*STOCK_KEY, "source"],
            "left",
        )
        .withColumn("from_start", holds(col("improved") & is_time_valid))
        .groupBy(*STOCK_KEY, ceil(col("position") / chunk_size))
        .agg(
            sort_array(collect_list(leg)).alias("legs"),
            F.max("from_start").alias("entered"),
        )
        .where("entered")
    )
    empty_visits = array().cast(
        "array<struct<place: string, reached_at: timestamp_ntz>>"
    )
    legs_by_time = group_entries(col("legs"), lambda leg: leg["at"])
    return chunks.select(
        *STOCK_KEY,
        inline(aggregate(legs_by_time, empty_visits, _extend_visits_at_timestamp)),
    )


def _extend_visits_at_timestamp(visits: Column, legs: Column) -> Column:
    """Extend `visits` by breadth-first search over same-timestamp legs, taken in any order."""
    visited = visits["place"]

    def get_new_targets(predicate: Callable[[Column], Column], seen: Column) -> Column:
        traversed = F.filter(
            legs, lambda leg: predicate(leg) & ~array_contains(seen, leg["target"])
        )
        return array_distinct(traversed["target"])

    def build_state(found: Column, frontier: Column) -> Column:
        return struct(found, frontier).cast(
            "struct<found: array<string>, newest: array<string>>"
        )

    def expand_frontier(state: Column, _: Column) -> Column:
        frontier = state["newest"]
        found = concat(state["found"], frontier)
        seen = concat(visited, found)
        next_frontier = get_new_targets(
            lambda leg: array_contains(frontier, leg["source"]), seen
        )
        return when(size(frontier) > 0, build_state(found, next_frontier)).otherwise(
            state
        )

    def is_source_reached(leg: Column) -> Column:
        return leg["from_start"] | array_contains(visited, leg["source"])

    def build_visit(node: Column) -> Column:
        return struct(node.alias("place"), legs[0]["at"].alias("reached_at"))

    # One iteration per leg is enough: no path can use more legs than exist at this timestamp.
    initial_state = build_state(array(), get_new_targets(is_source_reached, visited))
    return concat(
        visits,
        transform(
            aggregate(legs, initial_state, expand_frontier)["found"], build_visit
        ),
    )


def _merge_earliest_arrivals(reached: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Keep the earliest arrival per node, setting `improved` if it is new or strictly earlier."""
    return (
        reached.withColumn("improved", lit(False))
        .unionByName(arrivals.withColumn("improved", lit(True)))
        .groupBy(*STOCK_KEY, "place")
        .agg(F.min(struct("reached_at", "improved")).alias("earliest"))
        .select(*STOCK_KEY, "place", "earliest.*")
    )
