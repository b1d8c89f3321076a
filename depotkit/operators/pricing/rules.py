"""Effective-dated customer price rules and their precedence.

The most specific scope takes priority. Ties are broken by latest start, then highest rule ID.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    dense_rank,
    explode,
    expr,
    inline,
    length,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from depotkit.functions.decimals import QUANTITY_TYPE, exact_product
from depotkit.functions.times import timestamp_literal
from depotkit.operators.masters import get_customers
from depotkit.plans.ordered import running_max, with_running_aggregates
from depotkit.plans.staging import stage
from depotkit.sources import Snapshot

# Scopes from most to least specific, mapped to the column that a rule's `scope_key` must match.
SCOPE_COLUMNS = {
    "item": "inv_mast_uid",
    "group": "product_group_id",
    "supplier": "supplier_id",
    "default": None,
}
PRICING_METHODS = ["fixed", "list", "cost"]

RULE_SET_KEY = ["customer_id", "rule_scope", "scope_key"]


def _get_valid_rules(erp: Snapshot) -> DataFrame:
    """Return one row per valid rule. Within a rule set, the highest-priority `rule` sorts last."""
    scope_key = when(col("rule_scope") == "default", "").otherwise(col("scope_key"))
    return (
        get_customers(erp)
        .select("customer_id", inline("price_rules"))
        .where(
            col("rule_value").isNotNull() & col("price_method").isin(PRICING_METHODS)
        )
        .select(
            "customer_id",
            "rule_scope",
            scope_key.alias("scope_key"),
            struct(
                "valid_from",
                "rule_id",
                "valid_to",
                "rule_scope",
                "price_method",
                "rule_value",
            ).alias("rule"),
        )
    )


def _interval_contains(start: Column, end: Column, time: Column) -> Column:
    """Check whether `time` is in [start, end). A null time matches only if both bounds are null."""
    return (start.isNull() | (start <= time)) & (end.isNull() | (time < end))


def get_rules_at(erp: Snapshot, time: datetime) -> DataFrame:
    """Return the highest-priority rule in effect at `time` per customer, scope and scope key."""
    is_effective = _interval_contains(
        col("rule.valid_from"), col("rule.valid_to"), timestamp_literal(time)
    )
    return (
        _get_valid_rules(erp)
        .where(is_effective)
        .groupBy(RULE_SET_KEY)
        .agg(F.max("rule").alias("rule"))
    )


def build_rule_timelines(erp: Snapshot) -> DataFrame:
    """Return each rule set's effective `rule` from each `since` timestamp, or null if none applies.

    Uses a segment tree. A rule set's start and end times split its timeline into numbered spans.
    Each rule is assigned to the nodes (aligned blocks of 2 ** k spans) that cover its interval, and
    each span takes the highest-priority rule among the nodes containing it, so n overlapping rules
    cost O(n log n). Rows without a date use a separate span with `dated` set to false.
    """
    rule = col("rule")
    start = col("start")
    end = col("end")
    # A rule set is a subset of one customer's rule array, so it fits in a single task.
    rules = _get_valid_rules(erp).repartition(*RULE_SET_KEY)
    rule_set_window = Window.partitionBy(RULE_SET_KEY)
    endpoints = stack(
        lit(2), rule["valid_from"], lit(True), rule["valid_to"], lit(False)
    )
    is_unbounded_end = col("since").isNull() & ~col("starts")
    bounds = rules.select("*", endpoints.alias("since", "starts")).withColumn(
        "span",
        dense_rank().over(rule_set_window.orderBy(is_unbounded_end, "since")) - 1,
    )
    # Add the end span index to each rule's start row so that it represents the whole interval.
    end_span = F.max(when(~col("starts"), col("span")))
    bounds = bounds.withColumns(
        {
            "until": end_span.over(Window.partitionBy(*RULE_SET_KEY, "rule")),
            "levels": length(F.bin(F.max("span").over(rule_set_window))),
        }
    ).where(~is_unbounded_end)

    covers_node = col("starts") & (start < end)
    node_entries = stack(
        lit(3),
        *(expr("shiftright(span, level)"), lit(None)),
        *(when(covers_node & (start % 2 == 1), start), rule),
        *(when(covers_node & (end % 2 == 1), end - 1), rule),
    )
    dated = (
        bounds.withColumn("level", explode(sequence(lit(0), col("levels") - 1)))
        .withColumn("start", expr("shiftright(span - 1, level) + 1"))
        .withColumn("end", expr("shiftright(until, level)"))
        .select(*RULE_SET_KEY, "since", "level", node_entries.alias("run", "filed"))
        .where(col("run").isNotNull())
        .withColumn(
            "rule",
            F.max("filed").over(Window.partitionBy(*RULE_SET_KEY, "level", "run")),
        )
        .where(col("filed").isNull())
        .groupBy(*RULE_SET_KEY, "since")
        .agg(F.max("rule").alias("rule"), lit(True).alias("dated"))
    )
    unbounded_rules = rules.where(
        rule["valid_from"].isNull() & rule["valid_to"].isNull()
    )
    undated = unbounded_rules.groupBy(RULE_SET_KEY).agg(
        F.max(rule).alias("rule"), lit(False).alias("dated")
    )
    return dated.unionByName(undated, allowMissingColumns=True)


def lookup_rules_as_of(erp: Snapshot, df: DataFrame, time: str) -> DataFrame:
    """Return the effective rule for each rule set and timestamp (`at`) referenced by `df`.

    Performs an as-of join: lookups are sorted together with their rule set's changes, and each
    takes the latest change at or before its timestamp.
    """
    timelines = stage(build_rule_timelines(erp))
    scopes = [
        struct(lit(scope).alias("rule_scope"), _scope_key(scope).alias("scope_key"))
        for scope in SCOPE_COLUMNS
    ]
    lookups = (
        df.select("customer_id", col(time).alias("at"), inline(array(scopes)))
        .join(timelines.where(col("rule").isNotNull()), RULE_SET_KEY, "left_semi")
        .distinct()
        .withColumn("dated", col("at").isNotNull())
    )
    changes = timelines.select(
        *RULE_SET_KEY,
        "dated",
        col("since").alias("at"),
        struct("since", "rule").alias("change"),
    )
    change = col("change")
    forward_filled = with_running_aggregates(
        changes.unionByName(lookups, allowMissingColumns=True),
        [*RULE_SET_KEY, "dated"],
        ["at", change.isNull()],
        latest=running_max(change),
    )
    return forward_filled.where(change.isNull()).select(
        *RULE_SET_KEY, "at", "latest.rule"
    )


def apply_scope_rules(
    df: DataFrame, rules: DataFrame, scope: str, time: str | None = None
) -> DataFrame:
    """Override each row's `rule` with the matching rule in `scope`, if there is one.

    Apply scopes from least to most specific. `rules` comes from `get_rules_at`, or from
    `lookup_rules_as_of` if `time` names the pricing timestamp column in `df`.
    """
    scope_rules = rules.where(col("rule_scope") == scope).select(
        struct("*").alias("offered")
    )
    match = col("offered")
    join_condition = col("customer_id") == match["customer_id"]
    join_condition &= _scope_key(scope) == match["scope_key"]
    if time:
        join_condition &= col(time).eqNullSafe(match["at"])
    resolved_rule = (
        coalesce(match["rule"], "rule") if "rule" in df.columns else match["rule"]
    )
    return (
        df.join(scope_rules, join_condition, "left")
        .withColumn("rule", resolved_rule)
        .drop("offered")
    )


def _scope_key(scope: str) -> Column:
    """Build the join key that matches a row to a rule's `scope_key`."""
    return col(SCOPE_COLUMNS[scope]).cast("string") if SCOPE_COLUMNS[scope] else lit("")


def compute_price(
    list_price: str = "list_price", unit_cost: str = "unit_cost"
) -> Column:
    """Compute the price from a row's `rule`, falling back to the list price if it has no rule."""
    method = col("rule.price_method")
    value = col("rule.rule_value")
    base_price = when(method == "list", col(list_price)).otherwise(col(unit_cost))
    return (
        when(method.isNull(), col(list_price))
        .when(method == "fixed", value)
        .otherwise(exact_product(value, base_price).cast(QUANTITY_TYPE))
    )
