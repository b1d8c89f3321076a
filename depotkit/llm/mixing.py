"""Mix sources to target weights with capped water-filling, using only Spark SQL functions.

A word budget is allocated across sources by weight. A source that would be repeated more than
`max_epochs` times is capped, and its shortfall is redistributed to the other sources until all
targets are feasible. Each document is then sampled once per full epoch of its source. For the
remaining fractional epoch, documents are sampled in a seeded random order until the target is
reached, so a source misses its target by at most half of one document.

A null source is treated as a regular source, and null text has a word count of zero. Rows with the
same id and text share a sampling hash, so they count as one document in the sampling order and get
the same number of copies.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from depotkit.llm.texts import WORD
from depotkit.plans.ordered import running_sum, with_row_number, with_running_aggregates
from depotkit.plans.staging import stage, stage_measured

MAX_EPOCHS = 3.0


class MixPlan(NamedTuple):
    """A sampling plan with per-document sizes and hashes, and per-source targets and cutoffs."""

    documents: DataFrame
    sources: DataFrame
    seed: int

    def allocation(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, source, copies) per planned row."""
        return self.documents.join(self.sources, "origin").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * _copy_count()).alias("taken"),
            "origin.source",
            _copy_count().alias("copies"),
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Repeat each row by its planned copy count, preserving the input columns."""
        return (
            docs.select(
                _source_join_key(), _sampling_hash(self.seed), struct("*").alias("row")
            )
            .join(self.sources, "origin")
            .select("row", explode(array_repeat(lit(0), _copy_count().cast("int"))))
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Plan a weighted mix with a budget of `budget_share` times the total word count.

    `docs` has (doc_id, text, source) and `weights` has (source, weight). Other columns are ignored.
    Sources without a positive weight are not sampled, and multiple weights for a source are summed.
    If the budget exceeds the combined caps, every weighted source stops at its cap. The result is
    deterministic for the same rows and seed, regardless of partitioning.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("budget_share and max_epochs must not be negative")
    word_count = zeroifnull(regexp_count("text", lit(WORD))).cast("long")
    documents, total_words = stage_measured(
        docs.select(
            "doc_id", _source_join_key(), _sampling_hash(seed), word_count.alias("size")
        ),
        F.sum("size"),
    )
    weights = weights.select(_source_join_key(), col("weight").cast("double")).where(
        col("weight") > 0
    )
    sources = stage(
        documents.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy("origin").agg(F.sum("weight").alias("weight")),
            "origin",
            "left",
        )
        .withColumn("weight", zeroifnull("weight"))
        .withColumn("cap", col("source_size") * float(max_epochs))
    )
    level = solve_water_filling(sources, budget_share * (total_words or 0))
    targets = sources.withColumn(
        "target", least("cap", level * col("weight"))
    ).withColumn("epochs", zeroifnull(floor(try_divide("target", "source_size"))))
    source_plan = stage(
        targets.join(_compute_sampling_cutoffs(documents, targets), "origin", "left")
    )
    return MixPlan(documents, source_plan, seed)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), cycling `weights` over sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_row_number(sources, [], [asc_nulls_last("source")], "rank")
    weight = lit([float(weight) for weight in weights])[
        (col("rank") - 1) % len(weights)
    ]
    return ranked.select("source", weight.alias("weight"))


def solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Return the words per unit of `weight` that fill the budget, limiting each source to `cap`.

    Each iteration caps the saturated sources and redistributes the remaining budget to the others.
    """
    level = 0.0
    while True:
        is_capped = col("cap") <= level * col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, col("cap"))), F.sum(when(~is_capped, col("weight")))
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget - (capped_words or 0)) / uncapped_weight) <= level
        ):
            return level
        level = next_level


def _compute_sampling_cutoffs(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """Return (origin, last_draw): the largest sampling hash in each source's fractional epoch."""
    sizes_by_hash = documents.groupBy("origin", "draw").agg(F.sum("size").alias("size"))
    running_totals = with_running_aggregates(
        sizes_by_hash, ["origin"], ["draw"], before=running_sum(col("size"))
    )
    remainder = col("target") - col("epochs") * col("source_size")
    return (
        running_totals.join(targets, "origin")
        .where(col("before") + col("size") / 2 < remainder)
        .groupBy("origin")
        .agg(F.max("draw").alias("last_draw"))
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("draw")


def _copy_count() -> Column:
    return col("epochs") + when(col("draw") <= col("last_draw"), 1).otherwise(0)
