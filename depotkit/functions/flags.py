"""Null-safe predicates for flags and nullable values. Flags may be padded or lowercase."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trim, upper


def normalize_flag(col: Column | str) -> Column:
    """Trim and uppercase a flag, preserving nulls."""
    return upper(trim(col))


def is_yes(col: Column | str) -> Column:
    """Check whether the flag is Y. Never returns null, so `~is_yes(...)` matches null flags."""
    return normalize_flag(col).eqNullSafe("Y")


def is_no(col: Column | str) -> Column:
    """Check whether the flag is N. Never returns null; a null flag is neither Y nor N."""
    return normalize_flag(col).eqNullSafe("N")


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def all_not_null(*col_names: str) -> Column:
    """Check that no column is null. Unlike `dropna`, this supports Parquet predicate pushdown."""
    return reduce(and_, [F.col(name).isNotNull() for name in col_names])
