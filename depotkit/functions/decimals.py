"""ERP decimal types and arithmetic helpers that preserve all nine decimal places."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

QUANTITY_TYPE = "decimal(19,9)"
COUNT_TYPE = "decimal(19,0)"
MONEY_TYPE = "decimal(19,2)"
# Cast to these types last: Spark reduces the scale when a result's precision would exceed 38.
TOTAL_TYPE = "decimal(38,9)"
COUNT_TOTAL_TYPE = "decimal(38,0)"
# Wide enough for any sum, with headroom to add and subtract without losing scale.
SUBTOTAL_TYPE = "decimal(34,9)"


def zero_if_null(col: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(col, lit(0))


def total(col: Column | str) -> Column:
    """Sum a column as `TOTAL_TYPE` for reporting, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(col)).cast(TOTAL_TYPE)


def any_nonzero(cols: Iterable[Column | str]) -> Column:
    """Check whether any column is non-null and nonzero. Never returns null."""
    return reduce(or_, [zero_if_null(col) != 0 for col in cols])


def all_zero(col_names: Iterable[str]) -> Column:
    """Check whether every column equals 0; null does not count as 0. Never returns null."""
    return reduce(and_, [F.col(name).eqNullSafe(0) for name in col_names])


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two quantities, preserving all 18 decimal places.

    Direct multiplication needs precision 39, so Spark rounds to scale 17, which can cause a
    double-rounding error on a later rounding to scale 9. Narrowing one operand by an unused
    leading digit avoids this.
    """
    narrow_type = "decimal(18,9)"
    return coalesce(
        left.try_cast(narrow_type) * right,
        left * right.try_cast(narrow_type),
        (left * right).cast("decimal(38,18)"),
    )


def estimate_amount(quantity: Column, unit_amount: Column) -> Column:
    """Estimate a monetary amount as quantity times unit amount, in floating point."""
    return quantity.cast("double") * unit_amount.cast("double")
