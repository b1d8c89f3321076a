"""Helpers for processing the child arrays nested in a document row without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    call_function,
    coalesce,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from depotkit.functions.decimals import SUBTOTAL_TYPE, zero_if_null


def empty_if_null(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())


def length(values: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return zero_if_null(array_size(values)).cast("long")


def sorted_distinct(values: Column | str) -> Column:
    """Return the distinct non-null values in ascending order, or an empty array for null input."""
    return sort_array(array_except(empty_if_null(values), array(lit(None))))


def concat_distinct(values: Column | str, separator: str) -> Column:
    """Join the distinct non-null values into a string, or return null if there are none.

    Values are sorted in ascending order before being cast to strings.
    """
    values = sorted_distinct(values)
    return when(size(values) > 0, array_join(values.cast("array<string>"), separator))


def list_sum(values: Column | str) -> Column:
    """Sum an array of quantities, treating null elements and a null array as 0."""
    return aggregate(
        coalesce(values, array(lit(0))),
        lit(0).cast(SUBTOTAL_TYPE),
        lambda acc, x: (acc + zero_if_null(x)).cast(SUBTOTAL_TYPE),
    )


def true_condition_names(**conditions: Column) -> Column:
    """Return an array with the names of the conditions that are true."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return array_except(array(*names), array(lit(None)))


def sorted_by(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Sort an array of structs by a key function, regardless of the struct's field order."""
    keyed = transform(entries, lambda entry: struct(key(entry), entry.alias("entry")))
    return sort_array(keyed)["entry"]


def left_join_arrays(
    left: Column | str, right: Column | str, on: tuple[str, str], name: str
) -> Column:
    """Left join two struct arrays within a row, adding the match from `right` as field `name`.

    `on` holds the left and right join keys. The right array is sorted once and binary searched,
    which avoids quadratic cost on very long documents.
    """
    left_key, right_key = on
    return _evaluate_once(
        sorted_by(
            F.filter(right, lambda x: x[right_key].isNotNull()), lambda x: x[right_key]
        ),
        lambda sorted_right: transform(
            left,
            lambda x: x.withField(
                name, _binary_search(sorted_right, right_key, x[left_key])
            ),
        ),
    )


def _binary_search(sorted_entries: Column, key: str, target: Column) -> Column:
    """Return the first entry whose key equals `target`, or null if there is no match.

    Builds the lower-bound index one bit at a time, then checks the entry at that index.
    """

    def advance_lower_bound(lower: Column, bit: Column) -> Column:
        mid = lower + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_entries, mid - 1)[key] < target, mid).otherwise(lower)

    def get_match(lower: Column) -> Column:
        return when(
            get(sorted_entries, lower)[key] == target, get(sorted_entries, lower)
        )

    bits = sequence(F.length(F.bin(array_size(sorted_entries))) - 1, lit(0))
    return aggregate(bits, lit(0), advance_lower_bound, get_match)


def group_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Sort an array of structs and split it into one array per key; null keys form one group.

    The sort dominates the cost, regardless of the number of groups.
    """

    def split_by_key(sorted_entries: Column) -> Column:
        offsets = array_compact(
            transform(
                sorted_entries,
                lambda entry, i: when(
                    (i == 0) | ~key(entry).eqNullSafe(key(get(sorted_entries, i - 1))),
                    i,
                ),
            )
        )
        return _evaluate_once(
            offsets,
            lambda offsets: transform(
                offsets,
                lambda start, i: F.slice(
                    sorted_entries,
                    start + 1,
                    coalesce(get(offsets, i + 1), size(sorted_entries)) - start,
                ),
            ),
        )

    return _evaluate_once(sorted_by(entries, key), split_by_key)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `expr` once and pass it to `func`, avoiding per-element evaluation in lambdas."""
    return transform(array(expr), func)[0]
