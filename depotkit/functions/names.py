"""Normalize names, phone numbers and postal codes into match keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
)

MIN_PHONE_DIGITS = 7


def trim_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def normalize_name(name: Column | str) -> Column:
    """Return a name's letters and digits, lowercased with accents preserved, or null if none."""
    return trim_to_null(regexp_replace(lower(name), r"[^\p{L}\p{Nd}]+", ""))


def normalize_phone(phone: Column | str) -> Column:
    """Strip non-digits, returning null for placeholders (too short or a single repeated digit)."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return trim_to_null(
        regexp_extract(digits, rf"^(?!(\d)\1*+$)\d{{{MIN_PHONE_DIGITS},}}$", 0)
    )
