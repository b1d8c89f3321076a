"""Pattern-based PII detection for emails, IP addresses, card numbers and phone numbers.

Each kind is matched independently, leftmost first and without overlap. A match that fails
validation is discarded entirely. Every search runs in linear time, regardless of the input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Every identifier contains a match for this pattern, which is much cheaper to search for.
PREFILTER_PATTERN = r"@|[0-9][ ().-]*[0-9]"

EMAIL_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# The lookbehind prevents a failed match from being retried inside the same run of digits.
IP_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SEPARATORS = str.maketrans("", "", " ().+-")


class Span(NamedTuple):
    """A half-open range [start, end) of code point offsets in a text."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return all identifier spans, ordered by `IDENTIFIER_KINDS` and then by start offset.

    Spans of different kinds may overlap.
    """
    numeric_matchers = (
        ("ip", IP_ADDRESS, _is_ip_address),
        ("card", CARD_NUMBER, _is_card_number),
        ("phone", PHONE_NUMBER, _is_phone_number),
    )
    return [
        *_find_emails(text),
        *[
            Span(kind, *match.span())
            for kind, pattern, is_valid in numeric_matchers
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ],
    ]


def normalize_identifier(text: str, span: Span) -> str:
    """Return the identifier's canonical form, independent of spacing and case."""
    value = text[span.start : span.end].lower()
    return f"{span.kind}:{value.translate(SEPARATORS) if span.kind in ('card', 'phone') else value}"


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by matching the domain, then scanning backwards for the local part.

    A left-to-right search would retry at every position of a long word.
    """
    min_start = 0
    for domain in MAIL_DOMAIN.finditer(text):
        at_index = domain.start()
        start = min_start + len(
            text[min_start:at_index].rstrip(EMAIL_LOCAL_PART_CHARACTERS)
        )
        if start < at_index:
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < at_index else at_index


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = match.translate(SEPARATORS)
    if not 16 <= len(digits) <= 19:
        return False
    luhn_terms = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 8 <= len(match.translate(SEPARATORS)) <= 15
