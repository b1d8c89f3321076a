"""Tests for redacting identifiers and quasi-identifiers. All PII is synthetic."""

import hashlib
import math
import random
import re
import time
from collections import Counter

import pytest

from depotkit.llm import queries
from depotkit.llm.identifiers import (
    PREFILTER_PATTERN,
    IDENTIFIER_KINDS,
    find_identifiers,
)
from depotkit.llm.sanitisation import sanitise
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_extra_columns_kept,
    edge_case_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_identifiers(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def test_identifiers_match_reference_regexes():
    rng, kind_counts = random.Random(0), Counter()
    fragments = [
        *"a_é@@...+- ()019",
        "256",
        "007",
        "4242",
        "4242 4242",
        "1.2",
        "b.c",
        "+1 5",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        spans = find_identifiers(text)
        assert spans == list(reference_identifiers(text)), text
        assert not spans or re.search(PREFILTER_PATTERN, text)
        kind_counts.update(span.kind for span in spans)
    assert set(kind_counts) == set(IDENTIFIER_KINDS)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1", "1 ", "@a.a"])
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start = time.process_time()
    find_identifiers(unit * 200_000)
    assert time.process_time() - start < 5


def test_quasi_identifiers_are_generalised_or_removed(spark):
    rows = [
        (1, "Mail Jo@example.com, the harpist of (Zyxel) in Lyon.", "a"),
        (2, "😀 the harpist jo@example.com left Zyxel and Lyon once", "a"),
        (3, "Call +1 555 010 9999 or 10.0.0.1@example.org, 4242 4242 4242 4242", "a"),
        *[(n, f"mail the hardy folk of Paris in week{n}", "a") for n in range(10, 60)],
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows + edge_case_documents(), DOCUMENTS_SCHEMA)
    )
    result = sanitise(docs, taxonomy={"Lyon": "city", "Paris": "city"}).collect()
    redacted = {row.doc_id: row for row in result if row.spans}
    assert {doc_id: row.text for doc_id, row in redacted.items()} == {
        1: "Mail [EMAIL], the har* of ([REMOVED]) in [city].",
        2: "😀 the har* [EMAIL] left [REMOVED] and [city] once",
        3: "Call [PHONE] or [EMAIL], [CARD]",
    }
    assert redacted[2].spans == [
        ("email", 14, 28),
        ("generalised", 6, 13),
        ("generalised", 44, 48),
        ("removed", 34, 39),
    ]
    assert_same_rows(
        [row[:3] for row in result if not row.spans], rows[3:] + edge_case_documents()
    )
    assert_extra_columns_kept(result)


def test_disclosure_matches_brute_force(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(300):
        person = rng.randrange(40)
        words = [f"word{rng.randrange(150)}", f"trait{person}", f"town{person // 2}"]
        emails = [f"p{person}@example.com"] if rng.random() < 0.7 else []
        texts += [" ".join(rng.sample(words, 2) + emails)] * rng.choice([1, 1, 3])

    def find_texts(*terms):
        return [text for text in texts if set(terms) <= set(text.split())]

    def discloses(term, entity):
        information_content = math.log(len(texts) / len(find_texts(entity)))
        pmi = information_content + math.log(
            len(find_texts(term, entity)) / len(find_texts(term))
        )
        return (
            len(set(find_texts(term, entity))) >= 2
            and pmi >= 0.85 * information_content
        )

    expected = [
        (doc_id, term)
        for doc_id, (*terms, last_token) in enumerate(map(str.split, texts))
        for term in terms
        if "@" in last_token and discloses(term, last_token)
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    actual = [
        (row.doc_id, texts[row.doc_id][span.start : span.end])
        for row in sanitise(docs, max_disclosure=0.85).collect()
        for span in row.spans
        if span.kind != "email"
    ]
    assert len(expected) > 50
    assert_same_rows(actual, expected)


def test_duplicated_contact_list_is_treated_as_one_entity(spark):
    contacts = " ".join(f"name{n} p{n}@example.com" for n in range(20_000))
    rows = [(1, contacts, "a"), (2, f"{contacts} again", "a"), (3, "other words", "a")]
    result = (
        sanitise(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
        .where("doc_id = 2")
        .first()
    )
    assert result.text == "[REMOVED] [EMAIL] " * 20_000 + "again"


def test_empty_input_returns_no_rows(spark):
    assert sanitise(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect() == []


def test_query_reports_all_identifiers(spark, sample):
    texts = dict(
        spark.read.parquet(f"{sample}/documents.parquet")["doc_id", "text"].collect()
    )
    report = queries.personal_data_spans(spark, sample).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = list(reference_identifiers(texts[row.doc_id]))
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        )
        assert row.base_sha256 == hashlib.sha256(serialised.encode()).hexdigest()
        assert row.spans.startswith(serialised) and bool(row.spans) == bool(spans)
