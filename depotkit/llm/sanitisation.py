"""Information-theoretic sanitisation of personal data.

Masking an identifier is not enough if it can be inferred from its context. Following Sánchez and
Batet ("C-sanitized: a privacy model for document redaction and sanitization", 2016), a term t
discloses the fraction PMI(c; t) / IC(c) of a protected entity c, where IC(c) = -log p(c) and
PMI(c; t) = log(p(c, t) / (p(c) p(t))). Probabilities are relative document frequencies. A term that
reaches the disclosure threshold is generalised, or removed if its generalisation also reaches it.

The protected entities are those detected by the `identifiers` module. Documents without
identifiers count towards the corpus statistics, but are neither modified nor shuffled.
"""

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    first,
    least,
    log,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from depotkit.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    normalize_identifier,
    find_identifiers,
)
from depotkit.llm.texts import (
    COUNTING_CHUNK_BYTES,
    PUNCTUATION,
    WORD,
    Units,
    as_numpy,
    to_valid_utf8,
    chunk_texts,
    normalize_terms,
    words,
)
from depotkit.plans.joins import join_summary, tiled_join
from depotkit.plans.staging import stage

MAX_DISCLOSURE = 0.9
MIN_SUPPORT = 2
STEM_LENGTH = 3
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def sanitise(
    docs: DataFrame,
    max_disclosure: float = MAX_DISCLOSURE,
    min_support: int = MIN_SUPPORT,
    taxonomy: Mapping[str, str] | None = None,
    spans: str | None = "spans",
    length: str | None = None,
) -> DataFrame:
    """Mask identifiers in `text` and generalise or remove disclosing terms, keeping every row.

    A term discloses an entity in its document if its disclosure is at least `max_disclosure` and
    the two co-occur in at least `min_support` distinct texts; a single co-occurrence is not
    evidence. A term generalises to its category in `taxonomy`, such as {"lyon": "city"}, falling
    back to its first three characters.

    `spans` names an output column of (kind, start, end), in code points of the original text:
    identifiers first, then the kinds "generalised" and "removed". It overwrites any column of that
    name; pass None to omit it. `length` optionally names a text length column to recompute for
    modified texts. All other columns are unchanged. A null text stays null and has no spans, and
    duplicate rows produce identical output.
    """
    taxonomy = {term.lower(): category for term, category in (taxonomy or {}).items()}
    rows_df = docs.select(struct("*").alias("row"))
    has_pii = _contains_identifier(to_valid_utf8("row.text"))
    pii_df = stage(
        rows_df.where(has_pii).withColumn("text_key", unhex(sha2("row.text", 224)))
    )
    disclosing_df = _find_disclosing_forms(
        docs, pii_df, max_disclosure, min_support, taxonomy
    )

    @arrow_udf(f"struct<text: string, spans: {SPANS_SCHEMA}>")
    def redact(texts: pa.Array, forms: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), forms.to_pylist())
        return pa.array(
            [
                _redact_text(text, set(text_forms or ()), taxonomy)
                for text, text_forms in pairs
            ]
        )

    updated_row = col("row").withField("text", col("new.text"))
    if length:
        updated_row = updated_row.withField(
            length, F.length("new.text").cast(docs.schema[length].dataType)
        )
    redacted_df = (
        join_summary(pii_df, disclosing_df, "text_key", "left")
        .select("row", redact(to_valid_utf8("row.text"), "forms").alias("new"))
        .select(updated_row.alias("row"), "new.spans")
    )
    result_df = redacted_df.union(
        rows_df.where(~has_pii).withColumn("spans", array().cast(SPANS_SCHEMA))
    )
    if spans:
        result_df = result_df.select(
            col("row").withField(spans, col("spans")).alias("row")
        )
    return result_df.select("row.*")


def _contains_identifier(text: Column) -> Column:
    @arrow_udf("boolean")
    def has_identifier(texts: pa.Array) -> pa.Array:
        is_match = as_numpy(pc.match_substring_regex(texts, PREFILTER_PATTERN))
        for row in np.flatnonzero(is_match):
            is_match[row] = bool(find_identifiers(texts[row].as_py()))
        return pa.array(is_match)

    return has_identifier(text)


def _find_disclosing_forms(
    docs: DataFrame,
    pii_df: DataFrame,
    max_disclosure: float,
    min_support: int,
    taxonomy: Mapping[str, str],
) -> DataFrame:
    """Return (text_key, forms): a text's terms and generalisations that disclose its entities."""
    texts_df = stage(
        pii_df.groupBy("text_key")
        .agg(first(to_valid_utf8("row.text")).alias("text"), count("*").alias("copies"))
        .withColumn("text_id", monotonically_increasing_id())
    )
    subjects_df = stage(_group_entities(texts_df, min_support))
    forms_df = stage(
        _forms_by_text(texts_df.join(subjects_df, "text_id", "left_semi"), taxonomy)
    )
    frequencies_df = _document_frequencies(docs, taxonomy).where(
        col("form_docs") >= min_support
    )
    forms_df = stage(join_summary(forms_df, frequencies_df, "form"))
    doc_count = docs.count()

    def is_disclosing(joint_docs: Column) -> Column:
        information_content = log(doc_count / col("subject.docs"))
        pmi = information_content + log(joint_docs / col("form_docs"))
        return (information_content > 0) & (pmi >= max_disclosure * information_content)

    # The smaller document frequency is an upper bound on co-occurrence, which prunes common words.
    candidates_df = stage(
        tiled_join(subjects_df, forms_df, "text_id", ("subject", "form")).where(
            is_disclosing(least("subject.docs", "form_docs"))
        )
    )
    disclosures_df = (
        candidates_df.groupBy("subject", "form", "form_docs")
        .agg(count("*").alias("support"), F.sum("copies").alias("joint_docs"))
        .where((col("support") >= min_support) & is_disclosing(col("joint_docs")))
    )
    return (
        join_summary(candidates_df, disclosures_df, ["subject", "form"], "left_semi")
        .groupBy("text_id")
        .agg(collect_set("form").alias("forms"))
        .join(texts_df, "text_id")
        .select("text_key", "forms")
    )


def _group_entities(texts_df: DataFrame, min_support: int) -> DataFrame:
    """Return (text_id, copies, subject) for entities in at least `min_support` distinct texts.

    Entities that occur in exactly the same texts have identical statistics and are grouped into one
    subject. This avoids cross joining every address with every word of a republished directory.
    """

    @arrow_udf("array<string>")
    def extract_entities(batch: pa.Array) -> pa.Array:
        entities = [
            {normalize_identifier(text, span) for span in find_identifiers(text)}
            for text in batch.to_pylist()
        ]
        return pa.array(entities, pa.list_(pa.string()))

    mentions_df = stage(
        texts_df.select(
            "text_id", "copies", explode(extract_entities("text")).alias("entity")
        )
    )
    subject = struct(
        F.sum("copies").alias("docs"),
        F.min("text_id").alias("first_text"),
        bit_xor(xxhash64("text_id")).alias("texts_hash"),
    )
    frequent_entities_df = (
        mentions_df.groupBy("entity")
        .agg(subject.alias("subject"), count("*").alias("support"))
        .where(col("support") >= min_support)
    )
    frequent_mentions_df = join_summary(mentions_df, frequent_entities_df, "entity")
    return frequent_mentions_df.select("text_id", "copies", "subject").distinct()


def _forms_by_text(texts_df: DataFrame, taxonomy: Mapping[str, str]) -> DataFrame:
    """Return the distinct (text_id, form) pairs."""

    def explode_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                for units in _extract_forms(batch["text"][chunk], taxonomy):
                    text_ids = batch["text_id"][chunk].take(units.owner)
                    forms = units.spellings.take(units.code)
                    yield pa.record_batch({"text_id": text_ids, "form": forms})

    forms_df = texts_df.select("text_id", "text").mapInArrow(
        explode_forms, "text_id long, form string"
    )
    return forms_df.where(col("form") != "")


def _document_frequencies(docs: DataFrame, taxonomy: Mapping[str, str]) -> DataFrame:
    """Return (form, form_docs) for the corpus, pre-aggregating each chunk before the shuffle."""

    def count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], COUNTING_CHUNK_BYTES):
                for units in _extract_forms(batch["text"][chunk], taxonomy):
                    counts = np.bincount(units.code, minlength=len(units.spellings))
                    yield pa.record_batch({"form": units.spellings, "docs": counts})

    texts_df = docs.select(to_valid_utf8().alias("text"))
    partial_counts_df = texts_df.mapInArrow(count_forms, "form string, docs long")
    return partial_counts_df.groupBy("form").agg(F.sum("docs").alias("form_docs"))


def _extract_forms(texts: pa.Array, taxonomy: Mapping[str, str]) -> tuple[Units, Units]:
    """Return the distinct terms and the distinct generalisations of each text."""
    text_words = words(texts)
    terms, _ = text_words.respelled(normalize_terms(text_words.spellings)).distinct()
    generalisations, _ = terms.respelled(
        _generalise_terms(terms.spellings, taxonomy)
    ).distinct()
    return terms, generalisations


def _generalise_terms(terms: pa.Array, taxonomy: Mapping[str, str]) -> pa.Array:
    """Map each term to its `[category]` or stem (`ste*`). Unlike terms, both end in punctuation."""
    stems = pc.utf8_replace_slice(terms, STEM_LENGTH, 2**31, "*")
    categories = pa.array([f"[{name}]" for name in taxonomy.values()], terms.type)
    indices = pc.index_in(terms, pa.array(list(taxonomy), terms.type))
    return pc.coalesce(categories.take(indices), stems)


def _redact_text(
    text: str, disclosing_forms: set[str], taxonomy: Mapping[str, str]
) -> dict:
    edits = {span: f"[{span.kind.upper()}]" for span in find_identifiers(text)}
    if disclosing_forms:
        edits |= sorted(_term_edits(text, list(edits), disclosing_forms, taxonomy))
    pieces, cursor = [], 0
    for span in sorted(edits, key=lambda span: (span.start, -span.end)):
        if span.end > cursor:
            pieces += [text[cursor : span.start], edits[span]]
            cursor = span.end
    return {
        "text": "".join(pieces) + text[cursor:],
        "spans": [span._asdict() for span in edits],
    }


def _term_edits(
    text: str,
    identifiers: list[Span],
    disclosing_forms: set[str],
    taxonomy: Mapping[str, str],
) -> Iterator[tuple[Span, str]]:
    """Yield (span, replacement) for each disclosing term that does not overlap an identifier."""
    is_masked = np.zeros(len(text), bool)
    for span in identifiers:
        is_masked[span.start : span.end] = True
    terms = normalize_terms(pa.array(re.findall(WORD, text), pa.string()))
    forms = zip(terms.to_pylist(), _generalise_terms(terms, taxonomy).to_pylist())
    for word, (term, generalisation) in zip(re.finditer(WORD, text), forms):
        if term not in disclosing_forms or is_masked[word.start() : word.end()].any():
            continue
        start = word.end() - len(word[0].lstrip(PUNCTUATION))
        end = word.start() + len(word[0].rstrip(PUNCTUATION))
        if generalisation in disclosing_forms or generalisation == f"{term}*":
            yield Span("removed", start, end), "[REMOVED]"
        else:
            yield Span("generalised", start, end), generalisation
