"""Tests for SimHash fingerprints and the Gray-order index against brute-force references."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from depotkit.llm import queries
from depotkit.llm.gray_index import find_hamming_edges, with_gray_rank
from depotkit.llm.simhash import drop_near_duplicates, simhash_groups
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_extra_columns_kept,
    edge_case_documents,
    generate_text,
    connected_components,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_groups(fingerprints, max_distance=3):
    pairs = combinations(enumerate(fingerprints), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= max_distance]
    return connected_components(len(fingerprints), edges)


def expected_rows(rows):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return [
        (row[0], bits, min({rows[index][0] for index in group} - {None}, default=None))
        for row, bits, group in zip(rows, fingerprints, reference_groups(fingerprints))
    ]


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (n, f"{generate_text(n % 7, 500)} extra{n}", "a") for n in range(70)
    ]
    extra_rows = [(70, generate_text(1, 500).upper(), "a"), (71, "two words", "a")]
    return near_duplicates + extra_rows + edge_case_documents()


def test_groups_match_brute_force(spark, rows):
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    expected = [
        (doc_id, to_signed_int64(bits), group)
        for doc_id, bits, group in expected_rows(rows)
    ]
    assert len({bits for _, bits, group in expected if group == 1}) > 1
    assert_same_rows(simhash_groups(docs).collect(), expected)


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    deduplicated = drop_near_duplicates(docs).collect()
    groups = reference_groups([reference_fingerprint(text) for _, text, _ in rows])
    canonical_ids = {
        min(group): (row[2],) for group, row in zip(groups, expected_rows(rows))
    }
    assert_same_rows([(row.doc_id,) for row in deduplicated], canonical_ids.values())
    assert_extra_columns_kept(deduplicated)


@pytest.mark.parametrize(("max_distance", "page_size"), [(3, 10_000), (3, 7), (6, 50)])
def test_index_preserves_connected_components_across_page_sizes(
    spark, max_distance, page_size
):
    rng = random.Random(max_distance)
    # Many fingerprints share their upper 42 bits, so some trees span many pages.
    clustered = {
        0xFEDC_BA98_7640_0000 | rng.getrandbits(22)
        for _ in range(1_200 // max_distance)
    }
    scattered = [rng.getrandbits(64) for _ in range(100)]
    for _ in range(500):
        bits_to_flip = rng.sample(range(64), rng.randint(1, max_distance + 1))
        scattered.append(rng.choice(scattered) ^ sum(1 << bit for bit in bits_to_flip))
    fingerprints = sorted(clustered | set(scattered))
    node_ids = {to_signed_int64(bits): index for index, bits in enumerate(fingerprints)}

    df = spark.createDataFrame([(bits,) for bits in node_ids], "fingerprint long")
    edges = find_hamming_edges(df, max_distance, page_size).collect()
    actual = connected_components(
        len(node_ids), [(node_ids[src], node_ids[dst]) for src, dst in edges]
    )
    assert actual == reference_groups(fingerprints, max_distance)


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    ranked = (
        with_gray_rank(spark.range(256).toDF("fingerprint")).orderBy("rank").collect()
    )
    assert {
        (a.fingerprint ^ b.fingerprint).bit_count() for a, b in zip(ranked, ranked[1:])
    } == {1}


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, small):
    rows = (
        spark.read.parquet(f"{small}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{bits:016x}", group) for doc_id, bits, group in expected_rows(rows)
    ]
    assert_same_rows(queries.simhash_duplicate_groups(spark, small).collect(), expected)
