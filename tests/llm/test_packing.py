"""Tests for tokenization, bin completion and sequence packing."""

import os
import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from depotkit.llm import queries
from depotkit.llm.bin_completion import (
    best_fit_decreasing,
    count_bins,
    complete_bins,
    is_dominated,
)
from depotkit.llm.packing import assemble_sequences, pack_pieces
from depotkit.llm.tokens import DEFAULT_TOKENIZER, tokenize_documents
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_extra_columns_kept,
    edge_case_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values


def tokenizer_file(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, max_tokens, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids), 0, -max_tokens)[::-1]
        for chunk_idx, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_idx, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def optimal_bins(lengths, capacity):
    @cache
    def min_bins(num_packed, residuals):
        if num_packed == len(lengths):
            return len(residuals)
        length = lengths[num_packed]
        options = (*residuals, capacity)
        return min(
            min_bins(
                num_packed + 1,
                tuple(sorted((*residuals[:i], residual - length, *residuals[i + 1 :]))),
            )
            for i, residual in enumerate(options)
            if residual >= length
        )

    return min_bins(0, ())


def assert_all_packed(bins, counts):
    packed_counts = Counter()
    for pattern, num_bins in bins:
        assert sum(length * count for length, count in pattern) < len(counts)
        for length, count in pattern:
            packed_counts[length] += count * num_bins
    assert packed_counts == Counter(dict(enumerate(counts.tolist())))


def assert_contiguous(rows, capacity):
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    for _, chunks in groupby(sorted_rows, lambda row: row.sequence_id):
        offsets, lengths = zip(*[(row.offset, row.length) for row in chunks])
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_chunks_match_reference_token_ids(spark, name):
    rng = random.Random(0)
    fragments = [*"   \n\t\u00a0\u3000\x1f\x85aé1.😀", "'s", "the", "<|endoftext|>"]
    rows = [(n, "".join(rng.choices(fragments, k=n % 40)), "a") for n in range(3_000)]
    rows += edge_case_documents()
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    actual = tokenize_documents(docs, 16, 2, tokenizer_file(name)).collect()
    assert_same_rows(actual, reference_chunks(rows, 16, tokenizer_file(name)))


def test_bin_completion_is_optimal_on_small_cases():
    rng, num_improved = random.Random(0), 0
    for _ in range(400):
        capacity = rng.randint(10, 60)
        lengths = [rng.randint(capacity // 6, capacity * 3 // 5) for _ in range(9)]
        counts = np.bincount(lengths, minlength=capacity + 1)
        packing = complete_bins(counts)
        assert_all_packed(packing.bins, counts)
        assert (
            count_bins(packing.bins)
            == packing.lower_bound
            == optimal_bins(lengths, capacity)
        )
        num_improved += count_bins(packing.bins) < count_bins(
            best_fit_decreasing(counts)
        )
    assert num_improved > 5


def test_histogram_packing_scales_to_billions_of_items():
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**9
    assert count_bins(best_fit_decreasing(counts)) == 11 * 10**9
    for max_steps, expected_bins in ((100, 9 * 10**9), (0, 11 * 10**9)):
        packing = complete_bins(counts, max_steps)
        assert_all_packed(packing.bins, counts)
        assert (count_bins(packing.bins), packing.lower_bound) == (
            expected_bins,
            9 * 10**9,
        )


@pytest.mark.parametrize(
    ("spare", "waste", "dominated"),
    [
        (7, 0, True),
        (8, 0, False),
        (8, 1, True),
        (5, 1, True),
        (1, 1, True),
        (3, 0, False),
    ],
)
def test_dominance(spare, waste, dominated):
    selected = {4: 1, 3: 1}
    assert (
        is_dominated(selected, waste, Counter(selected) + Counter([spare])) == dominated
    )


def test_packing_assigns_each_row_a_unique_position(spark, as_if_large):
    lengths = [51, 27, 26, 23, 23] * 60 + [100] * 7
    rows = [
        (n % 50 or None, size, bytes([n % 50]) * size, "old")
        for n, size in enumerate(lengths)
    ]
    chunks_df = spark.createDataFrame(
        rows, "doc_id long, length long, ids binary, offset string"
    )
    packed_df = pack_pieces(with_clashing_columns(chunks_df), 100)
    packed_rows = packed_df.collect()
    assert_same_rows([row[:3] for row in packed_rows], [row[:3] for row in rows])
    assert_contiguous(packed_rows, 100)
    assert_extra_columns_kept(packed_rows)
    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert len(sequences) == 97
    assert all(
        sequences[row.sequence_id][row.offset :].startswith(row.ids)
        for row in packed_rows
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length between 1 and 10"):
        pack_pieces(spark.createDataFrame([(length,)], "length long"), 10)


def test_empty_input_returns_no_chunks(spark):
    chunks_df = tokenize_documents(spark.createDataFrame([], DOCUMENTS_SCHEMA), 8, 2)
    assert pack_pieces(chunks_df, 8).collect() == []


def test_query_packs_all_tokens_no_worse_than_best_fit(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").collect()
    expected = [
        (*c[:4], zlib.crc32(c[4]))
        for c in reference_chunks(docs, 1_024, tokenizer_file())
    ]
    rows = queries.packing_plan(spark, small).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert_contiguous(rows, 1_024)
    best_fit = best_fit_decreasing(
        np.bincount([row.length for row in rows], minlength=1_025)
    )
    assert len({row.sequence_id for row in rows}) <= count_bins(best_fit)
