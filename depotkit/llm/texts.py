"""Array views of a batch of texts, so that tasks count words without looping over them."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

WORD = r"[^\x20\x09-\x0D]+"
PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„–—…"
CHUNK_BYTES = 1 << 20
# Where counts per run are shuffled, longer runs make fewer of them.
COUNTING_CHUNK_BYTES = 4 << 20


def to_valid_utf8(text: Column | str = "text") -> Column:
    """A text that tasks can decode: null is empty, and bytes that are not UTF-8 are U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def chunk_texts(texts: pa.Array, run_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about `run_bytes`, which bounds working memory."""
    return chunk_by_size(as_numpy(pc.binary_length(texts).fill_null(0)), run_bytes)


def chunk_by_size(sizes: np.ndarray, run_size: int) -> Iterator[slice]:
    """Cut rows of the given sizes into runs that add up to about `run_size`."""
    run = (np.cumsum(sizes) - sizes) // run_size
    for start, stop in pairwise([0, *(np.flatnonzero(np.diff(run)) + 1), len(sizes)]):
        yield slice(start, stop)


def map_texts(
    function: Callable[[pa.Array], np.ndarray], text: Column, data_type: str
) -> Column:
    """One number for each `readable` text, computed a run at a time."""

    @arrow_udf(data_type)
    def over_runs(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([function(texts[run]) for run in chunk_texts(texts)])
        )

    return over_runs(to_valid_utf8(text))


def as_numpy(values: pa.Array) -> np.ndarray:
    """The values of an Arrow array without nulls, copied only where they must be."""
    return values.to_numpy(zero_copy_only=False)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts end to end, and the offsets between texts, from 0 to the total."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_counts(texts: pa.Array) -> np.ndarray:
    """How often each of the 256 byte values occurs in each text."""
    data, offsets = utf8_bytes(texts)
    counts = np.zeros((len(texts), 256), np.int64)
    for row, (start, stop) in enumerate(pairwise(offsets)):
        counts[row] = np.bincount(data[start:stop], minlength=256)
    return counts


def byte_share(counts: np.ndarray, characters: str) -> np.ndarray:
    """The share of each text's bytes that are one of these ASCII characters."""
    return safe_divide(
        counts[:, list(characters.encode())].sum(axis=1), counts.sum(axis=1)
    )


def safe_divide(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """A total per counted thing; 0 where nothing was counted."""
    return part / np.maximum(whole, 1)


def normalize_terms(spellings: pa.Array) -> pa.Array:
    """Words in lower case, without the punctuation around them."""
    return pc.utf8_lower(pc.utf8_trim(spellings, PUNCTUATION))


class Units(NamedTuple):
    """The words or lines of some texts, in order. Each spelling is stored and examined once."""

    owner: np.ndarray
    code: np.ndarray
    spellings: pa.Array
    text_count: int

    def count(self) -> np.ndarray:
        """The number of units in each text."""
        return np.bincount(self.owner, minlength=self.text_count)

    def total(self, by_spelling: np.ndarray) -> np.ndarray:
        """Each text's sum of a value that is given per spelling."""
        return np.bincount(self.owner, by_spelling[self.code], self.text_count)

    def largest(self, by_unit: np.ndarray) -> np.ndarray:
        """Each text's greatest value of one that is given per unit, and at least 0."""
        result = np.zeros(self.text_count, by_unit.dtype)
        np.maximum.at(result, self.owner, by_unit)
        return result

    def respelled(self, spellings: pa.Array) -> "Units":
        """The same units under new spellings, merging those that have become equal."""
        merged = spellings.dictionary_encode()
        return self._replace(
            code=as_numpy(merged.indices)[self.code], spellings=merged.dictionary
        )

    def distinct(self) -> tuple["Units", np.ndarray]:
        """Each spelling once per text, and how often it occurs there."""
        keys, repeats = np.unique(self.owner << 32 | self.code, return_counts=True)
        return self._replace(owner=keys >> 32, code=keys & 0xFFFFFFFF), repeats


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All matches of `WORD`, after the index of the text that each comes from."""
    return _flatten_non_empty(pc.ascii_split_whitespace(texts))


def words(texts: pa.Array) -> Units:
    """The runs of characters between ASCII white space."""
    return _build_units(*split_words(texts), len(texts))


def split_lines(texts: pa.Array) -> Units:
    """The lines that are not empty."""
    return _build_units(*_flatten_non_empty(pc.split_pattern(texts, "\n")), len(texts))


def _flatten_non_empty(pieces: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    values = pieces.flatten()
    present = pc.greater(pc.binary_length(values), 0)
    return as_numpy(pc.list_parent_indices(pieces).filter(present)), values.filter(
        present
    )


def _build_units(owner: np.ndarray, values: pa.Array, text_count: int) -> Units:
    encoded = values.dictionary_encode()
    return Units(owner, as_numpy(encoded.indices), encoded.dictionary, text_count)
