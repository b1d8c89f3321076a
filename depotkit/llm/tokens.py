"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from depotkit.llm.texts import as_numpy, to_valid_utf8, chunk_texts, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Each distinct word is encoded once per chunk of this size.
ENCODING_CHUNK_BYTES = 16 << 20
WORDS_PER_CALL = 256
WORD_DELIMITERS = " \n.,"


def tokenize_documents(
    docs: DataFrame, max_tokens: int, eos_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize (doc_id, text) rows into (doc_id, piece, start, length, ids).

    Each document is encoded in full and terminated with `eos_id`; a null or empty text yields only
    that id. Documents longer than `max_tokens` are split into pieces of that length, of which the
    first may be shorter. `start` is the piece's token offset in the document, and `ids` holds its
    token ids as little-endian uint32. Duplicate rows and rows with a null id are tokenized too.

    `tokenizer_file` is a `tokenizers` library file and defaults to `DEFAULT_TOKENIZER` in
    TOKENIZER_DIR. It is read once on the driver and sent to the tasks. Following that library's
    default, a special token that appears literally in a text is encoded as its special token id.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_bytes()
    token_lengths = _token_bytes(json.loads(tokenizer_json))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or _load_tokenizer(tokenizer_json)
            for chunk_slice in chunk_texts(batch["text"], ENCODING_CHUNK_BYTES):
                chunk = batch[chunk_slice]
                subchunks = [
                    chunk[subchunk_slice]
                    for subchunk_slice in chunk_texts(chunk["text"])
                ]
                text_chunks = [subchunk["text"] for subchunk in subchunks]
                if token_lengths is None:
                    encoded = (_encode_texts(tokenizer, texts) for texts in text_chunks)
                else:
                    encoded = _encode_by_word(tokenizer, text_chunks, token_lengths)
                for subchunk, ids in zip(subchunks, encoded, strict=True):
                    yield _split_into_pieces(
                        subchunk["doc_id"], ids, eos_id, max_tokens
                    )

    texts_df = docs.select("doc_id", to_valid_utf8().alias("text"))
    schema = f"doc_id {texts_df.dtypes[0][1]}, piece int, start long, length long, ids binary"
    return texts_df.mapInArrow(tokenize, schema)


def _load_tokenizer(tokenizer_json: bytes) -> Tokenizer:
    # Disable tokenizer parallelism by default because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token, indexed by token id.

    Return None unless the tokenizer is known never to merge across `_find_safe_boundaries`.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", ())
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or model.get("type") != "BPE"
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(set(token["content"]) & set(WORD_DELIMITERS) for token in added_tokens)
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a token starts regardless of the wider context.

    These are spaces next to a visible ASCII character, and `WORD_DELIMITERS` after an ASCII letter.
    """
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    for delimiter in WORD_DELIMITERS.encode():
        is_boundary[1:-1] |= data[1:] == delimiter
    is_boundary[1:-1] &= is_letter[:-1]
    is_boundary[1:-2] |= (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    return is_boundary


def _encode_by_word(
    tokenizer: Tokenizer, text_chunks: list[pa.Array], token_lengths: np.ndarray
) -> Iterator[pa.ListArray]:
    """Yield each text's token ids, one chunk at a time, encoding each distinct word only once."""
    words, offsets_by_chunk = zip(*map(_pretokenize, text_chunks))
    dict_array = pa.chunked_array(words).dictionary_encode().combine_chunks()
    ids_by_word = _encode_words(tokenizer, dict_array.dictionary, token_lengths)
    codes = dict_array.indices
    for word_offsets in offsets_by_chunk:
        token_ids = ids_by_word.take(codes[: word_offsets[-1]])
        codes = codes[word_offsets[-1] :]
        yield pa.ListArray.from_arrays(
            token_ids.offsets.take(word_offsets), token_ids.values
        )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe boundaries.

    Return the words and an array of each text's word offset followed by the total word count.
    """
    data, offsets = utf8_bytes(texts)
    is_boundary = _find_safe_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _split_at_offsets(data, boundaries), boundaries.searchsorted(offsets)


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array, token_lengths: np.ndarray
) -> pa.ListArray:
    """Return each word's token ids, concatenating words where safe to reduce per-call overhead."""
    data, offsets = utf8_bytes(words)
    can_concat = _find_safe_boundaries(data)[offsets]
    can_concat[::WORDS_PER_CALL] = False
    ids = _encode_texts(tokenizer, _split_at_offsets(data, offsets[~can_concat])).values
    token_offsets = np.cumulative_sum(
        token_lengths[as_numpy(ids)], include_initial=True
    )
    return pa.ListArray.from_arrays(token_offsets.searchsorted(offsets), ids)


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text."""
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in as_numpy(texts)
    )
    return pa.array(
        [np.array(encoding.ids, np.uint32) for encoding in encodings],
        pa.list_(pa.uint32()),
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, eos_id: int, max_tokens: int
) -> pa.RecordBatch:
    offsets = as_numpy(encoded.offsets).astype(np.int64)
    ids = np.insert(as_numpy(encoded.values), offsets[1:], eos_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    piece_ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
    )
    piece_lengths = np.minimum(piece_ends, max_tokens)
    byte_offsets = np.cumulative_sum(4 * piece_lengths, include_initial=True)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_ends - piece_lengths,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )
