"""Text tokenization using a Hugging Face ``tokenizers`` file."""

import json
import os
import re
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from bibliomill.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    to_binary_array,
    to_list_array,
)
from bibliomill.llm.corpus import SLICE_BYTES, apply_text_udf

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

# Token ID layout used in binary columns and checksums.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Each Python worker caches words and their token IDs until the cache reaches this size.
_WORD_CACHE_BYTES = 48 * 2**20

# Larger slices need fewer distinct-word lookups per byte.
ENCODING_SLICE_BYTES = 4 * SLICE_BYTES

_WORDS_PER_RUN = 128

# Second-to-last UTF-8 byte of every non-ASCII whitespace character. Also matches some other characters.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def get_default_tokenizer_path() -> str:
    """Return the path of the default byte-level BPE file under the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


def _supports_word_level_encoding(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, so no token spans a ``_find_word_offsets`` boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        [pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")]
        == ["ByteLevel", True, False]
        and config["normalizer"] is None
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(
            re.fullmatch(r"[\w<>|/\[\]]+", token["content"], re.ASCII)
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config["added_tokens"]
        )
    )


def _ends_with_non_whitespace(data: np.ndarray, end_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets whose preceding character is guaranteed not to be whitespace."""
    last_byte = data[end_offsets - 1]
    prev_byte = data[np.maximum(end_offsets - 2, 0)]
    return (last_byte > 0x20) & (
        (last_byte < 0x80) | ~np.isin(prev_byte, _MULTIBYTE_SPACE_BYTES)
    )


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries, spaces or newlines after non-whitespace, and periods or commas after a-z."""
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets, punct_offsets = (
        np.flatnonzero((data == first) | (data == second))
        for first, second in (b" \n", b".,")
    )
    is_boundary[space_offsets] = _ends_with_non_whitespace(data, space_offsets)
    is_boundary[punct_offsets] = data[punct_offsets - 1] - ord("a") < 26
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_full_texts(
    texts: pa.Array, tokenizer: Tokenizer
) -> tuple[np.ndarray, np.ndarray]:
    ids_per_text = [
        np.array(encoding.ids, TOKEN_ID_DTYPE)
        for batch in batched(texts.cast(pa.string()).to_pylist(), 16)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return np.concatenate(
        [np.empty(0, TOKEN_ID_DTYPE), *ids_per_text]
    ), lengths_to_offsets(list(map(len, ids_per_text)))


def _encode_concatenated_words(
    words: pa.Array, tokenizer: Tokenizer, token_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words in concatenated runs to reduce tokenizer calls.

    Each word must start with a space or newline and end with non-whitespace.
    """
    data, offsets = from_binary_array(words)
    ids, _ = _encode_full_texts(
        to_binary_array(data, np.append(offsets[:-1:_WORDS_PER_RUN], offsets[-1])),
        tokenizer,
    )
    return ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)


def _encode_with_word_cache(
    texts: pa.StringArray,
    tokenizer: Tokenizer,
    token_lengths: np.ndarray,
    cache_batches: list[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the same result as ``_encode_full_texts``, tokenizing only words missing from the worker's cache."""
    data, text_offsets = from_binary_array(texts)
    word_offsets = _find_word_offsets(data, text_offsets)
    encoded = to_binary_array(data, word_offsets).dictionary_encode()
    words = encoded.dictionary
    cache = pa.Table.from_batches(
        cache_batches, pa.schema({"word": pa.binary(), "ids": pa.binary()})
    )
    cache_hits = pc.index_in(cache["word"], words)
    word_indices = [cache_hits.drop_null().to_numpy()]
    id_chunks = cache["ids"].filter(cache_hits.is_valid()).chunks

    is_miss = np.ones(len(words), bool)
    is_miss[word_indices[0]] = False
    dict_bytes, dict_offsets = from_binary_array(words)
    can_concat = np.isin(
        dict_bytes[dict_offsets[:-1]], list(b" \n")
    ) & _ends_with_non_whitespace(dict_bytes, dict_offsets[1:])
    concat_indices = np.flatnonzero(is_miss & can_concat)
    standalone_indices = np.flatnonzero(is_miss & ~can_concat)
    id_chunks.append(
        to_binary_array(
            *_encode_concatenated_words(
                words.take(concat_indices), tokenizer, token_lengths
            )
        )
    )
    id_chunks.append(
        to_binary_array(*_encode_full_texts(words.take(standalone_indices), tokenizer))
    )
    word_indices.append(np.append(concat_indices, standalone_indices))
    if len(word_indices[1]) and cache.get_total_buffer_size() < _WORD_CACHE_BYTES:
        cache_batches.append(
            pa.record_batch(
                [words.take(word_indices[1]), pa.concat_arrays(id_chunks[-2:])],
                cache.schema,
            )
        )

    order = np.argsort(np.concatenate(word_indices)).astype(np.int32)
    all_ids, id_offsets = from_binary_array(
        pa.concat_arrays(id_chunks).take(order[encoded.indices.to_numpy()]),
        TOKEN_ID_DTYPE,
    )
    return all_ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]


def make_text_encoder(
    spark: SparkSession,
    tokenizer_file: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
) -> Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]:
    """Return an executor-side function that encodes texts into flat token IDs and per-text offsets.

    Texts are not truncated. Each is followed by ``eos_token_id``, and no other special tokens are added. The tokenizer
    is loaded on the driver and broadcast, so executors do not need a copy of the file.
    """
    tokenizer_json = Path(tokenizer_file or get_default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    use_word_cache = _supports_word_level_encoding(json.loads(tokenizer_json))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # In a byte-level vocabulary, each character represents one byte.
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    # Each worker deserializes a broadcast once, so the empty list becomes a per-worker cache reused across tasks.
    state_bc = spark.sparkContext.broadcast((tokenizer, token_lengths, []))

    def encode(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, offsets = (
            _encode_with_word_cache(texts, *state_bc.value)
            if use_word_cache
            else _encode_full_texts(texts, state_bc.value[0])
        )
        pa.default_memory_pool().release_unused()
        return np.insert(ids, offsets[1:], eos_token_id), offsets + np.arange(
            len(offsets)
        )

    return encode


def token_ids(
    spark: SparkSession,
    text: Column | str = "text",
    tokenizer_file: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
) -> Column:
    """Return an array column of token IDs; see ``make_text_encoder``. Null text yields only the EOS token."""
    encode = make_text_encoder(spark, tokenizer_file, eos_token_id)

    def tokenize(texts: pa.StringArray) -> pa.Array:
        ids, offsets = encode(texts)
        return to_list_array(ids.astype(np.int32), offsets)

    return apply_text_udf(tokenize, "array<int>", text, limit=ENCODING_SLICE_BYTES)
