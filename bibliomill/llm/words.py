"""Word splitting for batches of texts, and hashing of words and n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bibliomill.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    splitmix64,
    to_list_array,
)

# Word delimiters, for use inside a regex character class.
ASCII_WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a text batch: ``codes`` into a ``vocabulary``, with per-text offsets in ``bounds``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def split_words(texts: pa.StringArray) -> EncodedWords:
    """Split texts on ASCII whitespace, without normalizing the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    offsets = word_lists.offsets.to_numpy()
    return EncodedWords(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def split_terms(texts: pa.StringArray) -> EncodedWords:
    """Split texts into lowercase runs of letters, marks and digits. Each distinct word is normalized only once."""
    words = split_words(texts)
    terms = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", " "
        )
    )
    codes, word_offsets = from_list_array(
        to_list_array(terms.codes, terms.bounds).take(words.codes)
    )
    return EncodedWords(terms.vocabulary, codes, word_offsets[words.bounds])


def find_window_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every ``size``-word window that fits within one text, and the text offsets into the starts."""
    window_counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return concat_ranges(offsets[:-1], window_counts), lengths_to_offsets(window_counts)


class RollingHasher:
    """Karp-Rabin rolling hash. After one pass over the words, any n-gram can be hashed in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(len(word_hashes), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._shifts = np.full(
            len(word_hashes), pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return the hash of the ``size``-word window at each start index."""
        return splitmix64(
            (self._sums[starts + size] - self._sums[starts]) * self._shifts[starts]
        )
