"""Naive reference implementations of the corpus operators."""

import re
import struct
import zlib
from functools import cache

import xxhash
from tokenizers import Tokenizer

from bibliomill.llm.tokenization import get_default_tokenizer_path


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def simhash(text, size=3):
    words = split(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + size] for start in range(max(len(words) - size + 1, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def groups(values, is_linked):
    """Map each distinct value to its connected component."""
    components = {value: {value} for value in values}
    for a in components:
        for b in components:
            if components[a] is not components[b] and is_linked(a, b):
                components.update(
                    dict.fromkeys(merged := components[a] | components[b], merged)
                )
    return components


def simhash_groups(rows):
    """Return each row's id, its hexadecimal fingerprint and the lowest id in its near-duplicate cluster."""
    hashed = [(doc_id, simhash(text)) for doc_id, text in rows]
    clusters = groups(
        [value for _, value in hashed], lambda a, b: (a ^ b).bit_count() <= 3
    )
    ids = {
        value: [i for i, other in hashed if other in cluster and i is not None]
        for value, cluster in clusters.items()
    }
    return [
        (doc_id, f"{value:016x}", min(ids[value], default=None))
        for doc_id, value in hashed
    ]


def deduplicate_substrings(rows, size=50):
    """Return each row's id and words, excluding any ``size``-word window that appears in a document with a lower id."""
    tokenized_docs = [(doc_id, split(text)) for doc_id, text in rows]
    min_id_by_window = {}

    def iter_windows(doc_id, words):
        starts = range(len(words) - size + 1) if doc_id is not None else ()
        return ((start, " ".join(words[start : start + size])) for start in starts)

    for doc_id, words in tokenized_docs:
        for _, window in iter_windows(doc_id, words):
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    deduplicated = []
    for doc_id, words in tokenized_docs:
        starts = [
            start
            for start, window in iter_windows(doc_id, words)
            if min_id_by_window[window] < doc_id
        ]
        duplicate_positions = {
            pos for start in starts for pos in range(start, start + size)
        }
        deduplicated.append(
            (
                doc_id,
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in duplicate_positions
                ],
            )
        )
    return deduplicated


@cache
def _load_tokenizer(file):
    return Tokenizer.from_file(file or get_default_tokenizer_path())


@cache
def token_ids(text, file=None):
    return [*_load_tokenizer(file).encode(text or "", add_special_tokens=False).ids, 2]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def crc32(ids):
    return zlib.crc32(pack_token_ids(ids))
