"""Hamming radius search using multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

If two 64-bit fingerprints differ in at most ``radius`` bits, at least one of their four 16-bit blocks differs in at
most ``radius // 4`` bits. Each block has a table that indexes a fingerprint under every value within that distance, so
a search takes four lookups followed by an exact Hamming distance check.
"""

import numpy as np

from bibliomill.llm.arrays import lengths_to_offsets, concat_ranges

_NUM_BLOCKS = 4
_VALUES_PER_BLOCK = 2**16


class HammingIndex:
    """Index for searching fingerprints by Hamming distance."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._radius, self._tables = radius, []
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_VALUES_PER_BLOCK)) <= radius // _NUM_BLOCKS
        ).astype(np.uint16)
        for block in fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T:
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_VALUES_PER_BLOCK)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), entries)
            )
        self._fingerprints = fingerprints

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius. May contain duplicate pairs."""
        matches = []
        for block, (occupied, offsets, entries) in zip(
            queries.view(np.uint16).reshape(-1, _NUM_BLOCKS).T, self._tables
        ):
            keys = block.astype(np.intp)
            query_indices = np.flatnonzero(occupied.take(keys))
            keys = keys.take(query_indices)
            starts = offsets.take(keys)
            counts = offsets.take(keys + 1) - starts
            query_indices = query_indices.repeat(counts)
            candidate_indices = entries.take(concat_ranges(starts, counts))
            distances = np.bitwise_count(
                queries.take(query_indices) ^ self._fingerprints.take(candidate_indices)
            )
            within_radius = np.flatnonzero(distances <= self._radius)
            matches.append(
                (query_indices[within_radius], candidate_indices[within_radius])
            )
        return tuple(map(np.concatenate, zip(*matches)))
