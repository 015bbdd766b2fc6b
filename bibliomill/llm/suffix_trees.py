"""Maximal repeat detection with a prefix-partitioned, word-level suffix tree (Mansour et al., "ERa", VLDB 2011).

The tree is truncated at the minimum repeat length. It may branch after 1, 2, 4, 8, ... words and at that length. Each
edge is labelled with a hash of the prefix ending there, so a suffix takes only a few dozen bytes in the shuffle.

1. Count the suffixes per prefix. A prefix with too many is extended to the next depth and recounted, so every suffix
   falls under a variable-length prefix with a small subtree. Subtrees are partitioned into groups that fit in memory.
2. Sort each group's leaves by path in one task. Internal nodes are then runs of adjacent leaves with a common prefix,
   and a full-depth node is a run whose common prefix has the full length.
3. A leaf of a full-depth node repeats an earlier document if the node has a leaf with a smaller ``doc_id``. The repeat
   starts there if no such leaf has the same preceding word, and ends there if none has the same following word. The
   task emits only these two endpoints of each maximal repeat.

An oversized full-depth node (a hot node) cannot be split by a longer prefix. Its earliest document is known from the
counting step, so its leaves are distributed across all groups by document.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bibliomill.llm.arrays import (
    from_binary_array,
    offsets_to_row_indices,
    find_run_offsets,
    splitmix64,
    to_binary_array,
)
from bibliomill.llm.corpus import slice_batches, get_task_count
from bibliomill.llm.words import RollingHasher, split_words, find_window_starts

# Average number of leaves per group. A task needs about 200 bytes per leaf.
MAX_LEAVES_PER_GROUP = 500_000

# Maximum number of prefixes extended at one depth, which bounds the size of the lists sent to the executors.
MAX_EXTENDED_PREFIXES = 2**22

REPEAT_ENDPOINTS_SCHEMA = "doc_id bigint, text_key bigint, start bigint, stop bigint"

# Replaces the neighbouring word's hash where a repeat cannot be extended.
_BOUNDARY_SENTINEL = 0


@dataclass(frozen=True)
class PrefixPartitioning:
    """The depths at which the tree branches, and the sorted hashes of the oversized prefixes at each depth.

    ``hot`` holds the oversized full-length prefixes, and ``earliest`` the smallest ``doc_id`` for each of them.
    """

    depths: list[int]
    extended: list[np.ndarray]
    hot: np.ndarray
    earliest: np.ndarray

    @property
    def leaf(self) -> np.dtype:
        """The dtype of a leaf record. Edges above the last are only used for sorting, so short labels are enough."""
        path_fields = [
            ("upper_edges", "u1", (len(self.depths) - 1,)),
            ("last_edge", "<u8"),
        ]
        position_fields = [("doc_id", "<i8"), ("text_key", "<i8"), ("start", "<i4")]
        return np.dtype(
            [*path_fields, ("before", "<u8"), ("after", "<u8"), *position_fields]
        )

    def descend(
        self, hasher: RollingHasher, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest unextended prefix hash, and the indices of suffixes extended at every level."""
        prefixes = hasher(starts, self.depths[0])
        active_indices = np.arange(len(starts))
        for depth, oversized in zip(self.depths[1:], self.extended):
            active_indices = active_indices[
                _isin_sorted(prefixes[active_indices], oversized)
            ]
            prefixes[active_indices] = hasher(starts[active_indices], depth)
        return prefixes, active_indices


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, "left") != np.searchsorted(
        sorted_values, values, "right"
    )


def _find_oversized_prefixes(
    passages: DataFrame, partitioning: PrefixPartitioning, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefixes at the next depth with more than ``limit`` suffixes, and the smallest ``doc_id`` of each."""

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            starts, offsets = find_window_starts(words.bounds, partitioning.depths[-1])
            prefixes, active_indices = partitioning.descend(
                RollingHasher(words.hashes()), starts
            )
            doc_ids = batch["doc_id"].take(
                offsets_to_row_indices(offsets)[active_indices]
            )
            suffixes = pa.table(
                {"prefix": prefixes[active_indices].view(np.int64), "id": doc_ids}
            )
            batch_counts = suffixes.group_by("prefix", use_threads=False).aggregate(
                [("id", "count"), ("id", "min")]
            )
            yield from batch_counts.to_batches()

    texts = passages.select("doc_id", "text")
    partial_counts = texts.mapInArrow(
        count_prefixes, "prefix bigint, id_count bigint, id_min bigint"
    )
    totals = partial_counts.groupBy("prefix").agg(
        F.sum("id_count").alias("leaves"), F.min("id_min").alias("earliest")
    )
    oversized = totals.filter(col("leaves") > limit).toArrow()
    prefixes = oversized["prefix"].to_numpy().view(np.uint64)
    order = np.argsort(prefixes)
    return prefixes[order], oversized["earliest"].to_numpy()[order]


def partition_by_prefix(
    passages: DataFrame, min_words: int, limit: int
) -> PrefixPartitioning:
    """Extend each prefix until it has at most ``limit`` suffixes or reaches ``min_words`` words."""
    depths = [*(2**power for power in range((min_words - 1).bit_length())), min_words]
    partitioning = PrefixPartitioning(
        depths, [], np.empty(0, np.uint64), np.empty(0, np.int64)
    )
    for depth in depths:
        prefixes, min_doc_ids = _find_oversized_prefixes(passages, partitioning, limit)
        if not len(prefixes):
            break
        if depth == min_words:
            return replace(partitioning, hot=prefixes, earliest=min_doc_ids)
        partitioning = replace(
            partitioning, extended=[*partitioning.extended, prefixes]
        )
    return partitioning


def partition_leaves(
    passages: pa.RecordBatch, partitioning: PrefixPartitioning, groups: int
) -> pa.RecordBatch:
    """Partition the suffixes of a batch of passages into one packed array of leaves per group."""
    *upper_depths, max_depth = partitioning.depths
    words = split_words(passages["text"])
    hashes = words.hashes()
    hasher = RollingHasher(hashes)
    starts, offsets = find_window_starts(words.bounds, max_depth)
    row_indices = offsets_to_row_indices(offsets)

    leaves = np.empty(len(starts), partitioning.leaf)
    for level, depth in enumerate(upper_depths):
        leaves["upper_edges"][:, level] = hasher(starts, depth)
    leaves["last_edge"] = hasher(starts, max_depth)
    for name in ("doc_id", "text_key"):
        leaves[name] = passages[name].to_numpy()[row_indices]
    leaves["start"] = (
        passages["start"].to_numpy()[row_indices] + starts - words.bounds[row_indices]
    )
    # Also split a repeat where it enters or exits hot nodes, since their leaves are partitioned differently.
    is_hot = _isin_sorted(leaves["last_edge"], partitioning.hot)
    extendable = np.flatnonzero(
        (row_indices[:-1] == row_indices[1:]) & (is_hot[:-1] == is_hot[1:])
    )
    leaves["before"] = leaves["after"] = _BOUNDARY_SENTINEL
    leaves["after"][extendable] = hashes[starts[extendable] + max_depth] | 1
    leaves["before"][extendable + 1] = hashes[starts[extendable]] | 1

    partition_keys = np.where(
        is_hot,
        splitmix64(leaves["doc_id"].astype(np.uint64)),
        partitioning.descend(hasher, starts)[0],
    )
    group_ids = (partition_keys % groups).astype(np.int32)
    order = np.argsort(group_ids, kind="stable")
    run_offsets = find_run_offsets(group_ids[order])
    return pa.record_batch(
        {
            "group": group_ids[order[run_offsets[:-1]]],
            "leaves": to_binary_array(leaves.take(order), run_offsets),
        }
    )


def _minimum_by_run(values: np.ndarray, run_offsets: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(values, run_offsets[:-1]).repeat(np.diff(run_offsets))


def _find_group_repeat_endpoints(
    leaves: np.ndarray, partitioning: PrefixPartitioning
) -> pa.Table:
    """Scan the full-depth nodes of one group's subtrees and return the endpoints of maximal repeats."""
    path = [*leaves["upper_edges"].T, leaves["last_edge"]]
    leaves = leaves.take(np.lexsort(path[::-1]))
    node_offsets = find_run_offsets(*leaves["upper_edges"].T, leaves["last_edge"])
    node_ids = offsets_to_row_indices(node_offsets)
    doc_ids = leaves["doc_id"]
    min_doc_ids = _minimum_by_run(doc_ids, node_offsets)
    is_hot = _isin_sorted(leaves["last_edge"], partitioning.hot)
    min_doc_ids[is_hot] = partitioning.earliest[
        np.searchsorted(partitioning.hot, leaves["last_edge"][is_hot])
    ]
    is_repeat = doc_ids > min_doc_ids

    def is_maximal(neighbour_hashes: np.ndarray) -> np.ndarray:
        order = np.lexsort((neighbour_hashes, node_ids))
        min_ids_by_neighbour = np.empty_like(doc_ids)
        min_ids_by_neighbour[order] = _minimum_by_run(
            doc_ids[order], find_run_offsets(node_ids, neighbour_hashes[order])
        )
        return is_repeat & (
            (neighbour_hashes == _BOUNDARY_SENTINEL) | (doc_ids == min_ids_by_neighbour)
        )

    is_start = is_maximal(leaves["before"])
    is_stop = is_maximal(leaves["after"])
    endpoints = leaves[is_endpoint := is_start | is_stop]
    start = endpoints["start"].astype(np.int64)
    stop = start + partitioning.depths[-1]
    positions = {
        "start": pa.array(start, mask=~is_start[is_endpoint]),
        "stop": pa.array(stop, mask=~is_stop[is_endpoint]),
    }
    return pa.table(
        {
            "doc_id": endpoints["doc_id"].copy(),
            "text_key": endpoints["text_key"].copy(),
            **positions,
        }
    )


def find_maximal_repeat_endpoints(
    passages: DataFrame,
    num_suffixes: int,
    min_words: int,
    group_leaves: int = MAX_LEAVES_PER_GROUP,
) -> DataFrame:
    """Find the endpoints of spans of at least ``min_words`` words repeated from a document with a smaller id.

    ``passages`` has ``doc_id``, ``text_key``, and the ``text`` that begins at word ``start`` of that document. It is
    read once per depth and should be cheap to scan. ``num_suffixes`` is its number of windows of ``min_words``.

    Each output row has a ``start`` word index, a ``stop`` word index or both. Within a document, the nth smallest start
    pairs with the nth smallest stop.
    """
    partitioning = partition_by_prefix(
        passages,
        min_words,
        max(group_leaves // 4, num_suffixes // MAX_EXTENDED_PREFIXES),
    )
    num_groups = num_suffixes // group_leaves + 1

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            partition_leaves(batch, partitioning, num_groups)
            for batch in slice_batches(batches)
        )

    def walk_subtrees(group: pa.Table) -> pa.Table:
        packed_leaves = np.concatenate(
            [from_binary_array(chunk)[0] for chunk in group["leaves"].chunks]
        )
        return _find_group_repeat_endpoints(
            packed_leaves.view(partitioning.leaf), partitioning
        )

    leaves = passages.select("doc_id", "text_key", "start", "text").mapInArrow(
        partition_batches, "group int, leaves binary"
    )
    # Partition directly by group id, since hash partitioning would distribute the groups unevenly across tasks.
    return (
        leaves.repartitionById(get_task_count(leaves, num_groups), "group")
        .groupBy("group")
        .applyInArrow(walk_subtrees, REPEAT_ENDPOINTS_SCHEMA)
    )
