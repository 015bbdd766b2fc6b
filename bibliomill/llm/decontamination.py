"""Benchmark decontamination: detect exact and near-duplicate benchmark items in documents.

A sliding window moves over each document one word at a time, and the SimHash of its shingles is looked up in a
multi-index of item fingerprints to find candidates within a Hamming radius. The region around each candidate is then
verified using exact weighted Jaccard similarity. Case and punctuation are ignored.

Items of similar length share a window size, up to 20% shorter than the item, and are indexed by their first and last
windows. A benchmark therefore needs only a few window sizes instead of one per item length.

SimHash is probabilistic and ignores weights, so every occurrence of an item's anchors is also a candidate. Anchors are
the item's highest-weight shingles, chosen so that any leak must contain at least one (prefix filtering; Chaudhuri,
Ganti and Kaushik, ICDE 2006). This guarantees that every passage meeting the similarity threshold is verified.

The benchmark is broadcast in blocks of bounded size, and the corpus is scanned once per block. If the benchmark fits in
a single block (a few thousand items), the corpus is not shuffled.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    explode,
    lit,
    log1p,
    pmod,
    sort_array,
    struct,
)

from bibliomill.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    to_list_array,
)
from bibliomill.llm.corpus import (
    apply_text_udf,
    row_key_columns,
    stage_and_free_shuffle,
)
from bibliomill.llm.hamming import HammingIndex
from bibliomill.llm.simhash import compute_majority_bits
from bibliomill.llm.words import RollingHasher, split_terms, find_window_starts
from bibliomill.operators.skew import skew_join
from bibliomill.sources.scratch import read_as_single_scan

LEAKS_SCHEMA = (
    "array<struct<similarity: double, item_id: bigint, start: bigint, stop: bigint>>"
)

# Count bits for this many positions at a time so that the counts fit in the CPU cache.
_POSITION_BATCH_SIZE = 4_096
_QUERY_BATCH_SIZE = 2**15

# A prefilter on this many leading bits of the anchors lets most shingles skip the binary search.
_ANCHOR_BITS = 20

# Tolerance for similarity bounds, since similarities are rounded to nine decimal places.
_EPSILON = 1e-9


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Matching criteria and search settings for leak detection.

    A passage leaks an item if their shingles (``shingle_words`` words each) have a weighted Jaccard similarity of at
    least ``min_similarity``. Shingles have the IDF weight log(1 + items / items containing the shingle), which
    downweights shared templates. Shingles absent from the item have weight log(1 + items). Passages are verified around
    the item's anchors and around windows within Hamming distance ``radius``, so no leak is missed at any radius. Each
    benchmark block holds about ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    block_shingles: int = 250_000


def _shingles(texts: pa.StringArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_terms(texts)
    starts, offsets = find_window_starts(words.bounds, size)
    return RollingHasher(words.hashes())(starts, size), offsets


def get_window_size(num_shingles: int) -> int:
    """Return the window size for an item. Sizes are odd to avoid ties in the SimHash majority vote."""
    size = 1
    while (next_size := max(size + 2, size * 5 // 4 | 1)) <= num_shingles:
        size = next_size
    return size


def compute_window_fingerprints(
    shingles: np.ndarray, sizes: list[int]
) -> list[np.ndarray]:
    """Compute the SimHash of every sliding window of each size, reusing per-bit prefix sums across sizes."""
    fingerprints = [
        np.empty(max(len(shingles) - size + 1, 0), np.uint64) for size in sizes
    ]
    step = max(_POSITION_BATCH_SIZE, 4 * max(sizes))
    # Prefix sums may overflow, but their differences are correct as long as one window's counts fit in the dtype.
    count_dtype = np.min_scalar_type(max(sizes))
    for start in range(0, len(shingles), step):
        chunk = shingles[start : start + step + max(sizes) - 1]
        prefix_sums = np.zeros((len(chunk) // 32 + 1, 32, 64), count_dtype)
        flat_sums = prefix_sums.reshape(-1, 64)[: len(chunk) + 1]
        flat_sums[1:] = np.unpackbits(chunk.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        for i in range(1, 32):
            prefix_sums[:, i] += prefix_sums[:, i - 1]
        prefix_sums[1:] += prefix_sums[:-1, -1:].cumsum(axis=0, dtype=count_dtype)
        for size, result in zip(sizes, fingerprints):
            bit_counts = flat_sums[size : size + step] - flat_sums[:-size][:step]
            result[start : start + step] = np.packbits(
                bit_counts > size // 2, bitorder="little"
            ).view(np.uint64)
    return fingerprints


class _AnchorIndex:
    """Index of each item's top-weighted shingles, leaving less than ``min_similarity`` of its weight unindexed."""

    def __init__(
        self,
        shingles: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        min_similarity: float,
    ):
        anchors_per_item = []
        for start, stop in pairwise(offsets.tolist()):
            weight_order = start + np.argsort(weights[start:stop], kind="stable")
            cum_weights = weights[weight_order].cumsum()
            anchors_per_item.append(
                weight_order[
                    cum_weights >= (min_similarity - _EPSILON) * cum_weights[-1]
                ]
            )
        positions = np.concatenate(anchors_per_item)
        positions = positions[np.argsort(shingles[positions])]
        self._anchors = shingles[positions]
        self._items = np.searchsorted(offsets, positions, "right") - 1
        self._occupied = np.zeros(2**_ANCHOR_BITS, bool)
        self._occupied[self._anchors >> (64 - _ANCHOR_BITS)] = True

    def search(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle position and item index of every anchor match."""
        positions = np.flatnonzero(self._occupied[shingles >> (64 - _ANCHOR_BITS)])
        starts, stops = (
            np.searchsorted(self._anchors, shingles[positions], side)
            for side in ("left", "right")
        )
        return (
            positions.repeat(stops - starts),
            self._items[concat_ranges(starts, stops - starts)],
        )


class _BenchmarkIndex:
    """Search index for one block of benchmark items."""

    def __init__(
        self, items: pa.Table, unknown_weight: float, config: LeakDetectionConfig
    ):
        self._ids = items["item_id"].to_pylist()
        self._unknown_weight = unknown_weight
        self._rule = config
        shingles, self._bounds = from_list_array(items["shingles"].combine_chunks())
        self._shingles = shingles.view(np.uint64)
        self._weights = from_list_array(items["weights"].combine_chunks())[0]
        sizes = np.array(
            [get_window_size(length) for length in np.diff(self._bounds).tolist()]
        )
        self._by_size = {}
        for size in np.unique(sizes).tolist():
            item_indices = np.flatnonzero(sizes == size)
            starts = np.unique(
                [self._bounds[item_indices], self._bounds[item_indices + 1] - size]
            )
            lengths = np.full(len(starts), size)
            fingerprints = compute_majority_bits(
                self._shingles[concat_ranges(starts, lengths)],
                lengths_to_offsets(lengths),
            )
            window_to_item = np.searchsorted(self._bounds, starts, "right") - 1
            self._by_size[size] = (
                HammingIndex(fingerprints, config.radius),
                window_to_item,
            )
        self._anchors = _AnchorIndex(
            self._shingles, self._weights, self._bounds, config.min_similarity
        )

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map (row, item) to anchor and SimHash match positions. A text shorter than a window counts as one window."""
        lengths = np.diff(offsets)
        candidates = defaultdict(set)
        positions, items = self._anchors.search(shingles)
        rows = np.searchsorted(offsets, positions, "right") - 1
        for row, item, pos in zip(rows.tolist(), items.tolist(), positions.tolist()):
            candidates[row, item].add(pos)
        short_rows = np.flatnonzero((lengths > 0) & (lengths < max(self._by_size)))
        short_hashes = compute_majority_bits(
            shingles[concat_ranges(offsets[short_rows], lengths[short_rows])],
            lengths_to_offsets(lengths[short_rows]),
        )
        for size, (index, window_to_item) in self._by_size.items():
            query_indices, matches = index.search(short_hashes)
            for row, item in zip(
                short_rows[query_indices].tolist(), window_to_item[matches].tolist()
            ):
                if lengths[row] < size:
                    candidates[row, item].add(offsets[row])
        for start in range(0, len(shingles), _QUERY_BATCH_SIZE):
            chunk = shingles[start : start + _QUERY_BATCH_SIZE + max(self._by_size) - 1]
            for size, fingerprints in zip(
                self._by_size, compute_window_fingerprints(chunk, list(self._by_size))
            ):
                index, window_to_item = self._by_size[size]
                positions, matches = index.search(fingerprints[:_QUERY_BATCH_SIZE])
                rows = np.searchsorted(offsets, positions + start, "right") - 1
                for row, item, pos in zip(
                    rows.tolist(),
                    window_to_item[matches].tolist(),
                    (positions + start).tolist(),
                ):
                    if pos + size <= offsets[row + 1]:
                        candidates[row, item].add(pos)
        return candidates

    def _longest_leak(self, item: int) -> int:
        """Return the maximum leak length in shingles, assuming all extra shingles have the item's minimum weight."""
        weights = self._weights[slice(*self._bounds[item : item + 2])]
        max_extra_weight = weights.sum() * (
            1 / max(self._rule.min_similarity - _EPSILON, _EPSILON) - 1
        )
        return len(weights) + int(max_extra_weight / weights.min())

    def _best_passage(self, item: int, region: np.ndarray) -> tuple[float, int, int]:
        """Return (similarity, start, stop) of the region's best leak. If none, similarity is below the threshold."""
        span = slice(*self._bounds[item : item + 2])
        sorted_region = np.sort(region)
        in_region = (
            sorted_region.take(
                np.searchsorted(sorted_region, self._shingles[span]), mode="clip"
            )
            == self._shingles[span]
        )
        if (
            self._weights[span] @ in_region
            < (self._rule.min_similarity - _EPSILON) * self._weights[span].sum()
        ):
            return 0.0, 0, 0
        item_counts = Counter(self._shingles[span].tolist())
        weight_by_shingle = dict(
            zip(self._shingles[span].tolist(), self._weights[span].tolist())
        )
        shingles = region.tolist()
        item_weight = float(self._weights[span].sum())
        best = (0.0, 0, 0)
        region_counts = Counter(shingles)
        for start, first in enumerate(shingles):
            # Skip suboptimal starts: the first shingle is not in the item, or including the previous one adds a match.
            if first not in item_counts or (
                start
                and region_counts[shingles[start - 1]]
                <= item_counts[shingles[start - 1]]
            ):
                continue
            unmatched_counts = item_counts.copy()
            shared_weight = 0.0
            extra_weight = 0.0
            for stop, shingle in enumerate(shingles[start:], start + 1):
                if unmatched_counts.get(shingle):
                    unmatched_counts[shingle] -= 1
                    shared_weight += weight_by_shingle[shingle]
                    if (
                        similarity := round(
                            shared_weight / (item_weight + extra_weight), 9
                        )
                    ) > best[0]:
                        best = similarity, start, stop
                else:
                    extra_weight += weight_by_shingle.get(shingle, self._unknown_weight)
                    if (
                        item_weight / (item_weight + extra_weight)
                        < self._rule.min_similarity - _EPSILON
                    ):
                        break
            if best[0] == 1:
                break
        return best

    def search(self, texts: pa.StringArray) -> list[list[tuple]]:
        """Return the best-matching passage for each leaked item in each text."""
        shingles, offsets = _shingles(texts, self._rule.shingle_words)
        leaks = [[] for _ in range(len(texts))]
        for (row, item), positions in self._candidates(shingles, offsets).items():
            max_length = self._longest_leak(item)
            best = (0.0,)
            scanned_until = -1
            for pos in sorted(positions):
                if pos >= scanned_until and best[0] < 1:
                    region_start = max(pos - max_length, offsets[row])
                    scanned_until = pos + max_length
                    region = shingles[
                        region_start : min(pos + 2 * max_length, offsets[row + 1])
                    ]
                    similarity, start, stop = self._best_passage(item, region)
                    if similarity > best[0]:
                        offset = region_start - offsets[row]
                        best = (
                            similarity,
                            self._ids[item],
                            offset + start,
                            offset + stop + self._rule.shingle_words - 1,
                        )
            if best[0] >= self._rule.min_similarity:
                leaks[row].append(best)
        return leaks


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: LeakDetectionConfig
) -> Iterator[tuple[pa.Table, float]]:
    """Yield blocks of items with their ``shingles`` and ``weights``, each paired with the unknown-shingle weight."""

    def compute_item_shingles(texts: pa.StringArray) -> pa.Array:
        shingles, offsets = _shingles(texts, config.shingle_words)
        return to_list_array(shingles.view(np.int64), offsets)

    shingles = apply_text_udf(compute_item_shingles, "array<bigint>", "text").alias(
        "shingles"
    )
    hashed_df = benchmark.select(col("item_id").cast("bigint"), shingles).distinct()
    items = stage_and_free_shuffle(
        hashed_df,
        "benchmark-items",
        items=count_if(F.size("shingles") > 0),
        size=F.sum(F.size("shingles")),
    )
    shingles_df = items.df.selectExpr(
        "item_id", "xxhash64(*) AS key", "posexplode(shingles) AS (place, shingle)"
    )
    weights_df = shingles_df.groupBy("shingle").agg(
        log1p(items.totals["items"] / count_distinct("key")).alias("weight")
    )
    sorted_entries = sort_array(
        collect_list(struct("place", "shingle", "weight"))
    ).alias("entries")
    weighted_items = stage_and_free_shuffle(
        skew_join(shingles_df, weights_df, ["shingle"])
        .groupBy("item_id", "key")
        .agg(sorted_entries),
        "weighted-items",
    )
    items.discard()
    num_blocks = -(-(items.totals["size"] or 0) // config.block_shingles)
    for block_id in range(num_blocks):
        block_df = weighted_items.df.filter(pmod("key", lit(num_blocks)) == block_id)
        if table := block_df.selectExpr(
            "item_id", "entries.shingle AS shingles", "entries.weight AS weights"
        ).toArrow():
            yield table, math.log1p(items.totals["items"])
    weighted_items.discard()


def _find_block_leaks(
    spark: SparkSession,
    items: pa.Table,
    unknown_weight: float,
    config: LeakDetectionConfig,
) -> Column:
    leak_type = pa.struct(
        {
            "similarity": pa.float64(),
            **dict.fromkeys(["item_id", "start", "stop"], pa.int64()),
        }
    )
    # Each worker deserialises a broadcast once, so the empty list caches the index for subsequent tasks.
    block_broadcast = spark.sparkContext.broadcast((items, []))

    def search_block(texts: pa.StringArray) -> pa.Array:
        block, index_cache = block_broadcast.value
        if not index_cache:
            index_cache.append(_BenchmarkIndex(block, unknown_weight, config))
        return pa.array(index_cache[0].search(texts), pa.list_(leak_type))

    return apply_text_udf(search_block, LEAKS_SCHEMA, "text").alias("leaks")


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakDetectionConfig
) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its ``leaks``."""
    row_struct = struct("*").alias("row")
    empty_leaks = array().cast(LEAKS_SCHEMA).alias("leaks")
    leak_cols = (
        _find_block_leaks(docs.sparkSession, *block, config)
        for block in _iter_benchmark_blocks(benchmark, config)
    )
    if len(first_cols := list(islice(leak_cols, 2))) < 2:
        return docs.select(row_struct, *first_cols or [empty_leaks])
    # Scan once per block so that no executor holds more than one block at a time.
    scans = (
        docs.select(*row_key_columns(), leak_col)
        for leak_col in chain(first_cols, leak_cols)
    )
    staged_leaks = [
        stage_and_free_shuffle(scan.withColumn("leaks", explode("leaks")), "leaks")
        for scan in scans
    ]
    leaks_df = (
        read_as_single_scan(staged_leaks)
        .groupBy("doc_id", "text_key")
        .agg(collect_set("leaks").alias("leaks"))
    )
    joined_df = skew_join(
        docs.select(*row_key_columns(), row_struct),
        leaks_df,
        ["doc_id", "text_key"],
        nulls_match=True,
    )
    return joined_df.select("row", coalesce("leaks", empty_leaks).alias("leaks"))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``leaks`` from ``benchmark`` (item_id, text), by descending similarity.

    Each leak has a ``similarity``, an ``item_id`` and the passage's ``start`` and ``stop`` offsets in words
    (alphanumeric runs). Texts and items that are null or shorter than one shingle never match. Benchmark rows are
    deduplicated; items with null or duplicate ids are still searched.
    """
    leaks_df = _with_leaks(docs.select("doc_id", "text"), benchmark, config)
    return leaks_df.select("row.doc_id", sort_array("leaks", asc=False).alias("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a leak, preserving all input columns."""
    return (
        _with_leaks(docs, benchmark, config).filter("size(leaks) = 0").select("row.*")
    )
