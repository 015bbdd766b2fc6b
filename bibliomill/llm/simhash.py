"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and deletion-variant signatures.

The search for fingerprints within Hamming distance ``k`` is exact. When split into ``k // 2 + 1`` segments, two such
fingerprints have a segment that differs in at most one bit (Zhang et al., "HmSearch", SSDBM 2013). Each distinct
segment value is indexed by its variants with one bit replaced by a wildcard, and an equi-join on the variants finds the
values that differ by one bit. Fingerprints with equal or neighbouring values are then verified.

No group is collected into one task or materialized as pairs. Identical fingerprints are deduplicated before the search,
a variant matches at most two values, distinct fingerprints are verified in blocks of bounded size, and only a spanning
forest of the edges is kept.

Joins between tables that grow with the corpus use sort-merge hints. Spark estimates table size from compressed files
and ignores the rows that ``explode`` adds, so it would otherwise collect millions of rows on the driver to broadcast.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from bibliomill.graph.components import connected_components
from bibliomill.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    from_list_array,
    offsets_to_row_indices,
    concat_ranges,
    sum_by_row,
    iter_slices_by_weight,
)
from bibliomill.llm.corpus import (
    apply_text_udf,
    row_key_columns,
    stage_and_free_shuffle,
)
from bibliomill.operators.skew import (
    repartition_without_coalescing,
    skew_join,
    split_by_batch,
    top_k_per_group,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# Fingerprints that share a segment value are split into blocks of about this size, which are verified pairwise.
BLOCK_SIZE = 512

_COMPARISON_BATCH_SIZE = 2**20
_SHINGLE_BATCH_SIZE = 2**15 - 1


def _hash_shingles(
    texts: pa.StringArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's XXH64 and the per-text offsets. Normalizing whitespace makes each shingle a byte slice."""
    data, offsets = from_binary_array(
        pc.binary_join_element_wise(pc.ascii_lower(texts), " ", "")
    )
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    extra_spaces = np.flatnonzero(is_space & np.append(True, is_space[:-1]))
    normalized = np.delete(np.where(is_space, np.uint8(0x20), data), extra_spaces)
    word_starts = np.append(0, np.flatnonzero(normalized == 0x20) + 1)
    word_offsets = np.searchsorted(
        word_starts, offsets - np.searchsorted(extra_spaces, offsets)
    )
    shingle_counts = np.minimum(
        np.diff(word_offsets), np.maximum(np.diff(word_offsets) - shingle_words + 1, 1)
    )
    first_words = concat_ranges(word_offsets[:-1], shingle_counts)
    stops = (
        word_starts[
            np.minimum(
                first_words + shingle_words, word_offsets[1:].repeat(shingle_counts)
            )
        ]
        - 1
    )
    content = normalized.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    hashes = (
        hash_fn(content[start:stop], SEED)
        for start, stop in zip(word_starts[first_words].data, stops.data)
    )
    return np.fromiter(hashes, np.uint64, len(first_words)), lengths_to_offsets(
        shingle_counts
    )


def compute_majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each row, the bits that are set in more than half of its hashes."""
    bit_counts = np.zeros((len(offsets) - 1, 4, 16), np.int64)
    # Count four bit positions at a time, each in its own 16-bit lane of a 64-bit sum.
    shifts = np.arange(16, dtype=np.uint64)[:, None]
    lane_mask = np.uint64(0x0001_0001_0001_0001)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        batch = hashes[start : start + _SHINGLE_BATCH_SIZE]
        first_row = np.searchsorted(offsets, start, "right") - 1
        stop_row = np.searchsorted(offsets, start + len(batch))
        sums = sum_by_row(
            batch >> shifts & lane_mask,
            np.clip(offsets[first_row : stop_row + 1] - start, 0, len(batch)),
        )
        bit_counts[first_row:stop_row] += (
            sums.view("<u2").reshape(16, -1, 4).transpose(1, 2, 0)
        )
    is_majority = 2 * bit_counts.reshape(-1, 64) > np.diff(offsets)[:, None]
    return np.packbits(is_majority, bitorder="little").view("<u8")


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in more than half of its shingle hashes, counting duplicates.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than ``shingle_words`` is a single
    shingle. A text that is null or has no words has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            compute_majority_bits(*_hash_shingles(texts, shingle_words)).view(np.int64)
        )

    return apply_text_udf(compute_fingerprints, "bigint", text)


def _build_fingerprint_blocks(
    fingerprints: DataFrame, segments: list[tuple[int, int]], block_size: int
) -> DataFrame:
    """Group fingerprints into numbered blocks of ``members`` by ``value``, a segment's bits prefixed with its index."""
    segment_values = [
        expr(
            f"{index << 32}L | (shiftrightunsigned(fingerprint, {low}) & {(1 << high - low) - 1}L)"
        )
        for index, (low, high) in enumerate(segments)
    ]
    members = fingerprints.select(
        "fingerprint", explode(array(*segment_values)).alias("value")
    )
    skewed_values = (
        members.groupBy("value")
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    block_id = expr("pmod(xxhash64(fingerprint), coalesce(blocks, 1)) AS block")
    blocks = skew_join(members, skewed_values, ["value"]).groupBy("value", block_id)
    return blocks.agg(collect_list("fingerprint").alias("members"))


def _find_one_bit_neighbours(values: DataFrame, bit_width: int) -> DataFrame:
    """Pair each ``value`` with every ``other`` that sets one more bit. Join on wildcard position and remaining bits."""
    bit_positions = values.select(
        "value", explode(lit(list(range(bit_width)))).alias("place")
    )
    variant_expr = "shiftleft(value & ~shiftleft(1L, place), 6) | place AS variant"
    unset_variants, set_variants = (
        bit_positions.filter(f"getbit(value, place) = {bit}").selectExpr(variant_expr)
        for bit in (0, 1)
    )
    matches = unset_variants.join(set_variants.hint("merge"), "variant")
    matches = matches.selectExpr(
        "shiftright(variant, 6) AS value", "int(variant & 63) AS place"
    )
    return matches.selectExpr("value", "value | shiftleft(1L, place) AS other")


def _build_spanning_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to a spanning forest that connects each node to the smallest node in its component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        edges = roots[edges]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]})


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build edges ``a``-``b`` giving distinct fingerprints the connectivity of all pairs within ``max_distance`` bits."""
    num_segments = max(2, max_distance // 2 + 1)
    segments = list(
        pairwise(64 * index // num_segments for index in range(num_segments + 1))
    )
    blocks = stage_and_free_shuffle(
        _build_fingerprint_blocks(fingerprints, segments, block_size), "segment-blocks"
    ).df
    neighbours = _find_one_bit_neighbours(
        blocks.select("value").distinct(), -(-64 // num_segments)
    )
    self_pairs = (
        blocks.filter("block > 0 OR size(members) > 1")
        .selectExpr("value", "value AS other")
        .distinct()
    )
    block_pairs = neighbours.union(self_pairs).join(blocks.hint("merge"), "value")
    block_pairs = block_pairs.join(
        blocks.toDF("other", "other_block", "others").hint("merge"), "other"
    )
    block_pairs = block_pairs.filter("value != other OR block <= other_block")
    block_pairs = repartition_without_coalescing(
        block_pairs, "value", "other", "block", "other_block"
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            comparison_counts = np.diff(from_list_array(batch["members"])[1]) * np.diff(
                from_list_array(batch["others"])[1]
            )
            for row_slice in iter_slices_by_weight(
                comparison_counts, _COMPARISON_BATCH_SIZE
            ):
                (members, offsets), (others, other_offsets) = (
                    from_list_array(column[row_slice]) for column in batch.columns
                )
                row_indices = offsets_to_row_indices(offsets)
                candidate_counts = np.diff(other_offsets)[row_indices]
                src = members.repeat(candidate_counts)
                dst = others[
                    concat_ranges(other_offsets[row_indices], candidate_counts)
                ]
                is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
                yield _build_spanning_edges(src[is_match], dst[is_match])

    return block_pairs.select("members", "others").mapInArrow(
        verify_candidates, "a bigint, b bigint"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``group``, the representative fingerprint of its component."""
    fingerprints = stage_and_free_shuffle(
        docs.select(
            *row_key_columns(), simhash("text", shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    ).df
    edges = build_fingerprint_edges(
        fingerprints.select("fingerprint").distinct(), max_distance, block_size
    )
    components = connected_components(edges).selectExpr(
        "node AS fingerprint", "component"
    )
    joined = skew_join(fingerprints, components, ["fingerprint"])
    return stage_and_free_shuffle(
        joined.select(
            *fingerprints.columns, coalesce("component", "fingerprint").alias("group")
        ),
        "groups",
    ).df


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts without words have fingerprint zero and are matched like any other. Duplicate rows are preserved. A row with
    a null id still connects other rows, and its ``component_id`` is null only if every id in its group is null.
    """
    assignments = _assign_duplicate_groups(
        docs, shingle_words, max_distance, block_size
    )
    component_ids = assignments.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_join(assignments, component_ids.hint("merge"), ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the one with the smallest id, nulls last.

    Ties between rows with the same id are broken by hashes of the text and of the other columns.
    """
    assignments = _assign_duplicate_groups(
        docs, shingle_words, max_distance, block_size
    )
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "text_key")
    representatives = (
        assignments.groupBy("group")
        .agg(F.min(sort_key).alias("first"), count("*").alias("size"))
        .filter("size > 1")
    )
    # A non-null key lets the window and the join below share one shuffle.
    key_columns = [
        zeroifnull("doc_id").alias("id"),
        xxhash64(isnull("doc_id"), "text_key").alias("content"),
    ]
    keep_flags = skew_join(assignments, representatives, ["group"], "inner").select(
        *key_columns, (sort_key == col("first")).alias("stays")
    )
    keep_flags = stage_and_free_shuffle(keep_flags.distinct(), "near-duplicates")
    join_keys = ["id", "content"]

    keyed_rows = docs.select(*row_key_columns(), struct("*").alias("row")).select(
        *key_columns, "row"
    )
    candidate_rows, unique_rows = split_by_batch(
        keyed_rows, keep_flags.df, join_keys, keep_flags.rows
    )
    distinct_rows = top_k_per_group(
        candidate_rows, join_keys, [xxhash64(to_json(col("row").dropFields("text")))], 1
    )
    retained_rows = distinct_rows.join(keep_flags.df, join_keys, "left").filter(
        "coalesce(stays, true)"
    )
    return retained_rows.select("row").union(unique_rows.select("row")).select("row.*")
