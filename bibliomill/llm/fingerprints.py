"""Paragraph-level document diffs using invertible Bloom lookup tables (IBLTs) as fingerprints.

Each paragraph digest is inserted into four cells of a small table. Subtracting the tables of two versions cancels
their shared paragraphs, regardless of document length. The result is decoded by peeling: recover the digest from a pure
cell (one holding a single digest), remove it from its other cells, and repeat (Eppstein et al., "What's the
difference?", SIGCOMM 2011). If decoding fails, the table was too small and the comparison is retried with larger ones.

A paragraph is a non-blank line with surrounding whitespace stripped. Its digest includes its occurrence number, so
duplicates are counted separately. Paragraph order is ignored.
"""

import base64
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import map_from_entries

from bibliomill.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    offsets_to_row_indices,
    splitmix64,
    to_list_array,
)
from bibliomill.llm.corpus import apply_text_udf

# Cells per stored fingerprint. A table can usually decode a difference of half as many paragraphs.
DEFAULT_NUM_CELLS = 32

_CELLS_PER_DIGEST = 4
_GROWTH_FACTOR = 4
_CELL_DTYPE = np.dtype([("count", "<i4"), ("check", "<u4"), ("digests", "<u8")])

DIFFERENCE_SCHEMA = (
    "struct<likeness: double, removed: array<bigint>, added: array<bigint>, cells: int>"
)


class _PeeledDigests(NamedTuple):
    """Decoded digests with their row indices and signs: 1 if only in the old version, -1 if only in the new."""

    rows: np.ndarray
    digests: np.ndarray
    signs: np.ndarray


def _index_paragraphs(text: bytes) -> dict[int, bytes]:
    duplicate_counts, paragraphs = Counter(), {}
    for paragraph in filter(None, map(bytes.strip, text.split(b"\n"))):
        digest = xxhash.xxh3_64_intdigest(paragraph)
        if digest in paragraphs:
            duplicate_counts[digest] += 1
            digest = xxhash.xxh3_64_intdigest(paragraph, duplicate_counts[digest])
        paragraphs[digest] = paragraph
    return paragraphs


def _compute_paragraph_digests(texts: pa.StringArray) -> pa.ListArray:
    return pa.array(
        [list(_index_paragraphs(text)) for text in texts.cast(pa.binary()).to_pylist()],
        pa.list_(pa.uint64()),
    )


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return splitmix64(digests).astype(np.uint32)


def _places(digests: np.ndarray, num_cells: int) -> np.ndarray:
    """Return each digest's cell index in each subtable. The table size seeds the hash, so retries are independent."""
    subtable = np.arange(_CELLS_PER_DIGEST, dtype=np.uint64)[:, None]
    width = np.uint64(num_cells // _CELLS_PER_DIGEST)
    return (
        subtable * width
        + splitmix64(digests ^ splitmix64(subtable + np.uint64(num_cells))) % width
    ).astype(np.int64)


def _insert_digests(
    tables: np.ndarray, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray | int
) -> None:
    cells = tables.reshape(-1)
    checksums = _compute_checksums(digests)
    for cell_indices in _places(digests, tables.shape[1]) + rows * tables.shape[1]:
        np.add.at(cells["count"], cell_indices, np.int32(signs))
        np.bitwise_xor.at(cells["digests"], cell_indices, digests)
        np.bitwise_xor.at(cells["check"], cell_indices, checksums)


def _build_iblts(digests: pa.ListArray, num_cells: int) -> np.ndarray:
    values, offsets = from_list_array(digests)
    tables = np.zeros((len(digests), num_cells), _CELL_DTYPE)
    _insert_digests(tables, offsets_to_row_indices(offsets), values, 1)
    return tables


def _subtract_and_peel(
    old: np.ndarray, new: np.ndarray
) -> tuple[_PeeledDigests, np.ndarray]:
    """Subtract and decode a batch of IBLTs. Return the digests of fully decoded rows and a mask of those rows."""
    tables = np.empty_like(old)
    num_cells = old.shape[1]
    tables["count"] = old["count"] - new["count"]
    for field in ("check", "digests"):
        tables[field] = old[field] ^ new[field]
    results = []
    for _ in range(num_cells):
        rows, cell_indices = np.nonzero(np.abs(tables["count"]) == 1)
        cells = tables[rows, cell_indices]
        is_pure = _compute_checksums(cells["digests"]) == cells["check"]
        is_pure &= (_places(cells["digests"], num_cells) == cell_indices).any(axis=0)
        # Deduplicate per row, since a digest may appear in several pure cells.
        unique_idx = np.unique(
            cells["digests"][is_pure] ^ splitmix64(rows[is_pure].astype(np.uint64)),
            return_index=True,
        )[1]
        results.append(
            _PeeledDigests(
                rows[is_pure][unique_idx],
                cells["digests"][is_pure][unique_idx],
                cells["count"][is_pure][unique_idx],
            )
        )
        if not len(unique_idx):
            break
        _insert_digests(
            tables, results[-1].rows, results[-1].digests, -results[-1].signs
        )
    is_decoded = ~tables.view(np.uint64).any(axis=1)
    peeled = _PeeledDigests(*map(np.concatenate, zip(*results)))
    return (
        _PeeledDigests(*(column[is_decoded[peeled.rows]] for column in peeled)),
        is_decoded,
    )


def _build_difference_structs(
    peeled: _PeeledDigests,
    old_counts: np.ndarray,
    cell_counts: np.ndarray,
    is_decoded: np.ndarray,
) -> pa.StructArray:
    digest_lists = []
    for sign in (1, -1):
        rows, digests = peeled.rows[peeled.signs == sign], peeled.digests[
            peeled.signs == sign
        ].view(np.int64)
        digest_lists.append(
            to_list_array(
                digests[np.lexsort((digests, rows))],
                lengths_to_offsets(np.bincount(rows, minlength=len(cell_counts))),
            )
        )
    removed_counts, added_counts = (
        np.diff(digests.offsets) for digests in digest_lists
    )
    union_counts = old_counts + added_counts
    similarity = np.where(
        union_counts > 0,
        (old_counts - removed_counts) / np.maximum(union_counts, 1),
        1.0,
    )
    fields = [pa.array(similarity), *digest_lists, pa.array(cell_counts, pa.int32())]
    return pa.StructArray.from_arrays(
        fields, ["likeness", "removed", "added", "cells"], mask=pa.array(~is_decoded)
    )


def _validate_cell_count(num_cells: int) -> None:
    if num_cells <= 0 or num_cells % _CELLS_PER_DIGEST:
        raise ValueError(
            f"the number of cells must be a positive multiple of {_CELLS_PER_DIGEST}"
        )


def fingerprint(
    text: Column | str = "text", num_cells: int = DEFAULT_NUM_CELLS
) -> Column:
    """Return a text's fixed-size IBLT, encoded as Base64. Null or blank text produces an empty table."""
    _validate_cell_count(num_cells)

    def build_fingerprints(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            [
                base64.b64encode(table.tobytes())
                for table in _build_iblts(_compute_paragraph_digests(texts), num_cells)
            ],
            pa.string(),
        )

    return apply_text_udf(build_fingerprints, "string", text)


def subtract_fingerprints(
    old: Column | str, new: Column | str, num_cells: int = DEFAULT_NUM_CELLS
) -> Column:
    """Diff two versions using only their stored fingerprints; see ``compare_versions`` for the fields.

    The result is null if the difference is too large to decode, or if either fingerprint is null or the wrong size.
    """
    table_bytes = num_cells * _CELL_DTYPE.itemsize

    def diff_fingerprints(*versions: pa.StringArray) -> pa.Array:
        raw_tables = [
            [base64.b64decode(value) for value in version.to_pylist()]
            for version in versions
        ]
        has_valid_size = np.array(
            [len(a) == len(b) == table_bytes for a, b in zip(*raw_tables)]
        )
        old_tables, new_tables = (
            np.array(tables, f"S{table_bytes}").view(_CELL_DTYPE).reshape(-1, num_cells)
            for tables in raw_tables
        )
        peeled, is_decoded = _subtract_and_peel(old_tables, new_tables)
        old_counts = old_tables["count"].sum(axis=1) // _CELLS_PER_DIGEST
        return _build_difference_structs(
            peeled,
            old_counts,
            np.full(len(has_valid_size), num_cells),
            is_decoded & has_valid_size,
        )

    return apply_text_udf(diff_fingerprints, DIFFERENCE_SCHEMA, old, new)


def compare_versions(
    old: Column | str, new: Column | str, num_cells: int = DEFAULT_NUM_CELLS
) -> Column:
    """Diff two texts, starting with tables of ``num_cells`` cells and growing them until decoding succeeds.

    Returns a struct with the sorted digests of ``removed`` and ``added`` paragraphs, the final table size (``cells``)
    and the Jaccard similarity of the paragraphs (``likeness``), which is 1 if neither text has any.
    """
    _validate_cell_count(num_cells)

    def diff_paragraphs(
        old_texts: pa.StringArray, new_texts: pa.StringArray
    ) -> pa.Array:
        versions = [
            _compute_paragraph_digests(old_texts),
            _compute_paragraph_digests(new_texts),
        ]
        pending, cell_counts, size, results = (
            np.arange(len(old_texts)),
            np.zeros(len(old_texts), np.int32),
            num_cells,
            [],
        )
        while len(pending):
            peeled, is_decoded = _subtract_and_peel(
                *(_build_iblts(digests.take(pending), size) for digests in versions)
            )
            results.append(peeled._replace(rows=pending[peeled.rows]))
            cell_counts[pending] = size
            pending, size = pending[~is_decoded], size * _GROWTH_FACTOR
        peeled = _PeeledDigests(*map(np.concatenate, zip(*results)))
        return _build_difference_structs(
            peeled, np.diff(versions[0].offsets), cell_counts, cell_counts > 0
        )

    return apply_text_udf(diff_paragraphs, DIFFERENCE_SCHEMA, old, new)


def paragraphs_by_digest(text: Column | str = "text") -> Column:
    """Return a map from digest to paragraph, for resolving the digests in a diff."""

    def build_paragraph_entries(texts: pa.StringArray) -> pa.Array:
        mappings = [
            _index_paragraphs(text) for text in texts.cast(pa.binary()).to_pylist()
        ]
        digests = np.array(
            [digest for mapping in mappings for digest in mapping], np.uint64
        ).view(np.int64)
        paragraphs = pa.array(
            [paragraph for mapping in mappings for paragraph in mapping.values()],
            pa.string(),
        )
        entries = pa.StructArray.from_arrays(
            [pa.array(digests), paragraphs], ["digest", "paragraph"]
        )
        return to_list_array(entries, lengths_to_offsets(list(map(len, mappings))))

    return map_from_entries(
        apply_text_udf(
            build_paragraph_entries,
            "array<struct<digest: bigint, paragraph: string>>",
            text,
        )
    )


def fingerprint_versions(
    versions: DataFrame, old: str, new: str, num_cells: int = DEFAULT_NUM_CELLS
) -> DataFrame:
    """Add or replace ``fingerprint``, ``new_fingerprint`` and ``difference``, computed from two text columns."""
    fingerprint_cols = {
        "fingerprint": fingerprint(old, num_cells),
        "new_fingerprint": fingerprint(new, num_cells),
    }
    return versions.withColumns(
        {**fingerprint_cols, "difference": compare_versions(old, new, num_cells)}
    )
