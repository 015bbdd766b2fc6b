"""Vectorized operations on batches and blocks of sparse text vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VECTOR_SCHEMA = "ingest_seq bigint, words array<bigint>, weights array<double>"
PACKED_VECTOR_SCHEMA = f"{VECTOR_SCHEMA}, packed binary, length double"

Batches = Iterator[pa.RecordBatch]


def _to_vector_batch(
    batch: pa.RecordBatch, rows: np.ndarray, words: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values) for values in (words, weights)
    )
    return pa.record_batch(
        [batch["ingest_seq"], *list_arrays], ["ingest_seq", "words", "weights"]
    )


def encode_varints(numbers: np.ndarray, row_offsets: np.ndarray) -> pa.BinaryArray:
    """Encode rows of non-negative integers as varints with 7 bits per byte. The high bit marks a value's last byte."""
    sizes = 1 + np.searchsorted(1 << 7 * np.arange(1, 9), numbers, "right")
    byte_offsets = np.append(0, sizes.cumsum())
    shifts = 7 * (np.arange(byte_offsets[-1]) - byte_offsets[:-1].repeat(sizes))
    data = (numbers.repeat(sizes) >> shifts & 0x7F).astype(np.uint8)
    data[byte_offsets[1:] - 1] |= 0x80
    buffers = [
        None,
        pa.py_buffer(byte_offsets[row_offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(row_offsets) - 1, buffers)


def decode_varints(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varints`` into the original integers and row offsets."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    byte_offsets = np.append(0, np.flatnonzero(data >= 0x80) + 1)
    shifts = 7 * (
        np.arange(len(data)) - byte_offsets[:-1].repeat(np.diff(byte_offsets))
    )
    numbers = np.add.reduceat(
        (data & 0x7F).astype(np.int64) << shifts, byte_offsets[:-1]
    )
    return numbers, np.searchsorted(
        byte_offsets, np.append(0, pc.binary_length(packed).to_numpy().cumsum())
    )


def unit_vectors(total: int, batches: Batches) -> Batches:
    """Compute L2-normalized TF-IDF vectors for a corpus of ``total`` documents.

    ``occurrences`` holds each document's (word ID, document frequency) pairs. Words unique to one document contribute
    to the norm but are then dropped, since they cannot match another document. ``packed`` and ``length`` are a compact,
    lossless encoding of the vector, storing each word's delta-encoded ID, document frequency and term frequency.
    """
    for batch in batches:
        rows = batch["occurrences"].value_parent_indices().to_numpy()
        words, doc_freqs = (
            field.to_numpy() for field in batch["occurrences"].flatten().flatten()
        )
        vocabulary, word_index = np.unique(words, return_inverse=True)
        _, first_indices, counts = np.unique(
            rows * len(vocabulary) + word_index, return_index=True, return_counts=True
        )
        rows, words, doc_freqs = (
            rows[first_indices],
            words[first_indices],
            doc_freqs[first_indices],
        )
        weights = counts * np.log(total / doc_freqs)
        norms = np.sqrt(np.bincount(rows, weights**2))

        mask = (doc_freqs > 1) & (doc_freqs < total)
        rows, words, doc_freqs, counts, weights = (
            values[mask] for values in (rows, words, doc_freqs, counts, weights)
        )
        deltas = np.where(np.diff(rows, prepend=-1), words, np.diff(words, prepend=0))
        row_offsets = 3 * np.searchsorted(rows, np.arange(len(batch) + 1))
        packed = encode_varints(
            np.column_stack([deltas, doc_freqs, counts]).ravel(), row_offsets
        )
        order = np.lexsort((-weights, rows))
        vectors = _to_vector_batch(
            batch, rows, words[order], weights[order] / norms[rows]
        )
        yield vectors.append_column("packed", packed).append_column(
            "length", pa.array(norms)
        )


def _unpack_vectors(table: pa.Table, total: int) -> pa.RecordBatch:
    numbers, row_offsets = decode_varints(table["packed"])
    (deltas, doc_freqs, counts), row_offsets = (
        numbers.reshape(-1, 3).T,
        row_offsets // 3,
    )
    rows = np.arange(len(table)).repeat(np.diff(row_offsets))
    prefix_sums = np.append(0, deltas.cumsum())
    weights = counts * np.log(total / doc_freqs) / table["length"].to_numpy()[rows]
    ids = pa.record_batch({"ingest_seq": table["ingest_seq"].combine_chunks()})
    return _to_vector_batch(
        ids, rows, prefix_sums[1:] - prefix_sums[row_offsets[rows]], weights
    )


def feature_vectors(idf: dict[int, float], batches: Batches) -> Batches:
    """Compute L2-normalized TF-IDF vectors from hashed words. Output ``words`` are indices into the keys of ``idf``."""
    vocabulary = pa.array(list(idf), pa.int64())
    idf_weights = np.array(list(idf.values()))
    for batch in batches:
        word_index = pc.index_in(batch["words"].flatten(), vocabulary)
        flat_indices = pc.add(
            pc.multiply(batch["words"].value_parent_indices(), len(idf)), word_index
        ).drop_null()
        flat_indices, counts = np.unique(flat_indices.to_numpy(), return_counts=True)
        rows, words = np.divmod(flat_indices, len(idf))
        weights = (1 + np.log(counts)) * idf_weights[words]
        yield _to_vector_batch(
            batch, rows, words, weights / np.sqrt(np.bincount(rows, weights**2))[rows]
        )


def top_k_in_block(block: pa.Table, k: int) -> pa.Table:
    """Return each row's ``k`` nearest neighbors in the block by exact cosine similarity.

    The ``words`` and ``weights`` columns must hold L2-normalized vectors.
    """
    ids, first_indices = np.unique(block["ingest_seq"].to_numpy(), return_index=True)
    words, weights = (
        block[name].take(first_indices).combine_chunks()
        for name in ("words", "weights")
    )
    _, word_index, doc_freqs = np.unique(
        words.flatten().to_numpy(), return_inverse=True, return_counts=True
    )

    # Most words occur in only one row. Drop them, since they contribute nothing to pairwise dot products.
    is_shared = doc_freqs > 1
    mask = is_shared[word_index]
    matrix = np.zeros((len(ids), is_shared.sum()))
    rows = words.value_parent_indices().to_numpy()
    columns = (is_shared.cumsum() - 1)[word_index]
    matrix[rows[mask], columns[mask]] = weights.flatten().to_numpy()[mask]

    similarity = matrix @ matrix.T
    np.fill_diagonal(similarity, 0)
    top_k = np.argpartition(-similarity, min(k, len(ids)) - 1, axis=1)[:, :k]
    scores = np.take_along_axis(similarity, top_k, axis=1)
    row, col = np.nonzero(scores > 0)
    return pa.table(
        {
            "ingest_seq": ids[row],
            "related_seq": ids[top_k[row, col]],
            "similarity": scores[row, col],
        }
    )


def top_k_in_blocks(
    postings: pa.Table, total: int, starts: range, overlap: int, k: int
) -> pa.Table:
    """Run ``top_k_in_block`` on packed vectors, in ``place`` ranges that begin ``overlap`` before each start."""
    vectors = pa.Table.from_batches([_unpack_vectors(postings, total)])
    positions = postings["place"].to_numpy()
    blocks = (
        np.flatnonzero(
            (positions >= start - overlap) & (positions < start + starts.step)
        )
        for start in starts
    )
    return pa.concat_tables(
        top_k_in_block(vectors.take(rows), k) for rows in blocks if len(rows)
    )


def _score_against_centroids(
    batch: pa.RecordBatch, centres: np.ndarray
) -> tuple[np.ndarray, ...]:
    rows = batch["words"].value_parent_indices().to_numpy()
    words, weights = (batch[name].flatten().to_numpy() for name in ("words", "weights"))
    return (
        rows,
        words,
        weights,
        np.array([np.bincount(rows, weights * c[words], len(batch)) for c in centres]),
    )


def pull_on_centres(centres: np.ndarray, sharpness: float, batches: Batches) -> Batches:
    """Compute each centroid's partial ``sum`` of the task's vectors, weighted by a softmax over cosine similarities."""
    sums = np.zeros_like(centres)
    for batch in batches:
        rows, words, weights, cosines = _score_against_centroids(batch, centres)
        exp_scores = np.exp(sharpness * (cosines - cosines.max(axis=0)))
        for centroid_sum, membership in zip(sums, exp_scores / exp_scores.sum(axis=0)):
            centroid_sum += np.bincount(
                words, weights * membership[rows], len(centroid_sum)
            )
    yield pa.record_batch(
        {"theme": np.arange(len(sums), dtype=np.int32), "sum": list(sums)}
    )


def nearest_centre(centres: np.ndarray, batches: Batches) -> Batches:
    """Assign each vector to its nearest centroid, yielding its index as ``theme`` and the cosine ``similarity``."""
    for batch in batches:
        *_, cosines = _score_against_centroids(batch, centres)
        assignments = {
            "theme": cosines.argmax(axis=0).astype(np.int32),
            "similarity": cosines.max(axis=0).round(4),
        }
        yield pa.record_batch({"ingest_seq": batch["ingest_seq"], **assignments})
