"""Pack tokenised documents into fixed-length training sequences, splitting only documents that exceed that length.

Documents are shuffled into pools of bounded size, so each pool reflects the corpus's length distribution regardless of
input order. Each task encodes one pool at a time and packs it using bin completion. A pool fills thousands of
sequences, so packing pools independently adds only about 0.1% more sequences.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from bibliomill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_binary_array,
)
from bibliomill.llm.bin_completion import pack
from bibliomill.llm.corpus import (
    ROW_BYTES,
    slice_batches,
    get_task_count,
    text_or_empty,
)
from bibliomill.llm.tokenization import (
    ENCODING_SLICE_BYTES,
    EOS_TOKEN_ID,
    make_text_encoder,
)

SEQUENCE_LENGTH = 1024

# Target text size per pool, which may be exceeded by 25%. The token ids take about twice as much memory.
POOL_BYTES = 24 * 2**20

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary, sequence_id bigint, offset bigint"


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split documents into one row per piece. The first piece holds any remainder; the rest are full length."""
    lengths = np.diff(offsets)
    piece_counts = -(-lengths // capacity)
    rows = offsets_to_row_indices(lengths_to_offsets(piece_counts))
    piece_indices = concat_ranges(0, piece_counts)
    starts = np.maximum(
        lengths[rows] - (piece_counts[rows] - piece_indices) * capacity, 0
    )
    piece_offsets = np.append(offsets[rows] + starts, len(token_ids))
    piece_cols = {
        "piece": piece_indices.astype(np.int32),
        "start": starts,
        "length": np.diff(piece_offsets),
    }
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            **piece_cols,
            "token_ids": to_binary_array(token_ids, piece_offsets),
        }
    )


def pack_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack a pool's pieces and return each piece's sequence index and offset within that sequence."""
    counts = np.bincount(lengths, minlength=capacity + 1).tolist()
    bins = [(capacity,)] * counts[capacity] + pack([*counts[:capacity], 0]).bins
    slot_sizes = np.array([size for items in bins for size in items])
    bin_offsets = lengths_to_offsets([len(items) for items in bins])
    sequence_ids = offsets_to_row_indices(bin_offsets)
    slot_offsets = lengths_to_offsets(slot_sizes)
    # Pieces of equal length are interchangeable, so assign the nth shortest piece to the nth smallest slot.
    piece_to_slot = np.empty(len(lengths), np.int64)
    piece_to_slot[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_sizes, kind="stable"
    )
    return (
        sequence_ids[piece_to_slot],
        (slot_offsets[:-1] - slot_offsets[bin_offsets[sequence_ids]])[piece_to_slot],
    )


def _iter_pools(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    pool = []
    for batch in slice_batches(batches, min(max_bytes, ENCODING_SLICE_BYTES)):
        if (
            sum(chunk["text"].nbytes + ROW_BYTES * len(chunk) for chunk in pool)
            >= max_bytes
        ):
            yield pool
            pool = []
        pool.append(batch)
    if pool:
        yield pool


def pack_documents(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenise documents, append ``eos_token_id`` to each, and pack their pieces into as few sequences as possible.

    Returns one row per piece: its zero-based ``piece`` index, ``start`` position in the document, ``length``,
    ``token_ids`` (little-endian uint32), and assigned ``sequence_id`` and ``offset``. Pieces within a sequence are
    contiguous.

    Null or empty text is encoded as just the EOS token. Rows with null or duplicate ids are all packed. Rows are sorted
    within each partition so that a retried task produces the same assignments.
    """
    input_df = docs.select(col("doc_id").cast("bigint"), "text")
    total_bytes = (
        input_df.select(
            F.sum(zeroifnull(octet_length("text")).cast("bigint") + ROW_BYTES)
        ).first()[0]
        or 0
    )
    # Include the input partition id in the salt to avoid skew from heavily duplicated rows.
    salted_df = input_df.withColumn(
        "salt", xxhash64("doc_id", "text", spark_partition_id())
    )
    shuffled_df = salted_df.repartition(
        get_task_count(docs, total_bytes // pool_bytes + 1), "salt"
    ).sortWithinPartitions("salt", "doc_id")
    encode = make_text_encoder(docs.sparkSession, tokenizer_file, eos_token_id)

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for pool in _iter_pools(batches, pool_bytes * 5 // 4):
            pieces = pa.Table.from_batches(
                _split_into_pieces(b["doc_id"], *encode(b["text"]), sequence_length)
                for b in pool
            )
            sequence_ids, offsets = pack_pieces(
                pieces["length"].to_numpy(), sequence_length
            )
            base_id = (pool[0]["task"][0].as_py() << 32) + num_sequences
            num_sequences += int(sequence_ids.max()) + 1
            packed = pieces.append_column(
                "sequence_id", [base_id + sequence_ids]
            ).append_column("offset", [offsets])
            yield from packed.to_batches()

    texts_df = shuffled_df.select(
        "doc_id", text_or_empty().alias("text"), spark_partition_id().alias("task")
    )
    return texts_df.mapInArrow(pack_pools, PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``token_ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    sequences_df = (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .withColumn("token_ids", token_ids)
    )
    return sequences_df.selectExpr(
        "sequence_id",
        "token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
