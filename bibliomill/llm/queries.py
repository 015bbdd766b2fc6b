"""Named queries for the corpus operators. Each takes ``(spark, folder)`` and applies one operator to a whole table.

The folder contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and, for some queries,
``labels.parquet`` (doc_id, toxic) or ``benchmark.parquet`` (item_id, text). Texts and token ids are reported as
digests. Files are written to scratch space, never to the input folder. The SQL statements are DuckDB reference
implementations that the tests compare the queries against.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, regexp_replace, trim
from pyspark.sql.pandas.types import to_arrow_schema

from bibliomill.llm import (
    chat,
    decontamination,
    language_id,
    packing,
    sharding,
    simhash,
    substrings,
    token_files,
    toxicity,
)
from bibliomill.llm.corpus import assign_fold, read_documents, read_table, text_or_empty
from bibliomill.llm.words import ASCII_WHITESPACE_CHARS
from bibliomill.operators.skew import skew_join
from bibliomill.sources.scratch import new_scratch_folder, stage

NUM_SHARDS = 64

REPEATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row, doc_id, generate_subscripts(contents, 1) AS start, unnest(contents) AS content
    FROM (
        SELECT *, [md5(array_to_string(words[i:i + 49], ' ')) FOR i IN range(1, len(words) - 48)] AS contents FROM texts
    )
), repeats AS (
    SELECT row, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), covered AS (
    SELECT DISTINCT row, unnest(range(start, start + 50)) AS place FROM repeats
), kept AS (
    SELECT row, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT row, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
    ANTI JOIN covered USING (row, place)
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row)
"""


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = read_documents(spark, folder)
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs.where(assign_fold(5) != 0))
    )
    return predictions.select(
        "doc_id", assign_fold(5).eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sharded corpus and read back each document's shard and slot."""
    output_path = new_scratch_folder(spark, "shards")
    sharded_docs = sharding.assign_shards(
        read_table(spark, folder, "documents"), NUM_SHARDS
    )
    sharding.write_shards(sharded_docs, output_path)
    return (
        spark.read.schema(sharded_docs.schema)
        .parquet(output_path)
        .select("doc_id", "shard", "slot")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files and read back the offset, count and checksum of each document's token ids."""
    output_path = new_scratch_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, folder, "documents"), output_path)
    return token_files.read_token_index(
        spark, output_path, token_files.ids_crc32("token_ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and the checksum of its token ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"))
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def _hash_conversation_parts(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash each conversation incrementally. The input must be sorted by conversation and part number."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        prev_role = None
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns_hash.update(part["turns"])
            loss_hash.update(part["masked"])
            n_turns += part["n_turns"]
            loss_chars += part["loss_chars"]
            formatted_chars += part["formatted_chars"] - (
                part["reopening_chars"] if part["first_role"] == prev_role else 0
            )
            prev_role = part["last_role"]
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        yield pa.record_batch([[value] for value in values], schema=schema)


def compute_chat_digests(formatted_parts: DataFrame) -> DataFrame:
    """Parse the formatted parts and compute digests of each conversation's turns and the text under its loss mask.

    ``formatted_chars`` is the length of the conversation as a single text, with consecutive same-role turns also merged
    across parts, so no column depends on the split points. No row holds more than one part. SHA-256 is sequential and
    Spark's implementation is not incremental, so the parts of a split conversation stream through one Python task.
    Single-part conversations use only built-in expressions.
    """
    turns = chat.parse_turns(col("text")).alias("turns")
    masked_text = chat.extract_masked_text(col("text"), col("loss_spans")).alias(
        "masked"
    )
    redundant_chars = chat.count_redundant_markup_chars(col("text")).alias(
        "reopening_chars"
    )
    parts = formatted_parts.select(
        "conv_id", "part", "text", turns, masked_text, redundant_chars
    ).selectExpr(
        "conv_id",
        "part",
        "bigint(size(turns)) AS n_turns",
        "binary(turns[0].role) AS first_role",
        "binary(element_at(turns, -1).role) AS last_role",
        r"binary(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')) AS turns",
        "bigint(length(masked)) AS loss_chars",
        "binary(masked) AS masked",
        "bigint(length(text)) AS formatted_chars",
        "reopening_chars",
    )
    split_ids = stage(
        formatted_parts.where("part = 1").select("conv_id"), "split-conversations"
    )
    single_parts = (
        skew_join(parts, split_ids.df, ["conv_id"], "left_anti", nulls_match=True)
        if split_ids.rows
        else parts
    )
    digests = single_parts.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(turns, 256) AS turns_sha256",
        "loss_chars",
        "sha2(masked, 256) AS loss_sha256",
        "formatted_chars",
    )
    if not split_ids.rows:
        return digests
    split_parts = skew_join(
        parts, split_ids.df, ["conv_id"], "left_semi", nulls_match=True
    )
    split_parts = split_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return digests.union(
        split_parts.mapInArrow(
            partial(_hash_conversation_parts, to_arrow_schema(digests.schema)),
            digests.schema,
        )
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and most similar leaked item."""
    leaks = decontamination.find_leaks(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return leaks.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "get(leaks, 0).item_id AS item_id",
        "coalesce(get(leaks, 0).similarity, 0) AS similarity",
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document repeats from earlier documents, and hash the remaining words."""
    deduplicated = substrings.find_repeats(read_documents(spark, folder))
    normalized_text = trim(
        regexp_replace(
            text_or_empty(), rf"[{ASCII_WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "
        )
    ).alias("kept")
    return deduplicated.select("doc_id", "n_removed", normalized_text).selectExpr(
        "doc_id",
        "n_removed + octet_length(kept) - octet_length(replace(kept, ' ')) + int(kept != '') AS n_words",
        "n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of three folds from training."""
    docs = read_documents(spark, folder)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, folder, "labels").where(assign_fold(3) != 1)
    )
    scored_docs = toxicity.score_toxicity(docs, model)
    return scored_docs.select(
        "doc_id", assign_fold(3).eqNullSafe(1).alias("held_out"), "score", "predicted"
    )
