"""Approximate nearest-neighbour search over publications, by cosine similarity of their TF-IDF vectors.

Near neighbours almost always share a high-weight term. Each publication therefore uses its top terms as blocking keys,
taking enough to cover a fixed share of its squared weights. Rows are sorted by blocking key and then by their other top
terms, and split into overlapping blocks of equal size. One matrix product gives all similarities within a block. The
cost is linear in the size of the store: a key shared by a third of the rows simply spans more blocks. Similarities are
exact, but a true neighbour can be missed.

Vectors are packed because each is shuffled once per blocking key. Consecutive blocks are processed by the same task,
so they can share their overlapping rows.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from bibliomill.functions.records import title_and_abstract
from bibliomill.functions.text import hash_words
from bibliomill.operators.numbering import add_row_numbers
from bibliomill.operators.skew import (
    repartition_without_coalescing,
    slim_skew_join,
    top_k_per_group,
)
from bibliomill.sources.scratch import Staged, stage
from bibliomill.tasks.vectors import PACKED_VECTOR_SCHEMA, top_k_in_blocks, unit_vectors

_BLOCKS_PER_RUN = 16


def build_tfidf_vectors(texts: Staged) -> DataFrame:
    """Build L2-normalised TF-IDF vectors from hashed words: term IDs (``words``) and ``weights``, highest first."""
    doc_frequencies = (
        texts.df.selectExpr("explode(array_distinct(words)) AS word")
        .groupBy("word")
        .count()
    )
    # Repartition whole documents before exploding: if the vocabulary can be broadcast, no further shuffle is needed.
    occurrences = repartition_without_coalescing(texts.df, "ingest_seq").selectExpr(
        "ingest_seq", "explode(words) AS word"
    )
    return (
        slim_skew_join(
            occurrences, add_row_numbers(doc_frequencies, ["word"], "number"), ["word"]
        )
        .groupBy("ingest_seq")
        .agg(
            expr(
                "collect_list(struct(number AS word, count AS holders)) AS occurrences"
            )
        )
        .mapInArrow(partial(unit_vectors, texts.rows), PACKED_VECTOR_SCHEMA)
    )


def related_publications(
    publications: DataFrame,
    k: int = 5,
    blocking_share: float = 0.5,
    block_rows: int = 256,
    overlap: int = 64,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per publication, as ``related_seq``, ``rank`` and ``similarity``.

    A publication's blocking keys cover ``blocking_share`` of its squared weights. Rows within ``overlap`` positions
    of each other in the sort order are always compared. Increasing ``blocking_share``, ``block_rows`` or ``overlap``
    improves recall at a higher cost.
    """
    texts = stage(
        publications.select(
            "ingest_seq", hash_words(title_and_abstract()).alias("words")
        ),
        "words",
    )
    num_keys_sql = f"""aggregate(
        weights,
        struct(0D AS share, 0 AS words),
        (sum, w) -> struct(sum.share + w * w AS share, sum.words + int(sum.share < {blocking_share}) AS words)
    ).words"""
    vector_columns = (
        "ingest_seq",
        "packed",
        "length",
        "slice(words, 1, 4) AS heaviest",
        f"slice(words, 1, {num_keys_sql}) AS filed",
    )
    vectors = stage(
        build_tfidf_vectors(texts).selectExpr(*vector_columns), "vectors"
    ).df
    blocking_keys = vectors.selectExpr(
        "ingest_seq", "heaviest", "explode(filed) AS word"
    ).selectExpr(
        "word",
        *(f"get(array_remove(heaviest, word), {n}) AS other_{n}" for n in range(3)),
        "ingest_seq",
    )
    num_docs = texts.rows
    rows_per_run = _BLOCKS_PER_RUN * block_rows
    run_ids_sql = f"sequence(place div {rows_per_run:d}, (place + {overlap:d}) div {rows_per_run:d})"
    runs = add_row_numbers(blocking_keys, blocking_keys.columns, "place").selectExpr(
        "ingest_seq", "place", f"explode({run_ids_sql}) run"
    )

    def find_top_k_in_run(table: pa.Table) -> pa.Table:
        run_start = table["run"][0].as_py() * rows_per_run
        return top_k_in_blocks(
            table,
            num_docs,
            range(run_start, run_start + rows_per_run, block_rows),
            overlap,
            k,
        )

    neighbours = (
        repartition_without_coalescing(
            runs.join(vectors.select("ingest_seq", "packed", "length"), "ingest_seq"),
            "run",
        )
        .groupBy("run")
        .applyInArrow(
            find_top_k_in_run,
            "ingest_seq bigint, related_seq bigint, similarity double",
        )
        .repartition("ingest_seq")
        .groupBy("ingest_seq", "related_seq")
        .agg(expr("least(1D, max(similarity)) AS similarity"))
    )
    ranked = top_k_per_group(
        neighbours, ["ingest_seq"], [desc("similarity"), "related_seq"], k
    )
    return ranked.select("ingest_seq", "related_seq", "rank", "similarity")
