"""Jobs that build and query an inverted index of the store's titles and abstracts."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, pmod, xxhash64

from bibliomill.analytics.search import (
    get_top_k_hits,
    build_postings,
    extract_query_terms,
    compute_bm25_weights,
)
from bibliomill.sources.scratch import scratch_scope, stage
from bibliomill.sources.store import read_publications
from bibliomill.sources.tables import repartition_if_small
from bibliomill.sources.versions import Draft, Version, open_version, replace_tables

log = logging.getLogger(__name__)

POSTINGS = "postings"
VOCABULARY = "vocabulary"
HITS = "hits"

_INDEX_STATS_KEY = "search_index"


def _word_bucket(buckets: int) -> Column:
    return pmod(xxhash64("word"), buckets).cast("int")


def build_search_index(
    spark: SparkSession, store: str, index: str, buckets: int = 32
) -> Version:
    """Index all titles and abstracts, replacing any existing index at that location.

    Postings are hash-partitioned by word into ``buckets`` partitions, so small query batches can prune most of them.
    """
    publications = read_publications(spark, store)
    draft = Draft(open_version(spark, index))
    postings = build_postings(
        repartition_if_small(publications, "ingest_seq")
    ).withColumn("bucket", _word_bucket(buckets))
    sorted_postings = postings.hint("rebalance", "bucket").sortWithinPartitions(
        "bucket", "word", "ingest_seq"
    )
    draft.write(POSTINGS, sorted_postings, partition_by=["bucket"])
    count_exprs = expr("count(*) AS holders"), expr("sum(frequency) AS occurrences")
    draft.write(
        VOCABULARY, draft.version.read(POSTINGS).groupBy("word").agg(*count_exprs)
    )
    total_words = (
        draft.version.read(VOCABULARY).agg(F.sum("occurrences")).first()[0] or 0
    )
    draft.version.notes[_INDEX_STATS_KEY] = {
        "publications": publications.count(),
        "words": total_words,
        "buckets": buckets,
    }
    log.info(
        "indexed %s into %s: %s", store, index, draft.version.notes[_INDEX_STATS_KEY]
    )
    return draft.publish()


def search_top_k(
    index: Version, searches: DataFrame, column: str = "search", k: int = 10
) -> DataFrame:
    """Return the top ``k`` hits per query, using only the index. Queries that are null or have no terms get no hits."""
    stats = index.notes[_INDEX_STATS_KEY]
    terms = stage(
        extract_query_terms(searches, column),
        "searches",
        buckets=collect_set(_word_bucket(stats["buckets"])),
    )
    postings = index.read(POSTINGS).filter(col("bucket").isin(terms.totals["buckets"]))
    query_vocabulary = index.read(VOCABULARY).join(
        terms.df.select("word").distinct(), "word", "left_semi"
    )
    avg_doc_length = stats["words"] / max(stats["publications"], 1)
    return get_top_k_hits(
        terms.df,
        compute_bm25_weights(
            postings, query_vocabulary, stats["publications"], avg_doc_length
        ),
        k,
    )


@scratch_scope()
def search_publications(
    spark: SparkSession,
    index: str,
    searches: str,
    output: str,
    store: str | None = None,
    column: str = "search",
    k: int = 10,
) -> Version:
    """Publish the top ``hits`` for the queries in a Parquet table column. If ``store`` is given, index it first."""
    index_version = (
        open_version(spark, index)
        if store is None
        else build_search_index(spark, store, index)
    )
    if POSTINGS not in index_version.tables:
        raise FileNotFoundError(f"there is no search index at {index}")
    return replace_tables(
        spark,
        output,
        {HITS: search_top_k(index_version, spark.read.parquet(searches), column, k)},
    )
