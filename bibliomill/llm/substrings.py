"""Exact substring deduplication across documents (Lee et al., "Deduplicating training data", ACL 2022).

A word is removed if a window of ``min_words`` that contains it also occurs in a document with a smaller ``doc_id``.
Words are split on ASCII whitespace without normalization, and windows are matched on the input, before any removal.

Repeats are found with prefix-partitioned suffix trees; see ``suffix_trees``. Two steps prune leaves that cannot affect
the result: winnowing filters out windows that are guaranteed to occur in only one document, and a passage that appears
verbatim in many documents is inserted once. Word sequences are compared by hashes of at least 64 bits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    isnull,
    lit,
    md5,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from bibliomill.llm.arrays import offsets_to_row_indices, find_run_offsets
from bibliomill.llm.corpus import (
    select_keyed_texts,
    row_key_columns,
    stage_and_free_shuffle,
    slice_batches,
)
from bibliomill.llm.suffix_trees import (
    MAX_LEAVES_PER_GROUP,
    find_maximal_repeat_endpoints,
)
from bibliomill.llm.words import (
    ASCII_WHITESPACE_CHARS,
    RollingHasher,
    split_words,
    find_window_starts,
)
from bibliomill.operators.skew import skew_join, prefilter_by_batch, split_by_batch
from bibliomill.sources.scratch import Staged

MIN_WORDS = 50

_KEY_COLUMNS = ["doc_id", "text_key"]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _winnow(texts: DataFrame, min_words: int) -> DataFrame:
    """Find runs of consecutive windows that share an ``anchor``, from ``first`` (inclusive) to ``last`` (exclusive).

    A window's anchor is the minimum hash of the word n-grams in it (Schleimer et al., "Winnowing", SIGMOD 2003).
    Equal windows have equal anchors, and about ``min_words / 3`` consecutive windows share each anchor.
    """
    ngram_size = min_words // 3 + 1

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            starts, offsets = find_window_starts(words.bounds, min_words)
            hashes = RollingHasher(words.hashes())(
                np.arange(len(words.codes) - ngram_size + 1), ngram_size
            )
            anchors, row_indices = _sliding_minimum(hashes, min_words - ngram_size + 1)[
                starts
            ].view(np.int64), offsets_to_row_indices(offsets)
            run_offsets = find_run_offsets(anchors, row_indices)
            row_indices = row_indices[run_offsets[:-1]]
            run_columns = {
                "anchor": anchors[run_offsets[:-1]],
                "first": run_offsets[:-1] - offsets[row_indices],
                "last": run_offsets[1:] - offsets[row_indices],
            }
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_indices) for name in _KEY_COLUMNS},
                    **run_columns,
                }
            )

    return texts.mapInArrow(
        find_anchors,
        "doc_id bigint, text_key bigint, anchor bigint, first bigint, last bigint",
    )


def _extract_word_spans(text: Column, starts: Column, stops: Column) -> Column:
    """Extract the substring between each pair of start and stop word indices, including its trailing whitespace."""

    def extract_spans(words: Column) -> Column:
        def extract_span(start: Column, stop: Column) -> Column:
            return array_join(
                F.slice(words, start + 1, coalesce(stop, size(words)) - start), ""
            )

        return zip_with(starts, stops, extract_span)

    # Wrap the words in a one-element array so that the text is split only once.
    return transform(
        array(
            regexp_extract_all(
                text, lit(f"[^{ASCII_WHITESPACE_CHARS}]+[{ASCII_WHITESPACE_CHARS}]*"), 0
            )
        ),
        extract_spans,
    )[0]


def _find_candidate_regions(anchors: DataFrame, min_words: int) -> DataFrame:
    """Find each document's maximal spans in which every window's anchor also occurs in another document."""
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(expr("min(doc_id) < max(doc_id) AS shared"))
        .filter("shared")
    )
    runs_by_doc = skew_join(anchors, shared_anchors, ["anchor"], "left_semi").groupBy(
        *_KEY_COLUMNS
    )
    # Merge adjacent runs by dropping each boundary where one run stops and the next starts.
    run_starts = collect_set("first")
    run_stops = collect_set("last")
    region_stops = transform(
        sort_array(array_except(run_stops, run_starts)),
        lambda stop: stop + min_words - 1,
    )
    return runs_by_doc.agg(
        sort_array(array_except(run_starts, run_stops)).alias("start"),
        region_stops.alias("stop"),
    )


def _extract_passages(texts: DataFrame, regions: Staged) -> DataFrame:
    passage_texts = _extract_word_spans(col("text"), col("start"), col("stop")).alias(
        "text"
    )
    candidate_docs = skew_join(
        prefilter_by_batch(texts, regions.df, _KEY_COLUMNS, regions.rows),
        regions.df,
        _KEY_COLUMNS,
        "inner",
    )
    passages = candidate_docs.select(
        *_KEY_COLUMNS, inline(arrays_zip("start", "stop", passage_texts))
    )
    return passages.withColumn("digest", unhex(md5("text")))


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    group_leaves: int = MAX_LEAVES_PER_GROUP,
) -> Staged:
    """Return the sorted start and stop word indices of the repeats for each ``doc_id`` and ``text_key`` that has any.

    ``starts`` and ``stops`` are parallel arrays, and spans are never overlapping or adjacent. Rows with the same id
    are not deduplicated against each other, and rows with a null id are ignored.
    """
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    anchors = stage_and_free_shuffle(_winnow(texts, min_words), "anchors")
    regions = stage_and_free_shuffle(
        _find_candidate_regions(anchors.df, min_words), "regions"
    )
    anchors.discard()
    passages = stage_and_free_shuffle(_extract_passages(texts, regions), "passages")
    regions.discard()

    min_doc_ids = passages.df.groupBy("digest").agg(F.min("doc_id").alias("earliest"))
    # Keep the text only for the earliest copy of a passage. Later copies are repeats in their entirety.
    marked_passages = skew_join(passages.df, min_doc_ids, ["digest"]).selectExpr(
        *_KEY_COLUMNS, "start", "stop", "if(doc_id = earliest, text, NULL) AS text"
    )
    suffix_count = expr(f"sum(nvl2(text, stop - start - {min_words - 1:d}, 0))")
    distinct_passages = stage_and_free_shuffle(
        marked_passages.distinct(), "distinct-passages", suffixes=suffix_count
    )
    passages.discard()

    originals = distinct_passages.df.filter("text IS NOT NULL")
    duplicates = distinct_passages.df.filter("text IS NULL").drop("text")
    endpoints = find_maximal_repeat_endpoints(
        originals, distinct_passages.totals["suffixes"] or 0, min_words, group_leaves
    ).unionByName(duplicates)
    spans = endpoints.groupBy(*_KEY_COLUMNS).agg(
        *(
            sort_array(collect_list(name)).alias(f"{name}s")
            for name in ("start", "stop")
        )
    )
    merged_spans = spans.selectExpr(
        *_KEY_COLUMNS,
        "filter(starts, (start, i) -> coalesce(start > get(stops, i - 1), true)) AS starts",
        "filter(stops, (stop, i) -> coalesce(stop < get(starts, i + 1), true)) AS stops",
    )
    staged_spans = stage_and_free_shuffle(merged_spans, "repeated-spans")
    distinct_passages.discard()
    return staged_spans


def _with_repeats_removed(
    docs: DataFrame, min_words: int, group_leaves: int
) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``kept`` text, ``removed`` spans and removed word count."""
    spans = find_repeated_spans(docs, min_words, group_leaves)
    candidate_rows, unaffected_rows = split_by_batch(
        docs.select(*row_key_columns(), struct("*").alias("row")),
        spans.df,
        _KEY_COLUMNS,
        spans.rows,
    )
    rows = skew_join(candidate_rows, spans.df, _KEY_COLUMNS).unionByName(
        unaffected_rows, allowMissingColumns=True
    )
    retained_spans = _extract_word_spans(
        col("row.text"), array_prepend("stops", lit(0).cast("bigint")), col("starts")
    )
    retained_text = btrim(array_join(retained_spans, ""), lit(" \t\n\v\f\r"))
    return rows.select(
        "row",
        when(isnull("starts"), col("row.text")).otherwise(retained_text).alias("kept"),
        expr(
            "coalesce(zip_with(starts, stops, (start, stop) -> struct(start, stop)), array()) AS removed"
        ),
    ).withColumn(
        "n_removed",
        expr("aggregate(removed, 0L, (words, span) -> words + span.stop - span.start)"),
    )


def find_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    group_leaves: int = MAX_LEAVES_PER_GROUP,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``removed`` word spans and ``n_removed``.

    Texts without repeats, including null and empty ones, are unchanged. In the others, each remaining word keeps its
    trailing whitespace. See ``find_repeated_spans`` for how null and duplicate ids are handled.
    """
    rows = _with_repeats_removed(docs.select("doc_id", "text"), min_words, group_leaves)
    return rows.select("row.doc_id", col("kept").alias("text"), "removed", "n_removed")


def remove_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    group_leaves: int = MAX_LEAVES_PER_GROUP,
) -> DataFrame:
    """Remove repeated spans from ``text``, preserving all other columns. Drop rows whose words are all removed."""
    rows = _with_repeats_removed(docs, min_words, group_leaves).filter(
        "n_removed = 0 OR kept != ''"
    )
    return rows.select(col("row").withField("text", col("kept")).alias("row")).select(
        "row.*"
    )
