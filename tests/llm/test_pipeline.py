"""Test the corpus pipeline end to end, and all queries on empty tables. The toxic term and texts are synthetic."""

import random
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, substring

import corpus_pipeline
from bibliomill.llm import bin_completion, hamming, queries, words
from tests.llm import plain
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    random_text,
    has_same_rows,
    collect_tuples,
)


def write_tables(spark, folder, rows, labels, items):
    docs_df = create_documents_df(spark, rows, clashing=True).withColumns(
        {"lang": lit("xx"), "n_chars": length("text")}
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_expected_content(spark, tmp_path):
    rng = random.Random(17)
    clean = [
        (doc_id, random_text(rng, rng.randrange(20, 200))) for doc_id in range(100, 400)
    ]
    toxic = [
        (doc_id, f"{random_text(rng, 40)} snollygoster") for doc_id in range(400, 460)
    ]
    item = random_text(rng, 30)
    passage = random_text(rng, 60)
    unique_text = random_text(rng, 300)
    duplicates = [(500, clean[0][1]), (501, clean[1][1].upper())]
    original = (502, passage)
    overlapping = (503, f"{passage}\n{unique_text}")
    leak = (504, f"{random_text(rng, 99)} {item} end")
    edge_cases = edge_case_rows()
    labels = [(doc_id, 0) for doc_id, _ in clean[:250]] + [
        (doc_id, 1) for doc_id, _ in toxic[:50]
    ]
    folder = write_tables(
        spark,
        tmp_path,
        [*clean, *toxic, *duplicates, original, overlapping, leak, *edge_cases],
        labels,
        [(1, item)],
    )

    distinct_edge_cases = [
        edge_cases[index] for index in (0, 3, 4, 5, 6, 7, 9, 10, 12, 14, 16)
    ]
    expected_by_stage = [
        [*clean, *duplicates, original, overlapping, leak, *edge_cases],
        [*clean, original, overlapping, leak, *distinct_edge_cases],
        [*clean, original, (503, unique_text), leak, *distinct_edge_cases],
        [*clean, original, (503, unique_text), *distinct_edge_cases],
    ]
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        input_df = docs_df
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert docs_df.dtypes == input_df.dtypes and has_same_rows(
            collect_tuples(docs_df, "doc_id", "text"), expected
        )
        assert docs_df.filter("n_chars != length(text)").count() == 0

    chunks_df = corpus_pipeline.run(spark, folder)
    first_tokens = [
        (i, plain.pack_token_ids(plain.token_ids(text)[:1]))
        for i, text in expected_by_stage[-1]
    ]
    assert has_same_rows(
        collect_tuples(
            chunks_df.filter("piece = 0"), "doc_id", substring("token_ids", 1, 4)
        ),
        first_tokens,
    )
    assert chunks_df.select(F.sum("length")).first()[0] == sum(
        len(plain.token_ids(text)) for _, text in expected_by_stage[-1]
    )


def test_empty_tables_return_empty_results(spark, tmp_path):
    folder = write_tables(spark, tmp_path, [], [], [])
    all_queries = [
        corpus_pipeline.run,
        queries.repeated_words,
        queries.simhash_groups,
        queries.document_languages,
        queries.document_shards,
        queries.document_tokens,
        queries.packed_pieces,
        queries.benchmark_leaks,
        queries.document_toxicity,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda query: query(spark, folder).collect(), all_queries)
        ) == [[]] * len(all_queries)


def test_executor_code_unpickles_without_library_installed():
    helpers = [bin_completion.pack, hamming.HammingIndex, words.split_terms]
    unpickle_script = "import pickle, sys; sys.modules['bibliomill'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(helpers),
        check=True,
        timeout=120,
    )
