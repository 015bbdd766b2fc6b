"""Clean a raw corpus and pack it into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT

``TABLES`` holds ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Each stage reads the full output of
the previous one and is materialized as Parquet before the next begins, so losing an executor recomputes only part of
one stage. See each operator in ``bibliomill.llm`` for how it handles null, empty and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from bibliomill.llm import decontamination, packing, simhash, substrings, toxicity
from bibliomill.llm.corpus import read_documents, read_table, stage_and_free_shuffle
from bibliomill.session import build_session
from bibliomill.sources.scratch import scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in ``sf_dir``."""
    model = toxicity.train_toxicity_model(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and update ``n_chars`` if present.

    Documents that consist entirely of duplicate passages are dropped.
    """
    deduplicated_df = substrings.remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks, each with a checksum and its position in a sequence of at most 1,024 tokens."""
    return packing.pack_documents(docs).withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. The result is kept in scratch space until the application ends."""
    docs = read_documents(spark, sf_dir)
    previous_result = None
    for name, transform in STAGES:
        with scratch_scope() as scope:
            result = stage_and_free_shuffle(transform(spark, docs, sf_dir), name)
            scope.keep(result)
        if previous_result:
            previous_result.discard()
        docs, previous_result = result.df, result
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences, one row each")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.tables)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
