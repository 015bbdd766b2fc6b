"""Topic classification of publications based on the words in their title and abstract.

Each (word, topic) weight is the log ratio of observed to expected co-occurrences. The model is a table of these
weights and scoring is a join, so neither the vocabulary nor the topics have to fit on one machine. Weights are stored
as integers, which makes their sums, and therefore the predictions, independent of row order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, count, explode, expr, lit

from bibliomill.functions.records import title_and_abstract
from bibliomill.functions.text import words
from bibliomill.operators.skew import skew_join
from bibliomill.sources.scratch import stage
from bibliomill.sources.versions import Draft, Version

TARGET = "keyword"
IS_LABELLED = "keyword != ''"


def _explode_distinct_words(publications: DataFrame, *columns: str) -> DataFrame:
    return publications.select(
        *columns, explode(array_distinct(words(title_and_abstract()))).alias("word")
    )


def fit(
    training: DataFrame, model: Draft, min_share: float = 0.05, min_weight: float = 0.3
) -> None:
    """Compute word-topic weights and write them to the model, along with the most frequent topic as a fallback.

    All rows and words are counted before pruning. A weight is kept only if the topic accounts for at least
    ``min_share`` of the word's publications and the weight is at least ``min_weight``. Weaker associations are mostly
    noise; set both thresholds to zero to keep them.
    """
    topics = stage(
        training.groupBy("keyword").agg(count("*").alias("topic_rows")),
        "topics",
        total=expr("coalesce(sum(topic_rows), 1)"),
        commonest=expr("min(struct(-topic_rows, keyword)).keyword"),
    )
    pair_counts = (
        _explode_distinct_words(training, "keyword").groupBy("word", "keyword").count()
    )
    pair_counts = skew_join(
        pair_counts,
        pair_counts.groupBy("word").agg(F.sum("count").alias("word_rows")),
        ["word"],
    )
    weights = (
        skew_join(
            pair_counts.filter(f"count >= {min_share} * word_rows"),
            topics.df,
            ["keyword"],
        )
        .selectExpr(
            "*",
            f"ln((count + 1) / (word_rows * (topic_rows / {topics.totals['total']}) + 1)) AS weight",
        )
        .filter(f"weight >= {min_weight}")
        .selectExpr("word", "keyword AS topic", "bigint(1000 * weight) AS vote")
    )
    model.write("votes", weights)
    model.version.notes["commonest_topic"] = topics.totals["commonest"]


def predict(publications: DataFrame, model: Version) -> DataFrame:
    """Add ``predicted_keyword``: the highest-scoring topic, or the most frequent topic if no word has a weight."""
    top_topics = (
        skew_join(
            _explode_distinct_words(publications, "ingest_seq"),
            model.read("votes"),
            ["word"],
        )
        .groupBy("ingest_seq", "topic")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("ingest_seq")
        .agg(expr("min(struct(-coalesce(votes, 0), topic)).topic AS winner"))
    )
    predicted = coalesce("winner", lit(model.notes["commonest_topic"]))
    return (
        publications.join(top_topics, "ingest_seq", "left")
        .withColumn("predicted_keyword", predicted)
        .drop("winner")
    )
