"""Machine learning queries over the store."""

from pyspark.sql import DataFrame, SparkSession

from bibliomill.models import persons, themes
from bibliomill.operators.skew import skew_join
from bibliomill.plans import learning
from bibliomill.queries.inputs import LAST_MONTH, publications
from bibliomill.sources.scratch import new_scratch_folder
from bibliomill.sources.store import PUBLICATIONS
from bibliomill.sources.tables import repartition_if_small, table_path


def classify_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each publication's topic from its title and abstract."""
    store_path = table_path(folder, PUBLICATIONS)
    model_path = new_scratch_folder(spark, "model")
    return learning.train_topic_model(
        spark, store_path, model_path, LAST_MONTH
    ).predictions


def predict_quartile(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each publication's journal quartile from article features only."""
    store_path = table_path(folder, PUBLICATIONS)
    model_path = new_scratch_folder(spark, "model")
    return learning.train_quartile_model(
        spark, store_path, model_path, LAST_MONTH
    ).predictions


def predict_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each publication's citation count."""
    store_path = table_path(folder, PUBLICATIONS)
    model_path = new_scratch_folder(spark, "model")
    return learning.train_citation_model(
        spark, store_path, model_path, LAST_MONTH
    ).predictions


def discover_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each publication's research theme and similarity score, with the theme's size and typical words."""
    clustering = themes.discover_themes(
        repartition_if_small(publications(spark, folder), "ingest_seq")
    )
    joined_df = skew_join(clustering.assignments, clustering.descriptions, ["theme"])
    return joined_df.select(
        "ingest_seq", "theme", "similarity", "theme_size", "typical_words"
    )


def disambiguate_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each author name on each publication to a person."""
    return persons.disambiguate_authors(
        repartition_if_small(publications(spark, folder), "ingest_seq")
    )
