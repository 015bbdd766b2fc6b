"""Bibliometric queries over the store."""

from pyspark.sql import DataFrame, SparkSession

from bibliomill.analytics import authors, citations, related, sketches, topics
from bibliomill.analytics import similar_titles as titles
from bibliomill.plans import search
from bibliomill.plans.summaries import SKETCHES, update_author_sketches
from bibliomill.queries.inputs import read_base_rows, publications
from bibliomill.sources.scratch import new_scratch_folder
from bibliomill.sources.store import PUBLICATIONS
from bibliomill.sources.tables import repartition_if_small, table_path


def topic_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each topic's yearly publication count, share, growth and running total, filling in missing years."""
    return topics.topic_growth(read_base_rows(spark, folder))


def country_specialisation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each country's specialisation in each topic relative to the global baseline."""
    return topics.compute_country_specialisation(read_base_rows(spark, folder))


def top_cited_per_topic_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most cited publications per topic and year."""
    return topics.top_cited_per_topic_year(read_base_rows(spark, folder))


def emerging_title_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten fastest-growing title words per year."""
    return topics.find_emerging_title_words(read_base_rows(spark, folder))


def keyword_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the co-occurrence of article keywords."""
    return topics.compute_keyword_cooccurrence(publications(spark, folder))


def forecast_topic_output(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a trend to each topic's yearly publication count and forecast the next year."""
    return topics.forecast_topic_output(read_base_rows(spark, folder))


def institution_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each institution's citation impact, normalised by topic and year."""
    return citations.institution_impact(read_base_rows(spark, folder))


def resolve_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Count each publication's citations within the store, reporting self-citations separately."""
    return citations.resolve_citations(publications(spark, folder))


def journal_citation_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each journal's two-year impact factor and quartile from citations within the store."""
    return citations.journal_citation_impact(publications(spark, folder))


def citation_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each publication's PageRank in the citation graph."""
    return citations.citation_pagerank(publications(spark, folder))


def author_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's publication count, fractional credit, active years, citations, h-index and main topic."""
    return authors.author_profiles(read_base_rows(spark, folder))


def coauthor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find author pairs with at least two joint publications."""
    return authors.coauthor_pairs(publications(spark, folder))


def coauthor_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the co-author graph."""
    return authors.find_coauthor_components(publications(spark, folder))


def coauthor_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities among recurring co-authors."""
    return authors.detect_coauthor_communities(publications(spark, folder))


def collaboration_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each author's distance from the most prolific author in the co-author graph."""
    return authors.compute_collaboration_distance(publications(spark, folder))


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct author counts per topic and year, including totals."""
    summaries = update_author_sketches(
        spark, table_path(folder, PUBLICATIONS), new_scratch_folder(spark, "sketches")
    )
    return sketches.estimate_distinct_authors(summaries.read(SKETCHES))


def approx_citation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of citation counts per topic."""
    return sketches.compute_citation_quantiles(read_base_rows(spark, folder))


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find words that account for at least 0.1% of all words in titles and abstracts."""
    return sketches.find_frequent_words(
        repartition_if_small(read_base_rows(spark, folder), "ingest_seq")
    )


def similar_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find publication pairs with near-duplicate titles."""
    return titles.similar_titles(
        repartition_if_small(publications(spark, folder), "ingest_seq")
    )


def related_publications(spark: SparkSession, folder: str) -> DataFrame:
    """Find up to five related publications for each publication by text similarity."""
    return related.related_publications(
        repartition_if_small(publications(spark, folder), "ingest_seq")
    )


def search_publications(spark: SparkSession, folder: str) -> DataFrame:
    """Write a search index of titles and abstracts and return the top ten hits for each article keyword."""
    index = search.build_search_index(
        spark, table_path(folder, PUBLICATIONS), new_scratch_folder(spark, "index")
    )
    return search.search_top_k(
        index, publications(spark, folder).selectExpr("explode(keywords) AS search")
    )
