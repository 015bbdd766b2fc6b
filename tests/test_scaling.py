"""Scalability tests: skew handling, broadcast size checks, column pruning and predicate pushdown."""

import random
import re
import subprocess
import sys

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, spark_partition_id

from bibliomill.operators import skew
from bibliomill.operators.geocoding import locate_by_coordinates
from bibliomill.operators.numbering import add_row_numbers
from bibliomill.operators.skew import skew_join, tiled_join
from bibliomill.queries import named_queries, sql_statements
from bibliomill.sources.tables import read_table
from bibliomill.tasks import chains, markup, vectors
from tests.tables import (
    create_arrow_table,
    assert_rows_equal,
    publication,
    run_sql,
    write_input_tables,
)

QUERIES = named_queries()

# Make Spark plan small tables as if they were large.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("nulls_match", [False, True])
def test_hot_key_is_split_when_joined_to_its_own_aggregate(
    spark, settings, plan_of, nulls_match
):
    settings(LARGE_DATA_CONF)
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS row", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = skew_join(
        df, df.groupBy("key").count(), ["key"], nulls_match=nulls_match
    )
    tagged_df = joined_df.withColumn("task", spark_partition_id())
    hot_rows = [row for row in tagged_df.collect() if row.key == 0]
    assert "skew=true" in plan_of(tagged_df)
    assert (
        len(hot_rows) == hot_rows[0]["count"] == 20_000
        and len({row.task for row in hot_rows}) > 4
    )


@pytest.fixture(scope="module")
def hot_folder(tmp_path_factory):
    """Write a skewed dataset where a third of the rows share the same author, cited DOI and title."""
    rng = random.Random(7)

    def make_row(seq):
        words = [f"w{rng.getrandbits(40):x}" for _ in range(6)]
        if seq % 3:
            return publication(
                seq,
                title=" ".join(words),
                authors=words[:1],
                cited_dois=[f"10.5555/s.{seq + 1}"],
            )
        return publication(
            seq,
            title="A word from the editors",
            authors=["Ana"],
            cited_dois=["10.5555/s.0"],
        )

    folder = write_input_tables(tmp_path_factory.mktemp("hot"))
    pq.write_table(
        create_arrow_table("publications", map(make_row, range(9_000))),
        f"{folder}/publications.parquet",
        500,
    )
    return folder


def max_task_share(df, task_col):
    """Return the largest fraction of rows processed by a single task."""
    return df.groupBy(task_col).count().selectExpr("max(count) / sum(count)").first()[0]


def read_intermediate_table(result, table):
    """Read an intermediate table written by a query, adding a `file` column. Each file is written by one task."""
    df = result.sparkSession.read.parquet(
        *(file for file in result.inputFiles() if f"/{table}" in file)
    )
    return df.withColumn("file", col("_metadata.file_name"))


@pytest.fixture
def with_hot_keys(spark, settings, hot_folder):
    settings(LARGE_DATA_CONF | {"spark.sql.files.maxPartitionBytes": "64KB"})
    return lambda name: QUERIES[name](spark, hot_folder)


def test_resolve_citations_splits_skewed_target_across_tasks(with_hot_keys):
    result = with_hot_keys("resolve_citations")
    most_cited = result.filter("ingest_seq = 0").first()
    assert (most_cited.cited_by, most_cited.self_cited_by) == (2_999, 2_999)
    assert (
        max_task_share(
            read_intermediate_table(result, "cited").filter("target = 0"), "file"
        )
        < 0.3
    )


def test_author_bridge_splits_skewed_author_across_tasks(with_hot_keys):
    result = with_hot_keys("author_bridge")
    [(author_id, link_count)] = (
        result.filter("author = 'Ana'").groupBy("author_id").count().collect()
    )
    assert link_count == 3_000
    assert (
        max_task_share(
            read_intermediate_table(result, "bridge_author").filter(
                col("author_id") == author_id
            ),
            "file",
        )
        < 0.3
    )


def test_similar_titles_splits_skewed_title_across_tasks(with_hot_keys):
    pairs = with_hot_keys("similar_titles").withColumn("task", spark_partition_id())
    assert pairs.count() == 3_000 * 2_999 // 2 and max_task_share(pairs, "task") < 0.3


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


def test_tiled_join_matches_inner_join_and_splits_hot_key(spark):
    left = spark.range(300).selectExpr("id AS a", "if(id < 200, 0, id) AS key")
    right = spark.range(250).selectExpr("id AS b", "if(id < 100, 0, id) AS key")
    rows = (
        tiled_join(left, right, "key", tile_rows=20)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((row.a, row.b) for row in rows) == sorted(
        (row.a, row.b) for row in left.join(right, "key").collect()
    )
    assert len({row.task for row in rows if row.key == 0}) > 4


@pytest.mark.parametrize("name", ["match_known_records", "match_known_prefix"])
def test_matches_are_unchanged_above_broadcast_limit(
    spark, odd_folder, monkeypatch, name
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    assert_rows_equal(
        QUERIES[name](spark, odd_folder),
        run_sql(odd_folder, sql_statements()[name]).to_pylist(),
    )


def test_rows_are_numbered_across_partitions(spark, settings):
    settings(LARGE_DATA_CONF)
    numbered_df = add_row_numbers(
        spark.range(500).selectExpr("-id * id AS value"), ["value"], "number", start=7
    )
    assert [row.number for row in numbered_df.orderBy("value").collect()] == list(
        range(7, 507)
    )


@pytest.mark.parametrize("spread", [90, 1], ids=["all over the globe", "in one corner"])
def test_geocoding_falls_back_to_spatial_grid_above_broadcast_limit(
    spark, tmp_path, spread
):
    rng = random.Random(6)

    def sample_point(degrees):
        return {
            "latitude": rng.uniform(-degrees, degrees),
            "longitude": rng.uniform(-2 * degrees, 2 * degrees),
        }

    locations = [
        {
            "location_id": n,
            "country": f"Land {n}",
            "city": "Twin",
            **sample_point(spread),
        }
        for n in range(300)
    ]
    points = [sample_point(90) for _ in range(200)] + locations[:5]
    rows = [
        publication(seq, **point) | {"country": None}
        for seq, point in enumerate(points)
    ]
    folder = write_input_tables(tmp_path, publications=rows, locations=locations)
    tables = (read_table(spark, folder, name) for name in ("publications", "locations"))
    expected = run_sql(folder, sql_statements()["locate_by_coordinates"]).to_pylist()
    assert_rows_equal(locate_by_coordinates(*tables, max_broadcast_places=10), expected)


def test_task_helpers_unpickle_without_library_installed():
    helpers = [
        value
        for module in (chains, markup, vectors)
        for value in vars(module).values()
        if callable(value)
    ]
    script = "import pickle, sys; sys.modules['bibliomill'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(helpers),
        check=True,
        timeout=120,
    )


def test_report_uses_column_pruning_and_predicate_pushdown(
    spark, sample_folder, plan_of
):
    plan = plan_of(QUERIES["publications_by_country"](spark, sample_folder))
    assert "ReadSchema: struct<year:int,country:string>" in plan
    assert (
        "IsNotNull(year), IsNotNull(country)" in plan
        and "TakeOrderedAndProject" in plan
    )


def test_ranking_applies_window_group_limit_before_shuffle(
    spark, sample_folder, plan_of
):
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan_of(QUERIES["top_cited_per_topic_year"](spark, sample_folder)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "match_known_records",
        "match_known_prefix",
        "clean_records",
        "source_overlap",
        "fill_journal_ranks",
        "fill_location",
        "locate_by_coordinates",
        "topic_growth",
        "institution_impact",
        "resolve_citations",
        "journal_citation_impact",
        "coauthor_pairs",
        "star_geo_map",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_unchecked_broadcast(
    spark, odd_folder, settings, plan_of, monkeypatch, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    assert not re.search(
        "Python|InArrow|CartesianProduct|Broadcast",
        plan_of(QUERIES[name](spark, odd_folder)),
    )
