"""Community detection shuffles its edges repeatedly, so edge rows must stay narrow."""

from itertools import combinations

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from bibliomill.graph import communities
from bibliomill.operators.skew import skew_join, slim_skew_join
from bibliomill.sources.scratch import stage
from tests.tables import assert_rows_equal, collect_rows
from tests.test_scaling import LARGE_DATA_CONF


def test_staged_community_edges_have_only_bigint_columns(spark, monkeypatch):
    staged_dtypes = set()

    def stage_spy(df, label, **totals):
        if label in ("edges", "between", "ties"):
            staged_dtypes.update(dict(df.dtypes).values())
        return stage(df, label, **totals)

    monkeypatch.setattr(communities, "stage", stage_spy)
    edges = [*combinations("abc", 2), *combinations("xyz", 2)]
    communities_df = communities.communities(
        spark.createDataFrame(edges, "a string, b string").withColumn(
            "weight", lit(1.0)
        )
    )
    assert sorted(map(tuple, communities_df.collect())) == [
        (node, group[0], 3) for group in ("abc", "xyz") for node in group
    ]
    assert staged_dtypes == {"bigint"}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_slim_skew_join_matches_skew_join_with_null_and_duplicate_keys(spark, how):
    df = spark.sql("VALUES (1, 'a'), (1, 'a'), (2, 'b'), (NULL, 'c')").toDF(
        "key", "row"
    )
    lookup_df = spark.sql("VALUES (1, 'x'), (1, 'y'), (NULL, 'z')").toDF("key", "found")
    assert_rows_equal(
        slim_skew_join(df, lookup_df, ["key"], how),
        collect_rows(skew_join(df, lookup_df, ["key"], how)),
    )


def test_slim_skew_join_splits_hot_key_across_partitions(spark, settings):
    settings(LARGE_DATA_CONF)
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS row", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = slim_skew_join(df, df.groupBy("key").count(), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    hot_key_rows = [row for row in joined_df.collect() if row.key == 0]
    assert (
        len(hot_key_rows) == hot_key_rows[0]["count"] == 20_000
        and len({row.task for row in hot_key_rows}) > 4
    )
