"""Tests for skewed joins, where one hot key and the null key each hold a third of the rows."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from meterflow.operators import hot_keys
from meterflow.operators.components import connected_components
from meterflow.operators.hot_keys import salted_join
from tests.support.build import collect_sorted_rows


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_PART", 10)
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS code"
    return spark.range(0, 960, 1, 32).selectExpr(key_expr, "'same' AS note")


@pytest.fixture
def table(spark):
    return spark.range(100).selectExpr("int(id) AS code", "id * 2 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, table, how):
    salted_df = salted_join(rows, table, ["code"], how)
    plain_df = rows.join(table, "code", how)
    assert salted_df.columns == plain_df.columns and collect_sorted_rows(
        salted_df
    ) == collect_sorted_rows(plain_df)


def test_exceeding_hot_key_limit_drops_no_rows(rows, table, monkeypatch):
    monkeypatch.setattr(hot_keys, "HOT_KEYS", 1)
    salted_df = salted_join(rows, table, ["code"], "left")
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        rows.join(table, "code", "left")
    )


def test_identical_rows_are_spread_across_partitions_without_aqe(spark, rows, table):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        salted_df = salted_join(rows, table, ["code"], "left")
        partition_counts = (
            salted_df.groupBy("code", spark_partition_id()).count().collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(row["count"] for row in partition_counts) <= 320 / 3


def test_precomputed_key_counts_avoid_second_scan(rows, table, capsys):
    lookup_df = table.withColumn("n", when(col("code") == 7, 320).otherwise(1))
    salted_df = salted_join(
        rows, lookup_df, ["code"], size="n", strategy="shuffle_hash"
    )
    salted_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Range (0, 960") == 1
    assert (plan.count("ShuffledHashJoin"), plan.count("BroadcastHashJoin")) == (1, 2)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        rows.join(lookup_df, "code")
    )


def test_hub_with_salted_edges_remains_one_component(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_PART", 10)
    star_edges_df = spark.range(0, 200, 1, 8).selectExpr("100L AS hub", "id")
    assert collect_sorted_rows(connected_components(star_edges_df)) == [
        (node, 0) for node in range(1, 200)
    ]


def test_salted_join_rejects_full_outer_join(rows, table):
    with pytest.raises(ValueError, match="full join"):
        salted_join(rows, table, ["code"], "full")
