import pytest
from pyspark.sql.functions import spark_partition_id

from closepass.operators import joins
from closepass.operators.joins import broadcast_if_small, prefilter, salted_join
from closepass.session import using_settings
from tests.compare import assert_same_rows, get_plan_operators, to_tuples


@pytest.fixture
def facts(spark):
    return spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )


@pytest.fixture
def labels(spark):
    return spark.createDataFrame(
        [(7, "a"), (7, "b"), (4, "c"), (5, "d"), (None, "e")], "key long, label string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(facts, labels, how):
    salted = salted_join(facts, labels, ["key"], how, rows_per_task=50)
    assert_same_rows(salted, to_tuples(facts.join(labels, "key", how)))


def test_hot_key_is_spread_across_all_partitions(spark, facts, labels):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with using_settings(spark, shuffle_join_conf):
        joined = salted_join(facts, labels, ["key"], rows_per_task=20)
        key_partitions = joined.select("key", spark_partition_id()).collect()
    assert {partition_id for key, partition_id in key_partitions if key == 7} == {
        0,
        1,
        2,
        3,
    }


def test_salted_join_rejects_full_outer_join(facts, labels):
    with pytest.raises(ValueError, match="full join"):
        salted_join(facts, labels, ["key"], "full")


def test_broadcasts_only_within_row_limit(facts, labels):
    assert "BroadcastHashJoin" in get_plan_operators(
        facts.join(broadcast_if_small(labels, max_rows=5), "key")
    )
    assert "SortMergeJoin" in get_plan_operators(
        facts.join(broadcast_if_small(labels, max_rows=4), "key")
    )


def test_prefilter_keeps_all_rows_when_keys_exceed_broadcast_limit(
    facts, labels, monkeypatch
):
    assert {
        row.key for row in prefilter(facts, labels.dropna(), ["key"]).collect()
    } == {4, 7}
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    assert prefilter(facts, labels, ["key"]).count() == facts.count()
