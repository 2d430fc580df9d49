from collections import Counter

from pyspark.sql.functions import collect_list, sort_array, spark_partition_id

from closepass.llm.lanes import Lanes
from tests.compare import get_plan_operators


def test_bucketed_inputs_cogroup_without_shuffle_or_skew(spark, tmp_path):
    bucketing = Lanes.of_session(spark)
    bucketed_dfs = [
        bucketing.save(spark.range(8), "id", str(tmp_path / name))
        for name in ("one", "other")
    ]
    cogrouped_df = bucketing.together(*bucketed_dfs, "id").agg(
        sort_array(collect_list("id")).alias("ids")
    )
    assert "Exchange" not in get_plan_operators(cogrouped_df)

    rows = cogrouped_df.select("ids", spark_partition_id().alias("task")).collect()
    assert sorted(row.ids for row in rows) == [[n, n, n + 4, n + 4] for n in range(4)]
    assert set(Counter(row.task for row in rows).values()) == {1}


def test_save_leaves_catalog_unchanged(spark, tmp_path):
    tables_before = spark.catalog.listTables()
    saved_df = Lanes.of_session(spark).save(
        spark.range(8), "id", str(tmp_path / "saved")
    )
    assert spark.catalog.listTables() == tables_before
    assert saved_df.count() == 8
