from closepass.operators.bloom import build_filter, probe_filter


def keys(spark, start, end):
    return spark.range(start, end).selectExpr(
        "concat('(', id div 50, ')') AS name", "string(id % 50) AS date"
    )


def test_has_no_false_negatives_and_few_false_positives(spark):
    bloom = build_filter(
        keys(spark, 0, 50_000).union(keys(spark, 0, 20_000)), ["name", "date"]
    )

    def count_matches(df):
        return probe_filter(df, bloom, ["name", "date"], "maybe").where("maybe").count()

    assert count_matches(keys(spark, 0, 50_000)) == 50_000
    assert count_matches(keys(spark, 50_000, 100_000)) < 500
    assert bloom.count() * 64 < 2 * 50_000


def test_empty_filter_matches_no_keys(spark):
    probed = probe_filter(
        keys(spark, 0, 3), build_filter(keys(spark, 0, 0), ["name"]), ["name"], "maybe"
    )
    assert [row.maybe for row in probed.collect()] == [False] * 3
