import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closepass.llm import parcels
from closepass.llm.arrays import mix64
from closepass.llm.corpus import group_by_bucket
from tests.compare import get_plan_operators

RECORD_DTYPE = np.dtype([*parcels.KEY_FIELDS, ("number", "i8")])


def test_hot_key_is_spread_across_buckets_without_missing_duplicates():
    keys = np.arange(30_000, dtype=np.uint64)
    keys[:10_000], keys[-3:] = 0, [0, 12_345, 29_999]
    records = np.zeros(len(keys), RECORD_DTYPE)
    records["number"] = np.arange(len(keys))
    batches = zip(np.split(mix64(keys), 3), np.split(records, 3))
    packed = pa.Table.from_batches(parcels.pack_by_key(batches, buckets=10, at_once=1))
    buckets = [
        parcels.unpack(packed.filter(pc.field("bucket") == n), RECORD_DTYPE)
        for n in range(10)
    ]
    assert max(map(len, buckets)) < 3300

    duplicates = [parcels.filter_duplicate_keys(bucket) for bucket in buckets]
    hot_key_ids = np.concatenate(
        [bucket["number"][parcels.has_hot_key(bucket)] for bucket in duplicates]
    )
    other_ids = np.concatenate(
        [bucket["number"][~parcels.has_hot_key(bucket)] for bucket in duplicates]
    )
    assert (sorted(hot_key_ids), sorted(other_ids)) == (
        [*range(10_000), 29_997],
        [12_345, 29_998],
    )


def test_buckets_are_evenly_partitioned_in_one_shuffle(spark):
    df = spark.range(24).selectExpr("int(id % 8) AS bucket")
    grouped = group_by_bucket(df).applyInArrow(lambda table: table, "bucket int")
    assert get_plan_operators(grouped).count("Exchange") == 1
    assert sorted(
        row[0] for row in grouped.selectExpr("spark_partition_id()").collect()
    ) == sorted([0, 1, 2, 3] * 6)
