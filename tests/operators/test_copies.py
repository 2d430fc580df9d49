from pyspark.sql.functions import count

from closepass.operators.copies import deduplicate_by_key
from closepass.schemas import POSITION_KEY
from closepass.sources.dataset import table_path
from closepass.sources.topics import open_topic
from tests.builders import message
from tests.compare import assert_same_rows

DISTINCT_MESSAGES = [
    message(1, b"again"),
    message(1, None, partition=2),
    message(2**62, b"\x80"),
    message(2**62 + 1, b""),
]


def test_stream_is_partially_deduplicated_before_final_shuffle(
    spark, data, output, monkeypatch
):
    for _ in range(4):
        data_dir = data(topic_messages=DISTINCT_MESSAGES * 2000)
    stream = open_topic(spark, table_path(data_dir, "topic_messages")).stream()
    drop_duplicates = type(stream).dropDuplicates

    def count_and_deduplicate(df, keys):
        return drop_duplicates(
            df.observe(" ".join(keys), count("*").alias("rows")), keys
        )

    monkeypatch.setattr(type(stream), "dropDuplicates", count_and_deduplicate)
    writer = deduplicate_by_key(stream, POSITION_KEY).writeStream.trigger(
        availableNow=True
    )
    query = writer.start(f"{output}/rows", checkpointLocation=f"{output}/checkpoint")
    query.awaitTermination()

    assert_same_rows(
        spark.read.parquet(f"{output}/rows"),
        [tuple(row.values()) for row in DISTINCT_MESSAGES],
    )
    assert (
        len(DISTINCT_MESSAGES)
        < query.lastProgress.observedMetrics[" ".join(POSITION_KEY)]["rows"]
        < 20
    )
