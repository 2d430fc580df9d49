"""Ingest the topic with per-record validation so that an invalid message never blocks the stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, trim, when

from closepass.formats.messages import coalesce_record_fields, parse_messages
from closepass.functions.columns import all_not_null
from closepass.functions.dates import real_day
from closepass.functions.measures import valid_measure
from closepass.schemas import MEASURES, POSITION_KEY, RECORD_FIELDS
from closepass.streaming.job import DRAIN_ONCE, StreamJob, StreamSettings


def validated_topic_load(
    spark: SparkSession, data_dir: str, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Load both message formats, storing valid records and quarantining invalid ones with a reject reason.

    Each message is written to exactly one of the ``accepted`` and ``quarantine`` tables. Quarantined messages also
    retain their raw value.
    """
    job = StreamJob(spark, data_dir, settings, "validation")
    validated = validate_messages(job.deliveries())
    accepted = job.output.table(
        "accepted", validated.drop("reject_reason", "value").schema
    )
    quarantine = job.output.table("quarantine", validated.schema)

    def route_batch(batch_df, batch_key):
        accepted.append(
            batch_df.where("reject_reason IS NULL").drop("reject_reason", "value"),
            batch_key,
        )
        quarantine.append(batch_df.where("reject_reason IS NOT NULL"), batch_key)

    job.for_each_message_batch(validated, route_batch)
    return accepted.read().unionByName(
        quarantine.read().drop("value"), allowMissingColumns=True
    )


def validate_messages(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's position, record and ``reject_reason``. Only rejected rows keep their raw ``value``."""
    records = parse_messages(deliveries).select(
        *POSITION_KEY, *coalesce_record_fields(), "message", "value"
    )
    reason = when(isnull("message"), "unreadable").otherwise(record_reject_reason())
    return records.withColumn("reject_reason", reason).selectExpr(
        *POSITION_KEY,
        *RECORD_FIELDS,
        "reject_reason",
        "if(reject_reason IS NULL, NULL, value) AS value"
    )


def record_reject_reason() -> Column:
    """Return the reason for a record's first failed validation check, or null if it is valid."""
    min_exceeds_max = col("estimated_diameter_min") > col("estimated_diameter_max")
    return (
        when(~all_not_null(RECORD_FIELDS) | (trim("name") == ""), "missing_field")
        .when(~all_not_null(map(real_day, ("date", "close_approach_date"))), "bad_date")
        .when(
            ~all_not_null(map(valid_measure, MEASURES)) | min_exceeds_max, "bad_measure"
        )
    )
