"""Feed availability reports: fetch outcomes per run and outage periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    size,
    struct,
    when,
    zeroifnull,
)

from closepass.formats.feed import (
    SUMMARY_LISTING_SCHEMA,
    flatten_listings,
    parse_responses,
    request_succeeded,
)
from closepass.functions.dates import seconds_between
from closepass.functions.json_values import is_json_object
from closepass.functions.text import mask_api_key
from closepass.operators.ordered import OrderedGroups
from closepass.operators.selection import latest_per_key
from closepass.schemas import RESPONSE_ORDER
from closepass.sources.dataset import read_table


def run_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's fetch outcome and any failure reason, with the API key masked.

    The run's last attempt determines its outcome.
    """
    attempts = parse_responses(
        read_table(spark, data_dir, "feed_responses"), SUMMARY_LISTING_SCHEMA
    ).select(
        "run_id",
        *RESPONSE_ORDER,
        "failure",
        size(flatten_listings()).alias("listings"),
        "error_text"
    )
    last_attempts = latest_per_key(
        attempts, ["run_id"], RESPONSE_ORDER, count("*").alias("attempts")
    )
    outcome = (
        when(col("failure").isNotNull(), col("failure"))
        .when(col("listings") > 0, "ok")
        .when(col("listings") == 0, "empty")
        .when(col("started_at").isNull(), "not_started")
        .when(~col("api_key_set"), "no_key")
        .otherwise("no_response")
    )
    return (
        read_table(spark, data_dir, "feed_runs")
        .join(last_attempts, "run_id", "left")
        .select(
            "run_id",
            zeroifnull("attempts").alias("attempts"),
            outcome.alias("outcome"),
            zeroifnull("listings").cast("bigint").alias("listings"),
            mask_api_key("error_text").alias("error_text"),
        )
    )


def feed_outage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's outages (consecutive failed requests) and their time to recovery."""
    responses = read_table(spark, data_dir, "feed_responses")
    flagged_responses = responses.select(
        "feed_id",
        "run_id",
        *RESPONSE_ORDER,
        (request_succeeded() & is_json_object("body")).alias("good")
    )
    is_success = col("good")
    # Gaps and islands: an outage's failures and its recovery response share the same count of prior successes.
    with_prior_successes = OrderedGroups.sampled(
        responses, ["feed_id"], RESPONSE_ORDER
    ).before(flagged_responses, good_before=(F.sum, is_success.cast("bigint")))
    return (
        with_prior_successes.groupBy("feed_id", zeroifnull("good_before"))
        .agg(
            F.min(struct(*RESPONSE_ORDER)).alias("first"),
            count_if(~is_success).alias("failures"),
            count_distinct(when(~is_success, col("run_id"))).alias("runs_hit"),
            F.max(when(is_success, col("fetched_at"))).alias("recovered_at"),
        )
        .where("failures > 0")
        .select(
            "feed_id",
            col("first.response_id").alias("first_response_id"),
            col("first.fetched_at").alias("failed_from"),
            "failures",
            "runs_hit",
            "recovered_at",
            seconds_between("first.fetched_at", "recovered_at").alias("outage_seconds"),
        )
    )
