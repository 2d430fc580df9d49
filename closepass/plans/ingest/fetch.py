"""Fetch the feed windows of scheduled runs, and store both successful responses and failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count

from closepass.formats.feed import request_succeeded
from closepass.functions.json_values import is_json_object
from closepass.operators.joins import push_down_filter, prefilter
from closepass.plans.ingest.runs import with_request_window
from closepass.sources import files
from closepass.sources.dataset import read_table, table_path, generate_id
from closepass.sources.feed_client import MISSING_API_KEY_ERROR, Feed, FeedClient
from closepass.sources.tables import Output

MAX_ATTEMPTS = 6


def live_feed_fetch(
    spark: SparkSession,
    data_dir: str,
    url: str,
    output: str | None = None,
    parallel_requests: int = 8,
    requests_per_second: float = 10.0,
    timeout_seconds: float = 30.0,
) -> DataFrame:
    """Fetch the runs' windows from the remote feed in parallel, with timeouts, one retry and rate limiting.

    Executors read the API key from CLOSEPASS_API_KEY. Responses are appended to feed_responses.parquet in the
    output folder, which may be the same as ``data_dir``.
    """
    client = FeedClient(url, parallel_requests, requests_per_second, timeout_seconds)
    return fetch_and_store_responses(
        read_table(spark, data_dir, "feed_runs"), client, Output(spark, output).folder
    )


def fetch_and_store_responses(runs: DataFrame, feed: Feed, folder: str) -> DataFrame:
    """Fetch the window of every pending run that has an API key, and append the responses to those in ``folder``.

    A run is complete after a parseable response, a non-retryable client error or ``MAX_ATTEMPTS`` requests. The
    ``settled_runs`` table tracks completed runs so that their response bodies are not read again.
    """
    spark = runs.sparkSession
    path = table_path(folder, "feed_responses")
    files.make_folder(spark, path)
    stored_responses = read_table(spark, folder, "feed_responses")
    completed = Output(spark, folder).table("settled_runs", "run_id bigint")

    def get_pending_runs():
        return runs.where("api_key_set").join(completed.read(), "run_id", "left_anti")

    if stored_responses.inputFiles():
        attempts = prefilter(
            push_down_filter(stored_responses, get_pending_runs(), "run_id"),
            get_pending_runs(),
            ["run_id"],
        )
        completed.append(
            _completed_runs(attempts).join(completed.read(), "run_id", "left_anti")
        )
    responses = feed.fetch(with_request_window(get_pending_runs())).select(
        "*", generate_id(stored_responses, "response_id")
    )
    responses.select(*stored_responses.columns).write.mode("append").parquet(path)
    return read_table(spark, folder, "feed_responses")


def _completed_runs(responses: DataFrame) -> DataFrame:
    is_non_retryable = col("http_status").between(400, 499) & ~col("http_status").isin(
        408, 429
    )
    is_terminal = is_non_retryable | (request_succeeded() & is_json_object("body"))
    return (
        responses.where(~col("error_text").eqNullSafe(MISSING_API_KEY_ERROR))
        .groupBy("run_id")
        .agg((bool_or(is_terminal) | (count("*") >= MAX_ATTEMPTS)).alias("settled"))
        .where("settled")
        .select("run_id")
    )
