"""Request windows for daily feed runs, and planning for catch-up runs and backfills."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    coalesce,
    col,
    collect_set,
    current_timestamp,
    date_add,
    date_sub,
    datediff,
    explode,
    explode_outer,
    format_string,
    get,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from closepass.formats.feed import SUMMARY_LISTING_SCHEMA, parse_responses
from closepass.functions.columns import evaluate_once
from closepass.functions.dates import LOOKBACK_DAYS, date_range, to_utc_ntz
from closepass.sources import files
from closepass.sources.dataset import (
    read_table,
    create_local_dataframe,
    table_path,
    generate_id,
)
from closepass.sources.scratch import materialize
from closepass.sources.tables import Output


def with_request_window(runs: DataFrame) -> DataFrame:
    """Add ``start_date`` and ``end_date``, the inclusive bounds of the lookback window ending on the run date."""
    run_date = col("execution_ts").cast("date")
    return runs.withColumns(
        {"start_date": date_sub(run_date, LOOKBACK_DAYS), "end_date": run_date}
    )


def request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven-day lookback request for each run.

    The API key is added only when the request is sent, so it is never stored in a column.
    """
    windows = with_request_window(read_table(spark, data_dir, "feed_runs"))
    dates = [col(bound).cast("string") for bound in ("start_date", "end_date")]
    query = format_string("start_date=%s&end_date=%s", *dates)
    return windows.select("run_id", "feed_id", *dates, query.alias("request_query"))


def catchup_run_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's missed daily runs, up to the latest execution date across all feeds.

    With catch-up disabled, a scheduler would start only those marked ``due_without_catchup``.
    """
    runs = read_table(spark, data_dir, "feed_runs")
    return missed_runs(runs, _latest_execution_date(runs))


def start_due_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date | None = None,
    catchup: bool = False,
    new_feed: int | None = None,
) -> DataFrame:
    """Record a run for every feed that has not run on ``day`` yet, for the fetch job to pick up.

    ``day`` defaults to the latest execution date across all feeds. ``catchup`` also creates runs for earlier
    missed dates. ``new_feed`` registers a feed that has never run. Runs are appended to feed_runs.parquet in
    the output directory, which is normally the data directory. Existing runs are read from both directories.
    """
    output_dir = Output(spark, output).folder
    target_path = table_path(output_dir, "feed_runs")
    files.make_folder(spark, target_path)
    runs = read_table(spark, data_dir, "feed_runs").union(
        read_table(spark, output_dir, "feed_runs")
    )
    horizon = lit(day) if day else _latest_execution_date(runs)
    if new_feed is not None:
        seed_run = create_local_dataframe(spark, feed_id=[new_feed]).withColumn(
            "execution_ts", horizon.cast("timestamp_ntz")
        )
        runs = runs.unionByName(seed_run, allowMissingColumns=True)
    missed = missed_runs(runs, horizon)
    new_runs = materialize(
        (missed if catchup else missed.where("due_without_catchup")).select(
            generate_id(runs, "run_id"),
            "feed_id",
            col("run_date").cast("timestamp_ntz").alias("execution_ts"),
            when(col("due_without_catchup"), "scheduled")
            .otherwise("backfill")
            .alias("run_type"),
            to_utc_ntz(current_timestamp()).alias("started_at"),
            lit(True).alias("api_key_set"),
        )
    )
    new_runs.write.mode("append").parquet(target_path)
    return new_runs


def missed_runs(runs: DataFrame, horizon: Column) -> DataFrame:
    """Return the dates with no started run, from each feed's first execution date through ``horizon``."""
    started_run_date = when(isnotnull("started_at"), col("end_date"))
    return (
        with_request_window(runs)
        .groupBy("feed_id")
        .agg(
            F.min("end_date").alias("first_day"),
            collect_set(started_run_date).alias("days_run"),
        )
        .withColumn("horizon", horizon)
        .withColumn(
            "run_date",
            explode(array_except(date_range("first_day", "horizon"), "days_run")),
        )
        .select(
            "feed_id",
            "run_date",
            date_sub("run_date", LOOKBACK_DAYS).alias("start_date"),
            (col("run_date") == col("horizon")).alias("due_without_catchup"),
        )
    )


def _latest_execution_date(runs: DataFrame) -> Column:
    return runs.agg(F.max("execution_ts").cast("date")).scalar()


def backfill_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the fewest requests needed to backfill the dates not covered by each feed's successful responses.

    Every feed is expected to cover the table's full date range. Dates are aggregated into a set before the
    shuffle, so the data per feed is bounded by the number of dates rather than the number of responses.
    """
    responses = read_table(spark, data_dir, "feed_responses")
    expected_dates = responses.agg(
        date_range(F.min("start_date"), F.max("end_date"))
    ).scalar()
    covered_dates = when(
        col("by_date").isNotNull(), date_range("start_date", "end_date")
    )
    return (
        parse_responses(responses, SUMMARY_LISTING_SCHEMA)
        .select("feed_id", explode_outer(covered_dates).alias("day"))
        .groupBy("feed_id")
        .agg(collect_set("day").alias("covered"))
        .withColumn("expected", expected_dates)
        .select(
            "feed_id",
            evaluate_once(array_except("expected", "covered")).alias("missing"),
        )
        .select("feed_id", inline(_plan_backfill_requests(col("missing"))))
        .select(
            "feed_id",
            "start_date",
            date_add("start_date", LOOKBACK_DAYS).alias("end_date"),
            "missing_days",
        )
    )


def _plan_backfill_requests(dates: Column) -> Column:
    """Greedily group an ascending array of dates into requests, each starting on the first uncovered date."""

    def append_start_if_uncovered(starts, position):
        gap_days = datediff(
            get(dates, position), get(dates, try_element_at(starts, lit(-1)))
        )
        return when(gap_days <= LOOKBACK_DAYS, starts).otherwise(
            array_append(starts, position)
        )

    def build_requests(starts):
        def build_request(start, index):
            end = coalesce(get(starts, index + 1), size(dates))
            return struct(
                get(dates, start).alias("start_date"),
                (end - start).alias("missing_days"),
            )

        return transform(starts, build_request)

    positions = transform(dates, lambda _, position: position)
    return aggregate(
        positions, array().cast("array<int>"), append_start_if_uncovered, build_requests
    )
