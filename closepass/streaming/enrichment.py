"""Enrich incoming messages using the stored approach history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, unix_date

from closepass.formats.messages import parse_delivery_records
from closepass.functions.dates import timestamp_ntz_literal
from closepass.operators.approaches import (
    current_approaches,
    filter_valid_keys,
    with_day,
    with_log_features,
    with_valid_measures,
)
from closepass.operators.joins import push_down_filter, prefilter, salted_join
from closepass.plans.models.hazard import fit_hazard_model, hazard_probability
from closepass.plans.models.linear import MODEL_SCHEMA, LinearModel
from closepass.schemas import (
    APPROACH_KEY,
    HAZARD_FLAG,
    POSITION_KEY,
    POSITION_SCHEMA,
    PROFILE_MEASURES,
)
from closepass.sources.dataset import read_table
from closepass.streaming.job import DRAIN_ONCE, StreamJob, StreamSettings

_HISTORY_BUCKETS = 16

_ENRICHED_SCHEMA = (
    f"{POSITION_SCHEMA}, name string, date string, earlier_approaches bigint, previous_day date, "
    "closest_before_km double, closer_than_ever boolean"
)


def stream_history_enrichment(
    spark: SparkSession, data_dir: str, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Enrich each message with its object's prior approach count, previous approach date and closest-yet flag.

    Results are appended to the ``enriched`` table. The history is a snapshot of the stored table from the job's
    first run, so results are consistent across restarts. The snapshot is bucketed and sorted by name, so a small
    batch can skip most data for unrelated objects.
    """
    job = StreamJob(spark, data_dir, settings, "enrichment")
    approaches = current_approaches(
        read_table(spark, data_dir, "stored_approaches"), "miss_distance"
    )
    bucket = pmod(F.hash("name"), lit(_HISTORY_BUCKETS)).alias("bucket")
    history = job.pinned(
        "history",
        approaches.select("name", "day", "miss_distance", bucket),
        "bucket",
        ["name"],
    )
    records = filter_valid_keys(
        parse_delivery_records(job.deliveries(), (*APPROACH_KEY, "miss_distance"))
    )
    table = job.output.table("enriched", _ENRICHED_SCHEMA)

    def enrich_batch(df, batch):
        pruned_history = push_down_filter(
            history.read(history.partitions_of(df.select(bucket))), df, "name"
        )
        table.append(with_history(df, pruned_history.drop("bucket")), batch)

    job.for_each_message_batch(with_day(with_valid_measures(records)), enrich_batch)
    return table.read()


def with_history(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Join each message to aggregates of its object's approaches on strictly earlier days.

    The window runs over the union of the history and the distinct (name, day) lookup keys, so each name has at
    most two rows per calendar day, regardless of how many messages reference it.
    """
    lookup_keys = messages.select("name", "day").distinct()
    approaches = prefilter(history, messages, ["name"]).withColumn(
        "passed_on", col("day")
    )
    prior_window = (
        Window.partitionBy("name")
        .orderBy(unix_date("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    history_stats = (
        lookup_keys.unionByName(approaches, allowMissingColumns=True)
        .withColumns(
            {
                "earlier_approaches": count("passed_on").over(prior_window),
                "previous_day": F.max("passed_on").over(prior_window),
                "closest_before_km": F.min("miss_distance").over(prior_window),
            }
        )
        .where("passed_on IS NULL")
        .drop("passed_on", "miss_distance")
    )
    return salted_join(messages, history_stats, ["name", "day"]).selectExpr(
        *POSITION_KEY,
        *APPROACH_KEY,
        "earlier_approaches",
        "previous_day",
        "closest_before_km",
        "miss_distance < closest_before_km AS closer_than_ever",
    )


def stream_hazard_scoring(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = DRAIN_ONCE,
    train_before: date = date(2024, 1, 1),
) -> DataFrame:
    """Score incoming messages with the saved hazard model and append the results to the ``hazard_scores`` table.

    If the output folder has no ``hazard_model`` yet, one is trained on the rows written before
    ``train_before``. A resumed stream keeps using the model it started with.
    """
    job = StreamJob(spark, data_dir, settings, "hazard_scoring")
    model_table = job.output.table("hazard_model", MODEL_SCHEMA)
    if not model_table.was_written():
        stored_df = read_table(spark, data_dir, "stored_approaches")
        training_df = stored_df.where(
            col("written_at") < timestamp_ntz_literal(train_before)
        )
        # Deduplicate so that repeated records do not overweight an object.
        deduplicated_df = training_df.select(*PROFILE_MEASURES, HAZARD_FLAG).distinct()
        fit_hazard_model(with_log_features(with_valid_measures(deduplicated_df))).save(
            model_table
        )
    model = LinearModel.load(job.pinned("model", model_table.read()))

    records = parse_delivery_records(job.deliveries(), (*PROFILE_MEASURES, HAZARD_FLAG))
    scores = with_log_features(with_valid_measures(records)).select(
        *POSITION_KEY, HAZARD_FLAG, hazard_probability(model)
    )
    scores_table = job.output.table("hazard_scores", scores.schema)
    job.for_each_message_batch(scores, scores_table.append)
    return scores_table.read()
