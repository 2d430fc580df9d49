"""Data quality reports on the stored table, including duplicate rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    trim,
    when,
)

from closepass.functions.dates import real_day, seconds_between
from closepass.functions.measures import valid_measure
from closepass.operators.approaches import filter_valid_keys, with_day
from closepass.schemas import APPROACH_KEY, MEASURES, RECORD_FIELDS
from closepass.sources.dataset import read_table, create_local_dataframe


def stored_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the eight nominally required fields for nulls, invalid values and exact cardinality.

    The table is read once and reduced to value counts, so each distinct value is validated only once.
    """
    value_counts = (
        read_table(spark, data_dir, "stored_approaches")
        .select(inline(array(*map(_field_value_struct, RECORD_FIELDS))))
        .groupBy("field", "text", "number")
        .count()
    )
    zero_counts = create_local_dataframe(
        spark, field=RECORD_FIELDS, count=[0] * len(RECORD_FIELDS)
    )
    is_null = col("text").isNull() & col("number").isNull()
    is_invalid = (
        when(
            col("field").isin("date", "close_approach_date"), real_day("text").isNull()
        )
        .when(col("field") == "name", trim("text") == "")
        .when(col("field").isin(*MEASURES), valid_measure("number").isNull())
    )

    def count_rows_where(condition):
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            F.sum("count").alias("total"),
            count_rows_where(is_null).alias("null_values"),
            count_if(~is_null).alias("distinct_values"),
            count_rows_where(~is_null & is_invalid).alias("invalid_values"),
            F.min(valid_measure("number")).alias("least_valid"),
            F.max(valid_measure("number")).alias("greatest_valid"),
        )
    )


def _field_value_struct(field: str) -> Column:
    text, number = (
        (lit(None), col(field)) if field in MEASURES else (col(field), lit(None))
    )
    return struct(
        lit(field).alias("field"),
        text.cast("string").alias("text"),
        number.cast("double").alias("number"),
    )


def duplication_and_freshness(
    spark: SparkSession, data_dir: str, late_hours: float = 48.0
) -> DataFrame:
    """Report, per day, row duplication and the delay until approaches were first written to the table."""
    records = (
        filter_valid_keys(read_table(spark, data_dir, "stored_approaches"))
        .groupBy(*RECORD_FIELDS)
        .agg(count("*").alias("copies"), F.min("written_at").alias("first_written"))
    )
    approaches = records.groupBy(*APPROACH_KEY).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("records"),
        F.min("first_written").alias("first_written"),
    )
    delay_hours = (
        seconds_between(col("day").cast("timestamp_ntz"), "first_written") / 3600
    )
    return (
        with_day(approaches)
        .groupBy("day")
        .agg(
            F.sum("copies").alias("stored_rows"),
            count("*").alias("approaches"),
            F.sum("records").alias("distinct_records"),
            F.max("copies").alias("most_copies"),
            avg(delay_hours).alias("mean_delay_hours"),
            count_if(delay_hours > late_hours).alias("late_approaches"),
        )
    )
