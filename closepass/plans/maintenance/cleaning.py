"""Build a typed table by parsing dates, normalizing names and nulling invalid measures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, struct, when

from closepass.functions.columns import all_not_null
from closepass.functions.dates import parse_date_lenient, month_label
from closepass.functions.measures import valid_measure
from closepass.functions.text import clean_name
from closepass.schemas import APPROACH_KEY, HAZARD_FLAG, MEASURES, RECORD_FIELDS
from closepass.sources.dataset import read_table
from closepass.sources.tables import Output


def clean_typed_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the stored rows and convert them to typed values for analysis.

    Rows with a name and a date are written to the ``clean`` table, partitioned by month. The rest are
    quarantined in ``unusable_rows`` with their ``original`` values.
    """
    cleaned = clean_records(read_table(spark, data_dir, "stored_approaches"))
    usable = (
        cleaned.where("usable")
        .drop("original")
        .withColumn("month", month_label("date"))
    )
    tables = Output(spark, output)
    valid_rows = tables.store("clean", usable, "month")
    quarantined_rows = tables.store("unusable_rows", cleaned.where("NOT usable"))
    return valid_rows.drop("month").unionByName(quarantined_rows.drop("original"))


def clean_records(stored: DataFrame) -> DataFrame:
    """Return the id, the cleaned fields, a ``usable`` flag and the ``original`` record. Cleaning is idempotent."""
    cleaned_columns: dict[str, Column] = {
        "date": parse_date_lenient("date"),
        "name": clean_name("name"),
        HAZARD_FLAG: col(HAZARD_FLAG),
        "close_approach_date": parse_date_lenient("close_approach_date"),
        **{measure: valid_measure(measure) for measure in MEASURES},
    }
    low = col("estimated_diameter_min")
    high = col("estimated_diameter_max")
    return (
        stored.withColumn("original", struct(*RECORD_FIELDS))
        .withColumns(cleaned_columns)
        .withColumns(
            {
                "name": nullif("name", lit("")),
                "estimated_diameter_min": when(low > high, high).otherwise(low),
                "estimated_diameter_max": when(low > high, low).otherwise(high),
            }
        )
        .select(
            "id", *RECORD_FIELDS, all_not_null(APPROACH_KEY).alias("usable"), "original"
        )
    )
