"""Similarity search and clustering of close approaches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from closepass.functions.measures import is_flagged_hazardous
from closepass.operators.approaches import (
    LOG_FEATURES,
    approach_points,
    current_approaches,
)
from closepass.operators.joins import salted_join
from closepass.operators.neighbours import nearest_neighbours
from closepass.operators.proximity import find_close_groups, find_close_pairs
from closepass.schemas import APPROACH_KEY, HAZARD_FLAG
from closepass.sources.dataset import read_table
from closepass.sources.scratch import materialize

_MOTION_COLUMNS = ["relative_velocity", "miss_distance"]


def lookalike_approach_pairs(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Find same-day approach pairs with nearly equal speed and distance: possible aliases, binaries or fragments."""
    approaches = current_approaches(
        read_table(spark, data_dir, "stored_approaches"), *_MOTION_COLUMNS
    )
    return find_close_pairs(approaches.dropna(subset=_MOTION_COLUMNS), tolerance)


def fragment_families(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Cluster co-moving objects into families, the connected components of similar approach pairs."""
    approaches = current_approaches(
        read_table(spark, data_dir, "stored_approaches"), *_MOTION_COLUMNS, HAZARD_FLAG
    )
    clustered = find_close_groups(
        approaches.dropna(subset=_MOTION_COLUMNS).drop("day"), tolerance
    )
    members = materialize(clustered.select("date", "name", HAZARD_FLAG, "group"))
    families = members.groupBy("group").agg(
        F.min("name").alias("family_name"),
        count("*").alias("members"),
        count_if(HAZARD_FLAG).alias("hazardous_members"),
    )
    return salted_join(members.drop(HAZARD_FLAG), families, ["group"]).drop("group")


def approx_nearest_analogues(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Find the nearest neighbours of each hazardous approach among the approaches of other objects.

    The metric is Euclidean distance over log-transformed size, speed and miss distance.
    """
    points = approach_points(
        read_table(spark, data_dir, "stored_approaches"), HAZARD_FLAG
    )
    analogues = nearest_neighbours(
        points.withColumn(HAZARD_FLAG, is_flagged_hazardous()),
        APPROACH_KEY,
        LOG_FEATURES,
        owner="name",
        asks=HAZARD_FLAG,
        count=places,
    )
    return analogues.withColumnsRenamed(
        {f"neighbour_{key}": f"analogue_{key}" for key in APPROACH_KEY}
    )
