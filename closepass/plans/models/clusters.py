"""K-means clustering of approaches by size, speed and distance."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
)

from closepass.operators.approaches import LOG_FEATURES, approach_points
from closepass.schemas import APPROACH_KEY
from closepass.sources.dataset import read_table, create_local_dataframe
from closepass.sources.scratch import materialize
from closepass.sources.tables import Output

_AXES = dict(zip(("size_z", "speed_z", "distance_z"), LOG_FEATURES))


def approach_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clusters: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster approaches with k-means on their standardized log features.

    The ``cluster_scaling`` and ``cluster_centres`` tables are sufficient to assign a new approach to a cluster.
    """
    points = approach_points(read_table(spark, data_dir, "stored_approaches"))
    points = materialize(points.select(*APPROACH_KEY, *LOG_FEATURES))
    tables = Output(spark, output)
    scaling_stats = {
        row.axis: row
        for row in tables.store("cluster_scaling", _scaling_stats(points)).collect()
    }

    def standardize(axis):
        _, mean, stddev = scaling_stats[axis]
        return ((col(_AXES[axis]) - mean) / stddev if stddev else lit(0.0)).alias(axis)

    scaled = points.select(*APPROACH_KEY, *map(standardize, _AXES))
    centres = _fit_centres(scaled, clusters, seed)
    coordinates = dict(zip(_AXES, zip(*centres)))
    tables.store(
        "cluster_centres",
        create_local_dataframe(spark, cluster_no=range(len(centres)), **coordinates),
    )
    return scaled.withColumn("cluster_no", _nearest_centre(centres))


def _scaling_stats(points: DataFrame) -> DataFrame:
    """Compute each feature's mean and standard deviation. The latter is exactly 0 for a constant feature."""
    moments = [
        struct(
            lit(axis).alias("axis"),
            avg(feature).alias("mean"),
            when(F.min(feature) < F.max(feature), stddev_pop(feature))
            .otherwise(0.0)
            .alias("deviation"),
        )
        for axis, feature in _AXES.items()
    ]
    return points.agg(array(*moments).alias("moments")).select(inline("moments"))


def _fit_centres(scaled: DataFrame, clusters: int, seed: int) -> list[list[float]]:
    """Fit weighted k-means on the distinct points. With at most ``clusters`` points, each becomes a centre."""
    points = materialize(scaled.groupBy(*_AXES).agg(count("*").alias("weight")))
    if len(first_points := points.select(*_AXES).take(clusters + 1)) <= clusters:
        return sorted(map(list, first_points)) or [[0.0] * len(_AXES)]
    kmeans = KMeans(k=clusters, seed=seed, weightCol="weight", maxIter=100, tol=0.01)
    model = kmeans.fit(points.withColumn("features", array_to_vector(array(*_AXES))))
    return sorted(centre.tolist() for centre in model.clusterCenters())


def _nearest_centre(centres: list[list[float]]) -> Column:
    def squared_distance(centre):
        return expr(
            " + ".join(
                f"pow({axis} - {value!r}D, 2)" for axis, value in zip(_AXES, centre)
            )
        )

    distances = array(*map(squared_distance, centres))
    return (array_position(distances, array_min(distances)) - 1).cast("int")
