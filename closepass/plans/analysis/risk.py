"""Risk analysis of close approaches: classification, energy ranking, Pareto frontier and alert backtesting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    min_by,
    struct,
    when,
    year,
)

from closepass.functions.measures import distance_class, impact_megatons, size_class
from closepass.operators.approaches import current_approaches
from closepass.operators.frontier import pareto_frontier
from closepass.operators.joins import salted_join
from closepass.operators.ordered import OrderedGroups
from closepass.operators.rules import match_rules
from closepass.schemas import APPROACH_KEY, HAZARD_FLAG, PROFILE_MEASURES
from closepass.sources.dataset import read_table
from closepass.sources.scratch import materialize


def size_distance_risk_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approaches by size class, distance class and hazard status, with subtotals labelled 'all'."""
    dimensions = {
        "size_class": size_class("estimated_diameter_max"),
        "distance_class": distance_class("miss_distance"),
        "hazard_class": when(col(HAZARD_FLAG), "yes")
        .when(~col(HAZARD_FLAG), "no")
        .otherwise("unknown"),
    }
    return (
        current_approaches(
            read_table(spark, data_dir, "stored_approaches"),
            *PROFILE_MEASURES,
            HAZARD_FLAG
        )
        .withColumns(dimensions)
        .cube(*dimensions)
        .agg(
            count("*").alias("approaches"),
            count_distinct("name").alias("objects"),
            avg("relative_velocity").alias("mean_velocity"),
        )
        .fillna("all", list(dimensions))
    )


def impact_energy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all approaches by estimated kinetic energy, highest first. Ties share a rank.

    Each object is modelled as a rocky sphere whose diameter is the mean of its minimum and maximum estimates.
    """
    input_cols = (
        "estimated_diameter_min",
        "estimated_diameter_max",
        "relative_velocity",
    )
    min_diameter, max_diameter, velocity = map(col, input_cols)
    energies = materialize(
        current_approaches(
            read_table(spark, data_dir, "stored_approaches"), *input_cols
        )
        .dropna(subset=list(input_cols))
        .select(
            *APPROACH_KEY,
            impact_megatons((min_diameter + max_diameter) / 2, velocity).alias(
                "energy_megatons"
            )
        )
    )
    ranks = (
        OrderedGroups.sampled(energies, [], ["energy_megatons"])
        .after(energies.groupBy("energy_megatons").count(), stronger=(F.sum, "count"))
        .selectExpr("energy_megatons", "zeroifnull(stronger) + 1 AS energy_rank")
    )
    top_share = col("energy_rank") / max(energies.count(), 1)
    return salted_join(energies, ranks, ["energy_megatons"]).select(
        *APPROACH_KEY, "energy_megatons", "energy_rank", top_share.alias("top_share")
    )


def threat_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's Pareto frontier of approaches, maximizing size and speed and minimizing miss distance."""
    approaches = (
        current_approaches(
            read_table(spark, data_dir, "stored_approaches"), *PROFILE_MEASURES
        )
        .dropna(subset=list(PROFILE_MEASURES))
        .select(year("day").alias("approach_year"), *APPROACH_KEY, *PROFILE_MEASURES)
    )
    size, speed, distance = PROFILE_MEASURES
    return pareto_frontier(
        approaches, "approach_year", maximize=[size, speed], minimize=[distance]
    )


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each alert rule against the stored approaches and report how often it would have fired."""
    rules = read_table(spark, data_dir, "alert_rules")
    approaches = current_approaches(
        read_table(spark, data_dir, "stored_approaches"), *PROFILE_MEASURES, HAZARD_FLAG
    )
    # Use grouping sets to count each rule's matches by name and by day in a single pass.
    match_counts = (
        match_rules(approaches, rules)
        .groupingSets(
            [["rule_id", "name"], ["rule_id", "day"]], "rule_id", "name", "day"
        )
        .count()
    )
    day_count = when(isnotnull("day"), col("count"))
    rule_stats = match_counts.groupBy("rule_id").agg(
        F.sum(day_count).alias("alerts"),
        count("name").alias("objects"),
        count("day").alias("alert_days"),
        min_by("day", when(isnotnull("day"), struct(-day_count, "day"))).alias(
            "busiest_day"
        ),
    )
    return rules.select("rule_id").join(rule_stats, "rule_id", "left").fillna(0)
