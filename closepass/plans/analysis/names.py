"""Parsing and entity resolution for object names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    min_by,
    nullif,
    regexp_extract,
    struct,
    when,
)

from closepass.formats.feed import (
    SUMMARY_LISTING_SCHEMA,
    explode_listings,
    parse_valid_documents,
)
from closepass.functions.text import name_match_key
from closepass.operators.components import connected_components
from closepass.operators.joins import salted_join
from closepass.operators.selection import latest_per_key
from closepass.schemas import RESPONSE_ORDER
from closepass.sources.dataset import read_table
from closepass.sources.scratch import materialize

# [catalog number [proper name]] (year code), as in "433 Eros (1898 DQ)" or "(2017 AB1)".
_NAME_PATTERN = (
    r"^(?:(\d{1,18}) (?:([^() ](?:[^()]*[^() ])?) )?)?\((\d{4}) ([A-Z]+\d*)\)\z"
)
_NAME_PARTS = {
    "catalog_number": "bigint",
    "proper_name": "string",
    "designation_year": "int",
    "designation_code": "string",
}


def parse_designations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stored name into catalog number, proper name, designation year and code."""
    parts = {
        part: nullif(regexp_extract("name", _NAME_PATTERN, group), lit("")).cast(
            data_type
        )
        for group, (part, data_type) in enumerate(_NAME_PARTS.items(), start=1)
    }
    name_kind = (
        when(isnotnull("proper_name"), "named")
        .when(isnotnull("catalog_number"), "numbered")
        .when(isnotnull("designation_code"), "provisional")
        .otherwise("other")
    )
    names = (
        read_table(spark, data_dir, "stored_approaches")
        .select("name")
        .dropna()
        .distinct()
    )
    return names.withColumns(parts).select("name", name_kind.alias("name_kind"), *parts)


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects stored under several spellings of one name, and mark the most frequent as preferred."""
    names = materialize(
        read_table(spark, data_dir, "stored_approaches")
        .dropna(subset="name")
        .groupBy("name")
        .agg(count("*").alias("stored_rows"))
        .withColumn("folded", name_match_key("name"))
        .where("folded != ''")
    )
    groups = names.groupBy("folded").agg(
        count("*").alias("spellings"),
        min_by("name", struct(-col("stored_rows"), "name")).alias("preferred_name"),
    )
    variants = salted_join(names, groups.where("spellings > 1"), ["folded"])
    return variants.select(
        "name", "folded", "stored_rows", "spellings", "preferred_name"
    )


def object_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve objects whose names and upstream ids changed over time into one identity each.

    Every listing links an id to a name, and an identity is a connected component of those links.
    """
    documents = parse_valid_documents(
        read_table(spark, data_dir, "feed_responses"), SUMMARY_LISTING_SCHEMA
    )
    link_keys = ["source_id", "name"]
    listings = explode_listings(documents).select(*link_keys, *RESPONSE_ORDER).dropna()
    links = materialize(latest_per_key(listings, link_keys, RESPONSE_ORDER))

    # Use each name's minimum id as its anchor, so only the few names with multiple ids add edges to the graph.
    anchors = links.groupBy("name").agg(F.min("source_id").alias("anchor"))
    anchored_links = materialize(salted_join(links, anchors, ["name"]))
    components = connected_components(
        anchored_links.selectExpr("source_id AS a", "anchor AS b")
    )
    members = materialize(
        salted_join(
            anchored_links,
            components.withColumnRenamed("node", "anchor"),
            ["anchor"],
            "left",
        ).withColumn("identity", coalesce("component", "anchor"))
    )

    is_anchor = col("source_id") == col("anchor")
    identities = members.groupBy("identity").agg(
        F.min("source_id").alias("object_key"),
        count_if(is_anchor).alias("names"),
        count_distinct("source_id").alias("source_ids"),
        F.max(struct(*RESPONSE_ORDER, "name"))["name"].alias("current_name"),
    )
    names = members.where(is_anchor).select("name", "identity")
    return salted_join(names, identities, ["identity"]).drop("identity")
