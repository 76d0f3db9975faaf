"""Entity resolution for product names, based on normalised spelling and shared SKUs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    regexp_replace,
    struct,
)

from webtally.functions.text import ascii_lower
from webtally.operators.graphs import connected_components
from webtally.operators.groups import lookup
from webtally.operators.sessions.cleaning import filter_named_products
from webtally.operators.sessions.products import net_revenue, product_totals
from webtally.runtime import materialize
from webtally.schemas import PRODUCT

SKU = "productSKU"


def match_key(name: Column | str) -> Column:
    """Normalise a name by lowercasing ASCII letters and removing common HTML entities and non-alphanumeric ASCII."""
    normalised = ascii_lower(regexp_replace(name, "&quot;|&amp;|&#39;", ""))
    return regexp_replace(normalised, r"[\p{ASCII}&&[^a-z0-9]]", "")


def find_spelling_variants(hits: DataFrame) -> DataFrame:
    """Return names that share a match key, with the key's most frequent name as the canonical name."""
    name_counts = (
        filter_named_products(hits).groupBy(PRODUCT).agg(count("*").alias("row_count"))
    )
    name_counts = name_counts.withColumn("match_key", match_key(PRODUCT))
    canonical_names = name_counts.groupBy("match_key").agg(
        count_if(col("match_key") != "").alias("spellings"),
        min_by(PRODUCT, struct(-col("row_count"), PRODUCT)).alias("canonical_name"),
    )
    variants = lookup(
        name_counts, canonical_names.filter("spellings > 1"), ["match_key"], "inner"
    )
    return variants.select(PRODUCT, "match_key", "row_count", "canonical_name")


def build_identity_groups(sessions: DataFrame) -> DataFrame:
    """Group names connected by shared SKUs and return each name with its group's size and net revenue."""
    product_skus = materialize(
        product_totals(sessions, [PRODUCT, SKU]).select(PRODUCT, SKU, net_revenue())
    )
    # Linking a SKU's names to a single hub yields the same connected components as linking all pairs.
    with_sku = product_skus.dropna(subset=SKU)
    hubs = with_sku.groupBy(SKU).agg(F.min(PRODUCT).alias("target"))
    edges = lookup(with_sku, hubs, [SKU]).select(col(PRODUCT).alias("source"), "target")
    components = connected_components(edges).withColumnRenamed("node", PRODUCT)

    hub_flags = hubs.select(col("target").alias(PRODUCT), lit(True).alias("is_hub"))
    name_totals = (
        product_skus.unionByName(hub_flags, allowMissingColumns=True)
        .groupBy(PRODUCT)
        .agg(count("is_hub").alias("skus"), F.sum("net_revenue").alias("net_revenue"))
    )
    members = materialize(
        name_totals.join(components, PRODUCT, "left").withColumn(
            "component", coalesce("component", PRODUCT)
        )
    )
    groups = members.groupBy("component").agg(
        F.min(PRODUCT).alias("group_name"),
        count("*").alias("group_names"),
        F.sum("skus").alias("group_skus"),
        F.sum("net_revenue").cast("double").alias("group_net_revenue"),
    )
    return lookup(members.select(PRODUCT, "component"), groups, ["component"]).drop(
        "component"
    )
