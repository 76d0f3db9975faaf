"""Product recommendations based on views, cart additions and purchases.

Candidates come from three signals: global popularity, the visitor's own interactions, and products that visitors
tend to interact with immediately before or after one in this visitor's history. Each signal estimates the
product's share of the visitor's next interactions, and the final score is the maximum across signals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    length,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from webtally.operators.groups import ranking_order, lookup, top_n_per_group
from webtally.operators.ordered import OrderedGroups
from webtally.runtime import materialize
from webtally.schemas import (
    ACTION,
    ADD_TO_CART,
    CHECKOUT,
    PRODUCT,
    PURCHASE,
    VIEW,
    VISITOR,
)

INTEREST = {VIEW: 1, ADD_TO_CART: 3, CHECKOUT: 4, PURCHASE: 5}

# Fraction of a visitor's interest in a product that is expected to carry over to repeat interactions.
RETURN_RATE = 0.4
# Smoothing terms added to a visitor's total interest and a candidate list's total count to downweight sparse data.
PRIOR_INTEREST = 20
PRIOR_VOTES = 10

# Number of (visitor, candidate) pairs allowed per join key before salting, and the target number per scoring task.
PAIRS_PER_KEY = 10_000
PAIRS_PER_TASK = 500_000
_MAX_SPLIT_TIERS = 100_000
_TIER_KEY = ("anchor", "tier")


def build_product_events(hits: DataFrame) -> DataFrame:
    """Aggregate hits by visitor, visit and product into the earliest `time`, maximum `interest` and a `bought` flag."""
    interest = coalesce(
        *[when(col(ACTION) == action, weight) for action, weight in INTEREST.items()]
    )
    return (
        hits.filter(col(ACTION).isin(list(INTEREST)))
        .dropna(subset=[VISITOR, PRODUCT])
        .groupBy(VISITOR, "visitId", PRODUCT)
        .agg(
            F.min("time").alias("time"),
            F.max(interest).alias("interest"),
            bool_or(col(ACTION) == PURCHASE).alias("bought"),
        )
    )


def build_candidate_lists(events: DataFrame) -> DataFrame:
    """Return related products per `anchor` with a zero-based `rank`. The null anchor ranks all products by popularity.

    Only consecutive products in a visitor's history count as related, which keeps the cost linear.
    """
    history = OrderedGroups.of(
        events, [VISITOR], ["visitId", "time", PRODUCT]
    ).last_before("before", col(PRODUCT))
    popular_sql = f"(string(NULL) AS anchor, {PRODUCT})"
    related_sql = (
        f"(before AS anchor, {PRODUCT}), ({PRODUCT} AS anchor, before AS {PRODUCT})"
    )
    pairs = history.rows.selectExpr(
        f"inline(if(before <> {PRODUCT}, array({popular_sql}, {related_sql}), array({popular_sql})))"
    )
    counts = (
        pairs.groupBy("anchor", PRODUCT).count().withColumn("descending", -col("count"))
    )
    ranked = OrderedGroups.of(counts, ["anchor"], ["descending", PRODUCT])
    totals = ranked.rows.groupBy("anchor").agg(
        (F.sum("count") + PRIOR_VOTES).alias("total")
    )
    candidate_lists = lookup(ranked.count_before("rank").rows, totals, ["anchor"])
    return candidate_lists.selectExpr(
        "anchor", PRODUCT, "rank", "count / total AS affinity"
    )


def recommend(hits: DataFrame, limit: int = 5) -> DataFrame:
    """Return each visitor's top `limit` unpurchased products with their `rank` and `score`.

    Candidate lists are truncated to `limit` plus the number of products the visitor bought. Any later candidate
    is outranked by at least `limit` eligible products, so the result matches scoring every product.
    """
    events = materialize(build_product_events(hits))
    affinities = materialize(_compute_product_affinities(hits, events))
    rank_cutoff = col("purchases") + limit
    visitor_tiers = affinities.withColumn(
        "tier", explode(sequence(lit(1), _tier(rank_cutoff - 1, limit)))
    )
    candidate_lists = materialize(
        build_candidate_lists(events).withColumn("tier", _tier(col("rank"), limit))
    )
    candidates, num_pairs = _join_candidate_lists(visitor_tiers, candidate_lists)
    num_partitions = max(
        hits.sparkSession.sparkContext.defaultParallelism, num_pairs // PAIRS_PER_TASK
    )

    # Score each visitor in a single task, salting by product only if the visitor may have too many candidates.
    salt = pmod(
        xxhash64(PRODUCT), ceil(col("anchors") * rank_cutoff / PAIRS_PER_KEY)
    ).alias("part")
    seen_products = affinities.dropna(subset="anchor").withColumnRenamed(
        "anchor", PRODUCT
    )
    scores = (
        candidates.filter(col("rank") < rank_cutoff)
        .select(
            VISITOR,
            salt,
            PRODUCT,
            expr("share * affinity AS score"),
            lit(False).alias("bought"),
        )
        .union(
            seen_products.select(
                VISITOR, salt, PRODUCT, col("share") * RETURN_RATE, "bought"
            )
        )
        .repartition(num_partitions, VISITOR, "part")
        .groupBy(VISITOR, "part", PRODUCT)
        .agg(F.max("score").alias("score"), bool_or("bought").alias("bought"))
    )
    top_products = top_n_per_group(
        scores.filter("NOT bought"),
        [VISITOR],
        ranking_order("score", PRODUCT),
        limit,
        "rank",
    )
    return top_products.select(VISITOR, "rank", PRODUCT, "score")


def _join_candidate_lists(
    visitor_tiers: DataFrame, candidate_lists: DataFrame
) -> tuple[DataFrame, int]:
    """Join visitors to candidates on anchor and tier, returning the joined rows and their count.

    Every visitor joins to the top tier of the popularity list, and AQE detects skew from a join's input size,
    not its output. Skewed keys are therefore salted: candidates are replicated for each salt value (`lane`),
    and visitors are hashed across those values.
    """
    visitor_counts = visitor_tiers.groupBy(*_TIER_KEY).agg(count("*").alias("readers"))
    key_counts = lookup(
        visitor_counts, candidate_lists.groupBy(*_TIER_KEY).count(), _TIER_KEY, "inner"
    )
    join_sizes = materialize(
        key_counts.selectExpr(*_TIER_KEY, "readers", "readers * count AS pairs")
    )
    num_pairs = join_sizes.agg(F.sum("pairs")).first()[0] or 0
    required_salts = least(
        "readers",
        ceil(col("pairs") / max(PAIRS_PER_KEY, num_pairs // _MAX_SPLIT_TIERS)),
    )
    skewed_keys = broadcast(
        join_sizes.select(*_TIER_KEY, required_salts.alias("lanes")).filter("lanes > 1")
    )

    num_salts = coalesce("lanes", lit(1))
    salted_visitors = lookup(visitor_tiers, skewed_keys, _TIER_KEY).withColumn(
        "lane", pmod(xxhash64(VISITOR), num_salts)
    )
    replicated_lists = lookup(candidate_lists, skewed_keys, _TIER_KEY).withColumn(
        "lane", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        lookup(
            salted_visitors.drop("lanes"),
            replicated_lists.drop("lanes"),
            [*_TIER_KEY, "lane"],
            "inner",
        ),
        num_pairs,
    )


def _compute_product_affinities(hits: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each visitor's `share` of interest per `anchor` product, plus a null anchor with a share of 1."""
    interactions = events.groupBy(VISITOR, col(PRODUCT).alias("anchor")).agg(
        F.sum("interest").alias("interest"), bool_or("bought").alias("bought")
    )
    totals = interactions.groupBy(VISITOR).agg(
        (F.sum("interest") + PRIOR_INTEREST).alias("total"),
        count_if("bought").alias("purchases"),
        count("*").alias("products"),
    )
    anchors = interactions.unionByName(
        hits.select(VISITOR).dropna().distinct(), allowMissingColumns=True
    )
    return lookup(anchors, totals, [VISITOR]).selectExpr(
        VISITOR,
        "anchor",
        "bought",
        "coalesce(interest / total, 1) AS share",
        "coalesce(purchases, 0) AS purchases",
        "coalesce(products, 0) + 1 AS anchors",
    )


def _tier(rank: Column, first_tier_size: int) -> Column:
    """Bucket ranks into tiers that double in size, so visitors join only to the part of a list they need."""
    return length(F.bin(floor(rank / first_tier_size) + 1))
