"""Recommend items based on the purchases of similar customers.

Each vendor's customers form a peer group (``circle``), and all customers form one global group,
the market. A customer belongs to the market and to the group of every vendor they buy from. An
item's score is its share of a group's purchases times the customer's affinity (``tie``) for that
group, taking the maximum over the customer's groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)

from stallbook.operators.frames import force_repartition, union_all
from stallbook.operators.ordering import descending, top, with_running_totals
from stallbook.sources.scratch import materialize

# Fixed affinity for the market. Affinity for a vendor is the number of distinct items bought there.
MARKET_TIE = 3

# Pseudocount added to each group's total, so that low-volume vendors don't get inflated shares.
CIRCLE_DOUBT = 20

_RANKS_PER_PAGE = 1024


def recommend_items(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return each customer's ``count`` highest-scoring items that they haven't bought yet.

    For a customer who has bought n items, the best new ones are in the top n + ``count`` of each
    of their groups. Results are therefore exact, while the cost scales with sales rather than
    customers times items. An item is pruned early only if one of the customer's groups already
    provides ``count`` better candidates.
    """
    purchases = materialize(sales.select("customer_id", "vendor", "item").distinct())

    # Use each item's market rank as a surrogate key to keep shuffled rows small.
    market = _rank_items_by_popularity(purchases.withColumn("circle", lit("")), "item")
    item_ids = market.select("item", col("rank").alias("number"))
    interactions = purchases.join(item_ids, "item").select(
        "customer_id", "vendor", "number"
    )
    interactions = materialize(interactions.withColumnRenamed("vendor", "circle"))
    vendor_ranks = _rank_items_by_popularity(interactions, "number")
    affinities = materialize(
        interactions.groupBy("customer_id", "circle").agg(F.count("*").alias("tie"))
    )
    bounds = _score_bounds(affinities, market, vendor_ranks, count)
    candidates = union_all(
        [
            _market_candidates(bounds, market),
            _vendor_candidates(affinities, bounds, vendor_ranks),
        ]
    )
    candidates = candidates.filter(col("score") >= zeroifnull("floor"))

    # A customer's candidates are mostly popular items, so they share a page and are pruned locally.
    scored = (
        union_all([candidates, interactions.select("customer_id", "number")])
        .withColumn("page", floor(col("number") / _RANKS_PER_PAGE))
        .repartition("customer_id", "page")
        .groupBy("customer_id", "page", "number")
        .agg(
            F.max("score").alias("score"), bool_and(isnotnull("score")).alias("is_new")
        )
        .filter("is_new")
    )
    top_items = top(
        scored, count, descending("score", then="number"), per=["customer_id"]
    )
    return top_items.join(item_ids, "number").select(
        "customer_id", "position", "item", "score"
    )


def _score_bounds(
    affinities: DataFrame, market: DataFrame, vendor_ranks: DataFrame, count: int
) -> DataFrame:
    """Compute each customer's search ``depth`` and a lower bound (``floor``) on their top scores.

    Every ranking has at least ``count`` new items up to that depth, so its score at that rank is
    a lower bound. The highest bound is used, or null if no ranking is long enough.
    """
    depths = materialize(
        affinities.groupBy("customer_id").agg((F.sum("tie") + count).alias("rank"))
    )
    market_cutoffs = depths.join(market, "rank", "left").withColumn(
        "tie", lit(MARKET_TIE)
    )
    vendor_cutoffs = affinities.join(depths, "customer_id").join(
        vendor_ranks, ["circle", "rank"]
    )
    return materialize(
        union_all([market_cutoffs, vendor_cutoffs])
        .groupBy("customer_id", col("rank").alias("depth"))
        .agg(F.max(col("tie") * col("share")).alias("floor"))
    )


def _market_candidates(bounds: DataFrame, market: DataFrame) -> DataFrame:
    """Return the market's top ``depth`` items for each customer.

    Every customer joins on the top ranks, so the first page is broadcast to avoid key skew.
    """
    score = (col("share") * MARKET_TIE).alias("score")
    scored = market.select("rank", col("rank").alias("number"), score)
    ranks = _explode_ranks(bounds)
    is_first_page = col("rank") <= _RANKS_PER_PAGE
    first_page = ranks.filter(is_first_page).join(
        broadcast(scored.filter(is_first_page)), "rank"
    )
    return first_page.unionByName(ranks.filter(~is_first_page).join(scored, "rank"))


def _vendor_candidates(
    affinities: DataFrame, bounds: DataFrame, vendor_ranks: DataFrame
) -> DataFrame:
    """Return the items from each customer's vendors whose score may reach the customer's ``floor``.

    Rankings are joined by page to avoid shuffling a row for each item that scores too low.
    """
    lengths = materialize(
        vendor_ranks.groupBy("circle").agg(F.max("rank").alias("length"))
    )
    first_rank = col("rank") - (col("rank") - 1) % _RANKS_PER_PAGE
    entries = sort_array(collect_list(struct("rank", "number", "share"))).alias(
        "entries"
    )
    pages = materialize(
        vendor_ranks.groupBy("circle", first_rank.alias("page")).agg(entries)
    )

    # The item at rank r has a share below 1 / r, which bounds the search depth.
    max_depth = ceil(col("tie") / col("floor"))
    vendor_bounds = affinities.join(bounds, "customer_id").join(lengths, "circle")
    page_keys = _explode_pages(
        vendor_bounds.withColumn("depth", least("depth", "length", max_depth))
    )
    within_depth = F.slice("entries", 1, (col("depth") - col("page") + 1).cast("int"))
    candidates = page_keys.join(pages, ["circle", "page"])
    candidates = candidates.select("customer_id", "tie", "floor", inline(within_depth))
    return candidates.withColumn("score", col("tie") * col("share"))


def _explode_pages(df: DataFrame) -> DataFrame:
    """Explode to one row per ``page`` up to ``depth``. Pages are keyed by their first rank."""
    first_ranks = sequence(lit(1), col("depth"), lit(_RANKS_PER_PAGE))
    return df.withColumn("page", explode(first_ranks))


def _explode_ranks(df: DataFrame) -> DataFrame:
    """Explode to one row per ``rank`` up to ``depth``, repartitioning by page to avoid skew."""
    ranks = sequence("page", least(col("page") + _RANKS_PER_PAGE - 1, "depth"))
    return force_repartition(_explode_pages(df), "customer_id", "page").withColumn(
        "rank", explode(ranks)
    )


def _rank_items_by_popularity(purchases: DataFrame, item: str) -> DataFrame:
    """Rank each group's items by number of buyers, returning their ``rank`` and ``share``."""
    counts = purchases.groupBy("circle", item).count().withColumn("items", lit(1))
    ranked = with_running_totals(
        counts, ["items", "count"], descending("count", then=item), per=["circle"]
    )
    share = col("count") / (col("total_count") + CIRCLE_DOUBT)
    rank = col("running_items")
    return materialize(
        ranked.select("circle", item, rank.alias("rank"), share.alias("share"))
    )
