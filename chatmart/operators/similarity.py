"""Exact top-k Jaccard similarity search without an all-pairs comparison.

Two sets are matched on their rarest shared element, so all their other shared elements are more
frequent. Among sets that contain an element and the same more frequent ones (their `tail`), a smaller
set is always the better match on that element, so its posting list only needs the smallest few per
tail. A bot in every channel is the last element of every tail, so its list is pruned to those few sets.

The number of candidate pairs is roughly the sum, over all elements, of degree times posting list length.
This is linear as long as all but a few members belong to a bounded number of channels. It is
superlinear if many members each independently belong to a fixed fraction of all channels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.operators.joins import salted_join, lookup_join
from chatmart.operators.ranking import top_per_group
from chatmart.operators.sequences import with_running_total
from chatmart.scratch import checkpoint

# Posting lists with at most this many sets are too short to be worth pruning.
HUB_DEGREE = 64

# A tail is fingerprinted by the sum of these 90-bit hashes, which avoids collecting its elements.
_ELEMENT_HASH = "CAST(xxhash64(1, element) AS DECIMAL(20, 0)) * 67108864 + pmod(xxhash64(2, element), 67108864)"


def _listed(hubs: DataFrame, sizes: DataFrame, top_k: int) -> DataFrame:
    """Prune each hub's posting list to the `top_k` smallest sets per tail, plus one for a self-match."""
    chunked = hubs.withColumn(
        "chunk", F.expr("pmod(xxhash64(element), 256) - 256 * degree")
    )
    tails = with_running_total(chunked, ["id"], "chunk", ["element"], _ELEMENT_HASH)
    with_sizes = lookup_join(
        tails.selectExpr("id", "element", "running_total AS tail"), sizes, "id"
    )
    return top_per_group(
        with_sizes, ["element", "tail"], ["size", "id"], top_k + 1, "place"
    ).select("element", "id")


def candidate_pairs(
    memberships: DataFrame, top_k: int, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return candidate pairs with exact `shared` and `similarity`, including each set's `top_k` matches."""
    deduped = memberships.toDF("id", "element").dropna().distinct()
    elements = checkpoint(
        lookup_join(
            deduped,
            deduped.groupBy("element").agg(F.expr("count(*) AS degree")),
            "element",
        )
    )
    sizes = elements.groupBy("id").agg(F.expr("count(*) AS size"))
    hubs = elements.filter(f"degree > {hub_degree}")
    postings = checkpoint(_listed(hubs, sizes, top_k))

    hub_pairs = salted_join(
        hubs, postings.toDF("element", "other_id"), "element", spread_by="id"
    )
    pairs = (
        elements.filter(f"degree <= {hub_degree}")
        .groupBy("element")
        .agg(F.expr("collect_list(id) AS ids"))
        .selectExpr("explode(ids) AS id", "ids")
        .selectExpr("id", "explode(ids) AS other_id")
        .union(hub_pairs.select("id", "other_id"))
        .filter("id != other_id")
        .groupBy("id", "other_id")
        .agg(F.expr("count(*) AS shared"))
    )
    # A pair may also share hubs whose posting lists had `other_id` pruned.
    dropped_postings = hubs.join(postings, postings.columns, "left_anti").selectExpr(
        "element", "id AS other_id"
    )
    uncounted = lookup_join(
        lookup_join(pairs, dropped_postings, "other_id", "inner"),
        hubs,
        ["id", "element"],
        "left_semi",
    )
    grouped_pairs = pairs.union(uncounted.selectExpr("id", "other_id", "1L")).groupBy(
        "id", "other_id"
    )
    with_sizes = lookup_join(
        grouped_pairs.agg(F.expr("sum(shared) AS shared")), sizes, "id"
    )
    return lookup_join(
        with_sizes, sizes.toDF("other_id", "other_size"), "other_id"
    ).selectExpr(
        "id",
        "other_id",
        "shared",
        "shared / (size + other_size - shared) AS similarity",
    )


def most_similar_sets(
    memberships: DataFrame, top_k: int, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Find each set's `top_k` most similar overlapping sets, given rows of (set id, element).

    Returns `id`, `rank`, `other_id`, `shared` and `similarity`. Ties go to the smaller id.
    """
    pairs = candidate_pairs(memberships, top_k, hub_degree)
    ranked = top_per_group(
        pairs, ["id"], [F.desc("similarity"), "other_id"], top_k, "rank"
    )
    return ranked.select("id", "rank", "other_id", "shared", "similarity")
