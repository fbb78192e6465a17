"""Balanced sharding that co-locates linked documents using label propagation.

Linked documents are initially hash-partitioned. Each pass uses a join to find the most common shard
among each document's neighbours, then moves the documents with the highest gain, subject to quotas
(after Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs", 2013).
Unlinked documents then fill the remaining capacity. A group too large for one shard overflows into others.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatmart.llm.documents import doc_id, text_digest, sanitized_text
from chatmart.llm.running import with_exclusive_running_totals
from chatmart.operators.graph import symmetrize_edges
from chatmart.operators.joins import lookup_join
from chatmart.scratch import stage, stage_result

# Number of chunks for running totals over a shard's rows, or over the rows moving between two shards.
_CHUNKS = 4096

# Number of passes without progress after which label propagation is considered converged.
_MAX_STALLED_PASSES = 3


def shard_documents(docs: DataFrame, shards: int, balance: str = "bytes") -> DataFrame:
    """Build a shard manifest that co-locates identical texts.

    Returns `doc_id`, `digest`, `size`, `text_crc32`, `shard` and `slot`. `size` is the text's UTF-8 byte
    length plus one, and `balance` selects whether shards are balanced by `bytes` or `rows`. A null text
    counts as empty. Every row gets its own slot, including duplicates and rows with a null id. Other
    columns are ignored.
    """
    weight = {"bytes": F.col("size"), "rows": F.lit(1)}[balance]

    def build() -> DataFrame:
        size = F.octet_length(sanitized_text()).cast("long") + 1
        checksum = F.crc32(sanitized_text().cast("binary"))
        manifest = stage(
            docs.select(
                doc_id(),
                text_digest(),
                size.alias("size"),
                checksum.alias("text_crc32"),
            )
        )
        return assign_shards(
            manifest, build_star_edges(manifest, "digest"), shards, weight
        )

    return stage_result(docs.sparkSession, build)


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write `slot`, `doc_id` and `text` to a new Parquet directory, partitioned by shard and sorted by slot."""
    join_key = F.struct("doc_id", "digest").alias("name")
    texts = (
        docs.select(doc_id(), text_digest(), sanitized_text())
        .select(join_key, "text")
        .dropDuplicates(["name"])
    )
    sharded = (
        manifest.select(join_key, "shard", "slot", "doc_id")
        .join(texts, "name")
        .drop("name")
    )
    sharded.sort("shard", "slot").write.partitionBy("shard").parquet(path)


def build_star_edges(df: DataFrame, column: str) -> DataFrame:
    """Link each document to the minimum `doc_id` with the same `column` value, avoiding all-pairs edges."""
    roots = df.groupBy(column).agg(
        F.expr("min(doc_id) AS target"), F.expr("count(*) AS members")
    )
    edges = lookup_join(
        df.selectExpr("doc_id AS source", column),
        roots.filter("members > 1"),
        column,
        "inner",
    )
    return edges.select("source", "target")


def assign_shards(
    df: DataFrame,
    links: DataFrame,
    shards: int,
    weight: Column,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add `shard` and `slot`, contiguous from 0, so that few `links` (`source`, `target`) cross shards.

    `weight` must be positive. Each shard's total differs from an equal share by at most the maximum row
    weight; with weight 1, row counts differ by at most one. Slots are in hash order, so each shard is
    pseudo-randomly ordered. Duplicate links, null links, self-loops and links to unknown ids have no
    effect. Rows with the same id move together unless their shard overflows. Existing `shard` or `slot`
    columns are overwritten. All columns go through a shuffle, so drop texts first. Propagation stops when
    no move has a positive gain, or when three passes together reduce the edge cut by at most the fraction
    `tolerance` of all links.
    """
    packed = stage(
        df.select(
            F.struct("*").alias("row"),
            doc_id().alias("node"),
            weight.cast("long").alias("weight"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    total_weight = packed.agg(F.sum("weight")).first()[0] or 0
    capacities = total_weight // shards + (np.arange(shards) < total_weight % shards)

    directed_edges = links.selectExpr(
        "CAST(source AS LONG)", "CAST(target AS LONG)"
    ).filter("source != target")
    edges = stage(symmetrize_edges(directed_edges).distinct())
    nodes = stage(
        packed.groupBy("node")
        .agg(F.expr("sum(weight) AS weight"), F.expr("count(*) AS copies"))
        .join(
            edges.groupBy(F.expr("source AS node")).agg(F.expr("count(*) AS degree")),
            "node",
            "left",
        )
        .filter("node IS NOT NULL AND (degree > 0 OR copies > 1)")
        .withColumn("shard", F.expr(f"pmod(hash(node), {shards})"))
    )
    placement = _optimize_placement(
        nodes, edges, int(capacities[0]), tolerance * edges.count()
    )

    # Rows with a duplicate or null id are distributed by their serial number instead.
    chunked = stage(
        lookup_join(packed, placement.select("node", "copies", "shard"), "node")
        .withColumn(
            "lot", F.expr("xxhash64(IF(copies > 1 OR node IS NULL, ~serial, node))")
        )
        .selectExpr(
            "row",
            "weight",
            "lot",
            f"lot % {_CHUNKS // 2} AS chunk",
            f"coalesce(shard, {shards}) AS shard",
        )
    )
    assigned = with_exclusive_running_totals(
        stage(_rebalance_shards(chunked, capacities)),
        {"slot": F.lit(1)},
        ["shard"],
        ["chunk"],
        ["lot"],
    )
    input_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return assigned.select(*input_cols, "shard", "slot")


def _optimize_placement(
    nodes: DataFrame, edges: DataFrame, capacity: int, min_improvement: float
) -> DataFrame:
    """Move nodes until no move has a gain or the edge cut converges, and return the best placement seen."""
    best = nodes
    best_cuts = [np.inf] * _MAX_STALLED_PASSES
    for iteration in count():
        node_gains = stage(_compute_move_gains(nodes, edges))
        cut, max_gain = node_gains.selectExpr(
            "coalesce(sum(cut), 0)", "coalesce(max(gain), 0)"
        ).first()
        if cut < best_cuts[-1]:
            best = node_gains
        best_cuts.append(min(cut, best_cuts[-1]))
        if (
            max_gain == 0
            or best_cuts[-1 - _MAX_STALLED_PASSES] - best_cuts[-1] <= min_improvement
        ):
            return best
        moved = node_gains.join(
            _select_moves(node_gains, capacity, iteration), "node", "left"
        )
        nodes = stage(
            moved.withColumn("shard", F.coalesce("destination", "shard")).select(
                *nodes.columns
            )
        )


def _compute_move_gains(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's `cut` edge count, preferred shard (`choice`) and cut reduction if moved there (`gain`).

    `deference` is the fraction of its neighbours with a higher degree, or the same degree and a lower id.
    """
    endpoints = nodes.selectExpr(
        "node", "shard", "struct(degree, ~node AS precedence) AS standing"
    )
    votes = (
        lookup_join(
            edges, endpoints.toDF("target", "choice", "theirs"), "target", "inner"
        )
        .transform(
            lambda df: lookup_join(
                df, endpoints.toDF("source", "shard", "own"), "source", "inner"
            )
        )
        .groupBy(F.expr("source AS node"), "shard", "choice")
        .agg(F.expr("count(*) AS votes"), F.expr("count_if(theirs > own) AS seniors"))
    )
    internal_degree = "sum(IF(choice = shard, votes, 0))"
    gains = votes.groupBy("node").agg(
        F.expr(f"sum(votes) - {internal_degree} AS cut"),
        F.expr(f"max(votes) - {internal_degree} AS gain"),
        F.expr("max(struct(votes, hash(node, choice), choice)).choice AS choice"),
        F.expr("sum(seniors) / sum(votes) AS deference"),
    )
    return nodes.join(gains, "node", "left")


def _select_moves(node_gains: DataFrame, capacity: int, iteration: int) -> DataFrame:
    """Return the `destination` of each node that moves in this pass, prioritizing the highest gains.

    Neighbours that moved simultaneously could just swap shards, so nodes are sampled with probability
    `deference` in even passes and `1 - deference` in odd ones. The quota between two shards is the
    weight they can exchange, plus a share of the destination's free capacity.
    """
    probability = "1 - deference" if iteration % 2 else "deference"
    candidates = node_gains.filter(
        f"gain > 0 AND pmod(xxhash64(node, {iteration}), 1024) < 1024 * ({probability})"
    )
    free_capacity = node_gains.groupBy(F.expr("shard AS choice")).agg(
        F.expr(f"greatest({capacity} - sum(weight), 0) AS room")
    )
    pair_window = "(PARTITION BY least(shard, choice), greatest(shard, choice))"
    reserved = (
        "sum(unmet) OVER (PARTITION BY choice ORDER BY gain DESC, unmet, shard) - unmet"
    )
    quotas = (
        candidates.groupBy("shard", "choice")
        .agg(F.expr("sum(weight) AS flow"), F.expr("max(gain) AS gain"))
        .withColumn(
            "unmet",
            F.expr(
                f"flow - IF(count(*) OVER {pair_window} = 2, min(flow) OVER {pair_window}, 0)"
            ),
        )
        .join(free_capacity, "choice")
        .selectExpr(
            "shard",
            "choice",
            f"flow - unmet + greatest(room - ({reserved}), 0) AS quota",
        )
    )
    ranked = candidates.selectExpr(
        "*", "-gain AS rank", f"pmod(xxhash64(node), {_CHUNKS}) AS chunk"
    )
    with_totals = with_exclusive_running_totals(
        ranked,
        {"ahead": F.col("weight")},
        ["shard", "choice"],
        ["rank", "chunk"],
        ["node"],
    )
    within_quota = lookup_join(
        with_totals, quotas, ["shard", "choice"], "inner"
    ).filter("ahead + weight <= quota")
    return within_quota.selectExpr("node", "choice AS destination")


def _rebalance_shards(df: DataFrame, capacities: np.ndarray) -> DataFrame:
    """Reassign each shard's overflow to shards with free capacity.

    Unassigned rows are in an extra last shard with zero capacity. A row's destination is found by looking
    up its midpoint offset within the cumulative overflow in the prefix sums of free capacity.
    """
    capacities = np.append(capacities, 0)
    loads = np.zeros_like(capacities)
    for shard, load in df.groupBy("shard").agg(F.sum("weight")).collect():
        loads[shard] = load
    overflow = np.maximum(loads - capacities, 0)
    overflow_starts = np.cumsum(overflow) - overflow
    free_ends = np.cumsum(np.maximum(capacities - loads, 0))

    def reassign_overflow(shards: pa.Array, midpoints: pa.Array) -> pa.Array:
        current_shards = shards.to_numpy()
        overflow_offsets = midpoints.to_numpy() - capacities[current_shards]
        target_shards = np.searchsorted(
            free_ends, overflow_starts[current_shards] + overflow_offsets, side="right"
        )
        return pa.array(
            np.where(overflow_offsets < 0, current_shards, target_shards), pa.int32()
        )

    with_totals = with_exclusive_running_totals(
        df, {"below": F.col("weight")}, ["shard"], ["chunk"], ["lot"]
    )
    return with_totals.withColumn(
        "shard",
        F.arrow_udf(reassign_overflow, "int")("shard", F.expr("below + weight div 2")),
    )
