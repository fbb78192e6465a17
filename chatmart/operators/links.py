"""Pre-partitioned graph edges, so that each iteration shuffles node values but never the edges."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.operators.joins import lookup_join
from chatmart.operators.numbering import number_rows
from chatmart.scratch import stage

_EDGES_PER_PARTITION = 20_000
_EDGES_PER_TASK = 2_000_000


class PartitionedEdges:
    """Edges with numeric node ids, partitioned by source and cached when used as a context manager.

    Every node must have an outgoing edge, even if only a self-loop. Ids are assigned in name order.
    A high-degree node's edges are salted into several parts, so that no task holds them all.
    """

    def __init__(self, edges: DataFrame, links_per_part: int = _EDGES_PER_PARTITION):
        degrees = edges.groupBy(F.expr("source AS name")).agg(
            F.expr("count(*) AS degree")
        )
        nodes = number_rows(degrees, ["name"], "node").withColumn(
            "parts", F.expr(f"ceil(degree / {links_per_part})")
        )
        self.node_count, edge_count, hub_count = nodes.selectExpr(
            "count(*)", "coalesce(sum(degree), 0)", "count_if(parts > 1)"
        ).first()
        self.nodes = nodes.select("node", "name")
        self._hubs = nodes.filter("parts > 1" if hub_count else "false").selectExpr(
            "node AS source", "parts"
        )

        attr_cols = [
            column for column in edges.columns if column not in ("source", "target")
        ]
        edges = lookup_join(
            edges,
            nodes.selectExpr("name AS source", "node AS _from", "parts"),
            "source",
            "inner",
        )
        edges = lookup_join(
            edges, nodes.selectExpr("name AS target", "node AS _to"), "target", "inner"
        )
        indexed = edges.selectExpr(
            "_from AS source",
            "pmod(xxhash64(_to), parts) AS part",
            "_to AS target",
            *attr_cols,
        )
        parallelism = min(
            edges.sparkSession.sparkContext.defaultParallelism,
            ceil(edge_count / links_per_part),
        )
        # Use at least two partitions: Spark would reshuffle a single partition for every join.
        num_partitions = max(2, parallelism, ceil(edge_count / _EDGES_PER_TASK))
        self.edges = (
            stage(indexed)
            .repartition(num_partitions, "source", "part")
            .sortWithinPartitions("source", "part")
        )

    def __enter__(self) -> PartitionedEdges:
        # The planner only uses a cache's partitioning once it is materialized.
        self.edges.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self.edges.unpersist()

    def send(self, edges: DataFrame, values: DataFrame) -> DataFrame:
        """Join any subset of this graph's `edges` to their source `values`, given as one row per `node`."""
        replicated_values = (
            values.withColumnRenamed("node", "source")
            .join(F.broadcast(self._hubs), "source", "left")
            .withColumn("part", F.expr("explode(sequence(0, coalesce(parts, 1) - 1))"))
            .drop("parts")
        )
        return edges.join(replicated_values.hint("merge"), ["source", "part"]).drop(
            "part"
        )

    def with_name(self, df: DataFrame, id_col: str, name_col: str) -> DataFrame:
        """Look up the name of each node id in `id_col` and add it as `name_col`."""
        return lookup_join(df, self.nodes.toDF(id_col, name_col), id_col, "inner")
