"""Fixity audit of replicated WARC archives using Merkle trees.

A leaf is the SHA-256 of a record's location and stored bytes. An internal node covers an offset range
and hashes its children in order, up to one root per archive. Each site can build its replica's trees
locally, so only the trees need to be transferred. The audit compares the roots and descends only into
subtrees that differ.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart import files
from chatmart.llm.warc import unpack_record, with_stored_bytes
from chatmart.scratch import create_scratch_dir, stage, stage_result
from chatmart.session import run_concurrently

FANOUT = 16

NODE_SCHEMA = "archive string, node long, start long, stop long, digest binary"


def audit_replicas(
    index: DataFrame, primary_dir: str, replica_dir: str, fanout: int = FANOUT
) -> DataFrame:
    """Find the records of a staged index (`warc.INDEX_SCHEMA`) whose bytes differ between two directories.

    Returns `archive`, `offset`, `length`, `page_id` and `url`, plus `primary_state` and `replica_state`,
    which indicate the side to repair from: `missing`, `truncated`, `corrupt` (checksum failure),
    `extended` (trailing bytes after the end of the archive) or `readable`. All records of an absent file
    are `missing`. Identical replicas, an empty index, and identical corruption on both sides produce no
    rows. Duplicate index rows count once, and other columns are ignored.
    """
    spark = index.sparkSession

    def build_report() -> DataFrame:
        trees = run_concurrently(
            spark,
            lambda: build_merkle_trees(
                index, primary_dir, create_scratch_dir(spark, "trees"), fanout
            ),
            lambda: build_merkle_trees(
                index, replica_dir, create_scratch_dir(spark, "trees"), fanout
            ),
        )
        leaves = find_differing_leaves(*trees, fanout).withColumnRenamed(
            "node", "ordinal"
        )
        entries = index.select(
            "archive", "ordinal", "offset", "length", "is_last", "page_id", "url"
        )
        records = entries.join(leaves, ["archive", "ordinal"], "left_semi").distinct()
        for side, folder in (("primary", primary_dir), ("replica", replica_dir)):
            records = _with_record_state(stage(records), folder, f"{side}_state")
        return records.drop("ordinal", "is_last")

    return stage_result(spark, build_report)


def build_merkle_trees(
    index: DataFrame, folder: str, output_dir: str, fanout: int = FANOUT
) -> DataFrame:
    """Build a replica's Merkle trees and write the nodes (`NODE_SCHEMA`) to a new `output_dir`.

    The output is partitioned by `level`, with the leaves at level 0. All trees are extended to the height
    of the tallest, so the top level holds the roots.
    """
    if fanout < 2:
        raise ValueError("a node needs room for two children at least")
    spark = index.sparkSession

    def write_level(nodes: DataFrame, level: int) -> DataFrame:
        nodes.write.parquet(path := files.join(output_dir, f"level={level}"))
        return spark.read.schema(NODE_SCHEMA).parquet(path)

    def compute_checksum(record_bytes: bytes, size: int) -> dict:
        return {"content": hashlib.sha256(record_bytes).hexdigest(), "size": size}

    byte_ranges = index.select("archive", "ordinal", "offset", "length", "is_last")
    leaves = with_stored_bytes(
        byte_ranges, folder, compute_checksum, "content string, size long"
    ).selectExpr(
        "archive",
        "ordinal AS node",
        "offset AS start",
        "offset + length AS stop",
        "unhex(sha2(concat_ws(' ', 'leaf', offset, size, content), 256)) AS digest",
    )
    nodes, level = write_level(leaves, 0), 0
    last_node = index.agg(F.max("ordinal")).first()[0] or 0
    while last_node:
        child_digests = (
            "sort_array(collect_set(struct(node, hex(digest) AS digest))).digest"
        )
        parents = nodes.groupBy("archive", F.expr(f"node div {fanout} AS parent")).agg(
            F.expr("min(start) AS start"),
            F.expr("max(stop) AS stop"),
            F.expr(
                f"unhex(sha2(concat_ws(' ', 'range', min(start), max(stop), {child_digests}), 256)) AS digest"
            ),
        )
        level, last_node = level + 1, last_node // fanout
        nodes = write_level(parents.withColumnRenamed("parent", "node"), level)
    return spark.read.schema(f"{NODE_SCHEMA}, level int").parquet(output_dir)


def find_differing_leaves(
    primary_trees: DataFrame, replica_trees: DataFrame, fanout: int = FANOUT
) -> DataFrame:
    """Return `archive` and `node` for leaves that differ between two replicas' trees over the same index."""
    root_level = primary_trees.agg(F.max("level")).first()[0] or 0
    differing_nodes = None
    for level in range(root_level, -1, -1):
        sides = [
            trees.filter(F.col("level") == level)
            for trees in (primary_trees, replica_trees)
        ]
        if differing_nodes is not None:
            parents = differing_nodes.withColumnRenamed("node", "parent")
            parent = F.expr(f"node div {fanout}")
            sides = [
                side.withColumn("parent", parent).join(
                    parents, parents.columns, "left_semi"
                )
                for side in sides
            ]
        unmatched = sides[0].join(sides[1], ["archive", "node", "digest"], "left_anti")
        differing_nodes = stage(unmatched.select("archive", "node"))
        if differing_nodes.isEmpty():
            break
    return differing_nodes


def _with_record_state(records: DataFrame, folder: str, output_col: str) -> DataFrame:
    def check_record(record_bytes: bytes, size: int) -> dict:
        return {"readable": unpack_record(record_bytes) is not None, "size": size}

    state = F.expr(
        """CASE WHEN size = 0 THEN 'missing' WHEN size < length THEN 'truncated' WHEN NOT readable THEN 'corrupt'
                WHEN size > length THEN 'extended' ELSE 'readable' END"""
    )
    checked_records = with_stored_bytes(
        records, folder, check_record, "readable boolean, size long"
    )
    return checked_records.withColumn(output_col, state).drop("readable", "size")
