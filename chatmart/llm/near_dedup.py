"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Each distinct text is indexed under every (coordinate, value) pair in its signature. Two texts are
candidates if they share at least T of their K posting lists. With each text's lists sorted by ascending
length, candidates must share one of the first K - T + 1 (the prefix), so the long lists are skipped (Li,
Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches", 2008).
Candidates are verified against their full shingle sets.

Candidate pairs are never materialized as rows. Texts are partitioned into blocks of bounded size and
joined within tiles (`signatures.Tile`), which emit only edges that merge two components. A posting list
that spans several blocks takes two passes. First, all its texts probe its main block, which connects a
large cluster of near-duplicates at linear cost. Then texts outside its largest component probe its other
blocks, so that no edge is missed. Only the second pass can be quadratic, in the number of texts that fall
just short of matching one large cluster.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.llm.documents import (
    Columns,
    annotate_texts,
    doc_id,
    text_digest,
    sanitized_text,
)
from chatmart.llm.sieve import build_sieve, bloom_semi_join
from chatmart.llm.signatures import ShingleSets, SimilarityRules, Tile
from chatmart.llm.words import Texts, bounds_from_counts, list_array
from chatmart.operators.graph import symmetrize_edges, connected_components
from chatmart.operators.joins import salted_join, lookup_join
from chatmart.scratch import stage, stage_result


def find_near_duplicates(
    docs: DataFrame, rules: SimilarityRules = SimilarityRules()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    Words are split on ASCII whitespace, with A to Z lowercased. `component_id` is the minimum id in the
    connected component, and `kept` flags the rows with that id. A null or blank text matches nothing.
    Rows are matched by text, so duplicate rows get identical results and null ids are allowed; a
    component with only null ids has a null `component_id`. Other columns are ignored.
    """
    return (
        lookup_join(
            docs.select(doc_id(), text_digest()),
            _cluster_distinct_texts(docs, rules),
            "digest",
        )
        .selectExpr(
            "doc_id",
            "n_shingles",
            "IF(n_shingles = 0, doc_id, component_id) AS component_id",
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, rules: SimilarityRules = SimilarityRules()
) -> DataFrame:
    """Keep exactly one row per component, with all its columns: the one with the lowest id, nulls last.

    All null or blank texts are retained. Documents without duplicates are not shuffled.
    """
    duplicates = _cluster_distinct_texts(docs, rules).filter("copies > 1 OR NOT leads")
    has_words = sanitized_text().rlike(r"[^ \t-\r]")
    is_candidate = (
        build_sieve(duplicates, F.xxhash64("digest")).passes(F.xxhash64(text_digest()))
        & has_words
    )
    rank = F.struct(F.col("doc_id").isNull(), doc_id()).alias("rank")
    deduplicated = (
        docs.filter(is_candidate)
        .select(text_digest(), rank, F.struct("*").alias("row"))
        .groupBy("digest")
        .agg(F.min_by("row", "rank").alias("row"))
        .join(duplicates, "digest", "left")
        .filter("leads IS NOT FALSE")
    )
    return docs.filter(~is_candidate).union(deduplicated.select("row.*"))


def _cluster_distinct_texts(docs: DataFrame, rules: SimilarityRules) -> DataFrame:
    """Return `digest`, `copies`, `n_shingles`, `component_id` and `leads` for each distinct text.

    `leads` flags the representative text of each component.
    """

    def build() -> DataFrame:
        texts = stage(_compute_signatures(docs, rules))
        members = _find_candidates(docs, texts, rules)
        clustered = stage(
            texts.select("node", "digest", "doc_id").join(
                _find_components(members, rules), "node"
            )
        )
        leaders = clustered.groupBy("component").agg(
            F.expr("min(struct(doc_id IS NULL, doc_id, digest)) AS leader")
        )
        return texts.join(
            lookup_join(clustered.select("node", "component"), leaders, "component"),
            "node",
            "left",
        ).selectExpr(
            "digest",
            "copies",
            "n_shingles",
            "coalesce(leader.doc_id, doc_id) AS component_id",
            "coalesce(leader.digest = digest, true) AS leads",
        )

    return stage_result(docs.sparkSession, build)


def _compute_signatures(docs: DataFrame, rules: SimilarityRules) -> DataFrame:
    """Return one `node` per distinct text, with its minimum id and MinHash signature."""

    def compute_minhash(texts: Texts) -> Columns:
        shingles = ShingleSets(texts, rules.shingle_words)
        bounds = bounds_from_counts((shingles.sizes > 0) * rules.coordinates)
        return {
            "n_shingles": shingles.sizes,
            "signature": list_array(
                shingles.signatures(rules.coordinates).ravel(), bounds
            ),
        }

    return (
        annotate_texts(
            docs.select(doc_id(), text_digest(), "text"),
            compute_minhash,
            "n_shingles long, signature array<long>",
        )
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.expr("min(doc_id) AS doc_id"), F.expr("count(*) AS copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_candidates(
    docs: DataFrame, texts: DataFrame, rules: SimilarityRules
) -> DataFrame:
    """Return `node`, `weight`, `prefix`, `block` and `text` for texts that share a prefix posting list.

    Texts whose lists have the same minimum node go to the same block, so a small cluster is never split.
    """
    postings = texts.selectExpr("node", "explode(signature) AS posting")
    posting_counts = stage(postings.groupBy("posting").count().filter("count > 1"))
    # A text's singleton posting lists are its shortest. They count toward the prefix but need no merging.
    prefixes = stage(
        postings.join(posting_counts, "posting")
        .groupBy("node")
        .agg(
            F.expr("sort_array(collect_list(struct(count, posting))).posting AS shared")
        )
        .filter(f"size(shared) >= {rules.min_collisions}")
        .selectExpr(
            "node",
            f"explode(slice(shared, 1, size(shared) - {rules.min_collisions - 1})) AS posting",
        )
    )
    anchors = prefixes.groupBy("posting").agg(
        F.expr("min(node) AS anchor"), F.expr("count(*) AS texts")
    )
    candidates = stage(
        lookup_join(prefixes, anchors.filter("texts > 1"), "posting", "inner")
        .groupBy("node")
        .agg(F.expr("min(anchor) AS anchor"), F.expr("collect_list(posting) AS prefix"))
        .join(
            texts.selectExpr(
                "node", "digest", f"n_shingles + {rules.coordinates} AS weight"
            ),
            "node",
        )
    )
    partitioned = _hash_partition_nodes(candidates, "anchor", rules).withColumn(
        "block", F.struct("anchor", "part")
    )
    candidate_texts = bloom_semi_join(
        docs.select(text_digest(), sanitized_text()), candidates, F.xxhash64("digest")
    )
    members = candidate_texts.dropDuplicates(["digest"]).join(partitioned, "digest")
    return stage(members.select("node", "weight", "prefix", "block", "text"))


def _hash_partition_nodes(
    nodes: DataFrame, group_col: str, rules: SimilarityRules
) -> DataFrame:
    """Hash-partition each group's nodes, deriving the partition count from the group's total weight."""
    partition_counts = nodes.groupBy(group_col).agg(
        F.expr(f"ceil(sum(weight) / {rules.block_shingles}) AS parts")
    )
    joined = lookup_join(nodes, partition_counts.filter("parts > 1"), group_col)
    return joined.withColumn(
        "part", F.expr("pmod(xxhash64(node), coalesce(parts, 1))")
    ).drop("parts")


def _find_components(members: DataFrame, rules: SimilarityRules) -> DataFrame:
    """Return the connected `component` of each `node` in `members`."""
    postings = members.selectExpr(
        "node", "weight", "block", "explode(prefix) AS posting"
    )
    # Use the minimum block as the main block, so the posting lists of a large cluster pick the same one.
    multi_block_lists = (
        postings.groupBy("posting")
        .agg(F.expr("min(block) AS main"), F.expr("count(DISTINCT block) AS blocks"))
        .filter("blocks > 1")
    )
    split_postings = stage(lookup_join(postings, multi_block_lists, "posting", "inner"))

    singletons = members.selectExpr("node", "block", "node AS component")
    self_join_tiles = members.selectExpr(
        "block",
        "-1L AS part",
        "true AS hosts",
        "true AS probes",
        "node AS component",
        "prefix",
        "text",
    )
    main_probes = split_postings.filter("block != main").selectExpr(
        "node", "weight", "main AS block", "node AS component"
    )
    merged = _merge(
        singletons,
        self_join_tiles.unionByName(
            _build_probe_tiles(main_probes, singletons, members, rules)
        ),
        rules,
    )

    unresolved = stage(
        split_postings.filter("blocks > 2").join(merged.drop("block"), "node")
    )
    outside_main = unresolved.filter("block != main")
    component_sizes = unresolved.groupBy("posting", "component").count()
    largest = component_sizes.groupBy("posting").agg(
        F.expr("max(struct(count, component)).component AS largest")
    )
    outside_largest = lookup_join(outside_main, largest, "posting").filter(
        "component != largest"
    )
    other_blocks = outside_main.selectExpr("posting", "block AS other").distinct()
    other_probes = (
        lookup_join(outside_largest, other_blocks, "posting", "inner")
        .filter("other != block")
        .selectExpr("node", "weight", "other AS block", "component")
    )
    if not unresolved.isEmpty():
        merged = _merge(
            merged, _build_probe_tiles(other_probes, merged, members, rules), rules
        )
    return merged.drop("block")


def _build_probe_tiles(
    probes: DataFrame, residents: DataFrame, members: DataFrame, rules: SimilarityRules
) -> DataFrame:
    """Build the tile rows for cross-block joins, replicating each target block per probe partition."""
    probe_side = stage(
        _hash_partition_nodes(probes.distinct(), "block", rules).drop("weight")
    )
    build_side = salted_join(
        residents,
        probe_side.select("block", "part").distinct(),
        "block",
        spread_by="node",
    )
    tile_nodes = stage(
        build_side.withColumn("hosts", F.lit(True)).unionByName(
            probe_side.withColumn("hosts", F.lit(False))
        )
    )
    texts = bloom_semi_join(
        members.select("node", "prefix", "text"), tile_nodes, F.xxhash64("node")
    )
    return (
        tile_nodes.join(texts, "node")
        .withColumn("probes", ~F.col("hosts"))
        .drop("node")
    )


def _merge(residents: DataFrame, tiles: DataFrame, rules: SimilarityRules) -> DataFrame:
    """Run the similarity join within each tile and return `residents` with linked components merged."""

    def join_tile(rows: pa.Table) -> pa.Table:
        return Tile(rows, rules).links()

    edges = stage(
        symmetrize_edges(
            tiles.groupBy("block", "part").applyInArrow(
                join_tile, "source long, target long"
            )
        )
    )
    if edges.isEmpty():
        return residents
    component_mapping = connected_components(edges).selectExpr(
        "node AS component", "component AS merged"
    )
    joined = lookup_join(residents, component_mapping, "component")
    return stage(
        joined.selectExpr("node", "block", "coalesce(merged, component) AS component")
    )
