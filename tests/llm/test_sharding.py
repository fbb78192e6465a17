import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from chatmart.llm.sharding import assign_shards, shard_documents, write_shards
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support import make_df, collect_rows


def shard_sizes(assignments: list, weight_fn=lambda row: 1) -> list[int]:
    """Assert that shard and slot numbers are contiguous, then return the total weight of each shard."""
    rows_by_shard = defaultdict(list)
    for row in assignments:
        rows_by_shard[row.shard].append(row)
    assert sorted(rows_by_shard) == list(range(len(rows_by_shard)))
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return [sum(map(weight_fn, rows)) for rows in rows_by_shard.values()]


def test_colocates_duplicate_texts_and_balances_row_counts(spark):
    texts = [prose(n, 5) for n in range(301)] + [prose(n % 30, 5) for n in range(100)]
    docs_df = documents(spark, list(enumerate(texts)))
    assignments = shard_documents(docs_df, 4, "rows").collect()
    assert sorted(shard_sizes(assignments)) == [100, 100, 100, 101]
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == 301
    assert sorted(
        shard_documents(docs_df.repartition(3), 4, "rows").collect()
    ) == sorted(assignments)


def test_splits_skewed_group_to_keep_shard_bytes_balanced(spark):
    texts = [prose(n, 1 + n % 40) for n in range(400)] + [prose(-1, 20)] * 200
    assignments = shard_documents(
        documents(spark, list(enumerate(texts))), 8, "bytes"
    ).collect()
    sizes = shard_sizes(assignments, lambda row: row.size)
    max_doc_size = max(row.size for row in assignments)
    assert len(sizes) == 8 and all(
        abs(size - sum(sizes) / 8) <= max_doc_size for size in sizes
    )
    max_colocated_rows = Counter(
        row.shard for row in assignments if row.doc_id >= 400
    ).most_common(1)[0][1]
    assert max_colocated_rows * (len(texts[-1].encode()) + 1) > 0.9 * sum(sizes) / 8


def test_label_propagation_finds_communities_when_shards_are_at_capacity(spark):
    rng = random.Random(2)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(240)
        for _ in range(4)
    ]
    degenerate_edges = [(None, 1), (1, 1), (2, 999), edges[0]]
    nodes_df = spark.range(240).toDF("doc_id")
    edges_df = make_df(spark, "source int, target int", edges + degenerate_edges)
    assignments = assign_shards(
        nodes_df, edges_df, 3, F.lit(1), tolerance=0.03
    ).collect()
    assert shard_sizes(assignments) == [80] * 3
    shard_by_id = {row.doc_id: row.shard for row in assignments}
    assert sum(
        shard_by_id[source] != shard_by_id[target] for source, target in edges
    ) < 0.2 * len(edges)


def test_edge_case_rows_are_assigned_slots_and_written_in_slot_order(spark, tmp_path):
    rows = [*edge_case_rows(), *[(1, "again")] * 20]
    docs_df = documents(spark, rows)
    manifest_df = shard_documents(docs_df, 4, "rows")
    assert shard_sizes(manifest_df.collect()) == [9] * 4
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_rows
    )
    assert collect_rows(manifest_df, "doc_id", "size", "text_crc32") == expected

    write_shards(docs_df, manifest_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_rows(written_df, "doc_id", "text") == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert collect_rows(written_df, "doc_id", "shard", "slot") == collect_rows(
        manifest_df, "doc_id", "shard", "slot"
    )


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(documents(spark, []), 8).collect() == []
