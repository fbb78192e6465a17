"""Tests that query results stay correct when shuffle output is repeatedly lost, as on executor failure."""

from collections import Counter
from functools import partial

from chatmart.catalog import load_equivalent_sql
from chatmart.network.queries import channel_overlap
from chatmart.plans.queries import assign_message_ids, load_messages_incremental
from chatmart.reports.queries import channel_reply_times, group_channel_gaps
from chatmart.session import run_concurrently
from tests.support import connect_duckdb, losing_shuffle_output, collect_rows

QUERIES = (
    load_messages_incremental,
    assign_message_ids,
    channel_reply_times,
    group_channel_gaps,
    channel_overlap,
)


def test_recomputed_stages_produce_the_same_rows(spark, sample_dir):
    folder = sample_dir("sf0.001")

    def run_query(query) -> Counter:
        return collect_rows(query(spark, folder))

    with losing_shuffle_output(spark):
        results = run_concurrently(
            spark, *(partial(run_query, query) for query in QUERIES)
        )

    for query, rows in zip(QUERIES, results):
        assert rows == Counter(
            connect_duckdb(folder).sql(load_equivalent_sql(query)).fetchall()
        )
