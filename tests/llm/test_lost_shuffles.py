"""Check that operators that number or distribute rows are deterministic when their stages are recomputed."""

from functools import partial

from chatmart.llm import queries
from chatmart.session import run_concurrently
from tests.support import losing_shuffle_output

QUERIES = (
    queries.near_duplicates,
    queries.deduplicated_passages,
    queries.balanced_shards,
    queries.formatted_chats,
)


def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir):
    def run_query(query):
        return sorted(query(spark, sample_dir("sf0.001")).collect())

    jobs = [partial(run_query, query) for query in QUERIES]
    baseline = run_concurrently(spark, *jobs)
    with losing_shuffle_output(spark):
        assert run_concurrently(spark, *jobs) == baseline
