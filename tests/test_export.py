"""Tests for JDBC export, using an embedded database private to this process."""

import pytest
from chatmart.plans.history import reprocess
from chatmart.sources import jdbc
from chatmart.sources.jdbc import Database
from tests.support import multiset, make_df, collect_rows


@pytest.fixture
def database(spark) -> Database:
    return Database.from_settings(spark)


def test_export_deduplicates_rows_inserted_by_task_retry(spark, database, monkeypatch):
    original_write_table = jdbc.write_table
    retry_row_counts = [1]

    def write_with_simulated_retry(df, target, mode, *args, **options):
        original_write_table(df, target, mode, *args, **options)
        if retry_row_counts:
            original_write_table(
                df.limit(retry_row_counts.pop()), target, "append", *args, **options
            )

    monkeypatch.setattr(jdbc, "write_table", write_with_simulated_retry)
    assert database.deliver(make_df(spark, "n int", [(1,), (2,)]), "numbers") == 2
    assert collect_rows(database.read("numbers")) == multiset((1,), (2,))
