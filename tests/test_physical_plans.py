"""Check physical plans for the Spark optimisations that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from chatmart import schemas
from chatmart.audits import drift
from chatmart.operators import sessions
from chatmart.operators.flatten import flatten_messages
from chatmart.operators.joins import lookup_join
from chatmart.operators.ranking import top_per_group
from chatmart.reports import queries as reports
from chatmart.sources.dataset import Dataset
from chatmart.warehouse.queries import history_window, search_messages
from chatmart.warehouse.store import Warehouse
from tests.support import (
    multiset,
    make_df,
    item,
    make_page,
    physical_plan,
    collect_rows,
)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(split_session, how):
    split_session.conf.set("spark.sql.shuffle.partitions", "32")
    split_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    split_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = split_session.range(0, 90_000, 1, 8).selectExpr(
        "IF(id < 30000, 0, id) AS k", "md5(STRING(id)) AS payload"
    )
    lookup_df = (
        split_session.range(0, 90_000, 1, 8).groupBy(F.expr("id DIV 2 AS k")).count()
    )

    joined = lookup_join(skewed_df, lookup_df, "k", how)
    result = joined.groupBy("k").agg(*map(F.max, joined.columns))
    result.collect()
    assert "skew=true" in physical_plan(result)


def test_top_per_group_limits_rows_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("id % 3 AS k", "id")
    plan = physical_plan(top_per_group(df, ["k"], ["id"], 5, "place"))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        reports.channel_daily_activity,
        reports.channel_reply_times,
        reports.member_scorecard,
    ],
)
def test_reports_prune_unused_text_column(spark, sample_dir, query):
    assert "text#" not in physical_plan(query(spark, sample_dir("sf0.001")))


def test_unused_nested_fields_are_pruned(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    pages = Dataset(session, sample_dir("sf0.001")).pages(schemas.HISTORY)
    plan = physical_plan(flatten_messages(pages, content=()))
    assert "messages:array<struct<type:string,ts:string,user:string>>" in plan


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (history_window, "GreaterThanOrEqual(epoch_ts,1451606400)"),
        (search_messages, "GreaterThanOrEqual(channel_id,"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, query, pushed):
    assert pushed in physical_plan(query(spark, sample_dir("sf0.001")))


def test_history_window_prunes_warehouse_month_partitions(spark, sample_dir, tmp_path):
    unpartitioned_dir = sample_dir("sf0.001")
    Warehouse(spark, str(tmp_path)).import_tables(
        Dataset(spark, unpartitioned_dir), [schemas.MESSAGES]
    )
    result = history_window(spark, str(tmp_path))

    partition_filter_pattern = (
        r"PartitionFilters: \[month_key#\d+ IN \(201601,201602,201603,201604\)"
    )
    assert re.search(partition_filter_pattern, physical_plan(result))
    assert collect_rows(result) == collect_rows(
        history_window(spark, unpartitioned_dir)
    )


def capture_plans(monkeypatch, module, func_name: str) -> list[str]:
    """Patch a module's stage or checkpoint function to record the physical plan of each input."""
    plans = []
    original_func = getattr(module, func_name)
    monkeypatch.setattr(
        module,
        func_name,
        lambda df: plans.append(physical_plan(df)) or original_func(df),
    )
    return plans


def test_daily_activity_aggregates_before_dimension_joins(split_session, sample_dir):
    plan = physical_plan(
        reports.channel_daily_activity(split_session, sample_dir("sf0.001"))
    )
    top_down_patterns = [
        r"Join \[\S+ member_id",
        r"keys=\[channel_id\S+ member_id\S+ day",
        r"Join \[message_id",
    ]
    assert re.search(".*".join(top_down_patterns), plan, re.DOTALL)
    assert len(re.findall(r"FileScan parquet \S*epoch_ts", plan)) == 1


def test_conversation_sessions_scan_messages_once_without_text_column(
    spark, sample_dir, monkeypatch
):
    plans = capture_plans(monkeypatch, sessions, "checkpoint")
    plans.append(
        physical_plan(reports.conversation_sessions(spark, sample_dir("sf0.001")))
    )
    assert "".join(plans).count("FileScan") == 1 and "text#" not in "".join(plans)


def test_reply_times_partition_by_minute_and_channel(spark, sample_dir):
    plan = physical_plan(reports.channel_reply_times(spark, sample_dir("sf0.001")))
    assert re.search(r"hashpartitioning\(minute\S+ channel_id", plan)


def test_vanished_messages_reads_only_months_covered_by_pages(
    split_session, monkeypatch
):
    plans = capture_plans(monkeypatch, drift, "stage")
    scanned_months = []
    pages = [
        make_page(1, channel_id="C1", messages=[item("1455000000"), item("1452000000")])
    ]

    def read_months(months):
        scanned_months.extend(months)
        return make_df(split_session, schemas.MESSAGES, [(1, "C1", "U1", "1454900000")])

    result = drift.vanished_messages(
        make_df(split_session, schemas.HISTORY.pages, pages), read_months
    )
    assert collect_rows(result, "message_id") == multiset((1,))
    assert sorted(scanned_months) == [201601, 201602]
    assert re.search(r"Join \[\S+ channel_id\S+ month_key", plans[0])
