"""Audits of the raw API responses in the landing zone."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.operators.flatten import list_length
from chatmart.operators.joins import lookup_join
from chatmart.operators.responses import known_ids, filter_by_export, filter_successful
from chatmart.schemas import HISTORY, STAR_LIST, Endpoint

_REQUEST_COLUMNS = ["export_id", "request_id", "resume_from"]


def summarize_responses(pages_by_endpoint: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize responses by endpoint, export and outcome."""
    outcomes = (
        pages.selectExpr(
            f"'{endpoint}' AS endpoint",
            "export_id",
            "IF(ok, 'ok', coalesce(error, 'unknown_error')) AS outcome",
            "fetch_seq",
            "fetched_at",
        )
        for endpoint, pages in pages_by_endpoint.items()
    )
    return (
        reduce(DataFrame.union, outcomes)
        .groupBy("endpoint", "export_id", "outcome")
        .agg(
            F.expr("count(DISTINCT fetch_seq) AS responses"),
            F.expr("count(*) AS landed_rows"),
            F.expr("min(fetched_at) AS first_fetched_at"),
            F.expr("max(fetched_at) AS last_fetched_at"),
        )
    )


def find_out_of_scope_ids(
    pages: DataFrame, endpoint: Endpoint, dimension: DataFrame
) -> DataFrame:
    """Count the pages and items that a load would skip for each ID missing from the dimension."""
    join_key = endpoint.subject
    page_sizes = filter_successful(pages).select(
        "fetch_seq", join_key, list_length(endpoint.payload).alias("size")
    )
    return (
        lookup_join(page_sizes, known_ids(dimension, join_key), join_key, "left_anti")
        .distinct()
        .groupBy(
            F.expr(f"'{endpoint.name}' AS endpoint"),
            F.expr(f"{join_key} AS request_id"),
        )
        .agg(F.expr("count(*) AS pages"), F.expr("sum(size) AS item_count"))
    )


def find_unfetched_ids(
    pages: DataFrame, endpoint: Endpoint, dimension: DataFrame
) -> DataFrame:
    """Find known IDs with no successful page in the latest export, with their last error if any.

    A request that never landed leaves no failed page, so it does not stop the checkpoint advancing.
    """
    join_key = endpoint.subject
    latest_export_id = pages.agg(F.max("export_id")).first()[0]
    attempts = (
        filter_by_export(pages, latest_export_id)
        .groupBy(join_key)
        .agg(
            F.expr("bool_or(ok IS TRUE) AS answered"),
            F.expr("max_by(error, fetch_seq) AS last_error"),
        )
    )
    return (
        known_ids(dimension, join_key)
        .join(attempts, join_key, "left")
        .filter("answered IS NOT TRUE")
        .selectExpr(
            f"'{endpoint.name}' AS endpoint",
            f"{join_key} AS request_id",
            "IF(answered IS NULL, 'never_landed', 'failed') AS status",
            "last_error",
        )
    )


def _find_pagination_gaps(
    pages: DataFrame,
    endpoint: Endpoint,
    has_next_page: str,
    next_cursor: str,
    current_cursor: str,
) -> DataFrame:
    """Find successful pages that have a next page, where no other successful page starts at `next_cursor`."""
    successful_pages = filter_successful(pages)
    request_exprs = ("export_id", f"{endpoint.subject} AS request_id")
    expected = successful_pages.filter(has_next_page).selectExpr(
        "fetch_seq", *request_exprs, f"{next_cursor} AS resume_from"
    )
    landed = (
        successful_pages.selectExpr(
            "fetch_seq", *request_exprs, f"{current_cursor} AS resume_from"
        )
        .groupBy(*_REQUEST_COLUMNS)
        .agg(
            F.expr("min(fetch_seq) AS first_match"),
            F.expr("max(fetch_seq) AS last_match"),
        )
    )
    return (
        lookup_join(expected.distinct(), landed, _REQUEST_COLUMNS)
        .filter(
            "first_match IS NULL OR (first_match = fetch_seq AND last_match = fetch_seq)"
        )
        .selectExpr(f"'{endpoint.name}' AS endpoint", "fetch_seq", *_REQUEST_COLUMNS)
    )


def find_history_gaps(pages: DataFrame) -> DataFrame:
    """Find history pages whose next page never landed, with the timestamp to resume from."""
    return _find_pagination_gaps(
        pages, HISTORY, "has_more", "try_element_at(messages.ts, -1)", "latest"
    )


def find_star_gaps(pages: DataFrame) -> DataFrame:
    """Find star pages whose next page never landed, with the page number to resume from."""
    next_page = "CAST(page_no + 1L AS STRING)"
    current_page = "CAST(page_no AS STRING)"
    return _find_pagination_gaps(
        pages, STAR_LIST, "page_no < paging.pages", next_page, current_page
    )
