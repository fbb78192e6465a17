"""Sketches and summary aggregates for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.functions.epochs import month_key, with_valid_time
from chatmart.functions.text import word_counts
from chatmart.operators.enrich import with_author_kind
from chatmart.operators.messages import filter_authored
from chatmart.schemas import TableSpec
from chatmart.scratch import checkpoint

AUTHOR_SKETCHES = TableSpec(
    "author_sketches",
    {"channel_id": "string", "month": "int", "messages": "bigint", "authors": "binary"},
    key=("channel_id", "month"),
)

# 2**14 registers give a standard error of 0.8%; the sketch of a small channel stays sparse.
_SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def author_sketches(messages: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of authors per channel and month."""
    return (
        filter_authored(with_valid_time(messages))
        .groupBy("channel_id", month_key().alias("month"))
        .agg(
            F.expr("count(*) AS messages"),
            F.hll_sketch_agg("member_id", _SKETCH_PRECISION).alias("authors"),
        )
    )


def active_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors by month, by year and overall, per channel and for the workspace."""
    periods_expr = """array(
        format_string('%04d-%02d', month DIV 100, month % 100), CAST(month DIV 100 AS STRING), 'All')"""
    return (
        sketches.selectExpr("*", f"explode({periods_expr}) AS period")
        .selectExpr(
            "stack(2, 'channel', channel_id, 'workspace', 'All') AS (scope, channel_id)",
            "period",
            "messages",
            "authors",
        )
        .groupBy("scope", "channel_id", "period")
        .agg(
            F.expr("sum(messages) AS messages"),
            F.expr("hll_sketch_estimate(hll_union_agg(authors)) AS authors_estimate"),
        )
    )


def message_length_quantiles(messages: DataFrame, members: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of text length (code points) by month and author kind."""
    lengths = with_valid_time(messages).select(
        "member_id",
        month_key().alias("month_key"),
        F.expr("coalesce(length(text), 0) AS length"),
    )
    quantiles_expr = (
        f"percentile_approx(length, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        with_author_kind(lengths, members)
        .groupBy("month_key", "author_kind")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr(f"{quantiles_expr}[0] AS p50"),
            F.expr(f"{quantiles_expr}[1] AS p90"),
            F.expr(f"{quantiles_expr}[2] AS p99"),
            F.expr("max(length) AS max_length"),
        )
    )


def frequent_words(messages: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the words that exceed `min_share` of each year's total word count.

    The counts are exact. Tasks pre-aggregate map-side and the shuffle is distributed by word,
    whereas sketches would require a single task to merge each year.
    """
    texts = with_valid_time(messages).selectExpr("year(day) AS year", "text")
    counts = checkpoint(
        word_counts(texts, "year").withColumnRenamed("uses", "count_estimate")
    )
    yearly_totals = counts.groupBy("year").agg(
        F.expr("sum(count_estimate) AS total_words")
    )
    with_totals = counts.join(F.broadcast(yearly_totals), "year")
    return with_totals.filter(f"count_estimate > {min_share} * total_words")
