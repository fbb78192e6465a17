"""Compute exact ranks and quantiles without sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatmart.operators.joins import lookup_join


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    top_k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `top_k` rows per group by `order_by`, with a 1-based rank in `rank_col`.

    Spark also applies the limit before the shuffle (up to `windowGroupLimitThreshold`,
    1,000 rows), so a skewed group receives at most `top_k` rows from each task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(f"{rank_col} <= {top_k}")


def histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Return the `frequency` and `cumulative` frequency of each distinct value per group.

    Intended for counts and durations: non-negative integers that sum to n have fewer than
    sqrt(2n) + 1 distinct values, so even the largest group's histogram is small.
    """
    window = Window.partitionBy(*group_cols).orderBy(
        F.desc(value_col) if descending else value_col
    )
    return (
        df.groupBy(*group_cols, value_col)
        .agg(F.expr("count(*) AS frequency"))
        .withColumn("cumulative", F.sum("frequency").over(window))
    )


def with_group_size(histograms: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each group's total frequency as `group_size`, which `quantile` requires."""
    return histograms.withColumn(
        "group_size", F.sum("frequency").over(Window.partitionBy(*group_cols))
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate a histogram to the value at rank ceil(probability * n), without interpolation."""
    meets_threshold = f"cumulative * {probability.denominator} >= group_size * {probability.numerator}"
    return F.expr(f"min(IF({meets_threshold}, {value_col}, NULL))")


def with_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Rank each group's rows by a count, descending. Ties share a rank and leave gaps, as in SQL RANK."""
    ranks = histogram(df, group_cols, value_col, descending=True).selectExpr(
        *group_cols, value_col, f"CAST(cumulative - frequency + 1 AS INT) AS {rank_col}"
    )
    return lookup_join(df, ranks, [*group_cols, value_col])
