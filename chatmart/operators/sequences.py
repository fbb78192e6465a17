"""Ordered window operations over groups that are too large for one task.

A plain window sends an entire group to one task. These operators split each group into chunks,
such as minutes, process the chunks in parallel, and then combine only one or two rows per chunk
at the group level. `chunk_col` must be non-decreasing when rows are sorted by `order_by`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    chunk_col: str,
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `previous`: a struct of the preceding row's `value_cols`, or null for a group's first row.

    `order_by` must be unique within a group.
    """
    previous = F.lag(F.struct(*value_cols))
    chunk_window = Window.partitionBy(chunk_col, *group_cols).orderBy(*order_by)
    group_window = Window.partitionBy(*group_cols).orderBy(*order_by)
    lagged = df.withColumns(
        {
            "previous": previous.over(chunk_window),
            "_followed": F.lead(F.lit(True)).over(chunk_window),
        }
    )
    chunk_starts = (
        lagged.filter("previous IS NULL OR _followed IS NULL")
        .withColumn("_across", previous.over(group_window))
        .filter("previous IS NULL")
        .selectExpr(*df.columns, "_across AS previous")
    )
    return (
        lagged.filter("previous IS NOT NULL")
        .drop("_followed")
        .unionByName(chunk_starts)
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    chunk_col: str,
    order_by: Sequence[str],
    value_expr: str,
) -> DataFrame:
    """Add `running_total`: the cumulative sum of `value_expr` per group, including the current row."""
    keys = [chunk_col, *group_cols]
    preceding_chunks = (
        Window.partitionBy(*group_cols)
        .orderBy(chunk_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    chunk_offsets = (
        df.groupBy(*keys)
        .agg(F.expr(f"sum({value_expr}) AS _carried"))
        .withColumn(
            "_carried", F.coalesce(F.sum("_carried").over(preceding_chunks), F.lit(0))
        )
    )
    total = F.expr("_carried") + F.expr(f"sum({value_expr})").over(chunk_window)
    return (
        df.join(chunk_offsets, keys).withColumn("running_total", total).drop("_carried")
    )
