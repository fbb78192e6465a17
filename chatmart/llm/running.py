"""Per-group running totals that tolerate heavily skewed groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    group_cols: Sequence[str],
    chunk_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add a column for each of `amounts` with its sum over the preceding rows of the same group.

    Rows are ordered by `chunk_cols`, then by `order_cols`. Group and chunk columns must not be null.
    Each window partition holds one chunk's rows or one group's chunk totals, never a whole group.
    `df` is read twice.
    """

    def sum_preceding(
        amount: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(amount).over(window), F.lit(0))

    keys = [*group_cols, *chunk_cols]
    chunk_totals = df.groupBy(*keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    chunk_offsets = F.struct(
        *(
            sum_preceding(F.col(name), group_cols, chunk_cols).alias(name)
            for name in amounts
        )
    )
    return (
        df.join(chunk_totals.select(*keys, chunk_offsets.alias("_carried")), keys)
        .withColumns(
            {
                name: F.col("_carried")[name] + sum_preceding(amount, keys, order_cols)
                for name, amount in amounts.items()
            }
        )
        .drop("_carried")
    )
