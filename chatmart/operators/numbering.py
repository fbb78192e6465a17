"""Assign consecutive row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatmart.scratch import stage

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add consecutive row numbers as `output_col`, starting at 1 and ordered by `order_by`.

    Rows are range-partitioned, numbered within each partition and staged, so that losing an
    executor cannot renumber them. Only one count per partition is collected to the driver.
    """
    indexed = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = f"CAST(shiftright(_place, {_ROW_BITS}) AS INT)"
    row_counts = dict(indexed.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return indexed.withColumn(
        output_col, F.expr(f"{offset_expr} + _place % {1 << _ROW_BITS}")
    ).drop("_place")
