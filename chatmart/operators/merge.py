"""Idempotent, set-based merges that do not depend on row order or partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.schemas import ARRIVAL_ORDER, UNKNOWN


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the latest row per key according to `order_by`, with nulls sorting first.

    Uses an aggregation instead of a window, so each task shuffles one row per key regardless
    of the number of duplicates.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def upsert(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and overwrite every attribute of existing ones, even with null.

    Keeps the latest incoming record, unless the current row came from a later response.
    Records with a null key are skipped, and nothing is deleted.
    """
    updates = incoming.dropna(subset=list(keys)).select(*current.columns, "item_index")
    versions = current.unionByName(updates, allowMissingColumns=True)
    return latest_per_key(versions, keys).select(*current.columns)


def find_new_records(
    current: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows to append: one incoming row for each key that is not in `current`."""
    keys = list(keys)
    return incoming.dropDuplicates(keys).join(current.select(*keys), keys, "left_anti")


def with_unknown_row(dimension: DataFrame, key: str, **overrides: int) -> DataFrame:
    """Ensure the dimension has exactly one `Unknown` row for facts with an unmatched id to reference.

    Its string columns default to `Unknown` and its other columns to null, unless set in `overrides`.
    """

    def build_default_expr(name: str, dtype: str) -> str:
        default = f"'{UNKNOWN}'" if dtype == "string" else "NULL"
        return f"CAST({overrides.get(name, default)} AS {dtype}) AS `{name}`"

    one_row = dimension.sparkSession.range(0, 1, 1, numPartitions=1)
    unknown_row = one_row.selectExpr(
        *(build_default_expr(name, dtype) for name, dtype in dimension.dtypes)
    )
    return dimension.filter(f"{key} != '{UNKNOWN}'").unionByName(unknown_row)


def upsert_members(current: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert directory entries into the member dimension and return the result."""
    return with_unknown_row(upsert(current, entries, ["member_id"]), "member_id")


def upsert_channels(current: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert directory entries into the channel dimension and return the result."""
    return with_unknown_row(
        upsert(current, entries, ["channel_id"]), "channel_id", created_epoch=0
    )


def diff_rows(
    old: DataFrame,
    new: DataFrame,
    output_col: str,
    removed_label: str,
    added_label: str,
) -> DataFrame:
    """Return the distinct rows on only one side, with `removed_label` or `added_label` in `output_col`."""
    combined = old.selectExpr("*", "false AS _new").unionByName(
        new.selectExpr("*", "true AS _new")
    )
    return (
        combined.groupBy(*old.columns)
        .agg(
            F.expr("bool_and(_new) AS _only_new"),
            F.expr("NOT bool_or(_new) AS _only_old"),
        )
        .filter("_only_new OR _only_old")
        .select(
            *old.columns,
            F.when(F.expr("_only_new"), added_label)
            .otherwise(removed_label)
            .alias(output_col),
        )
    )
