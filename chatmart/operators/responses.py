"""Filter and deduplicate raw API responses and select the latest snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.operators.joins import lookup_join
from chatmart.schemas import UNKNOWN

_ALL_SUCCEEDED = "bool_and(ok IS TRUE) AS complete"


def filter_successful(pages: DataFrame) -> DataFrame:
    """Return the responses where `ok` is true. All other payloads are ignored."""
    return pages.filter("ok")


def failed(pages: DataFrame) -> DataFrame:
    """Return the responses that report an error or could not be parsed."""
    return pages.filter("ok IS NOT TRUE")


def split_responses(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into (successful, failed). Each appears in exactly one of the two."""
    return filter_successful(pages), failed(pages)


def deduplicate_responses(pages: DataFrame) -> DataFrame:
    """Deduplicate responses by `fetch_seq`.

    This shuffles entire rows. Merges do not need it, since duplicates cannot change their result.
    """
    return pages.dropDuplicates(["fetch_seq"])


def latest_complete_export_id(pages: DataFrame) -> int | None:
    """Return the id of the latest export with no failed requests, or None if there is none."""
    exports = pages.groupBy("export_id").agg(F.expr(_ALL_SUCCEEDED))
    return exports.filter("complete").agg(F.max("export_id")).first()[0]


def filter_by_export(pages: DataFrame, export_id: int | None) -> DataFrame:
    """Return the pages of one export. The result is empty if `export_id` is None."""
    return pages.filter(F.col("export_id") == F.lit(export_id))


def latest_snapshot(pages: DataFrame) -> DataFrame:
    """Return the pages of the latest complete export. The result is empty if there is none."""
    return filter_by_export(pages, latest_complete_export_id(pages))


def latest_complete_export_per_key(pages: DataFrame, key: str) -> DataFrame:
    """Return, per requested member or channel, the latest export with no failed requests for it."""
    exports = pages.groupBy(key, "export_id").agg(F.expr(_ALL_SUCCEEDED))
    return (
        exports.filter("complete")
        .groupBy(key)
        .agg(F.expr("max(export_id) AS export_id"))
    )


def latest_snapshot_per_key(pages: DataFrame, key: str) -> DataFrame:
    """Return the pages of the latest complete export for each key."""
    exports = latest_complete_export_per_key(pages, key)
    return lookup_join(
        filter_successful(pages), exports, [key, "export_id"], "left_semi"
    )


def known_ids(dimension: DataFrame, key: str) -> DataFrame:
    """Return the primary keys of the member or channel dimension, excluding the `Unknown` row."""
    return dimension.filter(f"{key} != '{UNKNOWN}'").select(key)


def scope_to_known(pages: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the pages whose requested member or channel exists in `dimension`."""
    return lookup_join(pages, known_ids(dimension, key), key, "left_semi")
