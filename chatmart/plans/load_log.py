"""The load log, which tracks the high-water mark of loaded history."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart import schemas
from chatmart.functions.epochs import Epoch, epoch_bound, utc_now
from chatmart.operators.responses import known_ids
from chatmart.warehouse.store import Warehouse


def last_checkpoint(load_log: DataFrame) -> Decimal:
    """Return the latest run's watermark, or 0. Watermarks can be rewound, so it may not be the maximum."""
    watermark = load_log.agg(F.max_by("high_water", "run_id")).first()[0]
    return Decimal(0) if watermark is None else watermark


def record_checkpoints(warehouse: Warehouse, *watermarks: Epoch) -> None:
    """Append one run to the load log per watermark. Call only after the corresponding data is written."""
    if not watermarks:
        return
    log_table = warehouse.table(schemas.LOAD_LOG)
    watermark_array = F.array(*map(epoch_bound, watermarks))
    log_table.append(
        log_table.read()
        .agg(F.expr("coalesce(max(run_id), 0) AS last_run"))
        .select("last_run", F.posexplode(watermark_array).alias("place", "high_water"))
        .withColumns(
            {"run_id": F.expr("last_run + place + 1"), "created_at": utc_now()}
        )
    )


def build_fetch_worklist(
    channels: DataFrame, members: DataFrame, load_log: DataFrame
) -> DataFrame:
    """Build the next run's requests: history for each known channel and stars for each known member."""
    oldest = epoch_bound(last_checkpoint(load_log))
    history_requests = (
        known_ids(channels, "channel_id")
        .selectExpr(
            f"'{schemas.HISTORY.name}' AS request_kind", "channel_id AS request_id"
        )
        .withColumn("oldest", oldest)
    )
    star_requests = known_ids(members, "member_id").selectExpr(
        f"'{schemas.STAR_LIST.name}' AS request_kind", "member_id AS request_id"
    )
    return history_requests.unionByName(star_requests, allowMissingColumns=True)
