"""Time range coverage of landed pages and logged load runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.functions.epochs import (
    DAY,
    LAST_VALID_SECOND,
    MINUTE,
    Epoch,
    epoch_bound,
    epoch_value,
    with_valid_time,
)
from chatmart.operators.joins import lookup_join
from chatmart.operators.numbering import number_rows
from chatmart.operators.responses import known_ids, scope_to_known, filter_successful
from chatmart.operators.sequences import with_running_total


def get_channel_watermarks(
    pages: DataFrame, channels: DataFrame, oldest: Epoch, latest: Epoch
) -> DataFrame:
    """Return each known channel's `complete_to` watermark, the end of contiguous coverage from `oldest`.

    A successful page covers its requested range, or only back to its last item if more pages follow.
    A sweep line finds the first time with no open interval. Intervals are clamped to `latest`.
    """
    start = epoch_bound(oldest)
    end = epoch_bound(latest)
    boundary_events = (
        scope_to_known(filter_successful(pages), channels, "channel_id")
        .selectExpr(
            "channel_id",
            "IF(has_more, try_element_at(messages.ts, -1), oldest) AS oldest",
            "latest",
        )
        .select(
            "channel_id",
            epoch_value("oldest").alias("opens"),
            epoch_value("latest").alias("closes"),
        )
        .dropna()
        .withColumns(
            {"opens": F.greatest("opens", start), "closes": F.least("closes", end)}
        )
        .filter("opens < closes")
        .selectExpr("channel_id", "stack(2, opens, 1, closes, -1) AS (time, step)")
        .union(known_ids(channels, "channel_id").select("channel_id", start, F.lit(0)))
        .groupBy("channel_id", "time")
        .agg(F.expr("sum(step) AS step"), F.expr(f"time DIV {MINUTE} AS minute"))
    )
    open_counts = with_running_total(
        boundary_events, ["channel_id"], "minute", ["time"], "step"
    )
    return (
        open_counts.filter("running_total = 0")
        .groupBy("channel_id")
        .agg(F.expr("min(time) AS complete_to"))
    )


def get_run_windows(load_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each run's window, from the previous high-water mark to its own, with a message count.

    Windows overlap after a high-water mark is rewound, and a message counts in each of them. Messages
    are pre-aggregated by minute, except in minutes containing a window boundary, then joined by day.
    """
    runs = number_rows(load_log.select("run_id", "high_water"), ["run_id"], "place")
    windows = runs.join(
        runs.selectExpr("place + 1 AS place", "high_water AS earlier"), "place", "left"
    ).selectExpr("run_id", "coalesce(earlier, 0) AS oldest", "high_water AS latest")
    boundary_minutes = windows.selectExpr(
        f"explode(array(oldest DIV {MINUTE}, latest DIV {MINUTE})) AS minute",
        "true AS is_split",
    )
    message_counts = (
        lookup_join(
            with_valid_time(messages).selectExpr(
                "time", f"second DIV {MINUTE} AS minute"
            ),
            boundary_minutes.distinct(),
            "minute",
        )
        .groupBy(F.expr(f"IF(is_split, time, minute * {MINUTE}) AS time"))
        .count()
        .withColumn("day", F.expr(f"time DIV {DAY}"))
    )
    first_day, last_day = (
        f"least(greatest({bound}, 0), {LAST_VALID_SECOND}) DIV {DAY}"
        for bound in ("oldest", "latest")
    )
    window_days = windows.filter("oldest < latest").selectExpr(
        "*", f"explode(sequence({first_day}, {last_day})) AS day"
    )
    matched = lookup_join(message_counts, window_days, "day", "inner").filter(
        "time > oldest AND time <= latest"
    )
    return windows.join(
        matched.groupBy("run_id").agg(F.expr("sum(count) AS found")), "run_id", "left"
    ).selectExpr(
        *windows.columns,
        "latest < oldest AS set_back",
        "coalesce(found, 0) AS messages",
    )
