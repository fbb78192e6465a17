"""Daily message volume forecasts per channel.

Each forecast is the channel's level times the workspace-wide day-of-week seasonality. Traffic is
bursty, so a single channel's own seasonality and its last few days are mostly noise.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.functions.epochs import date_key, with_valid_time
from chatmart.scratch import checkpoint

_ACTIVE_DAYS = 84
# The level is an exponentially weighted average of the full history, with a 16-week half-life.
_DAILY_DECAY_FACTOR = 0.5 ** (1 / 112)


def daily_forecast(
    messages: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual daily message counts for each channel active before `cutoff`."""
    cutoff_expr = f"DATE '{cutoff.isoformat()}'"
    daily_counts = checkpoint(
        with_valid_time(messages)
        .selectExpr("channel_id", f"datediff(day, {cutoff_expr}) AS ahead")
        .filter(f"ahead < {horizon_days}")
        .groupBy("channel_id", "ahead")
        .agg(F.expr("count(*) AS actual"))
    )
    history = daily_counts.filter("ahead < 0")

    weekday_counts = dict(
        history.groupBy(F.expr("pmod(ahead, 7)")).sum("actual").collect()
    )
    volumes = [weekday_counts.get(weekday, 0) + 1 for weekday in range(7)]
    seasonal_factors = ", ".join(
        f"{7 * volume / sum(volumes)!r}D" for volume in volumes
    )

    # Average a new channel over its own lifetime, but over no less than the activity window.
    observed_days = f"greatest(-min(ahead), {_ACTIVE_DAYS})"
    total_weight = (
        f"(1 - pow({_DAILY_DECAY_FACTOR}, {observed_days})) / {1 - _DAILY_DECAY_FACTOR}"
    )
    levels = (
        history.groupBy("channel_id")
        .agg(
            F.expr(
                f"sum(actual * pow({_DAILY_DECAY_FACTOR}, -ahead - 1)) / ({total_weight}) AS level"
            ),
            F.expr("max(ahead) AS last_active"),
        )
        .filter(f"last_active >= -{_ACTIVE_DAYS}")
    )
    return (
        levels.selectExpr("*", f"explode(sequence(0, {horizon_days - 1})) AS ahead")
        .join(daily_counts.filter("ahead >= 0"), ["channel_id", "ahead"], "left")
        .select(
            "channel_id",
            date_key(f"date_add({cutoff_expr}, ahead)").alias("date_key"),
            F.expr("coalesce(actual, 0) AS actual"),
            F.expr(f"level * array({seasonal_factors})[ahead % 7] AS forecast"),
        )
    )
