"""Route landed lines to per-endpoint response tables or to a quarantine table."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmart.operators.flatten import list_length
from chatmart.schemas import ENDPOINTS, QUARANTINE, Endpoint, TableSpec
from chatmart.scratch import stage
from chatmart.session import run_concurrently
from chatmart.sources.landing import (
    validate_lines,
    write_landing_lines,
    parse_pages,
    read_lines,
    with_line_id,
)
from chatmart.sources.tables import Table

# A line without a `fetch_seq` is also invalid because it cannot be deduplicated.
_QUARANTINE_REASON_SQL = "coalesce(reason, IF(fetch_seq IS NULL, 'no_fetch_seq', NULL))"


def _with_quarantine_reason(lines: DataFrame) -> DataFrame:
    return validate_lines(with_line_id(lines)).withColumn(
        "reason", F.expr(_QUARANTINE_REASON_SQL)
    )


def read_valid_pages(
    landing_dir: str, endpoint: Endpoint, quarantine: Table
) -> DataFrame:
    """Return an endpoint's valid pages and quarantine its invalid lines with the failure reason."""
    fields_sql = ", ".join(
        f"{_QUARANTINE_REASON_SQL} AS reason" if name == "reason" else name
        for name in QUARANTINE.columns
    )
    rejected_sql = (
        f"IF({_QUARANTINE_REASON_SQL} IS NULL, NULL, struct({fields_sql})) AS rejected"
    )
    pages = stage(
        parse_pages(
            read_lines(quarantine.spark, landing_dir, endpoint),
            endpoint,
            carry=[rejected_sql],
        )
    )
    quarantine.append_absent(pages.filter("rejected IS NOT NULL").select("rejected.*"))
    return pages.filter("ok").drop("rejected")


def quarantine_lines(lines: DataFrame, quarantine: Table, landing_dir: str) -> None:
    """Quarantine invalid lines with their raw text, and write deduplicated valid lines by endpoint."""
    validated_df = stage(_with_quarantine_reason(lines))
    run_concurrently(
        lines.sparkSession,
        lambda: quarantine.append_absent(validated_df.filter("reason IS NOT NULL")),
        lambda: write_landing_lines(
            validated_df.filter("reason IS NULL").dropDuplicates(["fetch_seq"]),
            landing_dir,
        ),
    )


def route_lines(lines: DataFrame, root: str) -> None:
    """Append valid lines to their endpoint's table and all other lines to the quarantine table.

    Previously routed lines are skipped. The duplicate check is limited to this batch's `fetch_seq`
    range, so Parquet statistics allow files from earlier batches to be skipped.
    """
    spark = lines.sparkSession
    is_known_endpoint = (
        F.col("folder")
        .isin(*(endpoint.name for endpoint in ENDPOINTS))
        .eqNullSafe(True)
    )
    reason = F.coalesce("reason", F.when(~is_known_endpoint, "unknown_folder"))
    validated_df = stage(_with_quarantine_reason(lines).withColumn("reason", reason))
    min_seq, max_seq = validated_df.agg(F.min("fetch_seq"), F.max("fetch_seq")).first()
    in_range = (
        F.col("fetch_seq").between(min_seq, max_seq) | F.col("fetch_seq").isNull()
    )

    def append_new_records(spec: TableSpec, df: DataFrame) -> None:
        table = Table(spark, root, spec)
        table.append_absent(df, among=table.read().filter(in_range))

    def route_endpoint(endpoint: Endpoint) -> None:
        valid_df = validated_df.filter(f"reason IS NULL AND folder = '{endpoint.name}'")
        append_new_records(
            endpoint.pages,
            parse_pages(valid_df.drop("ok", "error", "reason"), endpoint),
        )

    run_concurrently(
        spark,
        partial(
            append_new_records, QUARANTINE, validated_df.filter("reason IS NOT NULL")
        ),
        *(partial(route_endpoint, endpoint) for endpoint in ENDPOINTS),
    )


def routing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count accepted lines, quarantined lines and payload items per `folder`."""
    dfs = [Table(spark, root, QUARANTINE).read().selectExpr("folder", "NULL AS items")]
    for endpoint in ENDPOINTS:
        pages = Table(spark, root, endpoint.pages).read()
        dfs.append(pages.select(F.lit(endpoint.name), list_length(endpoint.payload)))
    return (
        reduce(DataFrame.union, dfs)
        .groupBy("folder")
        .agg(
            F.expr("count(items) AS good_lines"),
            F.expr("count_if(items IS NULL) AS bad_lines"),
            F.expr("coalesce(sum(items), 0) AS payload_items"),
        )
    )
