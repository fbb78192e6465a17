"""Command-line interface: `python -m chatmart COMMAND`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from chatmart.catalog import Query, discover_queries
from chatmart.plans.refresh import refresh_warehouse
from chatmart.session import build_session
from chatmart.sources.dataset import Dataset
from chatmart.sources.jdbc import Database
from chatmart.sources.tables import write_table
from chatmart.streaming.loads import follow_landing
from chatmart.warehouse.export import export_tables
from chatmart.warehouse.store import DEFAULT_CHANNEL_BUCKETS, Warehouse, WarehouseError
from chatmart.warehouse.views import publish_to_catalog, register_views


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    refresh_warehouse(
        warehouse,
        args.landing,
        args.latest,
        initialise=args.init,
        reprocess=args.reprocess,
        strict=args.strict,
        lookback=args.lookback,
        extend_calendar=not args.fixed_calendar,
        fiscal_offset=(1 - args.fiscal_start) % 12,
        channel_buckets=args.channel_buckets,
    )
    return warehouse.row_counts()


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    follow_landing(warehouse, args.landing, args.checkpoint)
    return warehouse.row_counts()


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    dataset = Dataset(spark, args.warehouse)
    database = Database.from_settings(spark)
    return export_tables(dataset, database, args.since_month, args.replace)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    publish_to_catalog(Warehouse(spark, args.warehouse), args.database)
    return spark.sql(f"SHOW VIEWS IN `{args.database}`").filter("NOT isTemporary")


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.compact(args.months)
    return warehouse.row_counts()


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    register_views(Dataset(spark, args.warehouse))
    return spark.sql(args.statement)


def _parse_parameter(query: Query, setting: str) -> tuple[str, object]:
    """Parse a `name=value` setting, inferring the type from the parameter's default value."""
    name, _, raw_value = setting.partition("=")
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    if name not in parameters:
        raise SystemExit(
            f"{query.__name__} takes these parameters: {', '.join(parameters) or 'none'}"
        )
    default = parameters[name].default
    if isinstance(default, date):
        return name, date.fromisoformat(raw_value)
    if isinstance(default, tuple):
        return name, tuple(int(part) for part in raw_value.split(","))
    if isinstance(default, int):
        return name, Decimal(raw_value) if "." in raw_value else int(raw_value)
    return name, raw_value


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = discover_queries()[args.name]
    return query(
        spark,
        args.data,
        **dict(_parse_parameter(query, setting) for setting in args.set),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chatmart", description="A warehouse for team-chat exports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--output", help="write the result to this new folder instead of showing it"
        )
        subparser.add_argument(
            "--format", default="parquet", help="the format of --output"
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command(
        "refresh", _refresh, "load one landed export into a warehouse"
    )
    refresh.add_argument("warehouse")
    refresh.add_argument("landing")
    refresh.add_argument(
        "--latest",
        type=Decimal,
        required=True,
        help="UTC epoch up to which landing is complete",
    )
    refresh.add_argument(
        "--init", action="store_true", help="create the warehouse, replacing any"
    )
    refresh.add_argument(
        "--reprocess", action="store_true", help="discard and reload all history"
    )
    refresh.add_argument(
        "--strict", action="store_true", help="stop the checkpoint at a missing page"
    )
    refresh.add_argument(
        "--lookback", type=int, default=0, help="seconds to load again"
    )
    refresh.add_argument(
        "--fixed-calendar", action="store_true", help="add no years to the calendar"
    )
    refresh.add_argument(
        "--fiscal-start",
        type=int,
        choices=range(1, 13),
        default=10,
        metavar="MONTH",
        help="with --init, the month in which the fiscal year starts (default: %(default)s)",
    )
    refresh.add_argument(
        "--channel-buckets",
        type=int,
        default=DEFAULT_CHANNEL_BUCKETS,
        help="with --init, the folders that each month of messages is divided into (default: %(default)s)",
    )

    stream = add_command(
        "stream", _stream, "merge the history that landed since the last call"
    )
    stream.add_argument("warehouse")
    stream.add_argument("landing")
    stream.add_argument(
        "--checkpoint", required=True, help="the stream's own shared folder"
    )

    export = add_command(
        "export", _export, "deliver the tables to spark.chatmart.jdbc.url"
    )
    export.add_argument("warehouse")
    scope = export.add_mutually_exclusive_group()
    scope.add_argument(
        "--since-month", type=int, metavar="YYYYMM", help="skip earlier months"
    )
    scope.add_argument(
        "--replace", action="store_true", help="replace every table, merge none"
    )

    publish = add_command(
        "publish", _publish, "put the tables and views into the catalog"
    )
    publish.add_argument("warehouse")
    publish.add_argument("database")

    compact = add_command("compact", _compact, "merge the small files of some months")
    compact.add_argument("warehouse")
    compact.add_argument("months", type=int, nargs="+", metavar="YYYYMM")

    sql = add_command("sql", _sql, "run a statement on the reporting views")
    sql.add_argument("warehouse")
    sql.add_argument("statement")

    query = add_command(
        "query", _query, "run a named query on a dataset or a warehouse"
    )
    query.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")
    query.add_argument("data")
    query.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")

    subparsers.add_parser("list", help="list the named queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        result = args.run(build_session(), args)
    except (WarehouseError, FileNotFoundError) as error:
        raise SystemExit(str(error)) from error
    if args.output:
        write_table(result, args.output, format=args.format, header="true")
    else:
        result.show(truncate=False)
