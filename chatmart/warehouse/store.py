"""File-based warehouse: ten staging tables and the date and time dimensions under one root directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart import files, schemas
from chatmart.functions.calendar import DEFAULT_FISCAL_OFFSET
from chatmart.functions.epochs import utc_now
from chatmart.operators.changes import get_max_message_id
from chatmart.operators.messages import with_message_month, with_month
from chatmart.schemas import TableSpec
from chatmart.session import run_concurrently
from chatmart.sources.dataset import Dataset
from chatmart.sources.tables import (
    MAX_BUCKETS,
    MONTH,
    Table,
    in_months,
    create_literal_df,
)
from chatmart.warehouse import dimensions
from chatmart.warehouse.dimensions import DEFAULT_YEARS

DEFAULT_CHANNEL_BUCKETS = 16

# Session config key for the root path of the tables backing the session's views.
VIEWS_ROOT = "spark.chatmart.views.root"

# The names of empty subdirectories under these markers record the channel bucket count and published databases.
BUCKETS_MARKER = "_channel_buckets"
PUBLISHED_MARKER = "_published_in"

# Bytes of imported messages per bucket: about 128 MB per partition for a few years of data.
_BUCKET_BYTES = 4 << 30


class WarehouseError(RuntimeError):
    """Raised when the warehouse is not in the state a job requires."""


def prepare_for_storage(source: Dataset, spec: TableSpec) -> DataFrame:
    """Read a source table, adding the month partition column to messages and reactions if missing."""
    df = source.read(spec)
    if not spec.monthly or MONTH in df.columns:
        return df
    return (
        with_month(df)
        if spec is schemas.MESSAGES
        else with_message_month(df, source.messages)
    )


def estimate_bucket_count(source: Dataset) -> int:
    """Estimate how many channel buckets the source messages need for well-sized output files."""
    size_bytes = files.total_bytes(
        source.spark, files.join(source.root, schemas.MESSAGES.folder)
    )
    return min(size_bytes // _BUCKET_BYTES + 1, MAX_BUCKETS)


class Warehouse(Dataset):
    """A writable dataset that supports one load at a time."""

    def table(self, spec: TableSpec) -> Table:
        return Table(
            self.spark, self.root, spec, self._buckets(spec), self._update_views
        )

    def _buckets(self, spec: TableSpec) -> int:
        markers = (
            files.list_folder(self.spark, files.join(self.root, BUCKETS_MARKER))
            if spec.bucket_by
            else ()
        )
        return max(map(int, markers), default=0)

    def _set_buckets(self, count: int) -> None:
        """Set the channel bucket count. All messages must be rewritten afterwards."""
        if not 1 <= count <= MAX_BUCKETS:
            raise WarehouseError(f"there must be 1 to {MAX_BUCKETS} channel buckets")
        old, new = (
            files.join(self.root, BUCKETS_MARKER, str(n))
            for n in (self._buckets(schemas.MESSAGES), count)
        )
        if not files.exists(self.spark, old):
            files.make_folder(self.spark, new)
        elif old != new:
            files.move(self.spark, old, new)

    def _update_views(self, table: Table) -> None:
        """Refresh the table's temporary view and any published catalog entries to pick up new files."""
        if table.spec not in schemas.WAREHOUSE_TABLES:
            return
        if self.spark.conf.get(VIEWS_ROOT, None) == files.qualify_path(
            self.spark, self.root
        ):
            table.read().createOrReplaceTempView(table.spec.sql_name)
        for database in files.list_folder(
            self.spark, files.join(self.root, PUBLISHED_MARKER)
        ):
            if self.spark.catalog.tableExists(
                qualified_name := f"`{database}`.{table.spec.sql_name}"
            ):
                table.publish_as(qualified_name)

    def read(self, spec: TableSpec, months: Iterable[int] | None = None) -> DataFrame:
        return self.table(spec).read(months)

    def missing_tables(self) -> list[TableSpec]:
        return [spec for spec in schemas.WAREHOUSE_TABLES if not self.has(spec)]

    def require_initialised(
        self, specs: Sequence[TableSpec] = schemas.WAREHOUSE_TABLES
    ) -> None:
        if missing := ", ".join(spec.name for spec in specs if not self.has(spec)):
            raise WarehouseError(f"{self.root} is not initialised: it lacks {missing}")

    def recover(self, *specs: TableSpec) -> None:
        """Recover the given tables from interrupted writes. Jobs call this before merging into them."""
        for spec in specs:
            self.table(spec).recover()

    def initialise(
        self,
        years: range = DEFAULT_YEARS,
        fiscal_offset: int = DEFAULT_FISCAL_OFFSET,
        overwrite: bool = False,
        specs: Sequence[TableSpec] = schemas.WAREHOUSE_TABLES,
        channel_buckets: int = DEFAULT_CHANNEL_BUCKETS,
    ) -> None:
        """Create empty staging tables and generate the date and time dimensions.

        Existing tables are replaced only if `overwrite` is set. Each month of messages is split into
        `channel_buckets` partitions, so an edit rewrites only the affected partition.
        """
        if not overwrite and any(map(self.has, specs)):
            raise WarehouseError(f"{self.root} already holds a warehouse")

        def create_table(spec: TableSpec) -> None:
            if spec is schemas.DATES:
                self.table(spec).replace(
                    dimensions.full_calendar(self.spark, years, fiscal_offset)
                )
            elif spec is schemas.TIMES:
                self.table(spec).replace(dimensions.time_dimension(self.spark))
            else:
                self.table(spec).clear()

        self.forget_message_ids()
        if schemas.MESSAGES in specs:
            self._set_buckets(channel_buckets)
            self.record_reset()
        run_concurrently(self.spark, *(partial(create_table, spec) for spec in specs))

    def import_tables(
        self,
        source: Dataset,
        specs: Sequence[TableSpec],
        channel_buckets: int | None = None,
    ) -> None:
        """Overwrite tables with those from `source` to migrate an existing warehouse.

        If `channel_buckets` is omitted, it is estimated from the size of the messages table.
        """
        if files.qualify_path(self.spark, source.root) == files.qualify_path(
            self.spark, self.root
        ):
            raise WarehouseError("a warehouse cannot be imported into itself")
        self.forget_message_ids()
        if schemas.MESSAGES in specs:
            self._set_buckets(channel_buckets or estimate_bucket_count(source))
            self.record_reset()
        copy_tasks = (
            partial(self.table(spec).replace, prepare_for_storage(source, spec))
            for spec in specs
        )
        run_concurrently(self.spark, *copy_tasks)

    def import_months(self, source: Dataset, months: Sequence[int] = ()) -> None:
        """Overwrite month partitions of messages and reactions, by default for every month in `source`.

        Other partitions are left untouched. A warehouse with multiple channel buckets is rejected,
        because a bucket with no source rows would retain stale data.
        """
        if self._buckets(schemas.MESSAGES) > 1:
            raise WarehouseError(
                f"{self.root} has channel buckets; import whole tables instead"
            )

        def overwrite(spec: TableSpec) -> None:
            df = prepare_for_storage(source, spec)
            self.table(spec).replace_months(
                df.filter(in_months(months)) if months else df
            )

        self.forget_message_ids()
        run_concurrently(
            self.spark,
            partial(overwrite, schemas.MESSAGES),
            partial(overwrite, schemas.REACTIONS),
        )

    def last_message_id(self) -> int:
        """Return the highest message ID that may be in use. Scans the tables only if no high-water mark exists."""
        high_water_mark = self.read(schemas.LAST_MESSAGE_ID).first()
        return (
            high_water_mark.message_id
            if high_water_mark
            else get_max_message_id(self.messages, self.reactions)
        )

    def reserve_message_ids(self, last_id: int) -> None:
        """Reserve IDs through `last_id` before their rows are written, so a crash causes gaps, not collisions."""
        spec = schemas.LAST_MESSAGE_ID
        self.table(spec).replace(
            create_literal_df(self.spark, spec.columns, [(last_id,)])
        )

    def forget_message_ids(self) -> None:
        """Clear the ID high-water mark. Call before replacing messages or reactions other than by a merge."""
        if self.has(schemas.LAST_MESSAGE_ID):
            self.table(schemas.LAST_MESSAGE_ID).clear()

    def record_reset(self) -> None:
        """Record that the stored messages are about to be discarded, so that exports do a full refresh."""
        if self.has(schemas.MESSAGES):
            reset_df = self.spark.range(0, 1, 1, numPartitions=1).select(
                utc_now().alias("reset_at")
            )
            self.table(schemas.HISTORY_RESETS).append(reset_df)

    def extend_calendar(self, messages_df: DataFrame) -> None:
        """Extend the date dimension by whole years to cover these messages and all channel creation dates."""
        self.recover(schemas.DATES)
        created_epochs_df = self.channels.filter("created_epoch > 0").selectExpr(
            "STRING(created_epoch)"
        )
        min_year, max_year, fiscal_offset = (
            self.read(schemas.DATES)
            .agg(
                F.min("year"),
                F.max("year"),
                F.expr("max(pmod(fiscal_month - month, 12))"),
            )
            .first()
        )
        stored_years = range(min_year, max_year + 1)
        years = dimensions.years_covering(
            messages_df.select("epoch_ts").union(created_epochs_df), stored_years
        )
        if years != stored_years:
            self.table(schemas.DATES).replace(
                dimensions.full_calendar(self.spark, years, fiscal_offset)
            )

    def compact(self, months: Sequence[int]) -> None:
        """Compact the small files that daily loads and streaming jobs leave in these month partitions."""
        self.require_initialised()
        self.recover(schemas.MESSAGES, schemas.REACTIONS)
        tables = (self.table(schemas.MESSAGES), self.table(schemas.REACTIONS))
        run_concurrently(
            self.spark, *(partial(table.compact, months) for table in tables)
        )

    def row_counts(self) -> DataFrame:
        """Return the row count of each of the twelve tables."""
        count_dfs = (
            self.read(spec).selectExpr(
                f"'{spec.name}' AS table_name", "count(*) AS row_count"
            )
            for spec in schemas.WAREHOUSE_TABLES
        )
        return reduce(DataFrame.union, count_dfs)
