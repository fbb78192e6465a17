"""Copy-on-write warehouse for dry-running a load without modifying the source dataset."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame

from chatmart.operators.changes import get_max_message_id
from chatmart.schemas import MESSAGES, REACTIONS, STAGE_TABLES, TableSpec
from chatmart.scratch import checkpoint, create_scratch_dir
from chatmart.sources.dataset import Dataset
from chatmart.sources.tables import Table, in_months
from chatmart.warehouse.store import (
    Warehouse,
    estimate_bucket_count,
    prepare_for_storage,
)


class _CopyOnWriteTable(Table):
    """A table that reads from `read_source` until its first write, which also copies the source rows."""

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        buckets: int,
        read_source: Callable[[], DataFrame],
    ):
        super().__init__(warehouse.spark, warehouse.root, spec, buckets)
        self._borrowed = read_source

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        if self.exists():
            return super().read(months)
        return (
            self._borrowed()
            if months is None
            else self._borrowed().filter(in_months(months))
        )

    def read_folders(self, partitions: Collection[int]) -> DataFrame:
        return (
            super().read_folders(partitions)
            if self.exists()
            else self.read().filter(self.in_folders(partitions))
        )

    def append(self, df: DataFrame) -> None:
        super().append(
            df
            if self.exists()
            else self.read().unionByName(df, allowMissingColumns=True)
        )

    def replace_months(self, df: DataFrame) -> None:
        if not self.exists():
            super().append(self.read())
        super().replace_months(df)

    def merge(
        self, merge_fn: Callable[..., DataFrame], partitions: Collection[int]
    ) -> None:
        if self.exists():
            super().merge(merge_fn, partitions)
        else:
            super().append(merge_fn(self.read()))


class WorkingCopy(Warehouse):
    """A scratch warehouse initially backed by the tables in `specs` that exist in `source`.

    Each table is copied on its first write, with that change applied. Tables that are only read
    or are fully overwritten are never copied.
    """

    def __init__(self, source: Dataset, specs: Sequence[TableSpec] = STAGE_TABLES):
        super().__init__(source.spark, create_scratch_dir(source.spark, "warehouse"))
        self.source = source
        self._borrowed = set(filter(source.has, specs))
        if MESSAGES in self._borrowed:
            self._set_buckets(estimate_bucket_count(source))

    def table(self, spec: TableSpec) -> Table:
        if spec in self._borrowed:
            return _CopyOnWriteTable(
                self, spec, self._buckets(spec), partial(self._source_rows, spec)
            )
        return super().table(spec)

    def has(self, spec: TableSpec) -> bool:
        return spec in self._borrowed or super().has(spec)

    def last_message_id(self) -> int:
        if all(
            spec in self._borrowed and not self.table(spec).exists()
            for spec in (MESSAGES, REACTIONS)
        ):
            return get_max_message_id(self.source.messages, self.source.reactions)
        return super().last_message_id()

    def _source_rows(self, spec: TableSpec) -> DataFrame:
        return (
            self._filed_reactions
            if spec is REACTIONS
            else prepare_for_storage(self.source, spec)
        )

    @cached_property
    def _filed_reactions(self) -> DataFrame:
        """Reactions with their month partition key, checkpointed to avoid repeating the join with all messages."""
        return checkpoint(prepare_for_storage(self.source, REACTIONS))
