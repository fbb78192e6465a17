"""Partitioned Parquet tables. Each table supports only one writer at a time."""

from __future__ import annotations

import json
import logging
import secrets
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmart import files
from chatmart.operators.merge import find_new_records
from chatmart.schemas import TableSpec, to_ddl
from chatmart.session import run_concurrently

logger = logging.getLogger(__name__)

MONTH = "month_key"
BUCKET_COLUMN = "bucket"
MAX_BUCKETS = 1_000
# Tables not partitioned by month use a single partition, `part=0`. Dynamic partition overwrite stages
# the output and swaps it in on commit, so a merge can read the table it overwrites, and a failed job
# leaves the existing rows intact. Spark would truncate an unpartitioned table first.
SINGLE_PARTITION_COLUMN = "part"
# Prefix of Spark's staging directory, and the marker written once all partitions are staged.
_STAGING_PREFIX = ".spark-staging-"
_SUCCESS_MARKER = "_SUCCESS"
# A merge compacts the partitions it rewrites when their average small-file count exceeds this threshold.
_SMALL_FILES_PER_FOLDER = 4
_SMALL_FILE_BYTES = 2 << 20


def parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec or, if unset, Zstandard, which compresses text better than Spark's default."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def write_table(
    rows: DataFrame,
    target: str | None,
    mode: str = "errorifexists",
    format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write a DataFrame in any format Spark supports, passing `options` to the writer."""
    rows.write.save(target, format, mode, list(partition_by) or None, **options)


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    null_cols_sql = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {null_cols_sql} WHERE false")


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers."""
    rows_json = json.dumps(
        [dict(zip(columns, row, strict=True)) for row in rows], default=str
    )
    parsed = F.from_json(F.lit(rows_json), f"array<struct<{to_ddl(columns)}>>")
    return spark.range(0, 1, 1, numPartitions=1).select(F.inline(parsed))


def collect_month_keys(rows: DataFrame) -> list[int]:
    """Collect the distinct month keys to the driver. Valid timestamps span fewer than 4,000 months."""
    return [row[0] for row in rows.select(MONTH).distinct().collect()]


def _isin(expr: str, values: Iterable[int]) -> Column:
    values_sql = ", ".join(str(value) for value in sorted(values))
    return F.expr(f"{expr} IN ({values_sql})" if values_sql else "false")


def in_months(months: Iterable[int]) -> Column:
    """Return a predicate matching rows in the given month partitions."""
    return _isin(MONTH, months)


def _count_small_files(df: DataFrame) -> int:
    if not df.inputFiles():
        return 0
    return (
        df.filter(f"_metadata.file_size < {_SMALL_FILE_BYTES}")
        .select("_metadata.file_path")
        .distinct()
        .count()
    )


class Table:
    """A Parquet table under a root directory, always read with its declared schema.

    If `buckets` is set, each month is split into that many subpartitions by a hash of `spec.bucket_by`.
    Merges rewrite whole leaf partitions. `on_change` is called after each completed write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        buckets: int = 0,
        on_change: Callable[[Table], None] = lambda table: None,
    ):
        self.spark = spark
        self.spec = spec
        self.path = files.join(root, spec.folder)
        self._on_change = on_change
        self._levels = (
            {MONTH: MONTH} if spec.monthly else {SINGLE_PARTITION_COLUMN: "0"}
        )
        if buckets:
            self._levels[BUCKET_COLUMN] = f"pmod(hash({spec.bucket_by}), {buckets})"
        self._columns = {**spec.columns, **dict.fromkeys(self._levels, "int")}

    @property
    def folder_number(self) -> str:
        """SQL expression that encodes a row's month and bucket as a single partition ID."""
        return f"{MONTH} * {MAX_BUCKETS} + {self._levels.get(BUCKET_COLUMN, 0)}"

    def in_folders(self, partition_ids: Iterable[int]) -> Column:
        return _isin(self.folder_number, partition_ids)

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table was never written.

        If `months` is given, other partitions are pruned before their files are listed.
        """
        return self._scan(self.path, self._paths(months)).drop(
            SINGLE_PARTITION_COLUMN, BUCKET_COLUMN
        )

    def read_folders(self, partition_ids: Collection[int]) -> DataFrame:
        """Read the given partitions without opening files in any others."""
        df = self._scan(
            self.path,
            self._paths(
                {partition_id // MAX_BUCKETS for partition_id in partition_ids}
            ),
        )
        if BUCKET_COLUMN in self._levels:
            df = df.filter(
                _isin(f"{MONTH} * {MAX_BUCKETS} + {BUCKET_COLUMN}", partition_ids)
            )
        return df.drop(BUCKET_COLUMN)

    def append(self, rows: DataFrame) -> None:
        self._write(rows, "append")
        self._on_change(self)

    def append_absent(self, rows: DataFrame, among: DataFrame | None = None) -> None:
        """Append only rows whose key is not already in the table, so replays are idempotent.

        `among` limits the lookup to the subset of the table that could contain those keys.
        """
        self.append(
            find_new_records(
                self.read() if among is None else among, rows, self.spec.key
            )
        )

    def replace_months(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows`, which may be derived from this table."""
        self.recover()
        self._swap(rows)
        self._on_change(self)

    def merge(
        self, merge_fn: Callable[..., DataFrame], partition_ids: Collection[int]
    ) -> None:
        """Rewrite the given partitions by applying `merge_fn`, which must not leave any of them empty.

        Rows it adds to other partitions are appended. `merge_fn` may be passed an `arrange` function
        to rebalance the rows it adds or moves; the remaining rows are then rewritten without a shuffle.
        """
        existing_df = self.read_folders(partition_ids)
        new_df = merge_fn(self.read_folders(()))
        is_compact = _count_small_files(existing_df) <= _SMALL_FILES_PER_FOLDER * len(
            partition_ids
        )
        merged_df = (
            merge_fn(existing_df, arrange=self._arrange)
            if is_compact
            else merge_fn(existing_df)
        )
        writes = [
            lambda: self._write(
                new_df.filter(~self.in_folders(partition_ids)), "append"
            )
        ]
        if partition_ids:
            writes.append(
                lambda: self._swap(
                    merged_df.filter(self.in_folders(partition_ids)),
                    is_arranged=is_compact,
                )
            )
        run_concurrently(self.spark, *writes)
        self._on_change(self)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table. `rows` may be derived from it unless it is partitioned by month."""
        self.recover()
        partition_path = files.join(self.path, f"{SINGLE_PARTITION_COLUMN}=0")
        if old_files := files.list_folder(self.spark, partition_path):
            self._swap(rows)
            if files.list_folder(self.spark, partition_path) == old_files:
                # The input was empty, so the dynamic overwrite replaced no partition.
                self.clear()
        else:
            self._write(rows, "overwrite", partitionOverwriteMode="static")
        self._on_change(self)

    def clear(self) -> None:
        """Truncate the table, creating it if it does not exist."""
        self._write(
            create_empty_df(self.spark, self._columns),
            "overwrite",
            partitionOverwriteMode="static",
        )
        self._on_change(self)

    def compact(self, months: Iterable[int]) -> None:
        """Compact the small files left by repeated appends in the given months."""
        self.replace_months(self.read(months))

    def recover(self) -> None:
        """Complete a partition overwrite that was interrupted after all its output was staged.

        Spark may already have emptied or deleted any target partition, so every partition still in
        the staging directory is committed again. Call this before reading rows that will be rewritten.
        """
        for name in files.list_folder(self.spark, self.path):
            staging_dir = files.join(self.path, name)
            contents = (
                files.list_folder(self.spark, staging_dir)
                if name.startswith(_STAGING_PREFIX)
                else ()
            )
            if _SUCCESS_MARKER not in contents:
                continue
            partition_paths = [
                files.join(staging_dir, entry) for entry in contents if "=" in entry
            ]
            self._swap(self._scan(staging_dir, partition_paths))
            finished_dir = files.join(self.path, f".finished{name}")
            files.move(self.spark, staging_dir, finished_dir)
            self._on_change(self)
            logger.warning(
                "Finished an interrupted write; %s is no longer needed", finished_dir
            )

    def publish_as(self, name: str) -> None:
        """Register this as an external table in the catalog and sync its partitions."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(self._columns)}) USING parquet"
            f" PARTITIONED BY ({', '.join(self._levels)}) LOCATION {{path}}",
            path=files.qualify_path(self.spark, self.path),
        )
        self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")

    def _paths(self, months: Iterable[int] | None) -> list[str]:
        if months is None:
            return [self.path] if self.exists() else []
        partition_names = files.list_folder(self.spark, self.path) & {
            f"{MONTH}={month}" for month in months
        }
        return [files.join(self.path, name) for name in sorted(partition_names)]

    def _scan(self, base_path: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self._columns)
        return (
            self.spark.read.schema(to_ddl(self._columns))
            .option("basePath", base_path)
            .parquet(*paths)
        )

    def _arrange(self, rows: DataFrame) -> DataFrame:
        with_partition_cols = rows.withColumns(
            {name: F.expr(expr) for name, expr in self._levels.items()}
        )
        return with_partition_cols.hint("rebalance", *self._levels).select(
            *rows.columns
        )

    def _swap(self, rows: DataFrame, is_arranged: bool = False) -> None:
        self._write(rows, "overwrite", is_arranged, partitionOverwriteMode="dynamic")

    def _write(
        self, rows: DataFrame, mode: str, is_arranged: bool = False, **options: str
    ) -> None:
        cast_exprs = [
            f"CAST(`{name}` AS {dtype})" for name, dtype in self.spec.columns.items()
        ]
        rows = rows.selectExpr(
            *cast_exprs, *(f"{expr} AS {name}" for name, expr in self._levels.items())
        )
        if self.spec.monthly and not is_arranged:
            # Rebalancing splits large partitions across tasks and writes each small one as a single file.
            rows = rows.hint("rebalance", *self._levels)
        # Hadoop commits everything in the job attempt directory, and all Spark jobs share attempt 0.
        # A unique attempt ID avoids committing leftover output from a killed job.
        options["mapreduce.job.application.attempt.id"] = str(
            1 + secrets.randbelow(2**31 - 1)
        )
        options["mapreduce.fileoutputcommitter.marksuccessfuljobs"] = "true"
        options["compression"] = parquet_codec(self.spark)
        write_table(rows, self.path, mode, partition_by=list(self._levels), **options)
