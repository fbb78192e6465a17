"""Read-only access to a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from chatmart import files, schemas
from chatmart.schemas import Endpoint, TableSpec
from chatmart.sources.tables import (
    BUCKET_COLUMN,
    MONTH,
    SINGLE_PARTITION_COLUMN,
    in_months,
)


class Dataset:
    """Reader for landed responses and stored tables, each a file or directory named `NAME.parquet`.

    A warehouse root has the same layout, so every report can run against it unchanged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def has(self, spec: TableSpec) -> bool:
        return files.exists(self.spark, files.join(self.root, spec.folder))

    def read(self, spec: TableSpec, months: Iterable[int] | None = None) -> DataFrame:
        """Read a table with its declared schema.

        Tables partitioned by month also include `month_key` and are filtered to `months`, if given.
        """
        reader = self.spark.read.schema(schemas.to_ddl(spec.columns))
        df = reader.parquet(files.join(self.root, spec.folder)).drop(
            SINGLE_PARTITION_COLUMN, BUCKET_COLUMN
        )
        return (
            df.filter(in_months(months))
            if months is not None and MONTH in df.columns
            else df
        )

    def pages(self, endpoint: Endpoint) -> DataFrame:
        return self.read(endpoint.pages)

    @property
    def landed_lines(self) -> DataFrame:
        return self.read(schemas.LANDED_LINES)

    @property
    def members(self) -> DataFrame:
        return self.read(schemas.MEMBERS)

    @property
    def channels(self) -> DataFrame:
        return self.read(schemas.CHANNELS)

    @property
    def channel_members(self) -> DataFrame:
        return self.read(schemas.CHANNEL_MEMBERS)

    @property
    def messages(self) -> DataFrame:
        return self.read(schemas.MESSAGES)

    @property
    def reactions(self) -> DataFrame:
        return self.read(schemas.REACTIONS)

    @property
    def load_log(self) -> DataFrame:
        return self.read(schemas.LOAD_LOG)
