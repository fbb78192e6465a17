"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatmart import schemas
from chatmart.schemas import TableSpec

DATASET_TABLES = (
    *(endpoint.pages for endpoint in schemas.ENDPOINTS),
    schemas.LANDED_LINES,
    *schemas.STAGE_TABLES,
)


def _to_arrow_table(columns: dict[str, str], rows) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(schemas.to_ddl(columns)))
    )


def make_df(spark: SparkSession, schema: TableSpec | str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing fields with null."""
    if isinstance(schema, TableSpec):
        columns = dict(schema.columns)
    else:
        columns = {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(schema)
        }
    return spark.createDataFrame(
        _to_arrow_table(columns, rows), schemas.to_ddl(columns)
    )


def write_dataset(folder: Path, **rows_by_table) -> str:
    """Write every dataset table as Parquet. Tables not in ``rows_by_table`` are written empty."""
    folder.mkdir(exist_ok=True)
    for spec in DATASET_TABLES:
        columns = dict(spec.columns)
        if spec in schemas.STAGE_TABLES:
            columns.pop("fetch_seq", None)
        pq.write_table(
            _to_arrow_table(columns, rows_by_table.pop(spec.name, [])),
            folder / spec.folder,
        )
    assert not rows_by_table, f"no such tables: {list(rows_by_table)}"
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each dataset table."""
    connection = duckdb.connect()
    for spec in DATASET_TABLES:
        path = Path(folder, spec.folder)
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting ``columns`` first."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def multiset(*rows) -> Counter:
    return Counter(rows)


def data_files(path) -> set[Path]:
    """Return all Parquet files under ``path``. Every write produces new file names."""
    return {file for file in Path(path).rglob("*.parquet") if file.is_file()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        # Back off exponentially so that jobs eventually finish, even on a slow machine.
        delay = 0.1
        while not stop_event.wait(delay):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay *= 1.15

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def make_page(
    fetch_seq: int, export_id: int = 1, ok: bool | None = True, **fields
) -> dict:
    fetched_at = datetime(2016, 8, 1) + timedelta(days=export_id, seconds=fetch_seq)
    header = {
        "fetch_seq": fetch_seq,
        "export_id": export_id,
        "fetched_at": fetched_at,
        "ok": ok,
    }
    return {**header, **fields}


def item(
    ts: str | None, user: str | None = "U1", text: str | None = "hi", **reactions
) -> dict:
    """Build a history item. Extra keyword arguments map emoji names to the users who reacted."""
    reaction_records = [
        {"name": name, "users": users} for name, users in reactions.items()
    ]
    return {
        "type": "message",
        "ts": ts,
        "user": user,
        "text": text,
        "reactions": reaction_records or None,
    }
