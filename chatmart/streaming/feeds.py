"""Helpers for creating, running and backfilling file source streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chatmart import files
from chatmart.schemas import LANDED_LINES, TableSpec, to_ddl
from chatmart.scratch import create_scratch_dir, scratch_scope
from chatmart.sources.landing import write_landing_lines, read_wrapped_lines
from chatmart.sources.tables import parquet_codec, write_table

# A backlog is processed in micro-batches of roughly this many bytes, each committed independently.
BYTES_PER_BATCH = 1 << 40


def read_file_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream files recursively from `folder`: wrapped JSON lines for `LANDED_LINES`, otherwise Parquet."""
    reader = spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
    if spec is LANDED_LINES:
        return read_wrapped_lines(reader, folder)
    return reader.schema(to_ddl(spec.columns)).parquet(folder, recursiveFileLookup=True)


def for_each_batch(
    stream: DataFrame, batch_handler: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls `batch_handler`, which must be idempotent, on each micro-batch."""

    def run_batch(batch: DataFrame, _batch_id: int) -> None:
        # A streaming query may disable AQE in its cloned session, but the batch's joins rely on it.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        with scratch_scope():
            batch_handler(batch)

    return stream.writeStream.foreachBatch(run_batch)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Resume the stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_dir
    ).awaitTermination()


def backfill(
    df: DataFrame,
    spec: TableSpec,
    writer_factory: Callable[[DataFrame], DataStreamWriter],
    num_chunks: int = 2,
) -> None:
    """Replay all rows of an existing table through a stream in `num_chunks` chunks.

    The stream stops after each chunk and resumes from its checkpoint for the next. Rows are
    hash-partitioned by key, so the chunks are evenly sized and not ordered by time.
    """
    spark = df.sparkSession
    work_dir = create_scratch_dir(spark, "backfill")
    staging_dir = files.join(work_dir, "outbox")
    input_dir = files.join(work_dir, "inbox")
    chunked_df = df.withColumn("delivery", F.pmod(F.hash(*spec.key), F.lit(num_chunks)))
    if spec is LANDED_LINES:
        write_landing_lines(chunked_df, staging_dir, "delivery")
    else:
        write_table(
            chunked_df,
            staging_dir,
            partition_by=["delivery"],
            compression=parquet_codec(spark),
        )
    files.make_folder(spark, input_dir)
    for chunk_id in range(num_chunks):
        partition_name = f"delivery={chunk_id}"
        if files.exists(spark, files.join(staging_dir, partition_name)):
            files.move(
                spark,
                files.join(staging_dir, partition_name),
                files.join(input_dir, partition_name),
            )
            run_available_now(
                writer_factory(read_file_stream(spark, input_dir, spec)),
                files.join(work_dir, "checkpoint"),
            )
