"""Helpers for reading documents, deriving their keys, and adding computed columns to any document schema."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatmart import files
from chatmart.llm.sieve import build_sieve
from chatmart.llm.words import Texts, blocks

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Size of the Arrow batches sent to Python. An executor holds several off-heap copies of each batch.
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in a corpus folder."""
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def doc_id() -> Column:
    """Return `doc_id` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def text_digest() -> Column:
    """Return a 128-bit digest of the sanitized text."""
    return F.substring(F.unhex(F.sha2(sanitized_text(), 256)), 1, 16).alias("digest")


def document_key() -> Column:
    """Return a hash key that, with `doc_id`, identifies a document even if ids are null or not unique."""
    return F.xxhash64(doc_id(), F.col("text")).alias("key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any with the same names."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct_col)
    new_columns = {
        field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(new_columns).drop(temp_col)


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator to `doc_id` and `text`, preserving the input columns and dropping any it adds."""
    core_columns = ("doc_id", "text")
    passthrough = F.struct("*").dropFields("text").alias("others")
    result = operator(docs.select(*core_columns, passthrough))
    return result.select(
        *(
            name if name in core_columns else F.col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to `BATCH_BYTES`, unless it is explicitly configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[Iterator[pa.Array]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Add columns derived from `input_col`. `compute` must yield one result per row, in order, in any batch size."""
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(batches):
            yield pa.record_batch(dict(columns), schema=arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return with_struct_fields(
        df, F.arrow_udf(evaluate, spark_schema).asNondeterministic()(input_col)
    )


def annotate_texts(
    docs: DataFrame, annotate: Callable[[Texts], Columns], schema: str
) -> DataFrame:
    """Add the columns `annotate` computes for each text, without a shuffle. Only the text is sent to Python."""

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        return (
            annotate(Texts.of(texts[block]))
            for texts in batches
            for block in blocks(texts)
        )

    return with_computed_columns(docs, sanitized_text(), annotate_batches, schema)


def flat_map_texts(
    df: DataFrame, extract: Callable[[pa.RecordBatch, Texts], Columns], schema: str
) -> DataFrame:
    """Apply `extract` to each block of rows and its `text` column, producing zero or more rows per block."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                columns = extract(batch[block], Texts.of(batch["text"][block]))
                yield pa.record_batch(dict(columns), schema=arrow_schema)

    return df.mapInArrow(evaluate, schema)


def split_by_findings(
    docs: DataFrame, findings: DataFrame, output_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those guaranteed to have no finding and candidates left-joined to `findings`.

    `findings` must be staged and unique on `doc_id` and `key`. Each candidate gets its finding, or null,
    in the struct column `output_col`. The first DataFrame is not shuffled.
    """
    is_candidate = build_sieve(findings, F.col("key")).passes(document_key())
    finding = F.col(output_col)
    join_condition = (document_key() == finding["key"]) & doc_id().eqNullSafe(
        finding["doc_id"]
    )
    finding_structs = findings.select(F.struct("*").alias(output_col))
    return docs.where(~is_candidate), docs.where(is_candidate).join(
        finding_structs, join_condition, "left"
    )
