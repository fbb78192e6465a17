"""Filter, deduplicate, decontaminate and encode raw documents into token IDs.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Its output
is written to Parquet before the next stage starts. Every stage except the last preserves its input
columns, including any extra ones. All stages accept empty input.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmart import files
from chatmart.llm import bpe
from chatmart.llm.decontamination import mark_contaminated
from chatmart.llm.documents import read_table, apply_preserving_columns
from chatmart.llm.near_dedup import drop_near_duplicates
from chatmart.llm.passage_dedup import remove_repeated_passages
from chatmart.llm.quality_rules import apply_quality_rules, select_trusted_documents
from chatmart.llm.queries import ENCODING_TOKENIZER
from chatmart.llm.vocabularies import tokenizer_path
from chatmart.scratch import scratch_scope, stage_result
from chatmart.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows are kept or dropped together.
    """
    trusted_df = select_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    return apply_preserving_columns(
        docs, lambda df: apply_quality_rules(df, trusted_df).filter("kept")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Rows with null text or no words are all kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left with no words.

    `n_chars` is set to the resulting text length. Null texts, empty texts and duplicate rows are kept.
    """
    keep_condition = (F.col("n_removed_words") == 0) | F.col("text").rlike(r"[^ \t-\r]")
    deduped_df = apply_preserving_columns(
        docs, lambda df: remove_repeated_passages(df).filter(keep_condition)
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: mark_contaminated(df, benchmark_df).filter("NOT contaminated")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `token_ids`, `n_tokens` and whether the IDs decode to the original text.

    Null text is encoded as an empty string.
    """
    encoded_df = bpe.round_trip(
        docs.select("doc_id", "text"), tokenizer_path(ENCODING_TOKENIZER)
    )
    return encoded_df.selectExpr(
        "doc_id", "token_ids", "n_tokens", "decoded = coalesce(text, '') AS round_trips"
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_quality),
    ("near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, using its `labels` and `benchmark` tables.

    Each stage's output is deleted once the next stage's is written. If `work_folder` is set, all outputs are
    kept there instead, and a rerun resumes after the last completed stage. Use a separate work folder per corpus.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_table(spark, sf_dir, "documents")
        name, stage_fn = STAGES[num_stages - 1]
        persist = (
            partial(_load_or_build_result, folder=files.join(work_folder, name))
            if work_folder
            else stage_result
        )
        return persist(
            spark, lambda: stage_fn(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _load_or_build_result(
    spark: SparkSession, build: Callable[[], DataFrame], folder: str
) -> DataFrame:
    """Load the committed output from `folder`, building it first if none exists.

    Each attempt writes to its own subdirectory, so partial output from a failed attempt is never read or deleted.
    """
    attempts = sorted(
        files.join(folder, name) for name in files.list_folder(spark, folder)
    )
    path = next(
        (
            attempt
            for attempt in attempts
            if files.exists(spark, files.join(attempt, "_SUCCESS"))
        ),
        None,
    )
    if path is None:
        path = files.join(folder, f"attempt-{uuid.uuid4().hex}")
        with scratch_scope():
            build().write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(path)
    return spark.read.parquet(path)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and encode a corpus."
    )
    parser.add_argument(
        "corpus",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token ids")
    parser.add_argument(
        "--work-folder",
        help="keep each stage's result here, and continue from those that it holds",
    )
    args = parser.parse_args()
    run(build_session(), args.corpus, args.work_folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
