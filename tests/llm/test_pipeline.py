from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chatmart import files
from chatmart.llm.queries import ENCODING_TOKENIZER
from chatmart.llm.vocabularies import tokenizer_path
from chatmart.scratch import get_shared_dir
from tests.llm.corpus import documents, edited, edge_case_rows, prose
from tests.support import make_df

ITEM, PASSAGE = prose(500, 25), prose(501, 60)
CLEAN_DOCS = {n: prose(n, 150) for n in range(40)}
DIRTY_DOCS = {
    100: "too short",
    101: "again and " * 60,
    102: "### ".join(prose(102, 150).split()),
    103: CLEAN_DOCS[1],
    104: edited(CLEAN_DOCS[2], 104, 2),
    105: f"{prose(105, 90)} {PASSAGE}",
    106: f"{PASSAGE} {prose(106, 90)}",
    107: PASSAGE,
    108: f"{prose(108, 90)} {ITEM}",
}


def make_full_schema_documents(spark, rows):
    """Build a DataFrame with the full corpus schema (metadata set to null) plus the conflicting columns."""
    null_string = F.lit(None).cast("string")
    return documents(spark, rows).withColumns(
        {
            "lang": null_string,
            "source": null_string,
            "n_chars": null_string.cast("long"),
        }
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = {
        "documents": make_full_schema_documents(
            spark, [*CLEAN_DOCS.items(), *DIRTY_DOCS.items()]
        ),
        "labels": make_df(
            spark, "doc_id long, quality int", [(n, 1) for n in (*range(20), 9009)]
        ),
        "benchmark": make_df(spark, "item_id long, text string", [(1, ITEM)]),
    }
    root = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_applies_every_stage_and_preserves_clean_documents(spark, folder):
    tokenizer = Tokenizer.from_file(tokenizer_path(ENCODING_TOKENIZER))
    encoded_rows = corpus_pipeline.run(spark, folder).collect()
    texts = {row.doc_id: tokenizer.decode(row.token_ids) for row in encoded_rows}
    assert texts == CLEAN_DOCS | {105: DIRTY_DOCS[105], 106: prose(106, 90)}
    assert len(encoded_rows) == len(texts) and all(
        row.round_trips for row in encoded_rows
    )


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_all_null_input(spark, folder, name, apply):
    result_df = apply(
        spark, make_full_schema_documents(spark, [(None, None)] * 2), folder
    )
    assert len(result_df.collect()) == (0 if name == "quality_rules" else 2)


EDGE_CASE_ID_COUNTS = Counter(doc_id for doc_id, _ in edge_case_rows())
EXPECTED_RETAINED_IDS = {
    "quality_rules": Counter({None: 1, 9006: 3, 9007: 2, 9009: 1}),
    "near_dedup": EDGE_CASE_ID_COUNTS - Counter({9006: 2, 2**63 - 1: 1}),
}


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, apply):
    docs_df = make_full_schema_documents(spark, edge_case_rows())
    result_df = apply(spark, docs_df, folder)
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) == EXPECTED_RETAINED_IDS.get(
        name, EDGE_CASE_ID_COUNTS
    )
    if name != "bpe_encoding":
        assert result_df.dtypes == docs_df.dtypes
        assert {
            (row.kept, row.contaminated, row.n_removed_words, row["a.b"])
            for row in rows
        } == {("extra",) * 4}
        assert {(row.doc_id, row.text) for row in rows} <= set(edge_case_rows())
    assert apply(spark, make_full_schema_documents(spark, []), folder).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    calls, should_fail = [], [True]

    def first_stage(spark, docs_df, folder):
        calls.append("first")
        return docs_df.filter("doc_id < 10")

    def second_stage(spark, docs_df, folder):
        calls.append("second")
        return docs_df.filter(
            "raise_error('stopped') IS NULL" if should_fail else "doc_id >= 8"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    # Simulate a partial file left behind by a killed writer.
    partial_file = tmp_path / "second" / "attempt-0" / "part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("cut off")

    should_fail.clear()
    for _ in range(2):
        assert sorted(
            row.doc_id
            for row in corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
        ) == [8, 9]
    assert calls == ["first", "second", "second"] and partial_file.exists()


def test_shared_dir_retains_only_final_stage_output(spark, folder, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, lambda spark, docs_df, folder: docs_df) for name in "abc"],
    )
    entries_before = files.list_folder(spark, get_shared_dir(spark))
    assert corpus_pipeline.run(spark, folder).count() == len(CLEAN_DOCS) + len(
        DIRTY_DOCS
    )
    assert len(files.list_folder(spark, get_shared_dir(spark)) - entries_before) == 1
