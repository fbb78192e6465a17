import math
import re
import string
from collections import Counter

import numpy as np
import pytest

from chatmart.llm import queries
from chatmart.llm.documents import read_table
from chatmart.llm.quality_classifier import (
    STATISTICS,
    classify_quality,
    fit_quality_model,
    isotonic_curve,
)
from chatmart.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    select_trusted_documents,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    reference_quality_counts,
    prose,
    split_words,
)
from tests.support import make_df, physical_plan, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def junk(seed: int, words: int) -> str:
    return "### ".join(split_words(prose(seed, words)))


def test_counts_and_base_rules_match_python_reference(spark):
    distinct_words = [f"w{n}" for n in range(100)]
    texts = [
        " ".join(distinct_words[:49]),
        " ".join(distinct_words[:50]),
        " ".join(distinct_words[:75] + distinct_words[:25]),
        " ".join(distinct_words[:74] + distinct_words[:26]),
        "a b\n \n \na b\na b \n\na b\n<#> | $%&*",
        "a a a a",
        "a b c",
        "a b c",
    ]
    rows = [*edge_case_rows(), *enumerate(texts)]
    scored_df = apply_quality_rules(documents(spark, rows), documents(spark, []))
    expected = Counter(
        (doc_id, *(counts := reference_quality_counts(text)), not counts[-1], 0.0)
        for doc_id, text in rows
    )
    assert (
        collect_rows(scored_df, "doc_id", *COUNT_COLUMNS, "kept", "log_ratio")
        == expected
    )
    assert [reference_quality_counts(text)[-1] for text in texts[:4]] == [
        True,
        False,
        False,
        True,
    ]
    assert "Exchange" not in physical_plan(scored_df)


def test_score_is_mean_log_ratio_of_target_and_raw_multinomials(spark):
    rows = [
        *((n, prose(n, 80)) for n in range(30)),
        *((n, junk(n, 80)) for n in range(30, 36)),
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*((n, 1) for n in range(15)), (0, 1), (None, 1), (30, 0), (31, None)],
    )
    docs_df = documents(spark, rows)
    scored_df = apply_quality_rules(
        docs_df,
        select_trusted_documents(docs_df, labels_df),
        QualityRules(buckets=1 << 22),
    )

    def extract_ngrams(text: str) -> list:
        punctuation = re.escape(string.punctuation)
        tokens = re.findall(rf"[{punctuation}]+|[^ {punctuation}]+", text)
        return [*tokens, *zip(tokens, tokens[1:])]

    target_counts, raw_counts = (
        Counter(ngram for _, text in subset for ngram in extract_ngrams(text))
        for subset in (rows[:15], rows)
    )
    for row in scored_df.collect():
        ratios = [
            (target_counts[ngram] + 1)
            / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 1)
            for ngram in extract_ngrams(row.text)
        ]
        assert row.log_ratio == pytest.approx(np.log(ratios).mean(), abs=0.02)
        assert row.kept == (row.doc_id < 30)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_rules_agree_with_held_out_labels(spark, sample_dir, scale):
    docs_df, labels_df = (
        read_table(spark, sample_dir(scale), name) for name in ("documents", "labels")
    )
    scored_df = apply_quality_rules(
        docs_df, select_trusted_documents(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = scored_df.filter("NOT base_failed").join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    assert set(collect_rows(held_out_df, "quality", "kept")) == {(0, False), (1, True)}


def test_distributed_fit_approximates_gaussian_kernel_ridge_regression(spark):
    points = np.random.default_rng(1).standard_normal((300, len(STATISTICS))) * 3 + 5
    labels = (np.abs(points[:, 0] - 5) < 2).astype(float)
    training_df = make_df(
        spark,
        "statistics array<double>, label double",
        list(zip(points.tolist(), labels)),
    )
    model = fit_quality_model(
        training_df.repartition(3), dimensions=400, bandwidth=4.0, ridge=0.1
    )

    features = model.features(points)
    scaled = points / points.std(axis=0)
    kernel = np.exp(-np.square(scaled[:, None] - scaled).sum(axis=2) / (2 * 4.0**2))
    assert np.abs(features @ features.T - kernel).mean() < 0.05
    gradient = (
        features.T @ (features @ model.weights - (labels - labels.mean()))
        + 0.1 * model.weights
    )
    assert np.abs(gradient).max() < 1e-8
    assert np.all(np.diff(model.levels) >= 0) and np.all(np.diff(model.knots) > 0)
    assert np.mean((model.probabilities(points) > 0.5) == labels) > 0.8


def test_isotonic_curve_pools_adjacent_violators_by_weight():
    knots, levels = isotonic_curve(
        np.array([[1, 0.1, 0], [1, 0.2, 1], [3, 0.9, 0], [2, 1.6, 2]])
    )
    assert knots == pytest.approx([0.1, 0.275, 0.8])
    assert levels == pytest.approx([0, 0.25, 1])


def test_classifier_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    folder = sample_dir("sf0.01")
    labels_df = read_table(spark, folder, "labels")
    scores_df = queries.quality_scores(spark, folder)
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) >= 0.97
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out_rows]) < 0.02

    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    flipped_labels_df = labels_df.join(scores_df, "doc_id").selectExpr(
        "doc_id", "IF(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    retrained_scores = dict(
        queries.quality_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert retrained_scores == pytest.approx(
        dict(scores_df.select("doc_id", "score").collect()), abs=1e-6
    )


def test_classifier_scores_every_edge_case_row(spark):
    rows = [
        *edge_case_rows(),
        *((n, (junk, prose)[n % 2](n, 60 + n)) for n in range(60)),
    ]
    labels = [
        *((n, n % 2) for n in range(40)),
        (1, 1),
        (None, 0),
        (9001, None),
        (9006, 1),
        (777, 0),
    ]
    scores = classify_quality(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels)
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scores)
    scores_by_id = dict(scores)
    assert math.isclose(scores_by_id[9001], scores_by_id[9002])
    assert [round(scores_by_id[n]) for n in range(40, 60)] == [0, 1] * 10


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0)], ids=["no labels", "one class"]
)
def test_classifier_returns_constant_score_with_fewer_than_two_classes(
    spark, labels, score
):
    docs_df = documents(spark, [(1, "a b"), (2, None)])
    assert dict(
        classify_quality(docs_df, make_df(spark, LABELS_SCHEMA, labels)).collect()
    ) == {1: score, 2: score}


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    labels_df = make_df(spark, LABELS_SCHEMA, [])
    assert (
        apply_quality_rules(
            docs_df, select_trusted_documents(docs_df, labels_df)
        ).collect()
        == []
    )
    assert classify_quality(docs_df, labels_df).collect() == []
