"""Held-out accuracy on the supplied tables, and independence from what follows the cut."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from chatmart.functions.epochs import DAY
from chatmart.models import queries
from chatmart.reports.queries import (
    approx_active_authors,
    approx_message_length_quantiles,
)
from chatmart.session import run_concurrently
from tests.support import multiset, connect_duckdb, collect_rows, write_dataset

START_OF_2016 = 1_451_606_400
APRIL_2016 = 1_459_468_800
JUNE_3_2016 = 1_464_912_000

POSTS = """
    SELECT message_id, channel_id, m.member_id, CAST(split_part(epoch_ts, '.', 1) AS BIGINT) AS second,
        strftime(make_timestamp(second * 1000000), '%Y-%m') AS month, coalesce(length(text), 0) AS length,
        message_id IN (SELECT message_id FROM stored_reactions) AS has_reaction,
        is_general IS TRUE AS general,
        CASE WHEN u.member_id IS NULL THEN 'unknown' WHEN is_bot THEN 'bot' ELSE 'human' END AS kind
    FROM stored_messages m
    LEFT JOIN stored_members u ON u.member_id = m.member_id
    LEFT JOIN stored_channels USING (channel_id)
    WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')"""


@pytest.fixture(scope="module")
def folder(sample_dir):
    return sample_dir("sf0.1")


@pytest.fixture(scope="module")
def posts(folder) -> pd.DataFrame:
    relation = connect_duckdb(folder).sql(POSTS)
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)


@pytest.fixture(scope="module")
def results(spark, folder) -> dict[str, pd.DataFrame]:
    """All models, fitted together: one at a time leaves most cores idle."""
    models = (
        queries.predict_reactions,
        queries.predict_member_lapse,
        queries.forecast_daily_messages,
        queries.recommend_channels,
        queries.channel_topics,
        approx_active_authors,
    )

    def run(query) -> tuple[str, pd.DataFrame]:
        return query.__name__, query(spark, folder).toPandas()

    return dict(run_concurrently(spark, *(partial(run, query) for query in models)))


def area_under_roc(outcomes: pd.Series, scores: pd.Series) -> float:
    positives = outcomes.sum()
    return (scores.rank()[outcomes].mean() - (positives + 1) / 2) / (
        len(outcomes) - positives
    )


def test_reaction_predictions(results, posts):
    found = results["predict_reactions"]
    later = posts[posts.second >= START_OF_2016]

    assert found.message_id.is_unique
    assert dict(zip(found.message_id, found.has_reaction)) == dict(
        zip(later.message_id, later.has_reaction)
    )
    assert found.probability.between(0, 1).all()
    assert found.probability.mean() == pytest.approx(
        found.has_reaction.mean(), abs=0.05
    )
    assert area_under_roc(found.has_reaction, found.probability) >= 0.68


def test_lapse_predictions(results, posts):
    found = results["predict_member_lapse"].set_index("member_id")
    days = (posts.second - APRIL_2016) // DAY
    recent = posts[days.between(-90, -1) & (posts.member_id != "")]

    assert found.recent_messages.to_dict() == recent.member_id.value_counts().to_dict()
    assert (
        found.lapsed != found.index.isin(posts[days.between(0, 89)].member_id)
    ).all()
    assert area_under_roc(found.lapsed, found.probability) >= 0.70


def test_the_forecast_beats_both_baselines(results, posts):
    found = results["forecast_daily_messages"]
    daily = pd.crosstab(posts.channel_id, (posts.second - JUNE_3_2016) // DAY)
    daily = daily[daily.loc[:, -84:-1].sum(axis=1) > 0]
    actual = daily.loc[:, 0:27].to_numpy()
    last_week = daily.loc[:, -7:-1].to_numpy()
    table = found.pivot(index="channel_id", columns="date_key")

    assert list(table.index) == list(daily.index)
    assert (table.actual.to_numpy() == actual).all()
    assert (found.forecast >= 0).all()
    error = ((table.forecast.to_numpy() - actual) ** 2).sum()
    assert error < min((actual**2).sum(), ((np.tile(last_week, 4) - actual) ** 2).sum())
    assert found.forecast.sum() == pytest.approx(actual.sum(), rel=0.25)


def test_recommendations_beat_popularity(results, posts):
    found = results["recommend_channels"].sort_values("suggestion_rank")
    people = posts[(posts.member_id != "") & (posts.kind != "bot") & ~posts.general]
    history = people[people.second < START_OF_2016]
    later = people[people.second >= START_OF_2016]
    used = history.groupby("member_id").channel_id.agg(set)
    popular = (
        history.groupby("channel_id")
        .member_id.nunique()
        .sort_values(ascending=False, kind="stable")
    )

    assert set(found.member_id) == set(used.index)
    for member, own in found.groupby("member_id"):
        assert (
            list(own.suggestion_rank) == [1, 2, 3, 4, 5]
            and own.score.is_monotonic_decreasing
        )
        assert len(set(own.channel_id) & set(popular.index) - used[member]) == 5
    baseline = {
        (m, c)
        for m in used.index
        for c in [c for c in popular.index if c not in used[m]][:5]
    }
    happened = set(zip(later.member_id, later.channel_id))
    assert len(happened & set(zip(found.member_id, found.channel_id))) > 2 * len(
        happened & baseline
    )


def test_members_with_few_unused_channels_get_them_all(spark, tmp_path):
    used = {"U1": "ABCDEFG", "U2": "ABCDE", "U3": "A"}
    messages = [
        (channel, member) for member, channels in used.items() for channel in channels
    ]
    folder = write_dataset(
        tmp_path, messages=[(n, *key, "1400000000") for n, key in enumerate(messages)]
    )
    found = queries.recommend_channels(spark, folder).toPandas()
    assert found.groupby("member_id").channel_id.agg(set).to_dict() == {
        "U2": set("FG"),
        "U3": set("BCDEF"),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_tight(spark, sample_dir, scale):
    found = queries.member_segments(spark, sample_dir(scale)).toPandas()
    points = np.log1p(
        found[["messages", "channels", "reactions_given", "reactions_received"]]
    )
    means = points.groupby(found.segment).mean()
    distances = ((points.to_numpy()[:, None] - means.to_numpy()) ** 2).sum(axis=2)
    own = distances[np.arange(len(found)), found.segment]

    assert list(means.index) == [0, 1, 2, 3, 4]
    assert (own <= distances.min(axis=1)).mean() >= 0.95
    assert own.sum() <= 0.25 * ((points - points.mean()) ** 2).to_numpy().sum()


def test_topics_follow_the_channels_names(results, folder):
    described = results["channel_topics"]
    stored = (
        connect_duckdb(folder).sql("SELECT channel_id FROM stored_channels").fetchall()
    )
    assert {channel for (channel,) in stored} <= set(described.channel_id)

    found = described.dropna(subset="topic")
    leading = found[found.topic_rank == 1].dropna()
    # The model never sees the names, and each begins with its channel's subject.
    subjects = leading.channel_name.str.split("-").str[0]

    assert found.groupby("channel_id").share.sum().to_numpy() == pytest.approx(1)
    assert (
        np.mean(
            [
                subject in words.split()
                for subject, words in zip(subjects, leading.topic_words)
            ]
        )
        > 0.8
    )


def test_a_dominant_channel_and_rare_words_get_topics_of_their_own(spark, tmp_path):
    # Made-up messages. The first channel has nine words in ten.
    texts = (
        [("C1", "the deploy failed")] * 90
        + [("C2", "the pizza came")] * 8
        + [("C3", "the zebra yawns")] * 2
    )
    messages = [
        (n, channel, "U1", str(n), text) for n, (channel, text) in enumerate(texts)
    ]
    folder = write_dataset(
        tmp_path, messages=messages, channels=[(f"C{n}",) for n in range(1, 5)]
    )
    leading = queries.channel_topics(spark, folder, count=8).where(
        "coalesce(topic_rank, 1) = 1"
    )
    first_word = {
        row.channel_id: row.topic_words and row.topic_words.split()[0]
        for row in leading.collect()
    }
    assert first_word.keys() == {"C1", "C2", "C3", "C4"} and first_word["C4"] is None
    assert all(first_word[channel] in text.split()[1:] for channel, text in texts)


def test_segments_show_each_authors_counts(spark, tmp_path):
    messages = [(1, "C1", "U1", "1"), (2, "C2", "U1", "junk"), (3, "C1", "U1", "3")]
    messages += [(4, "C1", "U2", "4"), (5, "C1", "", "5")]
    reactions = [
        (1, "a", "U2"),
        (1, "b", "U2"),
        (2, "a", "U1"),
        (99, "a", "U2"),
        (5, "a", "U3"),
    ]
    found = queries.member_segments(
        spark, write_dataset(tmp_path, messages=messages, reactions=reactions)
    )
    assert collect_rows(found.drop("segment")) == multiset(
        ("U1", 3, 2, 1, 3), ("U2", 1, 1, 3, 0)
    )


@pytest.mark.parametrize(
    ("query", "cut", "key", "value"),
    [
        (queries.predict_reactions, START_OF_2016, ["message_id"], "probability"),
        (queries.predict_member_lapse, APRIL_2016, ["member_id"], "probability"),
        (
            queries.forecast_daily_messages,
            JUNE_3_2016,
            ["channel_id", "date_key"],
            "forecast",
        ),
        (
            queries.recommend_channels,
            START_OF_2016,
            ["member_id", "channel_id"],
            "score",
        ),
    ],
)
def test_nothing_leaks_from_after_the_cut(
    spark, sample_dir, tmp_path, query, cut, key, value
):
    whole = sample_dir("sf0.01")
    tables = connect_duckdb(whole)
    later = f"SELECT message_id FROM ({POSTS}) WHERE second >= {cut}"
    # The reaction model scores the later messages, so only their reactions can be withheld.
    kept = (
        "true" if query is queries.predict_reactions else f"message_id NOT IN ({later})"
    )
    withheld = write_dataset(
        tmp_path,
        messages=tables.sql(f"FROM stored_messages WHERE {kept}").fetchall(),
        reactions=tables.sql(
            f"FROM stored_reactions WHERE message_id NOT IN ({later})"
        ).fetchall(),
        members=tables.sql("FROM stored_members").fetchall(),
        channels=tables.sql("FROM stored_channels").fetchall(),
    )

    def outputs(folder: str) -> dict:
        return query(spark, folder).toPandas().set_index(key)[value].to_dict()

    one, other = run_concurrently(
        spark, lambda: outputs(whole), lambda: outputs(withheld)
    )
    assert one == pytest.approx(other, rel=1e-9)


def test_author_estimates(results, posts):
    found = results["approx_active_authors"].set_index(
        ["scope", "channel_id", "period"]
    )
    authored = posts[posts.member_id != ""]
    levels = pd.concat(
        authored.assign(scope=scope, channel_id=channel, period=period)
        for scope, channel in (("channel", authored.channel_id), ("workspace", "All"))
        for period in (authored.month, authored.month.str[:4], "All")
    )
    exact = levels.groupby(found.index.names).member_id.agg(["size", "nunique"])

    assert found.messages.to_dict() == exact["size"].to_dict()
    error = (found.authors_estimate.reindex(exact.index) - exact["nunique"]).abs()
    assert (error <= np.maximum(0.05 * exact["nunique"], 1)).all()


def test_length_quantiles(spark, folder, posts):
    groups = posts.groupby(
        [posts.month.str.replace("-", "").astype(int), "kind"]
    ).length.agg(sorted)
    found = approx_message_length_quantiles(spark, folder).collect()

    assert len(found) == len(groups)
    for row in found:
        lengths = groups[row.month_key, row.author_kind]
        n = len(lengths)
        assert (row.messages, row.max_length) == (n, lengths[-1])
        for share, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            places = (
                place for place, length in enumerate(lengths, 1) if length == estimate
            )
            assert any(abs(place - share * n) <= 0.005 * n + 1 for place in places)
