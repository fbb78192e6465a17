"""Test the skew-resistant operators against plain Python, using multi-partition shuffles throughout."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate

import pytest

from chatmart.operators.flatten import channel_stars, message_stars
from chatmart.operators.joins import salted_join, lookup_join, mark_candidates
from chatmart.operators.messages import filter_history_window, search_messages
from chatmart.operators.numbering import number_rows
from chatmart.operators.responses import split_responses
from chatmart.operators.sequences import with_previous, with_running_total
from chatmart.operators.sessions import sessions_with_participants
from chatmart.operators.similarity import candidate_pairs, most_similar_sets
from chatmart.schemas import STAR_LIST
from tests.support import multiset, make_df, make_page, collect_rows


def make_skewed_keys(rng: random.Random, size: int) -> list[str]:
    return [rng.choice(["hot", "hot", f"k{rng.randrange(20)}"]) for _ in range(size)]


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_splits_responses_by_status_and_stars_by_type(spark):
    star_fields = {"channel": "C1", "message": {"type": "Message", "ts": "1.5"}}
    items = [
        {"type": item_type, **star_fields}
        for item_type in ("CHANNEL", "message", "file", None)
    ]
    pages = [make_page(1, items=items), make_page(2, items=items, paging={"count": 0})]
    pages += [make_page(3, ok=False, items=items), make_page(4, ok=None)]
    successful, failed = split_responses(make_df(spark, STAR_LIST.pages, pages))

    assert (
        collect_rows(successful, "fetch_seq"),
        collect_rows(failed, "fetch_seq"),
    ) == (multiset((1,), (2,)), multiset((3,), (4,)))
    assert collect_rows(
        channel_stars(successful), "item_index", "epoch_ts"
    ) == multiset((0, None))
    assert collect_rows(
        message_stars(successful), "item_index", "epoch_ts"
    ) == multiset((1, "1.5"))


@pytest.mark.parametrize(
    ("oldest", "latest"),
    [
        (1451606400, 1451606401),
        (Decimal("1451606399.5"), Decimal("1451606400.5")),
        (-5, 10**11),
        (9, 8),
    ],
)
def test_history_window_compares_exact_timestamp_values(spark, oldest, latest):
    seconds = (
        "0",
        "15",
        "0145160640",
        "1451606399",
        "1451606400",
        "1451606401",
        "9999999999",
    )
    timestamps = [
        second + fraction
        for second in seconds
        for fraction in ("", ".0", ".000001", ".5", ".500001")
    ]
    messages = make_df(
        spark,
        "epoch_ts string",
        zip([*timestamps, "1451606400.5 ", "1451606400.2e0", None]),
    )
    assert collect_rows(filter_history_window(messages, oldest, latest)) == Counter(
        (ts,) for ts in timestamps if oldest < Decimal(ts) <= latest
    )


@pytest.mark.parametrize("namesakes", [0, 2, 105])
def test_search_covers_all_channels_with_matching_name(spark, namesakes):
    ids = [f"C{n}" for n in range(namesakes + 1)]
    channels = make_df(
        spark, "channel_id string, name string", zip(ids, ["Ops", *["ops"] * namesakes])
    )
    texts = ["at 100%", "AT 100%_", "at 1000", None]
    messages = make_df(
        spark, "channel_id string, text string", [(c, t) for c in ids for t in texts]
    )
    assert collect_rows(
        search_messages(messages, channels, "ops", "At 100%")
    ) == Counter((channel, text) for channel in ids[1:] for text in texts[:2])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(split_session, how):
    df = make_df(
        split_session,
        "k string, a int",
        [("x", 1), ("x", 1), ("y", 2), (None, 3), ("", 4)],
    )
    lookup_df = make_df(
        split_session, "k string, b int", [("x", 5), (None, 6), ("z", 7)]
    )
    assert collect_rows(lookup_join(df, lookup_df, "k", how)) == collect_rows(
        df.join(lookup_df, "k", how)
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(
            make_df(spark, "k int", [(1,)]), make_df(spark, "k bigint", [(1,)]), "k"
        )


def test_salted_join_matches_builtin_join(split_session):
    rng = random.Random(1)
    left_df = make_df(
        split_session, "a int, k string", enumerate(make_skewed_keys(rng, 200))
    )
    right_df = make_df(
        split_session, "b int, k string", enumerate(make_skewed_keys(rng, 30))
    )
    assert collect_rows(salted_join(left_df, right_df, "k", "a")) == collect_rows(
        left_df.join(right_df, "k")
    )


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_rows_are_numbered_in_order_without_gaps(split_session, size):
    values = random.Random(2).sample(range(-(10**12), 10**12), size)
    numbered = number_rows(make_df(split_session, "v bigint", zip(values)), ["v"], "n")
    assert collect_rows(numbered, "n", "v") == multiset(*enumerate(sorted(values), 1))


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_lag_and_running_totals_span_chunk_boundaries(split_session, width):
    rng = random.Random(3)
    pairs = list(zip(make_skewed_keys(rng, 300), rng.sample(range(1000), 300)))
    df = make_df(split_session, "k string, t int", pairs).selectExpr(
        "*", f"t DIV {width} AS chunk"
    )
    times_by_key = {key: sorted(times) for key, times in group_by_key(pairs).items()}

    assert collect_rows(
        with_previous(df, ["k"], "chunk", ["t"], ["t"]), "k", "t", "previous.t"
    ) == Counter(
        (key, *pair)
        for key, times in times_by_key.items()
        for pair in zip(times, [None, *times])
    )
    totals = with_running_total(df, ["k"], "chunk", ["t"], "t")
    assert collect_rows(totals, "k", "t", "running_total") == Counter(
        (key, *pair)
        for key, times in times_by_key.items()
        for pair in zip(times, accumulate(times))
    )


@pytest.mark.parametrize("gap", [600, 1800, 100_000])
def test_sessions_span_day_boundaries(split_session, gap):
    rng = random.Random(4)
    posts = [
        (
            key,
            600 * rng.randrange(720) + rng.choice([0, 0, 599]),
            rng.choice([None, *"abcdefg"]),
        )
        for key in make_skewed_keys(rng, 3000)
    ]
    expected = Counter()
    for key, key_posts in group_by_key((key, rest) for key, *rest in posts).items():
        sessions = []
        for second, author in sorted(key_posts, key=lambda post: post[0]):
            if not sessions or second - sessions[-1][-1][0] > gap:
                sessions.append([])
            sessions[-1].append((second, author))
        for s in sessions:
            expected[
                key,
                s[0][0],
                s[-1][0],
                len(s),
                len({author for _, author in s} - {None}),
            ] += 1

    df = make_df(split_session, "k string, second bigint, author string", posts)
    df = df.selectExpr("*", "second DIV 86400 AS day")
    assert collect_rows(sessions_with_participants(df, "k", "author", gap)) == expected


@pytest.mark.parametrize("hub_degree", [1, 4, 30, 1000])
def test_most_similar_sets_is_exact_for_any_hub_degree(split_session, hub_degree):
    rng = random.Random(5)
    element_probs = {
        "everywhere": 0.95,
        "half": 0.5,
        "third": 0.3,
        **{f"e{n}": 0.03 for n in range(60)},
    }
    sets = {
        f"s{n}": {e for e, prob in element_probs.items() if rng.random() < prob}
        for n in range(90)
    }
    expected = Counter()
    for name, elements in sets.items():
        neighbours = sorted(
            (
                -len(elements & other_elements) / len(elements | other_elements),
                other_name,
                len(elements & other_elements),
            )
            for other_name, other_elements in sets.items()
            if other_name != name and elements & other_elements
        )
        for rank, (neg_jaccard, other_name, overlap) in enumerate(neighbours[:3], 1):
            expected[name, rank, other_name, overlap, -neg_jaccard] += 1

    pairs = [(name, element) for name, elements in sets.items() for element in elements]
    df = make_df(
        split_session,
        "s string, e string",
        [*pairs, *pairs[:9], (None, "half"), ("s1", None)],
    )
    assert collect_rows(most_similar_sets(df, 3, hub_degree)) == expected


def test_candidate_pairs_scale_linearly_with_bots_in_every_channel(spark):
    def count_pairs(num_channels: int) -> int:
        rng = random.Random(6)
        # Apart from the bots, each member is in about 100 channels.
        memberships = [
            (c, m)
            for c in range(num_channels)
            for m in [-1, -2, *rng.sample(range(num_channels // 20), 5)]
        ]
        return candidate_pairs(
            make_df(spark, "channel int, member int", memberships), 5
        ).count()

    assert count_pairs(2_000) < 2.5 * count_pairs(1_000) < 2_000**2 / 4


def test_mark_candidates_has_no_false_negatives_and_few_false_positives(split_session):
    df = make_df(split_session, "k bigint", zip([None, *range(20_000)]))
    target_keys = {None, *range(0, 20_000, 4)}
    marked_rows = mark_candidates(
        df, make_df(split_session, "k int", zip([*target_keys] * 2)), "k"
    ).collect()

    candidates = {row.k for row in marked_rows if row.is_candidate}
    assert (
        len(marked_rows) == 20_001
        and target_keys <= candidates
        and len(candidates - target_keys) < 20
    )
    assert collect_rows(mark_candidates(df, df.limit(0), "k"), "is_candidate") == {
        (False,): 20_001
    }
