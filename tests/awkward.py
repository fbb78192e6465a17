"""Generate a small synthetic workspace in which nearly every row is an edge case.

Values are sampled from short lists to produce duplicate keys, timestamp ties and boundary values.
All text, including the deliberately malformed responses, is synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count

from chatmart import schemas

MEMBER_IDS = [f"U{n}" for n in range(12)] + ["u1", "U\U0001f600", "UＡ"]
CHANNEL_IDS = [f"C{n}" for n in range(8)] + ["c1", "All"]
UNMATCHED_IDS = ["X9", "Unknown", ""]
TEXTS = [
    None,
    "",
    " ",
    "Deploy now",
    "redeployed",
    'it\'s "fine"\nreally',
    "<@U1> and <@U1|one> and <@U2|a b> <@u3> <@> <@U4|<x>> <@X9>",
    "größer ДА 新年 <https://x.example/deploy> a<b",
    "café",
    "café",
    "\U0001f600" * 130,
]
INVALID_TIMESTAMPS = [
    "",
    " 1467000000.5",
    "1467000000,5",
    "-1467000000",
    "1467000000.",
    "1467000000.5\n",
]
INVALID_TIMESTAMPS += ["1467000000.1234567", "14670000000", "1e9", "١٤٦٧"]
# Default window boundaries, a DST gap and overlap, and the start of a fiscal year.
BOUNDARY_EPOCHS = [
    1451606400,
    1459468800,
    1459555200,
    1464134400,
    1466726400,
    1469664000,
    1483228800,
]
BOUNDARY_EPOCHS += [1457836200, 1478413800, 1443657600]
ZONES = [None, "", "UTC", "+05:00", "america/new_york", "Nowhere/Else", "SystemV/EST5"]
ZONES += [
    "America/New_York",
    "Asia/Kathmandu",
    "Australia/Sydney",
    "America/Argentina/Salta",
]
EMOJI = [None, "", "+1", "+1::skin-tone-2", "Tada", "tada", "x" * 51]
MALFORMED_BODIES = [
    None,
    "",
    "<html>502</html>",
    '{"ok":true',
    '{"ok":true} x',
    '[{"ok":true}]',
    "null",
]
MALFORMED_BODIES += [
    "{'ok':true}",
    "{}",
    '{"ok":"true"}',
    '{"ok":1,"error":7}',
    '{"ok":true}}',
]
MALFORMED_BODIES += ['{"ok":true}],"x":[1', '{"ok":true}],"closed":true} junk']


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        # Use a large sequence step so that responses occasionally fall into different chunks.
        self.sequence = count(1, 9_001)
        self.keys = sorted(
            {(self.channel(), self.member(), self.time()) for _ in range(700)}
        )

    def some(self, item_factory, max_size: int = 4):
        if self.random.random() < 0.1:
            return None
        size = self.random.randint(0, max_size)
        return [
            None if self.random.random() < 0.08 else item_factory() for _ in range(size)
        ]

    def maybe(self, value):
        return None if self.random.random() < 0.15 else value

    def flags(self, *names: str) -> dict:
        return {name: self.pick([True, False, False, False, None]) for name in names}

    def member(self) -> str:
        return self.pick(MEMBER_IDS + MEMBER_IDS[:3] * 3 + UNMATCHED_IDS)

    def channel(self) -> str:
        return self.pick(CHANNEL_IDS + ["C0"] * 6 + UNMATCHED_IDS)

    def time(self) -> str:
        if self.random.random() < 0.06:
            return self.pick(INVALID_TIMESTAMPS + ["2147483648.000001", "0400000000.5"])
        epoch_seconds = self.pick(BOUNDARY_EPOCHS) + self.pick(
            [0, 0, -1, 1, 1799, 1800, -1800, 1801, 3600, 90_000]
        )
        return f"{epoch_seconds}{self.pick(['', '.0', '.000000', '.000001', '.5', '.999999'])}"

    def user_entry(self) -> dict:
        return {
            "id": self.maybe(self.member()),
            "name": self.pick([None, "ada", "ada", "Ada"]),
            "real_name": self.pick(TEXTS[:2]),
            "tz": self.pick(ZONES[-2:]),
            "profile": self.maybe(
                {"email": self.maybe("a@mail.example"), "image_512": "a.png"}
            ),
            **self.flags(
                "is_deleted", "is_admin", "is_owner", "is_primary_owner", "is_bot"
            ),
        }

    def channel_entry(self) -> dict:
        return {
            "id": self.maybe(self.channel()),
            "name": self.pick([None, "general", "random"]),
            "created": self.pick([None, 0, 1388534400]),
            "creator": self.maybe(self.member()),
            "members": self.some(self.member, 6),
            "topic": self.maybe({"value": self.pick(TEXTS), "creator": self.member()}),
            "purpose": self.maybe({"value": self.pick(TEXTS), "creator": None}),
            **self.flags("is_deleted", "is_archived", "is_general", "is_member"),
        }

    def group_entry(self) -> dict:
        return {
            "id": self.pick([None, "S1", "S2", "S3", "s1"]),
            "name": self.pick(TEXTS),
            "description": self.pick(TEXTS),
            "handle": self.maybe("ops"),
            "users": self.some(self.member),
            "prefs": self.maybe({"channels": self.some(self.channel)}),
        }

    def kind(self, *extra_types: str) -> str | None:
        return self.pick(["message"] * 8 + ["MESSAGE", " message", None, *extra_types])

    def star(self) -> dict:
        channel_id, author_id, ts = self.pick(self.keys[::40])
        message = {"type": self.kind(), "ts": self.maybe(ts), "user": author_id or None}
        item_type = self.kind("channel", "Channel", "file")
        return {
            "type": item_type,
            "channel": self.maybe(channel_id),
            "message": self.maybe(message),
        }

    def history_item(self, channel_id: str) -> dict:
        _, author_id, ts = self.pick(
            [key for key in self.keys if key[0] == channel_id][::3]
        )
        return {
            "type": self.kind("other"),
            "ts": None if self.random.random() < 0.03 else ts,
            "user": author_id or None,
            "text": self.pick([*TEXTS[:5], "nul\0"]),
            "reactions": self.some(
                lambda: {"name": self.pick(EMOJI), "users": self.some(self.member)}, 2
            ),
        }

    def response(
        self, endpoint: schemas.Endpoint, export_id: int, may_fail: bool
    ) -> dict:
        if endpoint is schemas.HISTORY:
            channel_id = self.channel()
            items = self.some(lambda: self.history_item(channel_id), 12)
            fields = {
                "channel_id": channel_id,
                "oldest": self.pick(
                    [None, "0", "0", "1466726400", "1469664000.5", "junk"]
                ),
                "latest": (
                    self.pick([*(items or []), None]) or self.history_item(channel_id)
                )["ts"],
                "has_more": self.pick([True, False, None]),
                "messages": items,
            }
        elif endpoint is schemas.STAR_LIST:
            paging = {
                "count": self.pick([0, None, 9, 9, 9]),
                "pages": self.pick([None, 1, 2, 3]),
            }
            fields = {
                "member_id": self.member(),
                "page_no": self.pick([1, 2]),
                "paging": self.maybe(paging),
                "items": self.some(self.star, 8),
            }
        else:
            entry_factories = {
                "members": self.user_entry,
                "channels": self.channel_entry,
            }
            fields = {
                endpoint.payload: self.some(
                    entry_factories.get(endpoint.name, self.group_entry)
                )
            }
        export_start = datetime(2016, 3, 13, 2) + timedelta(days=100 * export_id)
        return {
            "fetch_seq": next(self.sequence),
            "export_id": export_id,
            "fetched_at": export_start
            + timedelta(seconds=self.pick([0.25, 599.999999, 600, 86_400])),
            "ok": self.pick([True] * 6 + [False, None]) if may_fail else True,
            "error": self.pick([None, None, "ratelimited", "Ratelimited"]),
            **fields,
        }

    def line(self, endpoint: schemas.Endpoint, may_fail: bool) -> dict:
        response = self.response(endpoint, 0, may_fail)
        body = {name: response[name] for name in ("ok", "error", *endpoint.body)}
        return {
            "fetch_seq": response["fetch_seq"],
            "folder": endpoint.name,
            "request_id": self.maybe(response.get(endpoint.subject)),
            "body": json.dumps(
                {**body, "extra": [{}]}, ensure_ascii=self.pick([True, False])
            ),
        }

    def landed(self, rows: list) -> list:
        """Duplicate some rows and shuffle the result to simulate out-of-order, at-least-once delivery."""
        rows = rows + self.random.sample(rows, len(rows) // 5)
        self.random.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every table in the dataset, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    tables, lines = {}, []
    for endpoint in schemas.ENDPOINTS:
        size = 40 if endpoint.subject else 8
        tables[endpoint.table] = generator.landed(
            [
                generator.response(endpoint, export_id, export_id % 2 == 1)
                for export_id in range(4)
                for _ in range(size)
            ]
        )
        lines += [
            generator.line(endpoint, endpoint.subject is not None) for _ in range(size)
        ]
    for body in MALFORMED_BODIES:
        lines.append(
            (
                next(generator.sequence),
                generator.pick(["members", "stars", "history"]),
                "U5",
                body,
            )
        )
    lines.append((next(generator.sequence), "odd folder: 100%", None, '{"ok":true}'))
    tables["landed_lines"] = generator.landed(lines)

    stored_keys = generator.random.sample(generator.keys, len(generator.keys) * 2 // 3)
    tables["messages"] = [
        (3 * n, *key, generator.pick(TEXTS)) for n, key in enumerate(stored_keys)
    ]
    reactions = {
        (
            3 * generator.random.randrange(len(stored_keys) + 9),
            generator.pick(EMOJI[1:]),
            generator.member(),
        )
        for _ in range(500)
    }
    tables["reactions"] = sorted(reactions)
    tables["members"] = [
        {
            "member_id": member_id,
            "name": generator.pick(TEXTS),
            "real_name": generator.pick(TEXTS),
            "time_zone": ZONES[-n % len(ZONES)],
            **generator.flags("is_deleted", "is_admin", "is_bot"),
        }
        for n, member_id in enumerate([*MEMBER_IDS[1:], "Unknown"])
    ]
    tables["channels"] = [
        {
            "channel_id": channel_id,
            "name": ["general", "General", None][n % 3],
            "created_epoch": [None, -1, 0, 1420070399, 9999999999, 10000000000][n % 6],
            "creator_member_id": generator.maybe(generator.member()),
            "topic": generator.pick(TEXTS),
            **generator.flags("is_archived", "is_general"),
        }
        for n, channel_id in enumerate([*CHANNEL_IDS, "Cquiet", "Unknown"])
    ]
    tables["channel_members"] = [
        (generator.maybe(generator.member()), generator.maybe(generator.channel()))
        for _ in range(120)
    ]
    stars = [
        (
            generator.member(),
            "message",
            generator.maybe(generator.channel()),
            generator.time(),
        )
        for _ in range(40)
    ]
    tables["stars"] = generator.landed(stars)
    tables["user_groups"] = [("S1", "stale"), ("S7", None)]
    tables["group_members"] = [("U1", "S7"), (None, "S7")]
    tables["group_channels"] = [("C1", "S7")] * 2
    tables["load_log"] = [
        (1, Decimal("1451606400.000001"), datetime(2016, 7, 3)),
        (7, Decimal("1466726400"), datetime(2016, 7, 1)),
        (2, Decimal("1469000000.5"), datetime(2016, 7, 2)),
    ]
    return tables
