"""A small edge-case dataset in which nearly every row has boundary values or is malformed.

All data is synthetic, including the names, email addresses and corrupted JSON.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from tests.helpers import at, lines, make_records

_BOUNDARY_DATES = """2015-01-01 2023-08-01 2023-08-14 2023-08-16 2023-09-01 2023-11-14 2024-01-01 2024-10-01
    2024-12-23 2024-12-30 2025-01-01 2025-01-06 2025-01-31 2025-03-01 2025-03-31 2025-04-01
    2025-04-07 2025-04-22 2025-04-28""".split()
_TIME_OFFSETS = [
    timedelta(microseconds=-1),
    timedelta(0),
    timedelta(0),
    timedelta(milliseconds=500),
    timedelta(hours=1),
    timedelta(hours=2),
    timedelta(hours=2, microseconds=1),
    timedelta(days=1),
    timedelta(days=7),
]
_OUT_OF_RANGE_TIMESTAMPS = ["1969-12-31T23:59:59.5", "1970-01-01", "2037-01-01"]

_LARGE_INT = 2**40
_REPO_IDS = [_LARGE_INT + 1, _LARGE_INT + 1, _LARGE_INT + 1, 2, 2, 3, 4, 6, -7, 99]
_USER_IDS = [*range(1, 19), 404]
_NAMES = [
    "Ana Bellwether",
    "Ana Bellwether",
    "ana bellwether",
    "Aná Bellwether",
    "Ana  Bellwether",
]
_NAMES += [
    "root",
    "",
    " ",
    "\t",
    None,
    "Bo 😀 Lindqvist",
    "Bo 😁 Lindqvist",
    "Cy",
    "Di",
    "Ed",
]
_EMAILS = [
    "a@acme.example",
    "A@ACME.example",
    "b@ANVIL.Example",
    "b@anvil.example ",
    "É@x.example",
]
_EMAILS += ["é@x.example", "", " ", None, "no-at", "ends@", "two@ats@Mail.example"]
_EMAILS += ["c@mail.example"]
_MESSAGES = [
    "Fixes #1",
    "fix  #2, CLOSED #3 and fix #2",
    "prefix #1 _fix #2",
    "fixes #01",
    None,
]
_MESSAGES += [
    "éresolves #4x",
    "fix\t#1",
    "fix #" + "9" * 30,
    "word " * 20_000 + "Resolved #5",
    "",
]
_ASSET_NAMES = [
    "t_linux_amd64.tgz",
    "t_ARM64-Darwin.zip",
    "t_darwin_linux_arm.zip",
    "t_linuxé386",
    "",
]
_ASSET_NAMES += [
    "t_SHA256SUMS",
    "t_sha256sums.sig",
    "t_ſha256sums",
    "t_armv7_windows10",
]
_MALFORMED_PAYLOADS = [None, "", "null", "[]", "5", '"text"', "{}"]
_MALFORMED_PAYLOADS += ['{"id":1', "{'id':1}", '{"id":1} x']
_MALFORMED_PAYLOADS += [
    '{"id":1}{"id":2}',
    '{"id":1},{"id":2}',
    '{"id":1}]',
    '[{"id":1}]',
]
_MALFORMED_PAYLOADS += [
    '{"id":"7","sha":7,"user_id":"7"}',
    '{"id":7.0,"user_id":true}',
    '{"ID":7}',
]
_MALFORMED_PAYLOADS += ['{"id":null}', '{"links":{"id":7}}', '{"id":' + "9" * 25 + "}"]
_EDGE_CASE_BODIES = [
    None,
    "",
    "<html></html>",
    "[]",
    "{}",
    '{"data":null}',
    '{"data":{}}',
    '{"data":[]}',
]
_EDGE_CASE_BODIES += [
    '{"data":{"repository":null}}',
    '{"data":{"repository":{"releases":{"nodes":{}}}}}',
]
_EDGE_CASE_BODIES += [
    '{"data":{},"errors":[]}',
    '{"data":{},"errors":[{}]}',
    '{"data":{},"errors":"x"}',
]
_EDGE_CASE_BODIES += ['{"errors":[{"message":"one"},{"message":"two"}]}']
_EDGE_CASE_BODIES += ['{"errors":[1]}', '{"data":{}}}']
_EDGE_CASE_RELEASES = [None, {}, {"name": 5}, "v1", {"releaseAssets": None}]
_EDGE_CASE_ASSETS = [
    None,
    {},
    {"name": None, "downloadCount": 3},
    {"downloadCount": "3"},
    {"name": []},
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table, deterministically for a given seed."""
    generator = _RandomDataGenerator(seed)
    commits_by_key = {
        (row["repo_id"], row["sha"]): row
        for row in generator.many(generator.commit, 500)
    }
    commits = list(commits_by_key.values())
    issues = [generator.issue(index) for index in range(150)]
    pull_requests = [generator.pull_request(index, commits) for index in range(150)]
    repo_parent_pairs = [
        (_LARGE_INT + 1, None),
        (2, _LARGE_INT + 1),
        (3, 2),
        (4, 99),
        (5, 6),
        (6, 5),
        (8, 8),
        (9, 5),
    ]
    return {
        "repos": [
            generator.repository(*pair)
            for pair in [*repo_parent_pairs, (-7, _LARGE_INT + 1), (10, None)]
        ],
        "users": [generator.user(user_id) for user_id in range(1, 19)],
        "raw_authors": [generator.author(index) for index in range(22)],
        "commits": generator.with_copies(commits),
        "issues": generator.with_copies(issues),
        "pull_requests": generator.with_copies(pull_requests),
        "stars": generator.with_copies(generator.many(generator.star, 220)),
        "assets": [generator.reading(index) for index in range(400)],
        "activity_exports": lines(*[generator.crawl(commits) for _ in range(500)]),
        "api_responses": make_records(
            "response_id repo_id fetched_at status body",
            *[(response_id, *generator.response()) for response_id in range(120)],
        ),
    }


class _RandomDataGenerator(random.Random):
    def many(self, factory, count: int) -> list:
        return [factory() for _ in range(count)]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 5)

    def maybe(self, value, probability: float = 0.9):
        return value if self.random() < probability else None

    def time(self) -> datetime:
        return at(self.choice(_BOUNDARY_DATES)) + self.choice(_TIME_OFFSETS)

    def any_time(self) -> datetime | None:
        return self.maybe(
            self.time()
            if self.random() < 0.95
            else at(self.choice(_OUT_OF_RANGE_TIMESTAMPS))
        )

    def crawl_time(self) -> datetime:
        return at(self.choice(_BOUNDARY_DATES[-4:])) + self.choice(_TIME_OFFSETS[:5])

    def repository(self, repo_id: int, parent_id: int | None) -> dict:
        return {
            "id": repo_id,
            "full_name": f"owner/{repo_id}",
            "owner_id": repo_id % 3,
            "parent_id": parent_id,
            "created_at": self.time(),
        }

    def user(self, user_id: int) -> dict:
        user_type = self.choice(
            ["User"] * 12 + ["Bot", "Bot", "user", "Organization", None]
        )
        return {"id": user_id, "login": f"login-{user_id}", "type": user_type}

    def author(self, index: int) -> dict:
        email = self.choice(_EMAILS) if self.random() < 0.7 else f"{index}@post.example"
        return {"id": f"a{index}", "name": self.choice(_NAMES), "email": email}

    def commit(self) -> dict:
        return {
            "repo_id": self.choice(_REPO_IDS),
            "sha": f"s{self.randrange(150)}",
            "raw_author": self.maybe(
                f"a{self.choice([1, 1, 2, 2, self.randrange(25)])}"
            ),
            "user_id": self.maybe(self.choice(_USER_IDS), 0.3),
            "author_date": self.any_time(),
            "committer_date": self.any_time(),
            "message": self.choice(_MESSAGES),
        }

    def item(self, index: int) -> dict:
        return {
            "id": _LARGE_INT + index,
            "repo_id": self.choice(_REPO_IDS),
            "number": self.randrange(6),
            "user_id": self.maybe(self.choice(_USER_IDS)),
            "title": self.maybe('A "quoted"\ntitle é'),
            "created_at": self.any_time(),
            "updated_at": self.any_time(),
            "closed_at": self.maybe(self.time(), 0.6),
        }

    def issue(self, index: int) -> dict:
        return {
            **self.item(index),
            "type": self.choice(["issue"] * 7 + ["pull", "Issue", None]),
        }

    def pull_request(self, index: int, commits: list[dict]) -> dict:
        commit = self.choice(commits)
        lag = timedelta(seconds=self.choice([0, 3600, -3600, 3600.9, 3601, -3601]))
        return {
            **self.item(index),
            "repo_id": commit["repo_id"],
            "author_association": self.choice(["OWNER", "NONE", None]),
            "draft": self.choice([False, False, True, None]),
            "changed_lines": self.maybe(self.choice([0, 12, -1, _LARGE_INT])),
            "merged_at": self.maybe(
                (commit["committer_date"] or self.time()) + lag, 0.6
            ),
            "merge_commit_sha": self.maybe(commit["sha"]),
        }

    def star(self) -> dict:
        repo_id = self.choice(_REPO_IDS)
        user_id = self.choice(_USER_IDS)
        return {"repo_id": repo_id, "user_id": user_id, "starred_at": self.any_time()}

    def reading(self, index: int) -> dict:
        return {
            "id": index,
            "repo_id": self.choice(_REPO_IDS),
            "release_name": self.choice(["v1", "V1", ""]),
            "asset_name": self.choice(_ASSET_NAMES),
            "download_count": self.choice([0, 0, 5, 9, _LARGE_INT]),
            "fetched_at": self.time(),
        }

    def crawl(self, commits: list[dict]) -> tuple:
        item_index = self.choice([0, 0, 1, self.randrange(140, 160)])
        records_by_kind = {
            "commits": self.commit(),
            "issues": self.issue(item_index),
            "pull_requests": self.pull_request(item_index, commits),
            "stars": self.star(),
            "users": self.user(self.choice([1, 2, 3, 404])),
            "raw_authors": self.author(self.randrange(25)),
            "contributors": {
                "user_id": self.randrange(4),
                "contributions": self.randrange(9),
            },
            "Issues": self.issue(item_index),
            "": {},
        }
        kind = self.choice([*records_by_kind, "issues", "issues"])
        record = {
            name: self.as_json(value) for name, value in records_by_kind[kind].items()
        }
        payload = record if self.random() < 0.75 else self.choice(_MALFORMED_PAYLOADS)
        return self.choice(_REPO_IDS), kind, self.crawl_time(), payload

    def as_json(self, value):
        if self.random() < 0.05:
            return self.choice(
                ["2025-02-30T10:00:00Z", "2025-01-01", "12", 1.5, [], {}, True]
            )
        if isinstance(value, datetime):
            tz = timezone(timedelta(minutes=self.choice([0, 0, 330, -480])))
            return value.astimezone(tz).isoformat().replace("+00:00", "Z")
        return value

    def response(self) -> tuple:
        def make_asset():
            valid_asset = {
                "name": self.choice(_ASSET_NAMES),
                "downloadCount": self.choice([0, 7, _LARGE_INT]),
                "x": 1,
            }
            return (
                valid_asset if self.random() < 0.85 else self.choice(_EDGE_CASE_ASSETS)
            )

        def make_release():
            assets = {"nodes": self.many(make_asset, self.randrange(4))}
            valid_release = {
                "name": self.choice(["v1", "v2", None]),
                "releaseAssets": assets,
            }
            return (
                valid_release
                if self.random() < 0.85
                else self.choice(_EDGE_CASE_RELEASES)
            )

        data = {
            "repository": {
                "releases": {"nodes": self.many(make_release, self.randrange(3))}
            }
        }
        valid_body = json.dumps({"data": data}, indent=self.choice([None, 1]))
        body = (
            valid_body
            if self.random() < 0.65
            else self.choice([*_EDGE_CASE_BODIES, valid_body[:-3]])
        )
        return (
            self.choice(_REPO_IDS),
            self.crawl_time(),
            self.choice([200] * 9 + [502]),
            body,
        )
