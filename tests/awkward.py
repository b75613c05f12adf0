"""Small input tables with a high density of edge cases.

All data is synthetic, including the malformed JSON and HTML. Values are sampled from small pools
so that ties, key collisions and players on multiple rosters are common.
"""

import json
import random

from rosterhouse.functions.times import OPEN_END_DATE
from tests.builders import ts_at, clan, member, make_response

CLANS = ["#A", "#AB", "#a", "#B", "#C", "#Ж", "#～", "#\U0001f600"]
PLAYERS = [f"#P{number}" for number in range(14)] + ["#p1", "#P1 "]
NAMES = ["Ann", "ann", " Ann", "123", "null", '{"a": 1}', "__NA__", "", "Вера"]
ITEMS = ["Archer", "archer", "Hog Rider", "P.E.K.K.A", ""]
NUMBERS = [0, 1, 2, 3, -1, 1400, 3000, 2**31 - 1, -(2**31)]
# Several runs share an hour, and two lie on either side of midnight.
RUN_HOURS = [0, 0.1, 0.2, 0.3, 0.4, 5.123456, 23.9999, 24, 30, 47, 49, 49.5, 72, 73]
MISTYPED_VALUES = [
    None,
    "12",
    "007",
    "-3",
    "x",
    12.5,
    True,
    2**31,
    2**70,
    [1],
    {"a": 1},
]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "null",
    "[]",
    '"text"',
    '{"tag": ',
    '{"a": 1} x',
    "{'a': 1}",
]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    clans, members = generator.snapshots()
    return {
        "clan_snapshots": clans,
        "player_snapshots": members,
        "api_responses": generator.responses(),
        "raw_documents": generator.documents(members),
        "stored_clans": generator.history(CLANS[:-1], generator.clan_values),
        "stored_players": generator.history(PLAYERS[:-2], generator.player_values),
        "store_objects": generator.objects(),
        "size_baseline": [
            {"table_name": "clan", "size_mib": 0.5},
            {"table_name": "item"},
        ],
        "task_log_pages": generator.log_pages(),
        **generator.wiki(),
    }


class _EdgeCaseGenerator(random.Random):
    def any_of(self, values: list) -> object:
        """Return a random element of ``values``, or occasionally None."""
        return None if self.random() < 0.12 else self.choice(values)

    def list_of(self, factory, max_length: int = 4) -> list | None:
        return self.any_of(
            [[self.any_of([factory()]) for _ in range(self.randint(0, max_length))]]
        )

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def item(self, limit: str = "max_level") -> dict:
        return {
            "name": self.any_of(ITEMS),
            "level": self.any_of([1, 1, 2, 3, -2, 2**31 - 1]),
            limit: self.any_of([0, 5, 9]),
            "village": self.any_of(["home", "home", "builderBase", "Home"]),
        }

    def profile(self) -> dict:
        def make_achievement() -> dict:
            return {
                "name": self.any_of(["Raider", "raider", "Café"]),
                "stars": self.any_of([0, 3]),
            }

        return {
            "name": self.any_of(NAMES),
            "town_hall_level": self.any_of([9, 10, -1]),
            "trophies": self.any_of(NUMBERS),
            "exp_level": self.any_of(NUMBERS),
            "clan_role": self.any_of(["member", "leader", "?"]),
            "donations": self.any_of(NUMBERS),
            "league": self.any_of(
                [{"id": self.any_of([1, 2]), "name": self.any_of(["Gold", ""])}]
            ),
            "achievements": self.list_of(make_achievement),
            **{
                name: self.list_of(self.item) for name in ("troops", "heroes", "spells")
            },
        }

    def clan_values(self) -> dict:
        return {
            "name": self.any_of(NAMES[:2]),
            "members_count": self.any_of([0, 2, 3, -1]),
            "war_wins": self.any_of([5, 5, 5, -(2**31)]),
            "clan_level": 1,
            "clan_points": self.any_of([7, 7, 7, 2**31 - 1]),
        }

    def player_values(self) -> dict:
        return {
            "name": self.any_of(NAMES[:1]),
            "townhall_level": self.any_of([9, 9, -1]),
            "clan_id": self.any_of([*CLANS[:3], "#GONE"]),
            "league_id": self.any_of([1, 1, 99]),
        }

    def snapshots(self) -> tuple[list[dict], list[dict]]:
        profiles = {tag: [self.profile() for _ in range(3)] for tag in PLAYERS}
        clan_states = {tag: [self.clan_values() for _ in range(2)] for tag in CLANS}
        clans, members = [], []
        for hours in RUN_HOURS:
            for tag in self.sample(CLANS, 4):
                if self.random() < 0.85:
                    values = self.choice(clan_states[tag])
                    landed_at = ts_at(hours + self.choice([0, 1, 60]))
                    size = values["members_count"]
                    clans.append(
                        clan(tag, hours, **values, members=size, landed_at=landed_at)
                    )
                single_clan_players = [f"{tag}-loyal"] * self.randint(0, 1)
                for player in (
                    self.sample(PLAYERS, self.randint(0, 4)) + single_clan_players
                ):
                    profile = self.choice(profiles.get(player, profiles["#P0"]))
                    landed_at = ts_at(hours + self.choice([0, 0.5, 2, 80]))
                    members.append(
                        member(tag, hours, player, **profile, landed_at=landed_at)
                    )
        return self.repeated(clans), self.repeated(members)

    def history(self, tags: list[str], make_attributes) -> list[dict]:
        start_dates = [
            ts_at(hours)
            for hours in (-400, -192, -191.9, -191.8, -191.7, -100, 73, 500)
        ]
        return [
            {
                "id": row_id,
                "tag": self.choice(tags),
                **make_attributes(),
                "start_date": self.choice(start_dates),
                "end_date": self.any_of(start_dates + [OPEN_END_DATE] * 6),
            }
            for row_id in self.sample(range(-5, 400), 5 * len(tags))
        ]

    def spoilt(self, payload: dict) -> dict:
        """Return a copy of the payload with random keys dropped and random values mistyped."""
        return {
            key: self.choice(MISTYPED_VALUES) if self.random() < 0.15 else value
            for key, value in payload.items()
            if self.random() < 0.93
        }

    def player_payload(self) -> dict:
        def make_items() -> list | None:
            return self.list_of(lambda: self.spoilt(self.item("maxLevel")))

        extra_fields = {
            key: "hi" for key in self.sample(["Motto", " motto ", "a.b", "c`d", " "], 2)
        }
        return extra_fields | self.spoilt(
            {
                "tag": self.choice(PLAYERS),
                "name": self.choice(NAMES),
                "townHallLevel": 9,
                "trophies": self.choice(NUMBERS),
                "role": self.choice(["deputy", "Deputy"]),
                "league": self.spoilt({"id": 1, "name": "Gold"}),
                "raidOptIn": self.choice([True, False, "false", 0]),
                "winRate": self.choice([1, 0.25]),
                **{name: make_items() for name in ("troops", "heroes", "spells")},
            }
        )

    def crawl_bodies(self) -> list[tuple[str, str, dict]]:
        def make_tag_entries(tags: list[str], count: int) -> list:
            entries = [{"tag": tag, "name": 5} for tag in self.choices(tags, k=count)]
            return entries + [self.choice([None, 3, {"tag": 3}])] * (
                self.random() < 0.04
            )

        locations = [
            {
                "id": 1,
                "isCountry": self.choice([False, "true", 1]),
                "countryCode": "XA",
            },
            {
                "id": self.choice([7] * 15 + ["7"]),
                "isCountry": True,
                "countryCode": "XA",
            },
            {"id": 8, "name": "Later", "isCountry": True, "countryCode": "XA"},
        ]
        pruned = {"labels": None, "badgeUrls": {}}
        return [
            ("locations", self.choice(["XA"] * 15 + ["xa"]), {"items": locations}),
            ("locations", "XZ", {"items": locations}),
            (
                "ranking",
                "7",
                {"items": make_tag_entries(CLANS[:3], self.choice([0, 2, 2, 27]))},
            ),
            ("Ranking", "7", {"items": []}),
            *(
                (
                    "clan",
                    tag,
                    {
                        **record,
                        **pruned,
                        "memberList": make_tag_entries(PLAYERS[:4], size),
                    },
                )
                for tag, size in zip(CLANS[:3], self.choices(range(4), k=3))
                for record in [self.spoilt({"name": "Ann", "clanPoints": 5})]
            ),
            *(
                ("player", tag, {**self.player_payload(), "clan": None, "labels": []})
                for tag in PLAYERS[:4]
            ),
        ]

    def responses(self) -> list[dict]:
        rows = []
        # The first two crawls share timestamps with stored snapshots, so they overwrite them.
        for hours in [72, 73, *(-2.000001 * i for i in range(16))]:
            for endpoint, key, payload in self.crawl_bodies():
                full_body = json.dumps(payload)
                partial_body = json.dumps(dict(list(payload.items())[:-1]))
                attempts = [(self.choice(MALFORMED_JSON), 200)] * (
                    self.random() < 0.1
                ) + [(full_body, 200)]
                attempts += [(full_body, self.choice([None, 503]))] * (
                    self.random() < 0.1
                )
                if hours < 0 and self.random() < 0.06:
                    attempts = [
                        self.choice(
                            [
                                (partial_body, 200),
                                (full_body, 429),
                                (full_body[:-1], 200),
                            ]
                        )
                    ]
                for body, status in attempts:
                    rows.append(
                        make_response(len(rows), hours, endpoint, key, body, status)
                    )
        return self.sample(rows, len(rows))

    def documents(self, members: list[dict]) -> list[dict]:
        paths = [
            "stray",
            "/",
            "#A/notes.json",
            "#A/x/old/member_1.json",
            "B/zzz/clan_info.json",
        ]
        paths += [
            "#C/2025-13-45 00:00:00+00:00/member_#P1_info.json",
            "B/a/members.txt",
        ]
        for row in self.sample(members, 40):
            prefix = f"{row['clan_tag']}/{row['snapshot_ts']}"
            tag = self.choice([row["tag"]] * 3 + ["#NOBODY"])
            paths += [f"{prefix}/member_{tag}_info.json", f"{prefix}/clan_info.json"]

        def make_json() -> str | None:
            is_well_formed = self.random() < 0.85
            payload = {
                key: value
                for key, value in self.player_payload().items()
                if value != 2**70
            }
            return (
                json.dumps(payload) if is_well_formed else self.choice(MALFORMED_JSON)
            )

        return [
            {"write_seq": 3 * i, "path": path, "data": make_json()}
            for i, path in enumerate(self.repeated(paths))
        ]

    def objects(self) -> list[dict]:
        def make_path() -> str:
            root = self.choice(["raw-data", "raw-data", "warehouse", "Raw-data", ""])
            segments = self.choices(["clan", "item", "#Ж", ""], k=self.randint(0, 4))
            return "/".join([root, *segments])

        # 65536 bytes is 0.0625 MiB, which exercises a rounding tie.
        lengths = [0, 65536, 3 * 65536, 700, 2**33]
        paths = sorted({make_path() for _ in range(150)})
        return [{"path": path, "length": self.choice(lengths)} for path in paths]

    def log_pages(self) -> list[dict]:
        timestamps = [
            "2025-12-09T23:59:59.999999Z",
            "2025-12-10T02:30:00+03:00",
            "unknown",
            "",
        ]
        timestamps += [
            "2025-12-10T20:00:00-05:30",
            "2025-12-10T12:00:00Z",
            "2025-12-13T00:00:00Z",
        ]
        timestamps += ["2025-02-30T00:00:00Z", "2025-12-11T00:00:00"]

        def make_task_instance() -> dict:
            return {
                "dag_id": self.any_of(["objects_ingest", "tables_report"]),
                "task_id": self.any_of(
                    ["save_raw", "load_raw", "load_raw", "fetch_metrics"]
                ),
                "state": self.any_of(["success", "failed", "FAILED"]),
                "start_date": self.any_of(timestamps),
                "end_date": self.any_of(timestamps),
                "duration": self.any_of(
                    [0.0, 0.0, 1.5, -2.0, 10.0, float("nan"), float("inf")]
                ),
            }

        return [
            {
                "page_id": n,
                "fetched_at": ts_at(5 * n),
                "task_instances": self.list_of(make_task_instance, 60),
            }
            for n in range(13)
        ]

    def wiki(self) -> dict[str, list[dict]]:
        titles = [
            *ITEMS,
            "Hog_Rider",
            "Archer/Skins",
            "PARTY Wizard",
            "Preventer",
            "Señor ½",
        ]
        urls = [
            f"http://x/{n}/{t.replace(' ', '_')}.png?a=1"
            for t in ITEMS
            for n in range(3)
        ]
        markup = [
            "<p>",
            "</p>",
            "<div>",
            "</div>",
            "<br>",
            " ",
            "<b>3</b>",
            "<!-- Level 2 -->",
        ]
        markup += [
            "Level",
            "Level 1",
            "Level&nbsp;1 &amp; 3",
            "level 2",
            "Level 3-1",
            "Level 02",
        ]

        def make_html(title: str) -> str:
            img_tags = [
                f'<img src="{url}">' for url in urls if title.replace(" ", "_") in url
            ]
            return "".join(
                self.choices(markup + img_tags + ["<h3>In summary</h3>"], k=40)
            )

        def make_listing(listing_id: int) -> dict:
            return {
                "listing_id": listing_id,
                "category": self.choice(["Category:Heroes"] * 3 + ["category:heroes"]),
                "categorymembers": self.list_of(
                    lambda: {"title": self.any_of(titles)}, 12
                ),
            }

        contents = [
            b"",
            b"text",
            bytes.fromhex("89504E470D0A1A0A00"),
            bytes.fromhex("8950"),
        ]
        return {
            "wiki_categories": [make_listing(listing_id) for listing_id in range(12)],
            "wiki_pages": [
                {"title": t, "html": self.any_of([make_html(t)])} for t in titles
            ],
            "wiki_images": [
                {"url": url, "content": self.any_of(contents)} for url in urls[1:]
            ],
        }
