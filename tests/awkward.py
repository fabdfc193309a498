"""Edge-case input rows that still satisfy the tables' constraints.

All data is synthetic, including the deliberately malformed JSON. Timestamps are sampled from a coarse
grid around midnight on three dates, so that ties and exact boundary values are common.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from rookhouse.sources.schemas import LOGS
from tests.builders import (
    utc_time,
    to_epoch_seconds,
    game,
    make_poll_row,
    make_raw_game_row,
)

PLAYERS = ["busy", "busy", "busy", "Ann", "ann", "zoë", "\U0001f434 o'neil", "～end"]
NON_OBJECT_PAYLOADS = [
    "null",
    "[1, 2]",
    '[{"name": "x"}]',
    '"text"',
    "7",
    "",
    "<html>",
    '{"name": "cut',
    '{"name": "x"} tail',
    "{'name': 'x'}",
    '{"name": "x"}}',
]
ERROR_PAYLOADS = [
    {"message": "Player NOT Found"},
    {"message": False, "error": "not found"},
    {"message": 0, "error": "gone", "code": 0},
    {"message": "", "error": "", "code": 0},
    {"message": 5, "error": "not found"},
    {"message": "fine", "code": "0"},
    {"message": "fine", "code": False},
    {"error": {"text": "not found"}, "code": 0},
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices: object) -> object:
        return self.random.choice(choices)

    def mostly(self, default: object, *edge_cases: object) -> object:
        return self.pick(*edge_cases) if self.random.random() < 0.15 else default

    def moment(self) -> datetime:
        midnight = utc_time(
            "00:00:00", self.pick("2024-03-01", "2024-03-04", "2024-03-15")
        )
        return midnight + timedelta(
            minutes=5 * self.random.randint(-40, 40),
            seconds=self.mostly(0, 1, -1, 60, -60, 0.25),
        )

    def clock(self) -> str | None:
        valid_clock = f"0:0{self.random.randint(0, 3)}:{self.random.randint(0, 59):02d}{self.pick('', '.5', '.25')}"
        return self.mostly(
            valid_clock,
            None,
            None,
            "-:--:--",
            "0:61:00",
            "0:00:00",
            "71:00:00",
            "",
            "0:01:00\n",
        )

    def moves(self) -> object:
        round_numbers = [
            number
            for number in range(1, self.pick(2, 3, 7, 13))
            if self.mostly(True, True, False)
        ]
        self.random.shuffle(round_numbers)
        rounds = {}
        for number in round_numbers:
            sides = {
                side: {
                    "move": self.mostly(self.pick("e4", "d4"), None, "TERMINATION"),
                    "clock": self.clock(),
                }
                for side in ("white", "black")
            }
            if number == max(round_numbers) and self.pick(True, False):
                del sides["black"]
            rounds[str(number)] = self.mostly(
                sides, sides, sides, None, {}, 7, {**sides, "black": "resigns"}
            )
        return self.mostly(rounds, None, {}, [1], {**rounds, "extra": {}})

    def game(self, url: str, username: str) -> dict:
        end = self.moment()
        start = end - timedelta(
            seconds=self.mostly(self.pick(0, 300, 600, 1500, 4500), -900, -30, 7)
        )
        usernames = [
            self.mostly(username, username.upper(), "stranger", None),
            self.mostly(self.pick(*PLAYERS, "guest"), None),
        ]
        self.random.shuffle(usernames)
        document = game(
            url,
            end,
            *usernames,
            result=self.mostly(self.pick("1-0", "1-0", "0-1", "1/2-1/2"), "*", None),
            began=self.mostly(f"{start:%H:%M:%S}", None, "soon", "25:00:00"),
            moves=self.moves(),
            elos=[
                self.mostly(str(self.pick(1400, 1500, 1600)), "?", None, 1700)
                for _ in usernames
            ],
            uuid=self.mostly(f"uuid-{url}", None, ""),
            end_time=self.mostly(
                to_epoch_seconds(end), None, str(int(to_epoch_seconds(end)))
            ),
            start_time=self.mostly(
                None,
                None,
                to_epoch_seconds(start),
                str(int(to_epoch_seconds(start))),
                "never",
                *([to_epoch_seconds(end) - 20 * 86400] * (username == "Ann")),
            ),
            time_class=self.mostly(
                self.pick("blitz", "bullet", "daily"), None, "Daily", ""
            ),
            time_control=self.mostly(
                self.pick("180+2", "600", "1/86400"),
                "10+0.1",
                "-",
                "",
                "60\n",
                None,
                "0",
                300,
            ),
            rated=self.pick(True, False, None),
            eco=self.mostly(self.pick("a", "b", "c"), None, ""),
            tournament=self.pick(None, "", "cup", "Cup"),
            accuracies=self.pick(
                None,
                {},
                "none",
                {"white": 81.25, "black": "n/a"},
                {"white": "70.5", "black": 100},
            ),
        )
        return {
            **document,
            "white": {"username": usernames[0], "rating": self.pick(1500, "1500", "?")},
            "black": 7,
        }

    def answer(self, log_name: str) -> object:
        timestamp = self.mostly(
            int(to_epoch_seconds(self.moment())),
            None,
            "yesterday",
            str(int(to_epoch_seconds(self.moment()))),
            to_epoch_seconds(self.moment()),
        )
        payloads = {
            "player": {
                "player_id": self.mostly(7, "7", 8, None),
                "name": self.mostly("Pat", None, ""),
                "country": self.mostly(
                    "https://example.test/country/XA", "XB", "trailing/", None
                ),
                "followers": self.mostly(3, "3", "many", None, 2**70),
                "verified": self.mostly(False, "true", "perhaps", None),
                "joined": 1_600_000_000,
                "last_online": timestamp,
                "streaming_platforms": self.mostly([], [{"type": "video"}], None),
            },
            "archives": {
                "archives": self.mostly(
                    [
                        self.pick(
                            "p/games/2024/03",
                            "p/games/2024/2",
                            "p/games/2024/13",
                            "games/x/games/2023/01",
                            None,
                        )
                        for _ in range(self.pick(0, 1, 4))
                    ],
                    None,
                    "p/games/2024/03",
                )
            },
            "player_stats": {
                "blitz": self.mostly(
                    {
                        "last": {
                            "rating": self.pick(1500, "1500", 1600, "?"),
                            "date": timestamp,
                        },
                        "record": 5,
                    },
                    {},
                    7,
                    None,
                ),
                "Rapid": {"last": {"rating": 1}},
            },
            "games_to_move": {
                "games": [
                    self.mostly(
                        {
                            "url": self.pick("odd-1", "odd-2", "", None),
                            "move_by": self.pick(0, None, timestamp),
                            "last_activity": self.pick(1, 2, None),
                        },
                        None,
                        5,
                    )
                    for _ in range(self.mostly(0, 1, 3))
                ]
            },
            "tournaments": {
                "finished": [
                    self.mostly(
                        {
                            "url": "cup",
                            "entered_at": self.pick(
                                "20240301",
                                1709251200,
                                "2024-02-30",
                                "2024-02-29T23:59:59.5",
                                " 2024-03-01",
                                "2024-3-1",
                                "",
                                None,
                            ),
                        },
                        None,
                        5,
                    )
                    for _ in range(self.pick(0, 3))
                ],
                "registered": self.pick(None, [], "soon"),
            },
        }
        return self.mostly(
            self.mostly(
                payloads[log_name],
                {},
                '{"flair": 1, "flair": [2]}',
                *NON_OBJECT_PAYLOADS,
            ),
            None,
        )

    def log(self, log_name: str) -> list[dict]:
        poll_keys = dict.fromkeys(
            (self.pick(*PLAYERS), self.moment())
            for _ in range(40 if log_name == "archives" else 400)
        )
        rows = [
            make_poll_row(
                *key,
                self.answer(log_name),
                log_name,
                self.mostly(None, "", "not_found: gone"),
            )
            for key in poll_keys
        ]
        return rows + self.random.sample(rows, len(rows) // 3)

    def responses(self, response_specs: list[tuple[str, str, object]]) -> list[dict]:
        rows = [
            {
                "seq": seq,
                "method": method,
                "username": username,
                "fetched_at": (
                    self.moment() + timedelta(days=11)
                    if method == "get_games"
                    else utc_time(self.pick("00:04:59.999999", "00:05:00"))
                ),
                "body": (
                    body if body is None or isinstance(body, str) else json.dumps(body)
                ),
                "error": self.mostly(None, None, "", "timed out"),
            }
            for seq, (method, username, body) in enumerate(response_specs)
        ]
        return rows + self.random.sample(rows, len(rows) // 5)

    def games_body(self, username: str) -> object:
        def make_monthly_archive() -> object:
            urls = [
                self.mostly(f"odd-{self.random.randint(390, 410)}", "", None)
                for _ in range(self.pick(0, 2, 5))
            ]
            return self.mostly(
                {"games": [self.game(url, username) for url in urls]},
                None,
                {},
                7,
                {"games": "none"},
            )

        body = {
            "months": {
                "2024/10": make_monthly_archive(),
                "2024/9": make_monthly_archive(),
            }
        }
        return self.mostly(
            body,
            json.dumps(body)[:-1],
            json.dumps(body) + " tail",
            {"months": []},
            None,
        )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate edge-case rows for every input table."""
    generator = _EdgeCaseGenerator(seed)
    game_keys = dict.fromkeys(
        (generator.pick(*PLAYERS), f"odd-{generator.random.randint(0, 400)}")
        for _ in range(600)
    )
    games = [
        make_raw_game_row(username, generator.game(url, username), generator.moment())
        for username, url in game_keys
    ]
    for row in generator.random.sample(games, 40):
        row["payload"] = generator.pick(
            None, row["payload"][:-1], row["payload"] + "x", *NON_OBJECT_PAYLOADS
        )
    usernames = [*dict.fromkeys(PLAYERS), "newcomer"]
    poll_requests = [
        (generator.pick(*LOGS, "clubs"), generator.pick(*usernames, "unlisted"))
        for _ in range(150)
    ]
    return {
        "roster": [
            *(
                (-position, f" {name}\t\n", " LiChess ", "first")
                for position, name in enumerate(usernames, 10)
            ),
            (-1, "busy", "", None),
            (-2, " ", "chesscom", "nobody"),
            (-3, "unlisted", "elsewhere", " "),
        ],
        "ingest_requests": [
            (-request_id, utc_time("00:00:00"), allowlist)
            for request_id, allowlist in enumerate(
                [None, [], [None], ["busy", "busy", " ann", "Ann"]], 1
            )
        ],
        "snapshot_responses": generator.responses(
            [
                (
                    f"get_{log_name}",
                    name,
                    generator.pick(
                        generator.answer("player"),
                        generator.pick(*ERROR_PAYLOADS, *NON_OBJECT_PAYLOADS),
                    ),
                )
                for log_name, name in poll_requests
            ]
        ),
        "game_responses": generator.responses(
            [
                ("get_games", name, generator.games_body(name))
                for name in generator.random.choices([*usernames, "unlisted"], k=60)
            ]
        ),
        "raw_games": games,
        **{f"raw_{log_name}": generator.log(log_name) for log_name in LOGS},
        "events": [
            (
                0,
                generator.mostly(generator.moment(), None),
                generator.mostly(-1, -2, None),
            )
            for _ in range(150)
        ],
    }
