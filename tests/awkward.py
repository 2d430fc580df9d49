"""Generate random tables with a high rate of edge cases. All data, including the corrupted text, is synthetic.

Values are drawn from short lists, so ties, duplicates and boundary values occur frequently.
"""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tests.builders import (
    feed_document,
    approach_entry,
    labelled_record,
    listing,
    message,
    record,
    response,
    run,
)

VALID_NAMES = ["(2020 AB1)"] * 6 + [
    "(2021 C)",
    "17 (2019 XY22)",
    "433 Éa del Sur (1898 DQ)",
    "(2018 ZZ9)",
    "(2017 Q3)",
]
EDGE_CASE_NAMES = [
    None,
    "",
    "  ",
    "()",
    "(2020 ab1)",
    " (2020  AB1)\t",
    "（２０２０ ＡＢ１）",
    "433 Éa del Sur (1898 DQ)",
    "(2021 C)\n",
    'say "hi", \\ then\r\nleave\r',
    "\U0001f311 (2020 A)",
    "ﬁve (2020 A)",
    "1234567890123456789 (2020 A)",
    "7001",
]
VALID_DAYS = [
    *(
        "2022-12-31",
        "2023-01-01",
        "2023-06-15",
        "2023-12-30",
        "2023-12-31",
        "2024-01-01",
        "2024-01-31",
    ),
    *(
        "2024-02-01",
        "2024-02-28",
        "2024-02-29",
        "2024-03-01",
        "2024-03-02",
        "2024-03-10",
    ),
]
EDGE_CASE_DAYS = [
    *(
        None,
        "",
        "2024",
        "2024-02-30",
        "2023-02-29",
        "0000-01-01",
        "2024-2-1",
        "2024/02/01",
        "01.02.2024",
    ),
    *(" 2024-02-01 ", "2024-02-01\n", "2024-02-01T10:00:00", "２０２４-02-01"),
]
SIZES = [0.01, 0.05, 0.125, 0.14, 0.5, 1.0, 10.0]
SPEEDS = [5.0, 10.0, 10.005, 10.012, 10.02, 31.21875, 31.25, 36000.0]
DISTANCES = [
    999.0,
    1000.0,
    384400.0,
    2e6,
    2.001e6,
    2.0025e6,
    7.5e6,
    7580603.623832072,
    3e8,
]
EDGE_CASE_NUMBERS = [None, 0.0, -0.0, -3.5]
EDGE_CASE_JSON_NUMBERS = [
    *EDGE_CASE_NUMBERS,
    1e39,
    -1e39,
    7,
    "n/a",
    "8,5",
    "2.5",
    "NaN",
    True,
]
NON_OBJECT_PAYLOADS = ["", " ", "null", "42", '"text"', "[]", "[{}]", "<html>\n</html>"]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RandomRowGenerator(seed)
    return {
        "feed_runs": [generator.run(run_id) for run_id in range(60)],
        "feed_responses": [
            generator.response(response_id) for response_id in range(160)
        ],
        "topic_messages": generator.messages(),
        "offset_commits": [generator.commit(commit_id) for commit_id in range(40)],
        "stored_approaches": [generator.stored_row() for _ in range(900)],
        "alert_rules": [
            {"rule_id": 0},
            *(generator.rule(rule_id) for rule_id in range(1, 30)),
        ],
    }


class _RandomRowGenerator(Random):
    def mostly(self, common_values, rare_values, rare_probability=0.15):
        return self.choice(
            rare_values if self.random() < rare_probability else common_values
        )

    def clock_time(self) -> datetime:
        day = self.choice(
            [
                datetime(2023, 12, 31),
                datetime(2024, 2, 9),
                datetime(2024, 3, 1),
                datetime(2024, 3, 10),
            ]
        )
        return day + timedelta(
            hours=self.choice([0, 1, 2.5, 3, 36]), microseconds=self.mostly([0], [1])
        )

    def run_day(self) -> date:
        return self.choice(
            [date(2024, 2, 1), date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 10)]
        )

    def record(self, edge_case_numbers, edge_case_flags=(None,)) -> dict:
        values = record(
            self.mostly(VALID_NAMES, EDGE_CASE_NAMES, 0.3),
            self.mostly(VALID_DAYS, EDGE_CASE_DAYS),
            self.mostly(SIZES[:3], edge_case_numbers),
            self.mostly(SIZES, edge_case_numbers),
            self.mostly([True, False], edge_case_flags),
            self.mostly(SPEEDS, edge_case_numbers),
            self.mostly(DISTANCES, edge_case_numbers),
        )
        values["close_approach_date"] = self.mostly([values["date"]], EDGE_CASE_DAYS)
        return self.mostly([values], [record(values["name"], values["date"])], 0.3)

    def damaged(self, value):
        """Randomly corrupt a JSON value by dropping keys or replacing objects and arrays with other values."""
        if isinstance(value, dict | list) and self.random() < 0.01:
            return self.choice([None, 5, [], {}])
        if isinstance(value, dict):
            return {
                key: self.damaged(member)
                for key, member in value.items()
                if self.random() > 0.008
            }
        return (
            [self.damaged(member) for member in value]
            if isinstance(value, list)
            else value
        )

    def json_text(self, text: str) -> str | None:
        return self.mostly(
            [text],
            [None, *NON_OBJECT_PAYLOADS, *[text[: self.randrange(len(text))]] * 6],
        )

    def run(self, run_id: int) -> dict:
        return run(
            run_id,
            datetime.fromordinal(self.run_day().toordinal())
            + timedelta(hours=self.choice([0, 2.5, 23.99])),
            feed_id=self.choice([1, 1, 2, 3, 9]),
            started_at=self.mostly(
                [self.clock_time() - timedelta(minutes=self.choice([0, 4, 10]))], [None]
            ),
            api_key_set=self.mostly([True], [False, None], 0.3),
        )

    def response(self, response_id: int) -> dict:
        days = [
            self.mostly(VALID_DAYS[6:], EDGE_CASE_DAYS[1:])
            for _ in range(self.randrange(4))
        ]
        by_date = {
            day: [self.listing() for _ in range(self.randrange(4))] for day in days
        }
        return response(
            response_id,
            self.json_text(
                json.dumps(
                    self.damaged(json.loads(feed_document(by_date))),
                    indent=self.choice([None, 1]),
                )
            ),
            self.run_day(),
            run_id=self.mostly(range(70), [3], 0.3),
            feed_id=self.choice([1, 1, 1, 2, 3]) if response_id else 4,
            fetched_at=self.clock_time(),
            http_status=self.mostly([200, 203, 399], [None, 400, 503], 0.25),
            error_text=self.choice(
                [None, "at ?api_key=fake-1&x=1 or api_key=fake-2\nor api_key="]
            ),
        )

    def listing(self) -> dict:
        entries = [
            approach_entry(self.record(EDGE_CASE_JSON_NUMBERS))
            for _ in range(self.choice([1, 1, 3]))
        ]
        source_id = self.mostly([str(self.randrange(7000, 9000))], [None, "7001"], 0.03)
        return listing(
            self.record(EDGE_CASE_JSON_NUMBERS, (None, "true")),
            id=source_id,
            close_approach_data=entries,
        )

    def messages(self) -> list[dict]:
        offsets = {
            0: range(2**32 - 200, 2**32 + 200),
            1: range(150),
            7: range(65500, 65600),
        }
        unique_messages = [
            message(offset, self.value(), partition, self.clock_time())
            for partition in offsets
            for offset in offsets[partition]
            if self.random() > 0.1
        ]
        return self.sample(unique_messages, len(unique_messages)) + self.choices(
            unique_messages, k=60
        )

    def value(self) -> bytes | None:
        flat_record, other_record = (
            self.record(EDGE_CASE_JSON_NUMBERS, (None, "true", 1)) for _ in range(2)
        )
        id_field = self.choice(
            [{"id": f"m{self.randrange(200)}"}, {"ID": "7001"}, {"id": None}]
        )
        uppercase_record = {key.upper(): member for key, member in flat_record.items()}
        payload = self.mostly(
            [flat_record, labelled_record(flat_record, **id_field)],
            [
                labelled_record(other_record, **flat_record),
                uppercase_record,
                [flat_record, other_record],
                {},
            ],
        )
        text = self.json_text(
            json.dumps(self.damaged(payload), ensure_ascii=self.random() < 0.5)
        )
        return self.mostly(
            [None if text is None else text.encode()], [b"\x80\xc0\xf8"], 0.02
        )

    def commit(self, commit_id: int) -> dict:
        partition = self.choice([0, 1, 5])
        offset = self.randrange(0, 200, 20) + (2**32 - 100 if partition == 0 else 0)
        committed_at = self.clock_time()
        return {
            "commit_id": commit_id,
            "partition_id": partition,
            "next_offset": offset,
            "committed_at": committed_at,
        }

    def stored_row(self) -> dict:
        values = self.record([*EDGE_CASE_NUMBERS, math.nan, math.inf, -math.inf])
        values = self.mostly([values], [dict.fromkeys(values)], 0.02)
        return {
            "id": f"{self.getrandbits(64):x}",
            **values,
            "written_at": self.clock_time(),
        }

    def rule(self, rule_id: int) -> dict:
        days = [date.fromisoformat(day) for day in VALID_DAYS]
        conditions = {
            "object_name": VALID_NAMES,
            "hazardous_only": [True, False],
            "min_diameter_km": SIZES,
            "max_miss_km": [*DISTANCES, 0.0, math.inf],
            "min_velocity_kms": SPEEDS,
            "valid_from": days,
            "valid_to": days,
        }
        return {
            "rule_id": rule_id,
            **{
                key: self.mostly([None], values, 0.35)
                for key, values in conditions.items()
            },
        }
