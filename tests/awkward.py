"""Small synthetic source tables covering ties, boundary values, nulls and malformed values."""

from __future__ import annotations

import json
from datetime import date, timedelta
from itertools import pairwise
from random import Random

from starmart.functions.hours import WEEKDAYS
from tests.rows import ts, business, calendar_day, change, line, profile, review, tip

# Includes IDs that differ only in case, an empty ID, and two that sort differently in UTF-16 and code point order.
BUSINESS_IDS = ["b", "B", "", "é", "￮", "😀", *[f"b{i}" for i in range(34)]]
USER_IDS = ["u", "U", "", "￮", "😀", *[f"u{i}" for i in range(25)]]

CATEGORIES = [
    "A, B",
    "B,A , A",
    "a",
    "None",
    " None , None",
    "A,None",
    "",
    ",",
    "none, É, 😀",
    "\tA,B",
    "C,B,A",
]
HOURS = [
    "9:0-17:0",
    "09:00-17:30",
    "0:0-0:0",
    "17:0-2:0",
    "22:0-0:0",
    "2:30-2:30",
    None,
    "closed",
    "18:0-26:0",
]
HOURS += ["9:60-10:0", "9:0-17:0\n", " 9:0-17:0", "009:0-17:0", ""]
TEXTS = [
    None,
    "",
    "  ",
    'Bad, "bad" BAD.',
    "slow\\ soup\r\nagain",
    "Größe café 雨",
    "bad😀" * 1100,
    "Slow",
]
POSITIONS = [
    (40.0, -90.0),
    (40.0, -90.0),
    (40.00449, -90.0),
    (40.0045, -90.0001),
    (1.00005, -1.00015),
]
POSITIONS += [(10.0, 179.999), (10.0, -179.9985), (89.999, 10.0), (89.998, -170.0)]

# The first timestamp is in the session time zone's DST gap; the offsets land on and just past the jobs' boundaries.
BASE_TIMESTAMPS = [
    ts("2019-03-10 02:30:00"),
    ts("2019-12-31 23:59:59"),
    ts("2020-02-29"),
    ts("2021-01-04 01:59:59"),
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(days=7),
    timedelta(days=30),
    timedelta(days=-365),
]
BAD_TIMES = [
    None,
    "",
    "n/a",
    "2019-02-30 00:00:00",
    "0000-00-00 00:00:00",
    "2019-3-4 1:02:03",
    "2019-03-04",
]
BAD_TIMES += [
    "2019-03-04T12:00:00",
    "2019-03-04 24:00:00",
    "2019-03-04 12:00:00\n",
    "04-mAR-2019",
    "31-Apr-2019",
]
BAD_LINES = [
    None,
    "",
    " \t",
    "42",
    "null",
    "[]",
    '{"business_id": "b"',
    '{"business_id": "b"} x',
    "{}",
]
BAD_LINES += [
    '[{"business_id": "b"}]',
    "{'business_id': 'b'}",
    '{"business_id": null, "name": "x"}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = {
        "businesses": [_business(rng, business_id) for business_id in BUSINESS_IDS],
        "checkins": [_checkin(rng) for _ in range(60)],
        "tips": [_tip(rng) for _ in range(400)],
        "calendar_days": _calendar(rng),
        "user_profiles": [_profile(rng, user_id) for user_id in USER_IDS[:-3]],
        "friendships": _friendships(rng),
        "elite_years": [_elite_year(rng) for _ in range(40)],
        "reviews": [review(f"r{i}", **_review_fields(rng)) for i in range(900)],
        "review_changes": [_change(rng, i) for i in range(150)],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
        rng.shuffle(rows)
    return tables | {"business_lines": [_line(rng, i) for i in range(200)]}


def _skewed_id(rng: Random, ids: list[str], *extra_ids: str | None) -> str | None:
    return rng.choice(
        [ids[0], rng.choice(ids[:8]), rng.choice([*ids, *extra_ids, *extra_ids])]
    )


def _time(rng: Random):
    return rng.choice(BASE_TIMESTAMPS) + rng.choice(TIME_OFFSETS) * rng.choice(
        [1, 1, 2]
    )


def _timestamp_string(rng: Random) -> str | None:
    return rng.choice(BAD_TIMES) if rng.random() < 0.2 else str(_time(rng))


def _business(rng: Random, business_id: str) -> dict:
    latitude, longitude = rng.choice(POSITIONS)
    row = business(
        business_id,
        address=rng.choice(["", "1 Test Row"]),
        city=rng.choice(["Testham", "Testham", "Testham", "TESTHAM", "Testham "]),
        state=rng.choice(["XA", "XA", "XA", "xa"]),
        latitude=latitude,
        longitude=longitude,
        stars=rng.choice([1.5, 4.0, 5.0]),
        review_count=rng.randrange(12),
        categories=rng.choice(CATEGORIES),
        hours={day: rng.choice(HOURS) for day in WEEKDAYS},
    )
    if business_id == BUSINESS_IDS[0]:
        return row | {"categories": CATEGORIES[0]}
    null_overrides = rng.choice(
        [
            *[{}] * 30,
            *[{name: None} for name in row],
            {"hours": dict.fromkeys(WEEKDAYS)},
        ]
    )
    return row | null_overrides | {"business_id": business_id}


def _checkin(rng: Random) -> dict:
    timestamps = [
        _timestamp_string(rng) or "" for _ in range(rng.choice([0, 1, 3, 3, 300]))
    ]
    dates_csv = (
        None if rng.random() < 0.1 else rng.choice([", ", ",", " ,  "]).join(timestamps)
    )
    return {
        "business_id": rng.choice(["c:", "😀_", ""])
        + _skewed_id(rng, BUSINESS_IDS, "x"),
        "date": dates_csv,
    }


def _tip(rng: Random) -> dict:
    return tip(
        business_id=_skewed_id(rng, BUSINESS_IDS, None, "unknown"),
        user_id=_skewed_id(rng, USER_IDS, None),
        compliment_count=rng.choice([None, "0", "n/a", " 1", ""]),
        date=_timestamp_string(rng),
        text=rng.choice(TEXTS),
    )


def _calendar(rng: Random) -> list[dict]:
    days = [
        date(2019, 1, 1) + timedelta(offset) for offset in range(760) if offset != 75
    ]
    overrides = [
        {},
        {},
        {"is_holiday": "Y"},
        {"is_workday": None},
        {"year_full": None},
        {"fiscal_quarter": "9"},
    ]
    invalid_rows = [
        {"a_date": text}
        for text in (None, "A_DATE", "2019-02-30", "2019-3-17", " 2019-03-17")
    ]
    return [calendar_day(day, **rng.choice(overrides)) for day in days] + invalid_rows


def _profile(rng: Random, user_id: str) -> dict:
    return profile(
        user_id,
        name=rng.choice([None, "", " Sam ", "雨😀"]),
        review_count=rng.choice([None, *range(6, 14)]),
        member_since=rng.choice(
            [None, ts("1969-12-31 23:59:59.5"), ts("2018-01-01"), *BASE_TIMESTAMPS]
        ),
    )


def _friendships(rng: Random) -> list[dict]:
    edges = [
        (_skewed_id(rng, USER_IDS[:20]), rng.choice([*USER_IDS[:20], None]))
        for _ in range(70)
    ]
    chain = [
        USER_IDS[1],
        *[f"link{i}" for i in rng.sample(range(9), 9)],
        *USER_IDS[20:23],
    ]
    cycle = [*USER_IDS[23:26], "ring", USER_IDS[23]]
    edges += [
        *pairwise(chain),
        *pairwise(cycle),
        ("alone", "alone"),
        ("friendless", None),
    ]
    return [
        {
            "user_id": user_id,
            "friend_id": friend_id,
            "spark_partition": rng.choice([None, 0, 1]),
        }
        for user_id, friend_id in edges
    ]


def _elite_year(rng: Random) -> dict:
    years = [None, 19, 20, 2017, 2018, 2019, 2020, 2021, -(2**31), 2**31 - 1]
    return {"user_id": rng.choice(USER_IDS[:8]), "year": rng.choice(years)}


def _review_fields(rng: Random) -> dict:
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, -2]))
    return {
        "business_id": _skewed_id(rng, BUSINESS_IDS[:-4], None, "unknown"),
        "user_id": _skewed_id(rng, USER_IDS, None),
        "date": None if rng.random() < 0.05 else _time(rng) + jitter,
        "text": rng.choice(TEXTS),
        "funny": rng.choice([None, -1, 3]),
        "stars": rng.choice([None, 0, 1, 1, 2, 3, 4, 5, 6]),
    }


def _change(rng: Random, sequence_number: int) -> dict:
    review_id = f"r{rng.randrange(870, 930)}"
    day = f"2022-01-0{rng.randint(1, 3)}"
    return change(
        sequence_number, rng.choice("IUUDd"), review_id, day, **_review_fields(rng)
    )


def _line(rng: Random, line_number: int) -> dict:
    record = _business(rng, _skewed_id(rng, BUSINESS_IDS, "new", "NEW"))
    record |= rng.choice(
        [
            {},
            {},
            {"stars": "4.5"},
            {"hours": "None"},
            {"review_count": "many", "x": ["}"]},
        ]
    )
    record.pop(rng.choice([*["nothing"] * 8, "city", "name"]), None)
    text = rng.choice(BAD_LINES) if rng.random() < 0.2 else f" {json.dumps(record)} "
    return line(
        line_number, text, f"2022-0{rng.randint(1, 3)}-03 0{rng.randint(1, 3)}:00:00"
    )
