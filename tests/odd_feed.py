"""Generate a random feed from a small pool of edge-case values, so ties, collisions and malformed data are common.

The data is skewed: one user sends a third of the messages and one run contains half of the responses. All
personal data, credentials and corrupted texts are synthetic.
"""

import json
import random
from datetime import date

from starloom.model import DATE_FIELDS, MESSAGE_SCHEMA, TABLES, USER, Field, Table
from tests.feed import (
    ABSENT,
    body,
    make_commit,
    make_message,
    profile,
    record,
    make_response,
)

_NUM_USERS = 45
_TEXTS = [
    None,
    "",
    " ",
    "a",
    "a ",
    "A",
    "é",
    "e\u0301",
    "😀",
    "ｚ",
    'q"\\\n',
    "null",
    "7",
    "~",
    "a~",
]
_TIMESTAMP_STRINGS = [
    "2010-12-31T23:30:00.1Z",
    "2010-12-31T23:30:00.123456Z",
    "2010-1-5T3:30:00.123Z",
    "2010-12-31T23:30:00Z",
    "2010-02-30T23:30:00.123Z",
    "2010-12-31T24:00:00.000Z",
    " 2010-12-31T23:30:00.123Z",
    "2010-12-31T23:30:00.123+01:00",
    "1969-12-31T23:59:59.999Z",
    "1901-01-01T00:00:00.000Z",
    "2030-02-28T00:00:00.000Z",
]
_DATE_VALUES = [
    date(1970, 1, 1),
    date(1969, 12, 31),
    date(2000, 2, 29),
    date(2000, 3, 1),
    date(2030, 6, 1),
    None,
]
_COORDINATE_STRINGS = [
    "90",
    "-90",
    "180",
    "-180",
    "90.0001",
    "-0.5",
    " 12.5 ",
    "1e1",
    ".5",
    "NaN",
    "-Infinity",
    "north",
    "1d",
]
_TEXTS_BY_FIELD = {
    **dict.fromkeys(DATE_FIELDS, _TIMESTAMP_STRINGS),
    **dict.fromkeys(
        ("coordinates_latitude", "coordinates_longitude"), _COORDINATE_STRINGS
    ),
    "email": [
        "@",
        "a@",
        "a@b@ C.example ",
        " USER1@EXAMPLE.COM",
        "user2@example.com",
        "a＠b",
    ],
    "phone": [" 555-0001 ", "555-0002", "555-0003"],
    "nationality": ["XA", "XB", "xa"],
}
_INTEGERS = [None, -1, 0, 9, 10, 200, 2**31 - 1]
_INVALID_INTEGERS = [ABSENT, "34", 34.5, 2**31]
_MALFORMED_DOCUMENTS = [
    None,
    "",
    " \n",
    "<html>",
    "[]",
    "[{}]",
    "null",
    "7",
    "{}",
    '{"a": 1} x',
    '{"user_id": "u',
]
_FIELD_WIDTHS = {
    field.name: field.width for table in TABLES for field in table.text_fields
}


def _random_user_index(rng: random.Random) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randrange(_NUM_USERS)


def _random_edge_case_value(rng: random.Random, field_name: str) -> object:
    if MESSAGE_SCHEMA[field_name] == "int":
        return rng.choice(_INTEGERS + _INVALID_INTEGERS)
    if field_name in _TEXTS_BY_FIELD and rng.random() < 0.8:
        return rng.choice(_TEXTS_BY_FIELD[field_name])
    width = _FIELD_WIDTHS.get(field_name, 30)
    return rng.choice(
        [
            *_TEXTS,
            "😀" * width,
            "x" * width + " ",
            ABSENT,
            7,
            -(2**63),
            1.5,
            True,
            [1],
            {"k": "v"},
        ]
    )


def _random_field_overrides(rng: random.Random) -> dict:
    field_names = rng.sample(
        [*MESSAGE_SCHEMA, *_TEXTS_BY_FIELD, *_TEXTS_BY_FIELD],
        rng.choice([0, 0, 1, 1, 2, 4]),
    )
    return {name: _random_edge_case_value(rng, name) for name in field_names}


def _random_offset_seconds(rng: random.Random) -> float:
    """Return a multiple of 100 seconds with occasional jitter, so gaps of exactly five and ten minutes occur."""
    return rng.randrange(100) * 100 + rng.choice(
        [0, 0, 0, 0, 0.000001, -0.000001, 0.0015]
    )


def _generate_responses(rng: random.Random) -> list[dict]:
    def random_profile() -> dict | None:
        overrides = rng.choice(
            [{}] * 12
            + [
                {"location": None},
                {"login": {}},
                {"dob": "x"},
                {"a": {"b": {"c": [1]}}},
            ]
        )
        return (
            None
            if rng.random() < 0.04
            else profile(_random_user_index(rng), **_random_field_overrides(rng))
            | overrides
        )

    def random_body() -> str | None:
        if rng.random() < 0.3:
            return rng.choice(
                [
                    *_MALFORMED_DOCUMENTS,
                    '{"results": null}',
                    '{"results": {}}',
                    '{"results": [1]}',
                    body(),
                ]
            )
        return body(*(random_profile() for _ in range(rng.choice([1, 1, 1, 1, 2, 3]))))

    run_ids = [1, 1, 1, 2, 3, 4]
    statuses = [200, 200, 200, 503, None]
    rows = [
        make_response(
            3 * n,
            random_body(),
            _random_offset_seconds(rng),
            rng.choice(run_ids),
            rng.choice(statuses),
        )
        for n in range(400)
    ]
    return rng.sample(rows, len(rows)) + [make_response(2**40, profile(1), run=5)]


def _generate_messages(rng: random.Random) -> list[dict]:
    def random_payload() -> bytes | None:
        if rng.random() < 0.12:
            return rng.choice(
                [
                    None,
                    None,
                    None,
                    b"\xff\xfe",
                    *(text.encode() for text in _MALFORMED_DOCUMENTS[1:]),
                ]
            )
        extra_fields = rng.choice(
            [{}] * 8 + [{"User_ID": "u1"}, {"device": {"age": 2}}]
        )
        return json.dumps(
            record(_random_user_index(rng), **_random_field_overrides(rng))
            | extra_fields,
            ensure_ascii=rng.random() < 0.7,
        ).encode()

    rows = []
    for partition, first_offset, count in (
        (0, 65_400, 250),
        (1, 2**33, 100),
        (7, 0, 40),
        (9, 5, 1),
    ):
        for offset in rng.sample(
            range(first_offset, first_offset + count * 5 // 4), count
        ):
            key = rng.choice(
                [
                    None,
                    None,
                    None,
                    b"",
                    b"\xff",
                    f"u{rng.randrange(_NUM_USERS)}".encode(),
                ]
            )
            rows.append(
                make_message(
                    offset,
                    random_payload(),
                    _random_offset_seconds(rng),
                    partition,
                    key,
                )
            )
    rows += [
        make_message(n, None, _random_offset_seconds(rng), 3, f"u{n}".encode())
        for n in rng.sample(range(_NUM_USERS + 5), 8)
    ]
    rows += rng.choices(rows, k=30)
    return rng.sample(rows, len(rows))


def _generate_stored_value(
    rng: random.Random, table: Table, field: Field, user_index: int
) -> object:
    if field.type != "string":
        return rng.choice(_DATE_VALUES if field.type == "date" else _INTEGERS)
    if rng.random() < 0.3:
        return rng.choice(_TEXTS_BY_FIELD.get(field.name, []) * 3 + _TEXTS)
    return record(
        _random_user_index(rng) if table == USER and rng.random() < 0.4 else user_index
    )[field.name]


def _generate_stored_rows(rng: random.Random, table: Table) -> list[dict]:
    keys = [
        (user_index, record(user_index)[table.key])
        for user_index in rng.sample(range(_NUM_USERS), _NUM_USERS * 2 // 3)
    ]
    keys += [(0, text) for text in rng.sample(_TEXTS[1:], 8)]
    return [
        {
            field.name: _generate_stored_value(rng, table, field, user_index)
            for field in table.fields
        }
        | {table.key: key}
        for user_index, key in keys
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in a dataset, keyed by table name."""
    rng = random.Random(seed)
    partition_offsets = [(0, 65_700), (0, 65_500), (1, 2**33 - 10), (9, 99), (11, 4)]
    return {
        "api_responses": _generate_responses(rng),
        "topic_messages": _generate_messages(rng),
        "offset_commits": [
            make_commit(commit_id, *partition_offset)
            for commit_id, partition_offset in enumerate(partition_offsets)
        ],
        **{
            f"stored_{table.name}": _generate_stored_rows(rng, table)
            for table in TABLES
        },
    }
