"""A small data set made up mostly of edge cases.

All data is synthetic, and the malformed strings and CSV lines are intentional.
"""

import math
import random
from datetime import datetime, timedelta

from tests.helpers import write_tables

TEXTS = [
    *(
        None,
        "",
        " ",
        " outer ",
        "null",
        "#first",
        "a,b",
        "a|b",
        "back\\",
        '"',
        'say "hi", then',
    ),
    *("line\nbreak", "line\r\nbreak", "tab\t  stop", "Tab Stop", "Café", "Café"),
    *("\U0001f3ac", "～"),
]
GENRES = [
    *(
        None,
        "",
        "|",
        "Drama",
        "Drama",
        "drama",
        "Drama|Comedy",
        "Comedy|Drama",
        "Drama||Drama",
    ),
    *(" Drama | Film Noir ", "\tDrama", "(unlisted)", 'a,"b"', "\U0001f3ac", "～"),
]

_USERS = [*range(-2, 130), 2**32 + 1, 2**40]
_MOVIES = [*range(-1, 36), 2**32 + 1, 2**41]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 10.0]

_CSV_FIELDS = {
    "id": ["1", "2", "3", " 2 ", '"3"', "+1", "-4", "null", "9223372036854775807"],
    "number": ["3.5", "3.50", " 4 ", '"2.5"', ".5", "5.", "1e1", "null"],
    "time": [
        "2018-11-04 00:30:00",
        "2018-11-04 23:59:59",
        '"2020-02-29 12:00:00"',
        "null",
    ],
    "text": [
        "a",
        "A",
        " a ",
        "",
        '""',
        "null",
        '"null"',
        '"x, ""y"""',
        "b\\",
        "\U0001f3ac" * 255,
    ],
}
_BAD_CSV_FIELDS = {
    "id": ["", "1.0", "x", "١", "\t1", '"null"', "9223372036854775808", '"1', '"1" '],
    "number": ["", "NaN", "Infinity", "1e999", "4.5d", "0x1p2", '"3,5"', "."],
    "time": [
        "",
        "2019-02-29 10:00:00",
        "2019-01-01",
        "2019-01-01 24:00:00",
        "2019-1-1 1:00:00",
    ],
    "text": ["x" * 256, 'a"b', '"a"b', ' "a"', '"' + '""' * 3000 + '"'],
}
_CSV_FIELD_TYPES = {
    "rating": ["id", "id", "number", "time"],
    "tag": ["id", "id", "text", "time"],
    "movie": ["id", "text", "text"],
    "genome_tags": ["id", "text"],
    "genome_scores": ["id", "id", "number"],
}


def write_edge_case_tables(data_dir, seed=1):
    rng = random.Random(seed)

    def random_number():
        return (
            rng.choice(_EDGE_CASE_NUMBERS)
            if rng.random() < 0.12
            else rng.randint(1, 10) / 2
        )

    def random_timestamp():
        # Daylight saving time in Sao Paulo skipped the first hour of this day.
        start = datetime(2018, 11, 4, 0, 30, 0, 123456)
        days = rng.choice([0, 0, 1, 3, 9, -40, -400, -1500])
        return (
            None
            if rng.random() < 0.1
            else start + timedelta(days, hours=rng.choice([0, 23]))
        )

    def sample_pairs(fraction, hot_key_fraction):
        return [
            (user, movie)
            for user in _USERS
            for movie in _MOVIES
            if rng.random()
            < (hot_key_fraction if user == 7 or movie in (1, 2, 3) else fraction)
        ]

    def add_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 8) + rows[:1] * 30
        return rng.sample(rows, len(rows))

    def random_csv_line(field_types):
        fields = [
            rng.choice(
                (_BAD_CSV_FIELDS if rng.random() < 0.15 else _CSV_FIELDS)[field_type]
            )
            for field_type in field_types
        ]
        return ",".join(
            rng.choices([fields, fields[:-1], [*fields, ""], []], [12, 1, 1, 1])[0]
        )

    files = {
        (delivery, kind): [random_csv_line(field_types) for _ in range(150)]
        for delivery in (2, 5)
        for kind, field_types in _CSV_FIELD_TYPES.items()
    }
    files |= {
        (1, "movie"): ["1,a,b"],
        (3, "tag"): [],
        (7, "rating"): [],
        (8, "notes"): ["?"],
    }
    rated_pairs = [
        (user, movie)
        for user, movie in sample_pairs(0.2, 0.97)
        if user > 0 and movie != 30
    ]
    write_tables(
        data_dir,
        ratings=add_duplicates(
            [
                (u, m, None if m == 31 else random_number(), random_timestamp())
                for u, m in rated_pairs
            ]
        ),
        movies=[
            (m, TEXTS[m % len(TEXTS)], GENRES[m % len(GENRES)])
            for m in _MOVIES
            if m != 2
        ],
        movie_tags=add_duplicates(
            [
                (*pair, rng.choice(TEXTS), random_timestamp())
                for pair in sample_pairs(0.05, 0.5)
            ]
        ),
        genome_tags=list(enumerate(TEXTS[:14])),
        genome_scores=[
            (
                rng.choice([None, *_MOVIES[:20]]),
                rng.choice([None, *range(16)]),
                random_number(),
            )
            for _ in range(600)
        ],
        holdout_ratings=add_duplicates(
            [
                (*pair, random_number(), random_timestamp())
                for pair in sample_pairs(0.15, 0.9)[9:]
            ]
        ),
        model_scores=add_duplicates(
            [(*pair, "collab", random_number()) for pair in sample_pairs(0.4, 0.95)]
            + [(*pair, "content", random_number()) for pair in sample_pairs(0.4, 0.95)]
            + [
                (*pair, "Trial/é 1", random_number())
                for pair in sample_pairs(0.02, 0.3)
            ]
            + [(999, 1, "", 1.0), (7, 1, "blank", None)]
        ),
        rating_events=add_duplicates(
            [
                (
                    event_id,
                    *pair,
                    random_number(),
                    rng.random() < 0.2,
                    random_timestamp(),
                    datetime(2018, 11, 5, 8),
                )
                for event_id, pair in enumerate(
                    sample_pairs(0.05, 0.4) + sample_pairs(0.05, 0.4)
                )
            ]
        ),
        csv_lines=[
            (f"{kind}_{delivery}.csv", delivery, kind, line_no, line)
            for (delivery, kind), lines in files.items()
            for line_no, line in enumerate(["header", *lines], 1)
        ],
    )
