"""Small synthetic test tables covering the edge-case values that the schemas allow."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.sources.tables import SCHEMAS

ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
LARGEST, SMALLEST = 2**63 - 1, -(2**63)
START_OF_2015 = 1_420_070_400
YEAR_SECONDS = 365 * 86_400

EDGE_CASE_TITLES = [
    None,
    "",
    "(1999)",
    "A (95)",
    "B (1995) ",
    "C (1995)\n",
    "D\n(1984) (2001)",
    "E (１９９５)",
    "F(0000)",
    "🎬 (2001)",
]
GENRES = [
    None,
    "",
    "Drama",
    "drama",
    "Drama|Comedy",
    "Comedy|Drama",
    " Drama |Drama||",
    "Féerie",
    "Féerie",
    "|",
]
EDGE_CASE_RATINGS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    0.25,
    3.7,
    5.5,
    4.500000000000001,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    LARGEST,
    SMALLEST,
    253_402_300_799,
    253_402_300_800,
    -62_135_596_800,
    -62_135_596_801,
]

# Synthetic dump lines, deliberately malformed for the tests.
EDGE_CASE_RATING_LINES = [
    "",
    "   ",
    "\t",
    "user::movie::rating::ts",
    " 007 \t 2:: 04.50 ::3 ",
    "1::2::3",
    "1::2::3::4::",
    "1:::2::3::4",
    "-1::2::3::4",
    "1::2::4.::4",
    "1::2::.5::4",
    "1::2::4.50000000000000000001::4",
    "1::2::4e0::4",
    "1::2::４::4",
    "1::2::3::4\r",
    "1::2::3:: 4",
    f"{'9' * 18}::2::5.0::{'9' * 18}",
    f"{'9' * 19}::2::3::4",
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "id::title::genres",
    "3",
    "4::X::Y (2002)::C",
    "5:::Colon (1990):::G",
    ' 006 ::"Quoted", \\ (1999)\t:: Drama\r',
    "7::Renamed (1961)",
    "\t8::Tabbed (1999)::Drama",
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            ]
        )
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    """Write a dataset in which every table is empty."""
    return write_tables(folder)


def write_edge_case_tables(folder: Path) -> str:
    """Write a dataset with hot keys, many duplicates, extreme IDs and timestamps, and every kind of invalid value."""
    rng = random.Random(7)
    movie_ids = [SMALLEST, -5, 0, *range(1, 90), LARGEST]
    titles = [
        *EDGE_CASE_TITLES,
        *(f"Film {index} ({1970 + index % 22})" for index in range(len(movie_ids))),
    ]
    movies = [
        (movie_id, title, rng.choice(GENRES))
        for movie_id, title in zip(movie_ids[:-6] + [500, LARGEST], titles)
    ]

    def generate_rating(years: int = 3) -> tuple:
        user_id = rng.choice(
            [
                12760,
                rng.randrange(-3, 60),
                rng.choice([LARGEST, rng.randrange(100, 2_000)]),
            ]
        )
        movie_id = rng.choice(
            [
                47,
                rng.choice(movie_ids),
                rng.choice([*movie_ids, rng.randrange(400, 600)]),
            ]
        )
        rating = (
            min(max(6 + user_id % 3 - movie_id % 4 + rng.randrange(-3, 4), 1), 10) / 2
        )
        fields = [
            user_id,
            movie_id,
            rating,
            START_OF_2015 + rng.randrange(years * YEAR_SECONDS),
        ]
        for position, edge_case_values in enumerate(
            [[None], [None], EDGE_CASE_RATINGS, EDGE_CASE_TIMESTAMPS]
        ):
            if rng.random() < 0.02:
                fields[position] = rng.choice(edge_case_values)
        return tuple(fields)

    duplicate_row = (5, 9, 4.0, START_OF_2015)
    history = [generate_rating() for _ in range(5_000)] + [duplicate_row] * 1_500
    probes = (
        [generate_rating(years=4) for _ in range(700)]
        + history[:150]
        + [duplicate_row] * 100
        + [(None,) * 4] * 3
    )
    events = (
        [generate_rating() for _ in range(800)]
        + history[:40]
        + [(5, 9, rating, START_OF_2015) for rating in (1.0, 2.0)]
    )
    feed_start = datetime(2020, 1, 1, tzinfo=timezone.utc)
    feed = [
        (index - 9, *event, feed_start + timedelta(hours=rng.randrange(9_000)))
        for index, event in enumerate(events)
    ]
    feed_with_duplicates = feed + feed[::7] + [feed[20]] * 400
    rng.shuffle(feed_with_duplicates)

    rating_lines = [
        "::".join(map(str, row)) for row in history[:2_500]
    ] + EDGE_CASE_RATING_LINES * 2
    movie_lines = [
        f"{movie_id}::{title}::{genres}".replace("\n", "")
        for movie_id, title, genres in movies
    ]
    return write_tables(
        folder,
        movies=movies,
        ratings=_with_extreme_ids(history),
        probe_ratings=_with_extreme_ids(probes),
        rating_feed=feed_with_duplicates,
        rating_lines=_with_extreme_ids(list(zip(rating_lines))),
        movie_lines=_with_extreme_ids(list(zip(movie_lines + EDGE_CASE_MOVIE_LINES))),
    )


def _with_extreme_ids(rows: list[tuple]) -> list[tuple]:
    """Prepend an ID to each row. IDs start negative, and most are too large to represent exactly as a double."""
    return [((index - 10) * (2**50 + 1), *row) for index, row in enumerate(rows)]
