"""DuckDB reference queries for the loading jobs."""

from halfstar.plans.shared_sql import (
    DUMPED_RATINGS,
    MONTH,
    MOVIE_LINE_PARTS,
    RATING_LINE_FIELDS,
    RATINGS,
    facts,
)

PARSED_RATINGS = f"SELECT * FROM {DUMPED_RATINGS}"

PARSED_MOVIES = f"SELECT line_id, movie_id, title, genres FROM {MOVIE_LINE_PARTS} WHERE movie_id IS NOT NULL"

REJECTED_RATING_LINES = (
    f"SELECT line_id, line, reason FROM {RATING_LINE_FIELDS} WHERE reason IS NOT NULL"
)

LOAD_RATINGS_FILE = f"SELECT * EXCLUDE (line_id) FROM {DUMPED_RATINGS}"

LOAD_MOVIES_FILE = f"SELECT * EXCLUDE (line_id) FROM ({PARSED_MOVIES})"

BUILD_RATING_FACTS = (
    f"SELECT * EXCLUDE (month), {MONTH} AS rating_month FROM {facts(RATINGS)}"
)
