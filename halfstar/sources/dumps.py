"""Headerless text dumps: ``user_id::movie_id::rating::ts`` and ``movie_id::title::genres``.

The files have no quoting, so they are read as plain lines and split with column expressions. A line
that cannot be read never stops a job; it is set aside unchanged, with a reason.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    get,
    lit,
    max_by,
    replace,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from halfstar.functions.text import (
    INTEGER_PATTERN,
    matches_padded,
    parse_integer,
    split_fixed,
)
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import with_exclusive_cumsum
from halfstar.runtime.files import ScratchDirectory
from halfstar.runtime.materialize import materialize, stage
from halfstar.sources.store import PendingSnapshot, Store
from halfstar.sources.tables import RATING_SCHEMA

SEPARATOR = "::"
LINE_END = "\n"
BYTE_ORDER_MARK = "\ufeff"
TEXT_SCHEMA = "line string"

DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
# Decimals exactly equal to 0.5, 1, ..., 5. Matching the digits avoids floating-point rounding.
HALF_STAR_PATTERN = r"0*(?:[1-5](?:\.0+)?|[0-4]\.50*)"
RATING_LINE_PATTERN = rf" *(?:{SEPARATOR}|\t) *".join(
    [INTEGER_PATTERN, INTEGER_PATTERN, HALF_STAR_PATTERN, INTEGER_PATTERN]
)


@dataclass(frozen=True)
class ParseResult:
    """Parsed lines with a ``readable`` flag: valid rows have typed ``fields``, invalid rows the raw line and a ``reason``.

    Other input columns are preserved in both accepted and rejected rows.
    """

    rows: DataFrame
    fields: tuple[str, ...]

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        is_readable: Column,
        fields: dict[str, Column],
        rejection_reason: Column,
    ) -> ParseResult:
        """Build a result from a validity predicate, field expressions and a rejection reason for invalid lines."""
        parsed = lines.withColumns({**fields, "readable": is_readable})
        is_malformed = ~col("readable")
        error_columns = {
            "line": when(is_malformed, col("line")),
            "reason": when(is_malformed, rejection_reason),
        }
        return cls(parsed.withColumns(error_columns), tuple(fields))

    @property
    def accepted(self) -> DataFrame:
        """The successfully parsed rows, with typed columns."""
        return self.rows.where("readable").drop("readable", "line", "reason")

    @property
    def rejected(self) -> DataFrame:
        """The malformed lines, with their rejection reasons."""
        return self.rows.where("NOT readable").drop("readable", *self.fields)

    def staged(self, scratch_dir: ScratchDirectory) -> ParseResult:
        """Materialize the result, so accepted and rejected rows can be read separately without rescanning the dump."""
        return ParseResult(
            stage(self.rows, scratch_dir, route_by="readable"), self.fields
        )

    def write(self, pending: PendingSnapshot, name: str, append: bool = False) -> None:
        """Write accepted rows to the table ``name`` and rejected rows to ``quarantine``, in a single pass."""
        pending.route(
            self.rows,
            "readable",
            {name: self.accepted.schema, "quarantine": self.rejected.schema},
            append,
        )


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read a UTF-8 text file or directory as a ``line`` column. By default any line ending is accepted."""
    return spark.read.schema(TEXT_SCHEMA).text(path, lineSep=line_end)


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_id`` to the result of ``read_lines``, consecutive across files in file name order.

    The ids do not depend on how Spark splits the files, and the lines are not sorted. Input that
    already has a ``line_id`` is returned unchanged.
    """
    if "line_id" in lines.columns:
        return lines
    indexed_lines = stage(
        lines.selectExpr(
            "line",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS position",
        )
    )
    block_stats = indexed_lines.groupBy("file", "block").agg(
        F.min("position").alias("first"), count("*").alias("size")
    )
    blocks = with_exclusive_cumsum(
        materialize(block_stats).frame, ["file", "block"], "size", "before"
    )
    offsets = materialize(
        blocks.selectExpr("file", "block", "before + 1 - first AS shift")
    )
    return lookup(indexed_lines, offsets, ["file", "block"]).selectExpr(
        "position + shift AS line_id", "line"
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``line`` to a new directory of text files. The lines round-trip exactly when read with ``LINE_END``."""
    # Readers strip one byte order mark from the start of a file, so prepend an extra one if the first line has its own.
    is_first_line = expr(f"monotonically_increasing_id() & {2**33 - 1} = 0")
    bom_prefix = when(
        is_first_line & col("line").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    lines.select(concat(bom_prefix, "line")).write.option("maxRecordsPerFile", 0).text(
        path, lineSep=LINE_END
    )


def normalize_separators(line: Column | str) -> Column:
    """Replace each ``::`` in a rating line with a tab. Dumps mix the two separators."""
    return replace(line, lit(SEPARATOR), lit("\t"))


def parse_ratings(lines: DataFrame) -> ParseResult:
    """Parse rating lines, accepting only those with exactly two ids, a half-star rating and a timestamp."""
    tokens = split(normalize_separators("line"), "\t")
    columns = enumerate(StructType.fromDDL(RATING_SCHEMA))
    fields = {
        field.name: get(tokens, index).try_cast(field.dataType)
        for index, field in columns
    }
    return ParseResult.of(
        lines,
        matches_padded("line", RATING_LINE_PATTERN),
        fields,
        _rating_rejection_reason(tokens),
    )


def parse_movies(lines: DataFrame) -> ParseResult:
    """Parse movie lines, accepting those that start with an id. Title and genres are kept verbatim, and empty if absent."""
    raw_id, title, genres = split_fixed("line", SEPARATOR, 3)
    fields = {"movie_id": parse_integer(raw_id), "title": title, "genres": genres}
    rejection_reason = when(matches_padded("line", ""), "blank").otherwise("bad_id")
    return ParseResult.of(
        lines, fields["movie_id"].isNotNull(), fields, rejection_reason
    )


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Keep the row with the highest ``line_id`` per ``movie_id``, since later lines correct earlier ones."""
    latest = max_by(struct("title", "genres"), "line_id").alias("latest")
    return movies.groupBy("movie_id").agg(latest).select("movie_id", "latest.*")


def load_dump(
    lines: DataFrame, parse: Callable[[DataFrame], ParseResult], store: Store, name: str
) -> DataFrame:
    """Publish a dump as the table ``name`` and a ``quarantine`` table, and return the stored accepted rows."""
    with store.publish() as pending:
        parse(lines).write(pending, name)
    return pending.read(name)


def _rating_rejection_reason(tokens: Column) -> Column:
    """Return the first failed check for a rating line that is already known to be invalid."""
    user, movie, rating = (get(tokens, index) for index in range(3))
    return (
        when(matches_padded("line", ""), "blank")
        .when(size(tokens) != 4, "field_count")
        .when(
            ~(
                matches_padded(user, INTEGER_PATTERN)
                & matches_padded(movie, INTEGER_PATTERN)
            ),
            "bad_id",
        )
        .when(~matches_padded(rating, DECIMAL_PATTERN), "bad_rating")
        .when(~matches_padded(rating, HALF_STAR_PATTERN), "off_scale")
        .otherwise("bad_ts")
    )
