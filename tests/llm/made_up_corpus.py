"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CLASHING_NAMES = (
    "row",
    "text_hash",
    "words",
    "keys",
    "count",
    "n",
    "size",
    "start",
    "end",
    "rank",
    "draw",
    "data",
    "home",
    "root",
    "fingerprint",
    "votes",
    "stream",
    "before",
    "cuts",
    "rules",
    "hit",
    "vector",
    "section",
    "_salt",
    "_value",
    "a.b",
)
SYLLABLES = "ka lo mi ne su ta ri po de fu ga vé".split()
FUNCTION_WORDS = "the of and to in is a it".split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate synthetic sentences structured like natural-language text."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and IDs, and special characters."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (None, generate_text(90)),
        (None, None),
        (903, generate_text(91)),
        (903, generate_text(91)),
        (903, generate_text(92)),
        (904, generate_text(93, 30_000)),
        (905, "a" * 20_000),
        (
            906,
            "İSTANBUL ÉTÉ K\u212a e\u0301 \xa0 \u2028 \x1c \x85 \x00 😀 漢字 it's <|endoftext|>",
        ),
        (-(2**63), "one"),
        (2**63 - 1, "one two"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose column name collisions."""
    df = table(spark, rows, schema)
    extra_columns = [
        lit(f"own {name}").alias(name)
        for name in CLASHING_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_columns).repartition(3)


def read_stored_rows(
    data_dir: str,
    table_name: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as a list of tuples."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def query_documents(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the documents table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()


def to_multiset(rows) -> list[str]:
    """Convert rows to sorted strings for order-independent comparison."""
    return sorted(
        repr(tuple(row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )
