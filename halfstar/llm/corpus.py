"""Helpers for reading corpus tables and for keying and joining their documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

from halfstar.operators.joins import lookup
from halfstar.operators.thinning import LEAST_BITS_PER_KEY, BloomFilter
from halfstar.runtime.materialize import MaterializedTable
from halfstar.runtime.session import DEFAULT_BROADCAST_BYTES, get_broadcast_limit

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def column(name: str) -> Column:
    """Return the column with this exact name, quoted so that it may contain dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a struct named ``row``, to avoid name collisions with an operator's internal columns."""
    return struct(*map(column, df.columns)).alias("row")


def row_hash(df: DataFrame) -> Column:
    """Hash ``row`` for an ordering that is stable across task retries. Spark cannot hash maps, so those use JSON."""
    return xxhash64(
        to_json("row") if "map<" in df.schema["row"].dataType.simpleString() else "row"
    )


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpack ``row`` and append ``extra_cols``. An extra column replaces an original of the same name in place."""
    extras_by_name = {name.lower(): column(name) for name in extra_cols}
    field_names = df.schema["row"].dataType.names
    unpacked_cols = [
        extras_by_name.pop(name.lower(), col("row").getField(name).alias(name))
        for name in field_names
    ]
    return df.select(*unpacked_cols, *extras_by_name.values())


@dataclass(frozen=True)
class DocumentFields:
    """The names of the columns that hold a document's integer id and its text."""

    id: str = "doc_id"
    text: str = "text"

    def select(self, docs: DataFrame, *extra_cols: Column) -> DataFrame:
        """Project to ``doc_id``, ``text_hash``, ``text`` and ``extra_cols``. Null texts become empty strings."""
        text = coalesce(column(self.text).cast("string"), lit(""))
        doc_id = column(self.id).cast("long").alias("doc_id")
        return docs.select(
            doc_id, xxhash64(text).alias("text_hash"), text.alias("text"), *extra_cols
        )

    def join(
        self, docs: DataFrame, lookup_table: MaterializedTable, how: str
    ) -> DataFrame:
        """Join documents, packed as ``row``, to a table with at most one row per ``DOCUMENT_KEY``.

        If a left join cannot broadcast the table, a Bloom filter on its keys prefilters the documents so that only
        possible matches are shuffled. The filter is capped at 64 MiB, or the broadcast limit if that is higher. If the
        table exceeds the filter's capacity (about 97 million keys) or broadcasts are disabled, all documents are
        shuffled.
        """
        keyed_df = self.select(docs, pack_row(docs)).drop("text")
        broadcast_limit = get_broadcast_limit(docs.sparkSession)
        max_bytes = max(broadcast_limit, DEFAULT_BROADCAST_BYTES)
        can_filter = broadcast_limit >= 0 and lookup_table.rows <= BloomFilter.capacity(
            max_bytes, LEAST_BITS_PER_KEY
        )
        if lookup_table.fits_broadcast or how != "left" or not can_filter:
            return lookup(keyed_df, lookup_table, DOCUMENT_KEY, how, null_safe=True)
        bloom = BloomFilter(
            lookup_table.frame,
            f"xxhash64({', '.join(DOCUMENT_KEY)})",
            lookup_table.rows,
            max_bytes,
        )
        joined_df = lookup(
            bloom.admitted(keyed_df), lookup_table, DOCUMENT_KEY, null_safe=True
        )
        null_cols = [
            lit(None).cast(field.dataType)
            for field in lookup_table.frame.drop(*DOCUMENT_KEY).schema
        ]
        return joined_df.union(bloom.refused(keyed_df).select("*", *null_cols))
