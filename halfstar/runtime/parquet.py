"""Parquet write options and partition layout."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Most columns are IDs, for which dictionary encoding takes a third of the write time and saves little space.
STAGING_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}
# For sorted rows with cumulative counts: the v2 writer delta-encodes and bit-packs integers.
SORTED_STAGING_WRITE_OPTIONS = STAGING_WRITE_OPTIONS | {
    "parquet.writer.version": "v2",
    "compression": "zstd",
}
# Rows are not clustered by user, so min/max statistics cannot skip row groups, but a Bloom filter can. Each filter is
# sized adaptively to its distinct IDs, and at the 1 MiB maximum provides eight bits per row.
USER_LOOKUP_WRITE_OPTIONS = {
    "parquet.bloom.filter.enabled#user_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#user_id": "10",
    "parquet.block.row.count.limit": str(1 << 20),
}


def write_parquet(
    rows: DataFrame,
    path: str,
    options: Mapping[str, str] = USER_LOOKUP_WRITE_OPTIONS,
    route_by: str | None = None,
) -> None:
    """Write Parquet to a new directory, optionally partitioned by the boolean column ``route_by``."""
    writer = rows.write.options(**options)
    (writer.partitionBy(route_by) if route_by else writer).parquet(path)
