"""Output directories with atomic, multi-table commits.

Every write goes to a new subdirectory (a "part") of plain Parquet files. A small JSON manifest,
written last, lists the parts that make up the current tables::

    <output>/<table>/<part>/*.parquet
    <output>/_manifests/0000000001.json

As a result, an interrupted job leaves the previous tables readable, a rerun replaces rows instead of
duplicating them, and no file is ever overwritten. Only one job at a time may write to a directory.
"""

from __future__ import annotations

import hashlib
import json
import logging
import posixpath
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.runtime.files import HadoopDirectory
from halfstar.runtime.parquet import write_parquet
from halfstar.runtime.session import (
    run_together,
    ensure_shared_dir,
    get_required_partitions,
)

MANIFEST_DIR = "_manifests"
# A writer retains this many of its own latest snapshots, so that in-flight reads of an older one can finish.
RETAINED_SNAPSHOTS = 3
# Number of parts at the same compaction level that are merged into one.
PARTS_PER_MERGE = 16
GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


class Snapshot:
    """A consistent set of tables, with metadata (``notes``) on how they were produced."""

    def __init__(
        self,
        spark: SparkSession,
        folder: HadoopDirectory,
        tables: dict[str, dict],
        notes: dict[str, Any],
    ):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self.notes = notes

    def parts(self, name: str) -> list[str]:
        """Return the subdirectories that hold a table's rows, or an empty list if the table does not exist."""
        return self.tables[name]["parts"] if name in self.tables else []

    def read(self, name: str) -> DataFrame:
        """Read a table."""
        if name not in self.tables:
            raise FileNotFoundError(
                f"no table {name} has been published in {self.folder.path}"
            )
        return self._read_parts(
            StructType.fromJson(self.tables[name]["schema"]), self.parts(name)
        )

    def _read_parts(self, schema: StructType, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*map(self.folder.locate, parts))


class PendingSnapshot(Snapshot):
    """An uncommitted snapshot. It starts with the current tables and is not yet visible to readers."""

    def write(
        self, name: str, df: DataFrame, cluster_by: str | None = None
    ) -> DataFrame:
        """Replace a table and return the stored rows. ``cluster_by`` enables data skipping for filters on that column."""
        self._set(name, df.schema, [self._store(name, df, cluster_by)], [0])
        return self.read(name)

    def write_all(self, **tables: DataFrame) -> None:
        """Replace several tables, writing them concurrently."""
        run_together(
            self.spark, *[partial(self.write, name, df) for name, df in tables.items()]
        )

    def append(
        self, name: str, df: DataFrame, cluster_by: str | None = None, n_rows: int = 0
    ) -> DataFrame:
        """Append rows to a table and return the appended rows as stored.

        Small parts are merged by tiered compaction, so the part count and write amplification grow only
        logarithmically with the number of appends. Each part is sorted by ``cluster_by``, if given, to enable data
        skipping on that column. ``n_rows`` is a row count estimate that sets the partition count for the sort.
        """
        new_parts = [self._store(name, df, cluster_by, n_rows)]
        self._extend(name, df.schema, new_parts, cluster_by)
        return self._read_parts(df.schema, new_parts)

    def route(
        self,
        df: DataFrame,
        flag_column: str,
        schemas: Mapping[str, StructType],
        append: bool = False,
    ) -> None:
        """Write two tables in one pass: the first in ``schemas`` gets rows with a true ``flag_column``, the second the rest.

        Each table has the columns of its schema. Existing tables are replaced unless ``append`` is set.
        """
        folder = f"{'-'.join(schemas)}/{uuid.uuid4().hex}"
        write_parquet(df, self.folder.claim(folder), route_by=flag_column)
        written_partitions = self.folder.names(folder)
        for (name, schema), partition in zip(
            schemas.items(),
            (f"{flag_column}=true", f"{flag_column}=false"),
            strict=True,
        ):
            if not append:
                self.tables.pop(name, None)
            self._extend(
                name,
                schema,
                [f"{folder}/{partition}"] if partition in written_partitions else [],
            )

    def _extend(
        self,
        name: str,
        schema: StructType,
        new_parts: list[str],
        cluster_by: str | None = None,
    ) -> None:
        parts = self.parts(name)
        levels = self.tables.get(name, {}).get("levels", [0] * len(parts))
        while len(levels) >= PARTS_PER_MERGE and levels[-PARTS_PER_MERGE] == levels[-1]:
            merged = self._store(
                name,
                self._read_parts(schema, parts[-PARTS_PER_MERGE:]).hint("rebalance"),
                cluster_by,
            )
            parts = [*parts[:-PARTS_PER_MERGE], merged]
            levels = [*levels[:-PARTS_PER_MERGE], levels[-1] + 1]
        self._set(name, schema, parts + new_parts, levels + [0] * len(new_parts))

    def _set(
        self, name: str, schema: StructType, parts: list[str], levels: list[int]
    ) -> None:
        self.tables[name] = {
            "schema": schema.jsonValue(),
            "parts": parts,
            "levels": levels,
        }

    def _store(
        self, name: str, df: DataFrame, cluster_by: str | None = None, n_rows: int = 0
    ) -> str:
        part = f"{name}/{uuid.uuid4().hex}"
        if cluster_by:
            # Range-partition on the other columns too, so that a skewed value is spread over several tasks.
            range_keys = [
                cluster_by,
                *(column for column in df.columns if column != cluster_by),
            ]
            n_partitions = get_required_partitions(self.spark, n_rows)
            partitioned = (
                df.repartitionByRange(n_partitions, *range_keys)
                if n_partitions
                else df.repartitionByRange(*range_keys)
            )
            df = partitioned.sortWithinPartitions(cluster_by)
        write_parquet(df, self.folder.claim(part))
        return part


class Store:
    """An output directory of versioned tables. Defaults to a new directory under the cluster's shared directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = HadoopDirectory(
            spark,
            path or f"{ensure_shared_dir(spark)}/halfstar-output-{uuid.uuid4().hex}",
        )
        self._recent: deque[set[str]] = deque(maxlen=RETAINED_SNAPSHOTS)

    def child(self, name: str) -> Store:
        """Return a store in a subdirectory, published independently of this one."""
        return Store(self.spark, self.folder.locate(name))

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one if nothing has been published yet."""
        return self._edition(self._latest_number())

    def read(self, name: str) -> DataFrame:
        """Read a table from the current snapshot."""
        return self.current().read(name)

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[PendingSnapshot]:
        """Yield a pending snapshot and commit it if the block exits without an error."""
        version = self._latest_number()
        current = self._edition(version)
        pending = PendingSnapshot(
            self.spark, self.folder, current.tables, current.notes | notes
        )
        yield pending
        manifest = _manifest_name(version + 1)
        self.folder.create_text(
            manifest,
            json.dumps({"tables": pending.tables, "notes": pending.notes}, indent=1),
        )
        logging.getLogger(__name__).info(
            "published %s in %s", sorted(pending.tables), self.folder.path
        )
        parts = [part for name in pending.tables for part in pending.parts(name)]
        # The two partitions written by ``route`` share a parent directory, which is retained while either is in use.
        self._recent.append({manifest, *parts, *map(posixpath.dirname, parts)})
        self.folder.release_all_but(set().union(*self._recent))

    def publish_once(
        self, build: Callable[[PendingSnapshot], None], input_hash: str
    ) -> Snapshot:
        """Publish what ``build`` writes, unless the current snapshot has the same input ``fingerprint``."""
        if self.current().notes.get("made_from") != input_hash:
            with self.publish(made_from=input_hash) as pending:
                build(pending)
        return self.current()

    def _latest_number(self) -> int:
        versions = [
            name.removesuffix(".json")
            for name in self.folder.names(MANIFEST_DIR)
            if name.endswith(".json")
        ]
        return max(map(int, versions), default=0)

    def _edition(self, version: int) -> Snapshot:
        manifest = (
            json.loads(self.folder.read_text(_manifest_name(version)))
            if version
            else {}
        )
        return Snapshot(
            self.spark,
            self.folder,
            manifest.get("tables", {}),
            manifest.get("notes", {}),
        )


def fingerprint(*inputs: Any) -> str:
    """Return a hash that identifies a computation by its settings and the snapshots and files it reads."""
    return hashlib.sha256(
        json.dumps(list(map(_fingerprint_input, inputs)), sort_keys=True).encode()
    ).hexdigest()


def _fingerprint_input(ingredient: Any) -> Any:
    """Return a JSON-serializable identity for one fingerprint input.

    A plain file scan is identified by its format, options and schema, and its files' paths, sizes and modification
    times. Any other DataFrame may produce different rows from the same files, so it gets a unique value every time.
    """
    if isinstance(ingredient, Snapshot):
        return ingredient.tables
    if not isinstance(ingredient, DataFrame):
        return repr(ingredient)
    plan = ingredient._jdf.queryExecution().analyzed()
    if (
        plan.nodeName() != "LogicalRelation"
        or plan.relation().getClass().getSimpleName() != "HadoopFsRelation"
    ):
        return uuid.uuid4().hex
    scan = plan.relation()
    roots = [
        GLOB_CHARACTERS.sub(r"\\\g<0>", root)
        for root in scan.location().rootPaths().mkString("\0").split("\0")
    ]
    files = ingredient.sparkSession.read.load(
        roots, "binaryFile", recursiveFileLookup=True
    )
    (listing_hash,) = files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return [
        scan.toString(),
        sorted(scan.options().mkString("\0").split("\0")),
        ingredient.schema.json(),
        listing_hash,
    ]


def _manifest_name(version: int) -> str:
    return f"{MANIFEST_DIR}/{version:010d}.json"
