"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from halfstar.runtime.session import ensure_shared_dir

SHIPPED_CODE_DIR = "halfstar-code"


class HadoopDirectory:
    """A directory on HDFS, an object store or a local disk.

    An instance can delete only the entries registered through its own ``claim`` method.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._claimed: set[str] = set()

    def locate(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self._file_system.exists(self._entry(subdir)):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._entry(subdir))
        )

    def claim(self, name: str) -> str:
        """Register an entry as owned by this instance and return its path. The entry must not already exist."""
        if self._file_system.exists(self._entry(name)):
            raise FileExistsError(self.locate(name))
        self._claimed.add(name)
        return self.locate(name)

    def release_all_but(self, names_to_keep: set[str]) -> None:
        """Delete all claimed entries except those in ``names_to_keep``."""
        for name in self._claimed - names_to_keep:
            self._file_system.delete(self._entry(name), True)
            self._file_system.cancelDeleteOnExit(self._entry(name))
        self._claimed &= names_to_keep

    def create_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted when the application exits, and return its path."""
        path = self.claim(name)
        self._file_system.mkdirs(self._entry(name))
        self._file_system.deleteOnExit(self._entry(name))
        return path

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.pending"
        stream = self._file_system.create(
            self._hadoop_path(self.claim(temp_name)), False
        )
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not self._file_system.rename(
            self._entry(temp_name), self._hadoop_path(self.claim(name))
        ):
            self._claimed.discard(name)
            raise FileExistsError(self.locate(name))
        self._claimed.discard(temp_name)

    def _entry(self, name: str):
        return self._hadoop_path(self.locate(name))


class ScratchDirectory:
    """A unique temporary path in the shared directory, deleted on ``release`` or when the application exits."""

    def __init__(self, spark: SparkSession):
        self._shared = HadoopDirectory(spark, ensure_shared_dir(spark))
        self.path = f"{self._shared.create_temporary(f'halfstar-scratch-{uuid.uuid4().hex}')}/files"

    def release(self) -> None:
        """Delete the scratch files immediately."""
        self._shared.release_all_but(set())


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for files that are needed until the application exits."""
    return ScratchDirectory(spark).path


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to Python workers, including executors that start later without it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    # If the package is not a directory, it is an archive that spark-submit has already distributed.
    if not package_dir.is_dir() or any(
        SHIPPED_CODE_DIR in path for path in spark.sparkContext.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    scratch_dir = HadoopDirectory(spark, new_scratch_path(spark))
    zip_name = f"{SHIPPED_CODE_DIR}-{uuid.uuid4().hex}.zip"
    scratch_dir.create_file(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(scratch_dir.locate(zip_name))
