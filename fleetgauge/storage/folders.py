"""File system helpers for operations that Spark's readers and writers do not cover."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.session import get_scratch_root

_SCRATCH_OPTIONS = {
    # Small row groups let the next stage split a single task's output evenly across tasks.
    "parquet.block.size": 4 * 2**20,
    # On a local mount, Hadoop writes a checksum file for every file and forks a process to set its permissions.
    # Parquet page checksums provide the same integrity check without that overhead.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
    "parquet.page.write-checksum.enabled": True,
}


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.file_system = self.at("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._known_number = 0

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def at(self, name: str) -> JavaObject:
        """Return the Hadoop path of an entry."""
        return self._hadoop_path(self / name)

    def uri(self, name: str) -> str:
        """Return an entry's fully qualified URI, which resolves the same way on every node."""
        return self.file_system.makeQualified(self.at(name)).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self.file_system.exists(self.at(name))

    def usage(self, subfolder: str) -> tuple[int, int]:
        """Return the number of files under a subfolder and their total size in bytes."""
        summary = self.file_system.getContentSummary(self.at(subfolder))
        return summary.getFileCount(), summary.getLength()

    def names(self, subfolder: str = "") -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        entries = (
            self.file_system.listStatus(self.at(subfolder))
            if self.exists(subfolder)
            else ()
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def part_sizes(self, subfolder: str) -> dict[str, int]:
        """Return the size in bytes of each part file that a single Spark job wrote to a subfolder, in task order."""
        sizes = {
            entry.getPath().getName(): entry.getLen()
            for entry in self.file_system.listStatus(self.at(subfolder))
        }
        parts = sorted(
            (int(name.split("-")[1]), name)
            for name in sizes
            if name.startswith("part-")
        )
        return {name: sizes[name] for _, name in parts}

    def last_number(self) -> int:
        """Return the highest number among entries named by ``format_sequence_number`` (consecutive from 1), or 0.

        Uses an exponential search from the last known number to avoid listing the folder.
        """
        number, step = self._known_number, 1
        while self.exists(format_sequence_number(number + step)):
            number, step = number + step, 2 * step
        while step := step // 2:
            number += step * self.exists(format_sequence_number(number + step))
        self._known_number = number
        return number

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self.file_system.open(self.at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> str:
        """Create a small file and return its URI."""
        stream = self.file_system.create(self.at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self.uri(name)

    def publish_text(self, subfolder: str, file_name: str, text: str) -> bool:
        """Atomically create a subfolder containing one small file. Return False if the subfolder already exists."""
        staging_folder = OwnedFolder(self, "_draft-")
        staging_folder.write_bytes(file_name, text.encode())
        return staging_folder.publish(subfolder)


def format_sequence_number(number: int) -> str:
    """Zero-pad a version or run number so that names sort in numeric order."""
    return f"{number:010d}"


class OwnedFolder(Folder):
    """A subfolder with a unique random name. Only these folders are ever deleted, and only by their creator."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self._parent = parent
        super().__init__(parent.spark, parent / self.name)

    def discard(self) -> None:
        """Delete the folder recursively."""
        self.file_system.delete(self.at(""), True)

    def publish(self, name: str) -> bool:
        """Rename the folder to ``name``. If another writer already created it, delete this folder and return False."""
        if not self._parent.exists(name) and self.file_system.rename(
            self.at(""), self._parent.at(name)
        ):
            # If the destination was created concurrently, the rename moves this folder inside it.
            self.path = self._parent / f"{name}/{self.name}"
            if not self.exists():
                return True
        self.discard()
        if not self._parent.exists(name):
            raise OSError(f"could not create {self._parent / name}")
        return False


class Scratch(OwnedFolder):
    """A folder in ``spark.checkpoint.dir`` for a job's intermediate tables.

    A saved table outlives any executor, can be read column by column, and has a known size, from which
    Spark decides whether to broadcast it. A ``with`` block removes the folder at its end.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(Folder(spark, get_scratch_root(spark)), "work-")

    def save(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet and read it back."""
        path = self / uuid.uuid4().hex
        df.write.options(**_SCRATCH_OPTIONS).parquet(path)
        return (
            self.spark.read.schema(df.schema)
            .option("parquet.page.verify-checksum.enabled", True)
            .parquet(path)
        )

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()
