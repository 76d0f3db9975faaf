"""Folder operations on any file system Spark is configured for."""

import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def arrow_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use in Python workers."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        location = self._hadoop.Path(path)
        self._system = location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._location = self._system.makeQualified(location)
        self.path: str = self._location.toString()

    def create(self) -> None:
        """Create the folder if it doesn't exist."""
        self._system.mkdirs(self._location)

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        paths = self._hadoop.FileUtil.stat2Paths(
            self._system.listStatus(self._location)
        )
        # Fetching a single `{path,path}` string from the JVM is much faster than one Py4J call per entry.
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{self.path}/")[1:])

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._child(name), False).close()

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry to another folder on the same file system."""
        if not self._system.rename(self._child(name), target._child(name)):
            raise OSError(f"Could not move {name} from {self.path} to {target.path}")

    def _child(self, name: str):
        return self._hadoop.Path(self._location, name)


class TemporaryFolder(Folder):
    """A randomly named folder under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
