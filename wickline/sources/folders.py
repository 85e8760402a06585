"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class HadoopDirectory:
    """A directory on HDFS, an object store or local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def location(self) -> str:
        """Return the fully qualified path (with scheme and authority), which resolves the same on every node."""
        return self._files.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._files.exists(self._location):
            return []
        return self._visible(self._files.listStatus(self._location), depth=1)

    def names_in(self, subdirs: Iterable[str]) -> list[str]:
        """List non-hidden entries in subdirectories of equal depth, as paths relative to this directory."""
        if not (subdirs := list(subdirs)):
            return []
        pattern = self._hadoop_path(
            f"{self.path}/{{{','.join(f'{subdir}/*' for subdir in subdirs)}}}"
        )
        return self._visible(
            self._files.globStatus(pattern), depth=subdirs[0].count("/") + 2
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path, which may be a glob."""
        matches = self._files.globStatus(self._location) or ()
        return sum(
            self._files.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._location)

    def publish(self, name: str, text: str) -> None:
        """Write a small text file via a temporary file and rename, so readers never see a partial write."""
        temp_path = self._hadoop_path(self._location, f".{name}.draft")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._hadoop_path(self._location, name)):
            raise OSError(f"could not publish {name} in {self.path}")

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        file_path = self._hadoop_path(self._location, name)
        if not self._files.exists(file_path):
            return None
        stream = self._files.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def hand_over(self, name: str, destination: str) -> None:
        """Move an entry to another directory on the same file system."""
        if not self._files.rename(
            self._hadoop_path(self._location, name),
            self._hadoop_path(destination, name),
        ):
            raise OSError(f"could not move {name} from {self.path} to {destination}")

    def _visible(self, statuses, depth: int) -> list[str]:
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Concatenate the paths in the JVM: one Py4J call for thousands of entries instead of several per entry.
        listing = (
            getattr(self._jvm, "scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        relative_parts = (
            path.split("/")[-depth:] for path in listing.split("\0") if path
        )
        return sorted(
            "/".join(parts)
            for parts in relative_parts
            if not parts[-1].startswith((".", "_"))
        )


class TemporaryHadoopDirectory(HadoopDirectory):
    """A directory that is created on construction and deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._files.exists(self._location):
            raise FileExistsError(path)
        self.create()
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
