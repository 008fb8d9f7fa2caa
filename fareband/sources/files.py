"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class FileStore:
    """Wrapper around the Hadoop file system for ``root``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def depth(self, path: str) -> int:
        """Return the number of path segments, counted from the file system root."""
        return self._system.makeQualified(self._path(path)).depth()

    def names_in(self, directory: str) -> list[str]:
        """Return the names of a directory's entries, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write text to a temporary file and rename it to ``path``, so readers never see a partial file."""
        temp_path = self._path(f"{path}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"Could not create {path}.")

    def create_until_exit(self, directory: str) -> None:
        """Create a directory that is deleted on JVM exit. It must not already exist."""
        if self.exists(directory) or not self._system.mkdirs(self._path(directory)):
            raise OSError(f"Could not create {directory}.")
        self._system.deleteOnExit(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Move a directory to ``target``, which must not already exist."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Could not move {source} to {target}.")

    def remove_folder(self, directory: str) -> None:
        self._system.delete(self._path(directory), True)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when files at a path are added, removed or rewritten. Reads only metadata."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    n_files, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files} files #{digest}"
