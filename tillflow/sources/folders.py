"""Basic file operations for jobs, on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        folder_path = self._hadoop_path(str(path))
        self._fs = folder_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(folder_path).toString()
        self._was_created_here = False

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder with the given name."""
        return self._fs.exists(self._hadoop_path(self / name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the children that match a glob pattern."""
        matches = self._fs.globStatus(self._hadoop_path(self / pattern)) or []
        return sorted(status.getPath().getName() for status in matches)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
        temp_path = self._hadoop_path(self / f"{name}.partial")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._hadoop_path(self / name)):
            raise OSError(f"cannot create {self / name}")

    def create_child(self, name: str) -> Folder:
        """Create a subfolder, which must not already exist."""
        if self.has(name) or not self._fs.mkdirs(self._hadoop_path(self / name)):
            raise OSError(f"cannot create {self / name}")
        child = Folder(self.spark, self / name)
        child._was_created_here = True
        return child

    def discard(self) -> None:
        """Recursively delete the folder, but only if this instance came from `create_child`."""
        if self._was_created_here:
            self._fs.delete(self._hadoop_path(self.path), True)

    def discard_at_exit(self) -> None:
        """Mark the folder for deletion on application exit, but only if this instance came from `create_child`."""
        if self._was_created_here:
            self._fs.deleteOnExit(self._hadoop_path(self.path))
