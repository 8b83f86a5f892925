"""Helpers for directories and small files on any file system Spark can access. None of them delete data."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """List the directory's sorted entry names, except those Spark treats as hidden. Empty if it does not exist."""
        statuses = self._system.listStatus(self._hadoop_path) if self.exists() else []
        return sorted(
            name
            for status in statuses
            if not (name := status.getPath().getName()).startswith(("_", "."))
        )

    def folder_path(self) -> str:
        """Return the absolute path of this directory, or of this file's parent, without scheme and host."""
        qualified = self._system.makeQualified(self._hadoop_path)
        return (
            (qualified.getParent() if self.is_file() else qualified)
            .toUri()
            .getPath()
            .rstrip("/")
        )

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically, so readers never see a partial write. Raise ``FileExistsError`` if it exists."""
        temp_path = self._spark._jvm.org.apache.hadoop.fs.Path(
            self._hadoop_path.getParent(), f"_{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._hadoop_path):
            raise FileExistsError(self.path)
