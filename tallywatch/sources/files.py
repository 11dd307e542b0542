"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystemPath:
    """A file or folder on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> FileSystemPath:
        """Create a path from a percent-encoded URI, as reported by Spark."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> FileSystemPath:
        return FileSystemPath(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    @property
    def parent(self) -> FileSystemPath:
        parent_path = self._file_system.makeQualified(self._hadoop_path).getParent()
        return FileSystemPath(self.spark, parent_path.toString())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.is_folder():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def row_groups(self) -> int:
        """Return the number of row groups in this Parquet file."""
        reader_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        return (
            reader_class.readFooter(hadoop_conf, self._hadoop_path).getBlocks().size()
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a text file to this folder. The file must not already exist."""
        temp_file = self / f".{name}.{uuid4().hex}"
        target = self / name
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(target)

    def move_to(self, target: FileSystemPath) -> None:
        """Move this file or folder within the same file system. The target must not exist."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(
                f"{target.path} was written by another job in the meantime"
            )

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Rename newly written files in this folder to use an extension Spark does not support."""
        for name in self.names():
            if name.endswith(old_suffix):
                (self / name).move_to(
                    self / (name.removesuffix(old_suffix) + new_suffix)
                )


class TemporaryFolder(FileSystemPath):
    """A new, randomly named folder that is deleted on close or when the application exits.

    These folders and their contents are the only paths the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid4().hex}")
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def discard(self, name: str) -> None:
        """Delete a single entry without waiting for the folder to be closed."""
        self._file_system.delete((self / name)._hadoop_path, True)

    def close(self) -> None:
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
        self._file_system.delete(self._hadoop_path, True)
