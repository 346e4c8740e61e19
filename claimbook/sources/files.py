"""Folder listings and small marker files on the Spark session's configured file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._make_path(str(path))
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._folder):
            return []
        entries = self._files.listStatus(self._folder)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._make_path(self._folder, name))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._make_path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Write a small file atomically; raise `FileExistsError` if it already exists."""
        target_path = self._make_path(self._folder, name)
        temp_path = self._make_path(self._folder, f"_unfinished-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._folder)

    def move_entry(self, name: str, subfolder: str) -> None:
        """Move one of the folder's entries into a subfolder."""
        destination = self._make_path(self._folder, subfolder)
        self._files.mkdirs(destination)
        if not self._files.rename(
            self._make_path(self._folder, name), self._make_path(destination, name)
        ):
            raise OSError(f"Could not move {name} into {self.path}/{subfolder}")

    def create_temporary(self) -> None:
        """Create the folder, which must not already exist, and mark it for deletion on application exit."""
        if self._files.exists(self._folder):
            raise FileExistsError(self.path)
        self.create()
        self._files.deleteOnExit(self._folder)
