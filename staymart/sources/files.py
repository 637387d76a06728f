"""File operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so any path that Spark can read is supported.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on any file system configured for the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def matches(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match a glob pattern."""
        statuses = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return [status.getPath().toString() for status in statuses or ()]

    def modification_times(self) -> dict[str, float]:
        """Map each file name in this folder to the modification time the file system reports, in epoch seconds."""
        statuses = self._plain_files().listStatus(self._path)
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def qualified(self) -> str:
        """Return the absolute path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        """Overwrite the file by renaming a temporary file over it, so readers never see a partial write."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        fs = self._plain_files()
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        # HDFS requires the OVERWRITE option to rename over an existing file.
        if self._files.getScheme() != "file" or not fs.rename(temp_path, self._path):
            options = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                temp_path, self._path, options
            )

    def touch(self) -> None:
        """Create an empty file, overwriting any existing one."""
        self._plain_files().create(self._path, True).close()

    def remove_touched(self) -> None:
        """Delete the file created by ``touch``."""
        self._plain_files().delete(self._path, False)

    def new_session_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self._path.suffix(f"/{prefix}-{uuid4().hex}")
        self._files.mkdirs(folder)
        self._files.deleteOnExit(folder)
        return folder.toString()

    @contextmanager
    def new_passing_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named temporary subfolder and delete it when the context exits."""
        folder = self._path.suffix(f"/{prefix}-{uuid4().hex}")
        self._files.mkdirs(folder)
        try:
            yield folder.toString()
        finally:
            self._files.delete(folder, True)

    def _plain_files(self):
        """Return the file system, bypassing local checksum files, which cannot be updated atomically with the data."""
        return (
            self._files.getRawFileSystem()
            if self._files.getScheme() == "file"
            else self._files
        )
