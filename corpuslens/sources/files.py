"""Small-file I/O and folder listings on any file system accessible to the Spark session."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers expand wildcards."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Files:
    """Wrapper for Hadoop FileSystem operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._resolve(folder)
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength()

    def version(self, file_path: str) -> tuple[int, int]:
        """Return a file's size and modification time."""
        fs, path = self._resolve(file_path)
        status = fs.getFileStatus(path)
        return status.getLen(), status.getModificationTime()

    def read_json(self, file_path: str) -> Any:
        """Read and parse a JSON file."""
        fs, path = self._resolve(file_path)
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, file_path: str, value: Any) -> None:
        """Create a JSON file atomically. The file must not already exist."""
        fs, path = self._resolve(file_path)
        temp_path = self._path_type(path.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(file_path)

    def remove_folder(self, folder: str) -> None:
        """Recursively delete a folder. Use only on folders that the caller wrote."""
        fs, path = self._resolve(folder)
        fs.delete(path, True)

    def _resolve(self, location: str) -> tuple[Any, Any]:
        path = self._path_type(location)
        return path.getFileSystem(self._settings), path
