"""Small-file I/O and directory listing on whichever file system Spark is configured for."""

import re
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_RENAME_LOCK = threading.Lock()


def get_input_file_uris(df: DataFrame) -> list[str]:
    """Return the DataFrame's input file URIs in Hadoop format: ``file:/a``, not ``file:///a``."""
    return [uri.replace(":///", ":/", 1) for uri in df.inputFiles()]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark treats every input path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.location: str = self._path.toString()

    def exists(self, name: str = ".") -> bool:
        return self._files.exists(self._child(name))

    def names_in(self, subfolder: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        entries = self._files.listStatus(self._child(subfolder))
        return [entry.getPath().getName() for entry in entries]

    def hidden_subfolders(self) -> list[str]:
        """Recursively find subfolders that Spark's file listing skips because of their names."""
        is_hidden = (
            self._jvm.org.apache.spark.util.HadoopFSUtils.shouldFilterOutPathName
        )
        hidden_paths = []
        parent_glob = escape_glob(self.location)
        while self._files.globStatus(self._new_path(f"{parent_glob}/*")):
            for entry in self._files.globStatus(self._new_path(f"{parent_glob}/[._]*")):
                if entry.isDirectory() and is_hidden(entry.getPath().getName()):
                    hidden_paths.append(entry.getPath().toString())
            parent_glob += "/*"
        return hidden_paths

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists.

        Safety across applications requires a rename that refuses to overwrite, as on HDFS.
        """
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _RENAME_LOCK:
            if not self.exists(name) and self._files.rename(
                temp_path, self._child(name)
            ):
                return
        self._files.delete(temp_path, False)
        error_type = FileExistsError if self.exists(name) else OSError
        raise error_type(f"cannot create {self.location}/{name}")

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        path = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)
        return path.toString()

    def _child(self, name: str):
        return self._new_path(self._path, name)
