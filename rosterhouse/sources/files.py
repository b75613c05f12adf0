"""Access to small metadata files on Spark's configured file system. Never deletes files."""

import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystemClient:
    """Hadoop FileSystem wrapper to list directories and to read and create small text files."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._configuration = spark._jsc.hadoopConfiguration()
        self._locate = lru_cache(maxsize=8)(self._look_up)

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme, as Spark reports it."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def resolved(self, path: str) -> str:
        """Return the fully qualified ``path`` after resolving any mount table entries."""
        fs, hadoop_path = self._locate(path)
        resolved_path = (
            fs.resolvePath(hadoop_path).toString() if fs.exists(hadoop_path) else path
        )
        return self.qualified(resolved_path)

    def settings(self, prefix: str) -> dict[str, str]:
        """Return the session's Hadoop settings whose names start with ``prefix``."""
        properties = self._configuration.getPropsWithPrefix(prefix)
        return {prefix + name: value for name, value in properties.items()}

    def walk(self, root: str, subdir: str = "") -> Iterator[tuple[str, int]]:
        """Recursively yield the path relative to ``root`` and the size of each file in ``subdir``.

        Directory listings are fetched lazily.
        """
        fs, hadoop_path = self._locate(f"{root}/{subdir}")
        statuses = (
            fs.listStatusIterator(hadoop_path) if fs.exists(hadoop_path) else None
        )
        while statuses is not None and statuses.hasNext():
            status = statuses.next()
            relative_path = subdir + status.getPath().getName()
            if status.isFile():
                yield relative_path, status.getLen()
            else:
                yield from self.walk(root, f"{relative_path}/")

    def subfolders(self, directory: str) -> list[str]:
        """Return sorted immediate subdirectory names, or ``[]`` if ``directory`` does not exist."""
        statuses = self._entries(directory, "*")
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def count(self, directory: str, pattern: str) -> int:
        """Count direct children of ``directory`` that match a glob, without fetching their names."""
        return len(self._entries(directory, pattern))

    def size(self, directory: str) -> int:
        """Return the total bytes under ``directory``, from the file system's content summary."""
        fs, hadoop_path = self._locate(directory)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, directory: str) -> None:
        fs, hadoop_path = self._locate(directory)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a text file. An existing file is never overwritten.

        The temporary file is written outside the target directory to keep partial files out of it.
        """
        parent_dir = path.rpartition("/")[0]
        self.make_folder(parent_dir)
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(f"{parent_dir}.draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)

    def _entries(self, directory: str, pattern: str) -> Sequence[JavaObject]:
        fs, hadoop_path = self._locate(directory)
        return (
            fs.listStatus(hadoop_path, self._filter(pattern))
            if fs.exists(hadoop_path)
            else []
        )

    def _look_up(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
