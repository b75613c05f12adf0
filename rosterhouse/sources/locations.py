"""Resolve Spark paths to locations that executors can open with PyArrow."""

import sys
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from rosterhouse.sources.files import FileSystemClient

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop S3A config keys to PyArrow S3FileSystem arguments.
_S3_SETTINGS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}


@dataclass(frozen=True)
class StorageLocation:
    """A directory ``path`` in Spark's URI format, with the session's filesystem ``settings``."""

    path: str
    settings: dict[str, str]

    @property
    def is_mounted(self) -> bool:
        return self.path.startswith("file:")

    @property
    def is_direct(self) -> bool:
        """Whether PyArrow can access the storage the same way as the Spark session."""
        return self.path.startswith(("file:", "hdfs:", "s3a:"))

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the PyArrow filesystem and the directory's path within it."""
        scheme, _, remainder = self.path.partition("://")
        if scheme == "s3a":
            return fs.S3FileSystem(**self.settings), remainder
        if scheme == "hdfs":
            authority, _, relative_path = remainder.partition("/")
            filesystem = fs.HadoopFileSystem(
                f"hdfs://{authority}", 0, extra_conf=self.settings
            )
            return filesystem, f"/{relative_path}"
        return fs.FileSystem.from_uri(quote(self.path, safe=":/@"))


def resolve_location(spark: SparkSession, folder: str) -> StorageLocation:
    """Resolve ``folder`` through any mount table to its physical storage location."""
    fs_client = FileSystemClient(spark)
    path = fs_client.resolved(folder)
    if path.startswith("s3a:"):
        conf = fs_client.settings("fs.s3a.")
        return StorageLocation(
            path, {arg: conf[key] for key, arg in _S3_SETTINGS.items() if conf.get(key)}
        )
    return StorageLocation(
        path, fs_client.settings("dfs.") if path.startswith("hdfs:") else {}
    )
