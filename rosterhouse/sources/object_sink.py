"""Write one file per row through a Spark data source with job-level commit and abort.

Tasks write to a hidden, per-job staging directory. If the job fails, that directory is deleted and
no object is modified. If it succeeds, the commit records the successful attempt of each task, and
executors then move those staged files to their final paths. No single process handles every object.
"""

import json
import sys
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from threading import Lock

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from rosterhouse.model import STRING, struct_type
from rosterhouse.runtime import create_literal_df
from rosterhouse.sources.files import FileSystemClient
from rosterhouse.sources.locations import StorageLocation, resolve_location

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches the name of a job's staging directory.
STAGING_DIR_PATTERN = r"\.draft-[0-9a-f]{32}"

# Spark rejects a data source that another thread is registering concurrently.
_REGISTRATION_LOCK = Lock()


def write_objects(objects_df: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to the file ``{folder}/{key}`` and return the object count.

    Keys must be unique. An existing object with the same key is overwritten unless its content is
    identical; other objects are left unchanged. A key that would escape ``folder`` fails the job.
    """
    spark = objects_df.sparkSession
    FileSystemClient(spark).make_folder(folder)
    job = _WriteJob(resolve_location(spark, folder), f".draft-{uuid.uuid4().hex}")
    with _REGISTRATION_LOCK:
        spark.dataSource.register(_ObjectDataSource)
    # Spark resolves the data source from the thread's active session, which a new thread lacks.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)
    # Spark redacts the value of any option whose name contains "secret".
    writer = objects_df.select("key", "content").write.option(
        "secret_job", json.dumps(asdict(job))
    )
    writer.format(_ObjectDataSource.name()).mode("append").save()

    attempts = [(attempt_id,) for attempt_id in job.read("committed").decode().split()]
    attempts_df = create_literal_df(
        spark, attempts, struct_type(attempt=STRING)
    ).repartition(len(attempts) or 1)
    count = (
        attempts_df.mapInArrow(job.promote, "objects long")
        .agg(F.sum("objects"))
        .first()[0]
    )
    job.remove_drafts()
    return count or 0


@dataclass(frozen=True)
class _WriteJob:
    """A write's target ``location`` and the name of its staging directory (``drafts``)."""

    location: StorageLocation
    drafts: str

    def read(self, name: str) -> bytes:
        filesystem, root = self.location.open()
        return _read_bytes(filesystem, f"{root}/{self.drafts}/{name}")

    def promote(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Move each attempt's staged files to their final paths, skipping any already moved."""
        filesystem, root = self.location.open()
        for attempt_id in (
            attempt_id for batch in batches for attempt_id in batch[0].to_pylist()
        ):
            keys = json.loads(self.read(f"{attempt_id}/keys"))
            for index, key in enumerate(keys):
                staged_path = f"{root}/{self.drafts}/{attempt_id}/{index}"
                if filesystem.get_file_info(staged_path).is_file:
                    filesystem.create_dir(f"{root}/{key}".rpartition("/")[0])
                    filesystem.move(staged_path, f"{root}/{key}")
            yield pa.record_batch({"objects": [len(keys)]})

    def remove_drafts(self) -> None:
        filesystem, root = self.location.open()
        if (
            filesystem.get_file_info(f"{root}/{self.drafts}").type
            == fs.FileType.Directory
        ):
            filesystem.delete_dir(f"{root}/{self.drafts}")


@dataclass
class _ObjectCommitMessage(WriterCommitMessage):
    attempt: str


class _StagedObjectWriter(DataSourceArrowWriter):
    def __init__(self, job: _WriteJob) -> None:
        self._job = job

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _ObjectCommitMessage:
        filesystem, root = self._job.location.open()
        attempt_id, keys = uuid.uuid4().hex, []
        attempt_dir = f"{root}/{self._job.drafts}/{attempt_id}"
        filesystem.create_dir(attempt_dir)
        for batch in iterator:
            for key, content in zip(
                batch["key"].to_pylist(), batch["content"].to_pylist()
            ):
                if {"", ".", ".."} & set(key.split("/")):
                    raise ValueError(f"not a key below the folder: {key!r}")
                target = filesystem.get_file_info(f"{root}/{key}")
                if (
                    target.size != len(content)
                    or _read_bytes(filesystem, target.path) != content
                ):
                    _write(filesystem, f"{attempt_dir}/{len(keys)}", content)
                keys.append(key)
        _write(filesystem, f"{attempt_dir}/keys", json.dumps(keys).encode())
        return _ObjectCommitMessage(attempt_id)

    def commit(self, messages: list[_ObjectCommitMessage]) -> None:
        filesystem, root = self._job.location.open()
        attempt_ids = "\n".join(message.attempt for message in messages)
        _write(filesystem, f"{root}/{self._job.drafts}/committed", attempt_ids.encode())

    def abort(self, messages: list[_ObjectCommitMessage | None]) -> None:
        self._job.remove_drafts()


class _ObjectDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "rosterhouse_object_files"

    def writer(self, schema: StructType, overwrite: bool) -> _StagedObjectWriter:
        job = json.loads(self.options["secret_job"])
        return _StagedObjectWriter(
            _WriteJob(StorageLocation(**job["location"]), job["drafts"])
        )


def _read_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_file(path) as file:
        return file.read()


def _write(filesystem: fs.FileSystem, path: str, content: bytes) -> None:
    with filesystem.open_output_stream(path, compression=None) as file:
        file.write(content)
