"""Directory trees of binary objects, stored one per file and keyed by relative path.

Spark's file source would keep the full listing of a tree in one process, and skip empty files and
names that start with ``_`` or ``.``. Instead, executors list and read trees on mounted filesystems,
HDFS and S3 directly. Any other storage is accessed through Spark's Hadoop filesystem with a
paginated listing.
"""

import os
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterhouse.functions.paths import encode_object_key, object_key
from rosterhouse.model import BIGINT, BINARY, STRING, struct_type
from rosterhouse.operators.conform import union_all
from rosterhouse.runtime import checkpoint, create_literal_df, new_scratch_path
from rosterhouse.sources.files import FileSystemClient
from rosterhouse.sources.locations import StorageLocation, resolve_location
from rosterhouse.sources.object_sink import STAGING_DIR_PATTERN, write_objects

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_FILE = struct_type(path=STRING, length=BIGINT, content=BINARY)
_ENTRY = struct_type(key=STRING, length=BIGINT)
_OBJECT = struct_type(key=STRING, length=BIGINT, content=BINARY)

_PAGE_ENTRIES = 10_000
_BATCH_BYTES = 16 * 1024 * 1024
# Target bytes per task, including a fixed open cost for each file.
_TASK_BYTES = 128 * 1024 * 1024
_OPENING_BYTES = 16 * 1024


class ObjectStore:
    """Object store with arbitrary keys, mapped to file names by ``paths.encode_object_key``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def put(self, objects: DataFrame) -> int:
        """Write ``key`` and ``content`` rows with ``write_objects`` and return the object count."""
        return write_objects(
            objects.withColumn("key", encode_object_key("key")), self.folder
        )

    def read(self) -> DataFrame:
        """Return the ``key``, ``length`` and ``content`` of every object."""
        return read_objects(self.spark, self.folder).withColumn(
            "key", object_key("key")
        )


def scan_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``path``, ``length`` and ``content`` of the data files at or under ``paths``.

    Files are only opened if ``content`` is used.
    """
    if not paths:
        return create_literal_df(spark, [], _FILE)
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files_df.select(*_FILE.names)


def list_objects(
    spark: SparkSession, folder: str, prefix: str = "", paged: bool = False
) -> DataFrame:
    """List the ``key`` and ``length`` of objects matching the key ``prefix`` without opening them.

    The tree is traversed breadth-first from the prefix's directory, listing the directories at
    each level in parallel. A missing directory gives an empty result.

    Listings of mounted directories are streamed. PyArrow loads an HDFS or S3 listing in full, so
    set ``paged`` to paginate through Spark's filesystem if one directory has millions of entries.
    """
    location = resolve_location(spark, folder)
    if paged or not location.is_direct:
        pages = (
            create_literal_df(spark, page, _ENTRY)
            for page in _list_pages(spark, location.path, prefix)
        )
        return _gathered(spark, pages, _ENTRY)

    list_children = partial(_children, location, _PAGE_ENTRIES)
    level_dfs = []
    dirs_df = create_literal_df(spark, [(_get_prefix_dir(prefix), None)], _ENTRY)
    while not dirs_df.isEmpty():
        repartitioned_df = dirs_df.repartition(
            spark.sparkContext.defaultParallelism, "key"
        )
        entries_df = repartitioned_df.mapInArrow(list_children, _ENTRY)
        level_dfs.append(checkpoint(entries_df.where(col("key").startswith(prefix))))
        dirs_df = level_dfs[-1].where(col("key").endswith("/"))
    return union_all(level_dfs).where(~col("key").endswith("/"))


def read_objects(
    spark: SparkSession, folder: str, prefix: str = "", paged: bool = False
) -> DataFrame:
    """Read the ``key``, ``length`` and ``content`` of the objects that ``list_objects`` finds.

    On storage that only Spark can access, files whose names start with ``_`` or ``.`` are not
    opened and have null content. An ``ObjectStore`` never uses such names.
    """
    location = resolve_location(spark, folder)
    if not location.is_direct:
        pages = _list_pages(spark, location.path, prefix)
        return _gathered(
            spark, (_read_page(spark, location.path, page) for page in pages), _OBJECT
        )

    entries_df = list_objects(spark, folder, prefix, paged)
    # Set the partition count explicitly: Spark would size tasks by the keys, not the file contents.
    estimated_bytes = (
        entries_df.agg(F.sum(col("length") + _OPENING_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        estimated_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    return entries_df.repartition(num_partitions, "key").mapInArrow(
        partial(_read_object_batches, location), _OBJECT
    )


def _get_prefix_dir(prefix: str) -> str:
    return prefix[: prefix.rfind("/") + 1]


def _children(
    location: StorageLocation, page_entries: int, batches: Batches
) -> Batches:
    filesystem, root = location.open()

    def list_dir(folder: str) -> Iterator[tuple[str, int]]:
        if not location.is_mounted:
            file_infos = filesystem.get_file_info(
                FileSelector(folder, allow_not_found=True)
            )
            yield from (
                (e.base_name + "/" * (not e.is_file), e.size) for e in file_infos
            )
        elif os.path.isdir(folder):
            yield from (
                (e.name + "/" * e.is_dir(), e.stat().st_size)
                for e in os.scandir(folder)
            )

    entries = (
        {"key": parent + name, "length": length}
        for batch in batches
        for parent in batch["key"].to_pylist()
        if not re.fullmatch(f"{STAGING_DIR_PATTERN}/", parent)
        for name, length in list_dir(f"{root}/{parent}")
    )
    for page in batched(entries, page_entries):
        yield pa.RecordBatch.from_pylist(page, to_arrow_schema(_ENTRY))


def _read_object_batches(location: StorageLocation, batches: Batches) -> Batches:
    filesystem, root = location.open()
    objects, buffered_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_file(f"{root}/{entry['key']}") as file:
            objects.append(entry | {"content": file.read()})
        if (
            buffered_bytes := buffered_bytes + entry["length"] + len(entry["key"])
        ) > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(objects, to_arrow_schema(_OBJECT))
            objects, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(objects, to_arrow_schema(_OBJECT))


def _list_pages(
    spark: SparkSession, root: str, prefix: str
) -> Iterator[tuple[tuple[str, int], ...]]:
    entries = FileSystemClient(spark).walk(root, _get_prefix_dir(prefix))
    matches = (
        e
        for e in entries
        if e[0].startswith(prefix) and not re.match(f"{STAGING_DIR_PATTERN}/", e[0])
    )
    return batched(matches, _PAGE_ENTRIES)


def _read_page(
    spark: SparkSession, root: str, page: Sequence[tuple[str, int]]
) -> DataFrame:
    paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", f"{root}/{key}")
        for key, length in page
        if length
    ]
    key = substr("path", lit(len(root) + 2)).alias("key")
    content_df = scan_files(spark, paths).select(key, "content")
    objects_df = create_literal_df(spark, page, _ENTRY).join(content_df, "key", "left")
    return objects_df.withColumn("content", expr("if(length = 0, X'', content)"))


def _gathered(
    spark: SparkSession, pages: Iterable[DataFrame], schema: StructType
) -> DataFrame:
    """Append each page to a shared scratch directory and read them back as one DataFrame."""
    path = new_scratch_path(spark, "objects")
    FileSystemClient(spark).make_folder(path)
    for page in pages:
        page.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
