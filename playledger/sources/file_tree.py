"""Distributed I/O for directory trees laid out as ``<prefix>/<id>/<name>``.

Spark's file sources collect every path and plan each file on the driver, so this module lists,
reads and writes files inside tasks with PyArrow. Paths are treated literally. An id that is not a
valid directory name is hex-encoded one level deeper, as ``<prefix>/%/<hex digits>/<name>``,
where it cannot collide with a literal id.
"""

from __future__ import annotations

import posixpath
import textwrap
import uuid
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    substr,
    substring_index,
    timestamp_micros,
    timestamp_millis,
    unhex,
    unix_micros,
    url_decode,
    when,
    xxhash64,
)

from playledger.functions.columns import total
from playledger.operators.selection import union_all
from playledger.session import session_defaults, get_shuffle_partitions
from playledger.sources import folders
from playledger.sources.tables import create_empty_df
from playledger.sources.tasks import (
    SMALL_BATCH_CONFIG,
    Record,
    flat_map,
    map_partitions,
)
from playledger.sources.workspace import stage

# Target bytes read per task, including a fixed cost for opening each file.
TASK_BYTES = 2**26
_FILE_OPEN_COST_BYTES = 2**11

# Each row holds a whole document, so keep Parquet reader and Arrow batches small.
_WRITE_CONFIG = {
    **SMALL_BATCH_CONFIG,
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    # Split large partitions but don't coalesce small ones, which may still hold many files.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_MAX_NAME_BYTES = 255
_ENCODED_PATH_PATTERN = r"\A([^/]+/)%/([0-9a-f/]+)(/[^/]+)\z"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_SCHEMA = "stored string, size bigint, millis bigint"
_CONTENTS_SCHEMA = "file_path string, millis bigint, content binary"


def list_tree(
    spark: SparkSession, root: str, prefixes: Sequence[str], pattern: str
) -> FileTree | HadoopTree:
    """List the files currently matching ``pattern`` in the ``prefixes`` directories of ``root``."""
    prefixes = [
        prefix for prefix in prefixes if folders.exists(spark, f"{root}/{prefix}")
    ]
    try:
        file_system, base = _storage(spark, root)
        file_system.get_file_info(base)
    except (OSError, pa.ArrowException):
        return HadoopTree(spark, root, prefixes, pattern)
    return FileTree(spark, root, prefixes, pattern)


class FileTree:
    """A file tree listed and read on executors. The listing is materialized, never collected."""

    def __init__(
        self, spark: SparkSession, root: str, prefixes: Sequence[str], pattern: str
    ) -> None:
        self._storage, self._base = file_system, base = _storage(spark, root)
        self._width = get_shuffle_partitions(spark)

        def list_subdirs(row: Record) -> Iterator[Record]:
            for entry in file_system.get_file_info(
                fs.FileSelector(f"{base}/{prefixes[row['id']]}")
            ):
                if entry.type == fs.FileType.Directory:
                    yield {"folder": entry.path}

        def list_files(row: Record) -> Iterator[Record]:
            selector = fs.FileSelector(
                row["folder"], allow_not_found=True, recursive=True
            )
            for entry in file_system.get_file_info(selector):
                if entry.is_file and fnmatchcase(entry.base_name, pattern):
                    storage_path = entry.path[len(base) + 1 :]
                    mtime_ms = entry.mtime_ns // 10**6 if entry.size else None
                    yield {
                        "stored": storage_path,
                        "size": entry.size,
                        "millis": mtime_ms,
                    }

        file_path = _name(col("stored"))
        self._entries = create_empty_df(spark, _LISTING_SCHEMA).select("*", file_path)
        if prefixes:
            dirs_df = flat_map(
                spark.range(0, len(prefixes), 1, len(prefixes)),
                list_subdirs,
                "folder string",
            )
            listing_df = flat_map(
                dirs_df.repartition(self._width), list_files, _LISTING_SCHEMA
            )
            self._entries = stage(listing_df.select("*", file_path), "tree")

    def names(self) -> DataFrame:
        """Return each file's ``file_path`` and ``landed_at`` (null for empty files)."""
        return self._entries.select(*self._named())

    def files(self, wanted: DataFrame | None = None, lazy: bool = False) -> DataFrame:
        """Return :meth:`names` plus ``body``, filtered by ``file_path`` to ``wanted`` if given.

        The body holds the raw bytes, even if they are not valid UTF-8. Each file is read once,
        eagerly, and files are distributed across tasks regardless of size. With ``lazy``, nothing
        is materialized and every action on the result rereads the files.
        """
        file_system = self._storage
        base = self._base
        listing_df = self._entries
        if wanted is not None:
            listing_df = listing_df.join(
                wanted.select("file_path"), "file_path", "left_semi"
            )

        def read_file(row: Record) -> Iterator[Record]:
            with file_system.open_input_file(f"{base}/{row.pop('stored')}") as file:
                yield row | {"content": file.read()}

        contents_df = create_empty_df(listing_df.sparkSession, _CONTENTS_SCHEMA)
        if cost_bytes := listing_df.select(
            total(col("size") + _FILE_OPEN_COST_BYTES)
        ).first()[0]:
            partitioned_df = listing_df.repartition(
                max(self._width, cost_bytes // TASK_BYTES), "stored"
            )
            lazy_df = flat_map(partitioned_df.drop("size"), read_file, _CONTENTS_SCHEMA)
            contents_df = lazy_df if lazy else stage(lazy_df, "contents")
        return contents_df.select(
            *self._named(), col("content").cast("string").alias("body")
        )

    @staticmethod
    def _named() -> list[Column]:
        return [col("file_path"), timestamp_millis("millis").alias("landed_at")]


class HadoopTree:
    """A ``binaryFile`` fallback for storage PyArrow cannot open. Holds all paths on the driver."""

    def __init__(
        self, spark: SparkSession, root: str, prefixes: Sequence[str], pattern: str
    ) -> None:
        self._root = folders.qualify_path(spark, root).rstrip("/")
        self._width = get_shuffle_partitions(spark)
        paths = [f"{self._root}/{prefix}" for prefix in prefixes]
        # Spark skips directories starting with _ or . unless they are passed explicitly.
        paths += [
            f"{path}/{name}"
            for path in paths
            for name in folders.list_children(spark, path, "[_.]*")
        ]
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": pattern,
            "__globPaths__": False,
        }
        with session_defaults(spark, {_LISTING_PARALLELISM_KEY: str(self._width)}):
            self._scan = spark.read.load(paths, "binaryFile", **options)

    def names(self) -> DataFrame:
        """See :meth:`FileTree.names`."""
        return self.files().drop("body")

    def files(self, wanted: DataFrame | None = None, lazy: bool = False) -> DataFrame:
        """See :meth:`FileTree.files`. Files are always read on demand, regardless of ``lazy``."""
        non_empty_df = self._scan.coalesce(self._width).select(
            self._name(col("path")),
            col("modificationTime").alias("landed_at"),
            col("content").cast("string").alias("body"),
        )
        path = url_decode(replace("value", lit("+"), lit("%2B")))
        empty_files_df = (
            self._indexed()
            .select(self._name(path))
            .join(non_empty_df, "file_path", "left_anti")
        )
        empty_files_df = empty_files_df.withColumn("body", lit(""))
        if wanted is None:
            return union_all([non_empty_df, empty_files_df])
        # The scan can prune files by modification time, but not by path.
        min_landed_us = wanted.select(unix_micros(F.min("landed_at"))).first()[0]
        is_recent = col("landed_at") >= timestamp_micros(
            lit(min_landed_us).cast("bigint")
        )
        recent_df = union_all([non_empty_df.filter(is_recent), empty_files_df])
        return recent_df.join(wanted.select("file_path"), "file_path", "left_semi")

    def _indexed(self) -> DataFrame:
        """Return the URIs in Spark's file index, including the empty files that the scan omits."""
        spark = self._scan.sparkSession
        scala = spark._jvm.scala
        encoders = spark._jvm.org.apache.spark.sql.Encoders
        # Keep the array in the JVM, since Py4J would fetch it one element at a time.
        input_files = scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self._scan._jdf.inputFiles()
        )
        java_list = scala.jdk.javaapi.CollectionConverters.asJava(input_files)
        uris = spark._jsc.parallelize(java_list, self._width)
        return DataFrame(
            spark._jsparkSession.createDataset(uris.rdd(), encoders.STRING()), spark
        )

    def _name(self, path: Column) -> Column:
        # A URI without a host can have either one slash or three after the scheme.
        uri = replace(path, lit(":///"), lit(":/"))
        return _name(substr(uri, lit(len(self._root) + 2)))


def write_files(files_df: DataFrame, root: str) -> int:
    """Write each ``body`` to its ``file_path`` under ``root`` and return the number of files.

    Spark's writers cannot set file names, so tasks write with PyArrow. Each file is written to a
    temporary path and then renamed, so failed or retried tasks leave no truncated output. Writes
    are grouped by directory, since creating or looking one up locks the parent all tasks share.
    """
    spark = files_df.sparkSession
    file_system, base = _storage(spark, root)

    def write_partition(rows: Iterator[Record]) -> Iterator[Record]:
        attempt_id = uuid.uuid4().hex
        count = 0
        last_dir = None
        for count, row in enumerate(rows, start=1):
            target_path = f"{base}/{encode_storage_path(row['file_path'])}"
            parent_dir = posixpath.dirname(target_path)
            temp_path = f"{target_path}.{attempt_id}.tmp"
            if parent_dir != last_dir:
                file_system.create_dir(parent_dir)
                last_dir = parent_dir
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(row["body"])
            file_system.move(temp_path, target_path)
        yield {"files": count}

    # Sorting by hash interleaves directories that have different parents.
    name_length = length(substring_index("file_path", "/", -1))
    dir_hash = xxhash64(left("file_path", length("file_path") - name_length)).alias(
        "folder"
    )
    contents_df = files_df.select("file_path", col("body").cast("binary"), dir_hash)
    rebalanced_df = contents_df.hint(
        "rebalance", get_shuffle_partitions(spark), "folder"
    )
    sorted_df = rebalanced_df.sortWithinPartitions("folder").drop("folder")
    with session_defaults(spark, _WRITE_CONFIG):
        return (
            map_partitions(sorted_df, write_partition, "files bigint")
            .select(total("files"))
            .first()[0]
        )


def encode_storage_path(path: str) -> str:
    """Hex-encode the id in ``<prefix>/<id>/<name>`` if it is not a valid directory name."""
    prefix, *id_parts, name = path.split("/")
    id_bytes = "/".join(id_parts).encode()
    if (
        id_bytes in (b".", b"..")
        or set(id_bytes) & set(b"/\0")
        or len(id_bytes) > _MAX_NAME_BYTES
    ):
        return "/".join(
            [prefix, "%", *textwrap.wrap(id_bytes.hex(), _MAX_NAME_BYTES), name]
        )
    return path


def _name(storage_path: Column) -> Column:
    """Decode a storage path to its ``file_path``, reversing :func:`encode_storage_path`."""
    prefix, hex_id, suffix = (
        regexp_extract(storage_path, _ENCODED_PATH_PATTERN, group)
        for group in (1, 2, 3)
    )
    decoded_path = concat(
        prefix, unhex(replace(hex_id, lit("/"))).cast("string"), suffix
    )
    is_encoded = storage_path.contains("/%/") & storage_path.rlike(
        _ENCODED_PATH_PATTERN
    )
    return when(is_encoded, decoded_path).otherwise(storage_path).alias("file_path")


def _storage(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str]:
    uri = folders.qualify_uri(spark, root).replace("s3a://", "s3://", 1)
    file_system, base = fs.FileSystem.from_uri(uri)
    return file_system, base.rstrip("/")
