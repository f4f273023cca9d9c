"""File operations on a downloads folder that Spark's readers and writers don't support, run on the executors.

The task functions are nested so that they are pickled by value, and executors need only PyArrow.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_replace, replace

from pacesetter.sources.downloads import NAME_ESCAPES
from pacesetter.storage.folder import Folder

# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_LISTING_TASKS = 8

# Matches paths with an empty, `.` or `..` segment, which may not resolve to a file inside the folder.
_INVALID_PATH_PATTERN = r"(\A|/)[.]{0,2}(/|\z)"


def unpack_files(archive_df: DataFrame, target: Folder) -> None:
    """Extract an archive table into a new folder, writing each row's `content` to its relative `path`.

    Each file is written under a temporary name and renamed once complete, so failed or duplicate task attempts are
    safe. Paths that would escape the folder are skipped.
    """
    if target.glob("*"):
        raise FileExistsError(f"{target.path} is not empty")
    filesystem, root = resolve_arrow_path(target)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ensure_dir = cache(filesystem.create_dir)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                parent_dir = f"{root}/{path}".rpartition("/")[0]
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.partial"
                ensure_dir(parent_dir)
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/{path}")
            yield batch.select(["path"])

    files_df = archive_df.filter(~col("path").rlike(_INVALID_PATH_PATTERN)).withColumn(
        "path", _escape_path(col("path"))
    )
    files_df.mapInArrow(write_files, "path STRING").write.format("noop").mode(
        "append"
    ).save()


def list_files(folder: Folder) -> DataFrame:
    """List the `name` of every file directly in a folder, including the empty files that Spark's file sources skip.

    On a mounted disk, several tasks each iterate over the entries, but inspect and emit only their own hash bucket.
    PyArrow can list an HDFS or object store folder only in a single call, so that runs as one task.
    """
    filesystem, root = resolve_arrow_path(folder)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    num_buckets = _LISTING_TASKS if is_local else 1

    def iter_file_names(bucket_id: int) -> Iterator[str]:
        if not is_local:
            listing = filesystem.get_file_info(
                fs.FileSelector(root, allow_not_found=True)
            )
            yield from (entry.base_name for entry in listing if entry.is_file)
        elif os.path.isdir(root):
            with os.scandir(root) as listing:
                entries = (
                    entry
                    for entry in listing
                    if zlib.crc32(os.fsencode(entry.name)) % num_buckets == bucket_id
                )
                yield from (entry.name for entry in entries if entry.is_file())

    def iter_name_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        names = (
            name
            for batch in batches
            for bucket_id in batch["id"].to_pylist()
            for name in iter_file_names(bucket_id)
        )
        return (pa.record_batch({"name": chunk}) for chunk in batched(names, 10_000))

    return folder.spark.range(0, num_buckets, numPartitions=num_buckets).mapInArrow(
        iter_name_batches, "name STRING"
    )


def _escape_path(path: Column) -> Column:
    for character in "%:":
        path = replace(path, lit(character), lit(NAME_ESCAPES[character]))
    for character in "._":
        path = regexp_replace(path, f"(?<![^/])[{character}]", NAME_ESCAPES[character])
    return path


def resolve_arrow_path(folder: Folder) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path that tasks use to access a folder."""
    scheme, _, path = folder.uri().partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{path}")
