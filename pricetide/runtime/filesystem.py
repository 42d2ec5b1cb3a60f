"""File operations that DataFrame readers and writers do not provide, for any Hadoop URI."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 16
_LINE_BYTES = 256
_PARALLEL_REQUESTS = 16
_HIDDEN_PREFIXES = ("_", ".")


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = _hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolved as Spark's readers and writers would."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without its scheme or host."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [
        name for (name,) in _visible_path_segments(fs.listStatus(hadoop_path), depth=1)
    ]


def list_subfolders(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Map each subfolder to its sorted entry names. ``folder`` must contain only subfolders."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    subfolder_paths = _hadoop_class(spark, "fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    subfolders: dict[str, list[str]] = {}
    for subfolder, name in _visible_path_segments(
        fs.listStatus(subfolder_paths), depth=2
    ):
        subfolders.setdefault(subfolder, []).append(name)
    return subfolders


def move_within(spark: SparkSession, folder: str, moves: Mapping[str, str]) -> None:
    """Move files or subfolders to new paths relative to ``folder``. Targets must not exist."""
    fs, _ = get_filesystem_and_path(spark, folder)
    to_path = _hadoop_class(spark, "fs.Path")

    def move(source: str, target: str) -> None:
        destination = to_path(f"{folder}/{target}")
        if fs.exists(destination):
            raise FileExistsError(f"{folder}/{target}")
        if not fs.rename(to_path(f"{folder}/{source}"), destination):
            raise OSError(f"cannot move {source} to {target} in {folder}")

    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        list(pool.map(move, moves.keys(), moves.values()))


def file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the size in bytes of each non-hidden file in a folder."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [
        status.getLen()
        for status in statuses
        if not status.getPath().getName().startswith(_HIDDEN_PREFIXES)
    ]


def first_lines(
    spark: SparkSession, paths: Sequence[str], skip_blank: bool = False
) -> list[bytes]:
    """Return each file's first line without a full read. All paths must be on one file system."""
    if not paths:
        return []
    fs, _ = get_filesystem_and_path(spark, paths[0])
    to_path = _hadoop_class(spark, "fs.Path")

    def read_first_line(path: str) -> bytes:
        buffer = b""
        with closing(fs.open(to_path(path))) as source:
            while b"\n" not in buffer and (
                chunk := source.readNBytes(max(_LINE_BYTES, len(buffer)))
            ):
                buffer = (buffer + chunk).lstrip(b"\r\n" * skip_blank)
        return buffer.partition(b"\n")[0].removesuffix(b"\r")

    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        return list(pool.map(read_first_line, paths))


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as source:
        return json.loads(source.readAllBytes())


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a small value as JSON."""
    with _atomic_output_stream(spark, path) as output:
        output.write(json.dumps(value).encode())


def concatenate(
    spark: SparkSession,
    part_paths: Sequence[str],
    target: str,
    head: bytes,
    tail: bytes,
) -> None:
    """Atomically concatenate part files into one file, replacing its leading bytes with ``head``.

    ``tail`` is appended at the end. Only one buffer is held in memory at a time.
    """
    copy_bytes = _hadoop_class(spark, "io.IOUtils").copyBytes
    with _atomic_output_stream(spark, target) as output:
        output.write(head)
        bytes_to_skip = len(head)
        for part_path in part_paths:
            fs, hadoop_path = get_filesystem_and_path(spark, part_path)
            if fs.getFileStatus(hadoop_path).getLen():
                with closing(fs.open(hadoop_path)) as source:
                    source.seek(bytes_to_skip)
                    copy_bytes(source, output, _COPY_BUFFER_BYTES)
                bytes_to_skip = 0
        output.write(tail)


@contextmanager
def _atomic_output_stream(spark: SparkSession, target: str) -> Iterator[JavaObject]:
    """Yield a stream to a hidden sibling temp file, which is renamed to ``target`` on success."""
    fs, target_path = get_filesystem_and_path(spark, target)
    _, temp_path = get_filesystem_and_path(
        spark, f"{target_path.getParent().toString()}/.draft-{uuid4().hex}"
    )
    try:
        with closing(fs.create(temp_path, False)) as output:
            yield output
        if not fs.rename(temp_path, target_path):
            # Some file systems require the OVERWRITE option to rename onto an existing file.
            rename_option = _hadoop_class(spark, "fs.Options$Rename")
            options = spark.sparkContext._gateway.new_array(rename_option, 1)
            options[0] = rename_option.OVERWRITE
            file_context = _hadoop_class(spark, "fs.FileContext")
            file_context.getFileContext(fs.getUri(), fs.getConf()).rename(
                temp_path, target_path, options
            )
    finally:
        fs.delete(temp_path, False)


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _visible_path_segments(
    statuses: Iterable[JavaObject], depth: int
) -> list[list[str]]:
    """Return the last ``depth`` path segments of each entry not hidden by Spark, sorted."""
    suffixes = (status.getPath().toString().split("/")[-depth:] for status in statuses)
    return sorted(
        suffix for suffix in suffixes if not suffix[-1].startswith(_HIDDEN_PREFIXES)
    )
