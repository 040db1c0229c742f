"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class FileEntry(NamedTuple):
    """Metadata for a file or folder."""

    name: str
    path: str
    n_bytes: int


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_backwards(spark: SparkSession, folder: str) -> Iterator[FileEntry]:
    """Yield the folder's entries in descending name order, fetching each lazily from the JVM."""
    # Unlike listStatus, globStatus returns sorted results.
    file_system, pattern = _get_filesystem_and_path(
        spark, re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder) + "/*"
    )
    for status in reversed(file_system.globStatus(pattern) or []):
        name = status.getPath().getName()
        yield FileEntry(name, f"{folder}/{name}", status.getLen())


def fingerprint(spark: SparkSession, pattern: str) -> list[int]:
    """Return the total size and latest modification time of the files or folders matching a path or glob."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = list(file_system.globStatus(hadoop_path) or [])
    n_bytes = sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )
    return [n_bytes, max((match.getModificationTime() for match in matches), default=0)]


def list_part_files(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List the part files that Spark wrote to the folder, in row order."""
    parts = [
        entry
        for entry in list_backwards(spark, folder)
        if entry.name.startswith("part-")
    ]
    # File names contain a partition index followed by a file counter, and either may exceed its zero-padded width.
    return sorted(
        parts,
        key=lambda entry: (int(entry.name.split("-")[1]), len(entry.name), entry.name),
    )


class TemporaryFolder:
    """A new folder, named with a prefix and a random suffix, that is deleted on application exit."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self.path = f"{prefix}{uuid.uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def keep(self) -> None:
        """Prevent the folder from being deleted on application exit."""
        self._file_system.cancelDeleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def commit_file(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file ``draft`` to ``path``, overwriting any existing file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    target_path = file_system.makeQualified(hadoop_path)
    rename_enum = _get_hadoop_class(spark, "fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _get_hadoop_class(spark, "fs.FileContext").getFileContext(
        target_path.toUri(), file_system.getConf()
    )
    context.rename(
        file_system.makeQualified(_get_filesystem_and_path(spark, draft)[1]),
        target_path,
        options,
    )


@contextmanager
def _open_atomic_output(spark: SparkSession, path: str) -> Iterator[JavaObject]:
    """Yield an output stream to a staging file, and commit that file to ``path`` on success."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    staging_path = f"{file_system.makeQualified(hadoop_path).getParent().toString()}/.draft-{uuid.uuid4().hex}"
    with closing(
        file_system.create(_get_filesystem_and_path(spark, staging_path)[1], False)
    ) as stream:
        yield stream
    commit_file(spark, staging_path, path)


def concatenate(
    spark: SparkSession, pieces: Iterable[str | FileEntry], path: str
) -> None:
    """Stream strings and file contents into one file in constant memory, creating the parent folder if needed."""
    with _open_atomic_output(spark, path) as output_stream:
        for fragment in pieces:
            if isinstance(fragment, str):
                output_stream.write(bytearray(fragment.encode()))
                continue
            file_system, hadoop_path = _get_filesystem_and_path(spark, fragment.path)
            with closing(file_system.open(hadoop_path)) as input_stream:
                _get_hadoop_class(spark, "io.IOUtils").copyBytes(
                    input_stream, output_stream, _COPY_BUFFER_BYTES
                )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    concatenate(spark, [text], path)
