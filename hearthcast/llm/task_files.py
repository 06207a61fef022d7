"""Binary file I/O on shared storage from within Spark tasks.

A task may run twice or fail partway, so a file is renamed to its final name only once it is
complete. A directory is committed only when Spark has written the manifest listing its files.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from hearthcast.sources import files


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop path to an Arrow filesystem and path.

    Unlike Arrow, Hadoop leaves paths unescaped and uses the ``s3a`` scheme for S3.
    """
    remote_match = re.fullmatch(r"(?!file:)(\w+://[^/]*)(/.*)", path)
    if not remote_match:
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    filesystem, root = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", remote_match[1]))
    return filesystem, root.rstrip("/") + remote_match[2]


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_unfinished-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(path: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(path)
    return filesystem.open_input_stream(path, compression=None, buffer_size=1 << 20)


def write_manifest(manifest: DataFrame, folder: str) -> DataFrame:
    """Write and return the directory's manifest, which has one row per ``file``."""
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(manifest.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    if not files.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(
            f"{folder} has no manifest, so it was not written to the end"
        )
    return spark.read.parquet(f"{folder}/manifest")


def repartition_files(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest to about one file per task, regardless of its size in bytes."""
    return manifest.repartition(max(manifest.count(), 1))
