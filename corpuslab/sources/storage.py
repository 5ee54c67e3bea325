"""File system helpers for local paths and Hadoop URIs, such as ``s3a://`` and ``hdfs://``."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import closing, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from corpuslab.session import is_local


def join(location: str, *parts: str) -> str:
    """Join path components onto a base location."""
    return "/".join([str(location).rstrip("/"), *parts])


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the location is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(location))


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that resolves consistently across nodes and libraries."""
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def size_in_bytes(spark: SparkSession, *locations: str) -> int:
    """Return the total size of the data files under the given locations."""
    files = spark.read.load(list(locations), "binaryFile", recursiveFileLookup=True)
    return int(files.groupBy().sum("length").first()[0] or 0)


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    file_system, path = resolve(spark, location)
    with closing(file_system.create(path)) as file:
        file.write(text.encode())


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small text file, or return an empty string if it is missing or unreadable."""
    file_system, path = resolve(spark, location)
    with suppress(Py4JJavaError):
        if file_system.exists(path):
            with closing(file_system.open(path)) as file:
                return bytes(file.readAllBytes()).decode()
    return ""


def finished_folders(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of the subdirectories that contain a ``_SUCCESS`` marker."""
    file_system, pattern = resolve(spark, join(escape_glob(location), "*", "_SUCCESS"))
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="corpuslab-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return join(get_checkpoint_dir(spark), "corpuslab", uuid.uuid4().hex)


def materialized(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
