"""Small-file I/O and path listing on Spark's file system: local, HDFS or an object store.

PySpark has no public API for these operations. This is the only module that calls the JVM directly.
"""

import json
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingInputError, OutputConflictError

# Files created by Spark writers: part files, markers and checksums.
SPARK_OUTPUT_GLOB = "{part-*,_*,.*.crc}"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern or a literal path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether anything exists at `path`, which may be a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def require(spark: SparkSession, path: str) -> str:
    """Return `path`, raising `MissingInputError` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Input not found: {path}")
    return path


def validate_overwrite_path(path: str, by: DataFrame) -> str:
    """Return `path`, raising `OutputConflictError` if it is unsafe to overwrite.

    A path is safe if it does not exist or holds only previous Spark output that `by` does not read.
    """
    fs, hadoop_path = _resolve_hadoop_path(by.sparkSession, path)
    if fs.exists(hadoop_path):
        if _is_read_by(by, path):
            raise OutputConflictError(
                f"Not replacing {path}: it is an input of the same job."
            )
        _, output_glob = _resolve_hadoop_path(
            by.sparkSession, f"{path}/{SPARK_OUTPUT_GLOB}"
        )
        if len(fs.listStatus(hadoop_path)) > len(fs.globStatus(output_glob) or ()):
            raise OutputConflictError(
                f"Not replacing {path}: it holds files of another origin."
            )
    return path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, require(spark, path))
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _is_read_by(df: DataFrame, path: str) -> bool:
    """Return whether any of the DataFrame's input files is at or under `path`."""
    fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
    target_uri = urlsplit(fs.makeQualified(hadoop_path).toUri().toString())
    # Serialize the file names to JSON in the JVM to avoid one Py4J call per file.
    mapper = df.sparkSession._jvm.com.fasterxml.jackson.databind.ObjectMapper()
    input_files = json.loads(mapper.writeValueAsString(df._jdf.inputFiles()))
    return any(
        file_uri[:2] == target_uri[:2]
        and f"{file_uri.path}/".startswith(f"{target_uri.path}/")
        for file_uri in map(urlsplit, input_files)
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
