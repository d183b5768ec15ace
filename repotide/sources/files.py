"""File system operations that the DataFrame API does not provide.

They use the session's Hadoop configuration, so they work with any storage that Spark can access.
"""

import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_FILES_TO_WEIGH = 128


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files, sampling evenly if there are many."""
    paths = sorted(rows.inputFiles())
    sampled_paths = paths[:: len(paths) // _FILES_TO_WEIGH + 1]
    sampled_bytes = sum(
        get_size_in_bytes(rows.sparkSession, unquote(path)) for path in sampled_paths
    )
    return sampled_bytes * len(paths) // max(len(sampled_paths), 1)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically on every node."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the content of a small text file, or None if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or overwrite a small file, so readers never see a partial write."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    is_local = file_system.getScheme() == "file"
    # Bypass local checksums: the sidecar file cannot be renamed atomically with the data file.
    file_system = file_system.getRawFileSystem() if is_local else file_system
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not is_local:
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(temp_path, hadoop_path, options)
    elif not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not replace {path}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
