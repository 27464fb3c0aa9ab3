"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def reserve_table_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Reserve and return the path of an output table that the job may overwrite on a rerun.

    A marker file next to the table records ownership. An existing path without one raises ``FileExistsError``.
    """
    path = f"{output_dir}/{name}"
    marker = f"{output_dir}/_{name}.paylens"
    if not exists(spark, marker):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by paylens; choose another output folder"
            )
        touch(spark, marker)
    return path


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a randomly named directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
