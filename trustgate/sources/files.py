"""Listing and removing on any file system that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The JVM path object and its file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder``, sorted; none if it is missing."""
    jpath, fs = file_system(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath)) if fs.exists(jpath) else []


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller made itself."""
    jpath, fs = file_system(spark, path)
    fs.delete(jpath, True)
