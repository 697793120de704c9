"""Driver-side file-system metadata calls through Hadoop's FileSystem API.

Only listings and existence checks; data never passes through here.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str, dirs_only: bool = False) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if (s.isDirectory() or not dirs_only))


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths matching a glob pattern."""
    fs, hpath = _fs(spark, pattern)
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(hpath))
    # All names in one string, as each call into the JVM takes longer than listing a file.
    return sorted(jvm.scala.Predef.genericWrapArray(found).mkString("\0").split("\0")) if found else []


def as_pattern(path: str) -> str:
    """A glob pattern that matches only this path."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file; an existing one is an error."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, False).close()
