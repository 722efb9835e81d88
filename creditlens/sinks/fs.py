"""Folder listing and markers through Hadoop's FileSystem, so the same code
works on a local disk, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its job wrote ``_SUCCESS``)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder and what is in it; for folders that the caller has written itself."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Visible data files under ``path``, recursively (names starting with ``_`` or ``.`` are skipped)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        p = it.next().getPath()
        parts = p.toString()[len(hpath.toString()):].split("/")
        if not any(part.startswith(("_", ".")) for part in parts if part):
            found.append(p.toString())
    return sorted(found)
