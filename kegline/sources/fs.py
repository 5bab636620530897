"""Small file-system calls through the session's Hadoop FileSystem.

They work on any Hadoop-compatible URI (local, HDFS, object stores) and
only touch metadata: listing folders, checking existence, creating marker
files and publishing small text files in one step.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str, dirs_only: bool = False) -> list[str]:
    """Names of the entries of ``folder`` (empty if it does not exist)."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if not dirs_only or s.isDirectory())


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Make a small text file appear complete and at once; ``FileExistsError`` if there is one, which stays.

    Of several writers of one path only the first succeeds.  On object stores
    without an atomic rename that holds only while one job writes at a time.
    """
    jvm = spark.sparkContext._jvm
    fs, target = _fs_path(spark, path)
    part = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
    stream = fs.create(part, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    keep_existing = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(fs.makeQualified(part), fs.makeQualified(target), keep_existing)
    except Py4JJavaError:
        if fs.exists(target):
            raise FileExistsError(path) from None
        raise


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Data files directly or recursively under ``folder``, skipping
    hidden ('_' or '.') entries."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        s = it.next()
        path = s.getPath()
        parts = str(path)[len(str(fs.makeQualified(p))):].split("/")
        if any(x.startswith(("_", ".")) for x in parts if x):
            continue
        if str(path).endswith(suffix):
            out.append(str(path))
    return sorted(out)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished folder into place; fails if the target exists."""
    fs, src = _fs_path(spark, source)
    _, dst = _fs_path(spark, target)
    if fs.exists(dst):
        raise FileExistsError(target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; fails if it already exists."""
    fs, p = _fs_path(spark, path)
    fs.create(p, False).close()


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)
