"""Small file-system checks through Hadoop's FileSystem API.

Paths may be on any file system Spark can write (local, HDFS, object
stores); the checks run on the driver and touch only folder metadata.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; empty when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small marker file, or None when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small marker file; fails if it already exists."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def files(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files directly under ``path``; empty when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    found = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()]
    return [x for x in found if not x.startswith((".", "_"))]


def size(spark: SparkSession, folder: str, suffix: str) -> tuple[int, int]:
    """How many files directly under ``folder`` end in ``suffix``, and their bytes."""
    fs, hpath = _fs_path(spark, folder)
    found = [s.getLen() for s in fs.listStatus(hpath) if s.getPath().getName().endswith(suffix)]
    return len(found), sum(found)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file whole and in one step; fails if ``path`` exists, also when two try at once."""
    jvm, hpath = spark.sparkContext._jvm, _fs_path(spark, path)[1]
    draft = f"{hpath.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    write_small_text(spark, draft, text)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        hpath.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    never_replace = spark.sparkContext._gateway.new_array(rename, 1)
    never_replace[0] = rename.NONE
    context.rename(_fs_path(spark, draft)[1], hpath, never_replace)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder or file this process wrote itself (callers pass only such paths)."""
    fs, hpath = _fs_path(spark, folder)
    fs.delete(hpath, True)
