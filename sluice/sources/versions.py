"""Version tags of files: what tells whether a file was written again, without reading it.

Object stores give each object a tag (ETag) that changes with its content. HDFS gives each file written
anew another id. A local file has an inode and a change time, which, unlike its modification time, no
program can set. Other file systems have none, and their files are always read.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from sluice import session as S

#: A local file changed this recently could change again without a new change time.
SETTLED_SECONDS = 1.0


def local_version(path: str) -> str | None:
    """Inode and change time of a local file; none if it has only just changed."""
    found = os.stat(path)
    return f"{found.st_ino}:{found.st_ctime_ns}" if time.time() - found.st_ctime > SETTLED_SECONDS else None


def _version_of(spark: SparkSession, status) -> Callable[[object], str | None]:
    """How to get the version of files listed like ``status``."""
    java = spark.sparkContext._jvm.java.lang.Class
    if java.forName("org.apache.hadoop.fs.EtagSource").isInstance(status):
        return lambda s: s.getEtag()
    if "hdfs" in status.getClass().getName():
        return lambda s: f"{s.getFileId()}:{s.getModificationTime()}"
    return lambda s: None


def _listed_locally(folder: str) -> Iterator[tuple[str, str | None]]:
    for parent, _, names in os.walk(folder, followlinks=True):
        for name in names:
            path = os.path.join(parent, name)
            try:
                yield f"file:{path}", local_version(path)
            except FileNotFoundError:  # removed since it was listed
                continue


def _listed(spark: SparkSession, location: str) -> Iterator[tuple[str, str | None]]:
    fs = S.hadoop_fs(spark, location)
    root = fs.makeQualified(S.hadoop_path(spark, location)).toUri()
    if root.getScheme() == "file":
        yield from _listed_locally(root.getPath())
        return
    files = fs.listFiles(S.hadoop_path(spark, location), True)
    version = None
    while files.hasNext():
        status = files.next()
        version = version or _version_of(spark, status)
        yield str(status.getPath().toString()), version(status)


def listed_versions(spark: SparkSession, location: str) -> list[tuple[str, str | None]]:
    """Path and version of every file at any depth below a folder; reads no contents."""
    return list(_listed(spark, location))


def version_frame(spark: SparkSession, found: list[tuple[str, str | None]]) -> DataFrame:
    return S.local_frame(spark, found, "path string, version string")


def file_versions(spark: SparkSession, location: str) -> DataFrame:
    """``listed_versions`` as a frame of ``path`` and ``version``."""
    return version_frame(spark, listed_versions(spark, location))
