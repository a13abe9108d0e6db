"""Files on the file system that Spark itself uses.

Spark resolves a path without a scheme on the cluster's default file system. Python code that
opens files on executors has to reach the same place, so the path is first qualified on the
Spark driver (``qualified``) and then opened by its scheme (``open_store``).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Schemes of Hadoop's S3 connectors; pyarrow knows the store as s3.
_S3_SCHEMES = ("s3a://", "s3n://")


def _hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and authority of the file system Spark finds it on."""
    filesystem, hadoop = _hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; any other failure to look at it is raised."""
    filesystem, hadoop = _hadoop_path(spark, path)
    return filesystem.exists(hadoop)


def complete_folders(spark: SparkSession, root: str) -> list[str]:
    """Sub-folders of ``root`` whose write finished (they hold a ``_SUCCESS`` marker)."""
    filesystem, hadoop = _hadoop_path(spark, f"{root}/*/_SUCCESS")
    found = filesystem.globStatus(hadoop)
    return sorted(s.getPath().getParent().toString() for s in found or [])


def open_store(uri: str):
    """A pyarrow file system and the path inside it, for a qualified path."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    for scheme in _S3_SCHEMES:
        if uri.startswith(scheme):
            return fs.FileSystem.from_uri("s3://" + uri[len(scheme):])
    return fs.FileSystem.from_uri(uri)
