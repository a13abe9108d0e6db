"""Session settings and the shared work folder.

Intermediate tables (staged cleaned rows, stream checkpoints, written outputs of the jobs)
go under the folder the cluster names in ``spark.checkpoint.dir``, which every executor can
reach. Only a local session without that setting gets a fresh local folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.storage import open_store, qualified

# Settings the jobs are written for; a cluster profile may override the sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="orderlens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the work folder."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and read it back.

    This cuts the lineage (a lost executor recomputes from the written files, not from the
    raw export) and lets later passes read only the columns they need.
    """
    spark = df.sparkSession
    path = new_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def fixed_partitions(df: DataFrame) -> DataFrame:
    """``df`` checkpointed in the work folder, with the same rows in the same partitions.

    Later jobs over the result see each partition under the same number and in the same
    order, which a re-run shuffle or a re-read table does not promise.
    """
    work_dir(df.sparkSession)  # a local session without the setting gets its folder here
    return df.checkpoint()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session's executors.

    Steps that run Python on executors (Arrow-batched ``mapInPandas``) refer to functions of
    the package by name. A cluster normally installs the package or passes it with
    ``--py-files``; when the workers cannot import it, this zips the package into the work
    folder once per application and adds it with ``addPyFile``.
    """
    import importlib.util
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    probe = sc.parallelize([0], 1).map(
        lambda _: importlib.util.find_spec("orderlens") is not None
    ).first()
    if not probe:
        path = qualified(
            spark, os.path.join(work_dir(spark), f"_pyfiles-{uuid.uuid4().hex[:12]}", "orderlens.zip")
        )
        filesystem, inner = open_store(path)
        filesystem.create_dir(os.path.dirname(inner), recursive=True)
        with filesystem.open_output_stream(inner) as out, zipfile.ZipFile(out, "w") as zf:
            for folder, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
        sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)
