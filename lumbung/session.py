"""Session-level helpers: durable materialization and scratch folders.

Paid side effects (model calls, HTTP posts) and exact global ranks must not be
recomputed when a plan is evaluated twice or an executor is lost, so their
results are cut from the lineage with a reliable ``DataFrame.checkpoint()``
into the shared folder named by ``spark.checkpoint.dir``. Nothing here writes
to a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


class CheckpointDirMissing(RuntimeError):
    """Raised when a job needs durable materialization but no shared folder is configured."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise CheckpointDirMissing(
        "set spark.checkpoint.dir to a folder shared by all executors; "
        "jobs materialize model replies, receipts and ranks there"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at ``spark.checkpoint.dir`` if it is not set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the reliable checkpoint folder and read it back.

    Downstream actions read the written copy, so a model call or a rank is
    computed exactly once even when several actions use the result.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for job outputs."""
    return f"{checkpoint_root(spark)}/lumbung-{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in a fresh folder under the shared checkpoint folder."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Python tasks (model calls, HTTP posts) unpickle objects defined here, so
    the package must be on the workers' path. On a cluster, ship it with
    ``--py-files`` or install it on the nodes. When the shared checkpoint
    folder is a mounted path, the package is zipped there once per
    application and added with ``addPyFile``.
    """
    app = spark.sparkContext.applicationId
    root = checkpoint_root(spark)
    if app in _SHIPPED or ("://" in root and not root.startswith("file:")):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = f"{scratch_path(spark, 'package')}.zip".removeprefix("file:")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
