"""Session helpers: the shared work folder and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    The folder comes from ``spark.checkpoint.dir`` (or a checkpoint folder
    already set on the context).  Only a local-mode session without one gets
    a fresh private folder, because on a cluster a machine-local folder is
    not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder")
        root = tempfile.mkdtemp(prefix="shoplens-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared root for one run of a job."""
    path = os.path.join(shared_root(spark), "shoplens-runs",
                        f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(
            os.path.join(shared_root(spark), "shoplens-checkpoints"))


#: Spark's setting to delete the shuffle files of a query as soon as it ends.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps read the written rows, so that values such as row numbers are
    frozen and a lost executor costs no more than the step that it ran.  What
    was shuffled for them is deleted at once, so that a job with many steps
    needs no more disk than its largest step.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Ship this package to the executors' Python workers (once per context).

    Operators that run Python in tasks (Arrow-batched functions) pickle
    references to this package; the zip added here makes them importable on
    every executor, however the application was launched.
    """
    import shutil

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="shoplens-code-")
    archive = shutil.make_archive(os.path.join(staging, "shoplens"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
