"""Session set-up and shared work folders."""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library relies on: UTC for date rendering, AQE for
# runtime coalescing, skew splitting and size-checked broadcast of small sides.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tidemark", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set (a shared file system path).  Only a local-mode
    session without the setting gets a fresh folder under the system temp dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        root = os.path.dirname(sc_dir) if sc_dir else None
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "tidemark", f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def written(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a table below the shared work folder and read it back.

    Whoever uses the result several times reads the same rows, and a lost
    executor repeats nothing of what led to them.
    """
    path = os.path.join(new_work_dir(df.sparkSession, name), "table")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def enough_tasks(table: DataFrame, rows: int = 100_000) -> int:
    """Partitions for a shuffle of a stored table's rows, so that each has about ``rows`` of them at most.

    That keeps a task's memory the same however large the table gets; counting a
    stored table reads its files' footers only.
    """
    return max(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-table.count() // rows))


def send_by_value(module: str) -> None:
    """Let Python processes that Spark starts beside its driver run a module's functions without importing it.

    Streaming state and stream sources and sinks have such processes, which don't see shipped packages.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module])


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable in Python workers (once per application).

    Jobs that run Python on executors (pandas functions, delivery, fetching)
    call this; it zips the package and adds it with ``addPyFile``, as
    ``--py-files`` would.  Harmless when the package is already installed
    on the workers.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import zipfile

    import tidemark
    pkg = os.path.dirname(os.path.abspath(tidemark.__file__))
    folder = new_work_dir(spark, "pyfiles")
    if "://" in folder:
        folder = tempfile.mkdtemp(prefix="tidemark-pyfiles-")
    out = os.path.join(folder, "tidemark.zip")
    with zipfile.ZipFile(out, "w") as z:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(out)
    _SHIPPED.add(sc.applicationId)
