"""Spark session set-up and the shared checkpoint location."""

from __future__ import annotations

import os
import re
import shutil
import sys
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "dosewise") -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE, Arrow, no UI)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("DOSEWISE_DRIVER_MEMORY", "8g"))
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.executorEnv.MKL_NUM_THREADS", "1")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Wall-clock (timestamp_ntz) columns are converted to instants by casting,
    which reads them in the session zone; every job therefore runs in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names a file system that all executors share.
    Only a local session without the setting gets a fresh private folder.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        known = context._jsc.sc().getCheckpointDir()
        path = known.get() if known.isDefined() else None
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="dosewise-ckpt-")
    context.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new sub-folder of the checkpoint folder for one job's files."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def full_path(spark: SparkSession, path: str) -> str:
    """The path with the file system that Spark resolves it to, for tasks that open files themselves."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    full = hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
    return full if "://" in full else full.replace(":", "://", 1)


def ship_by_value(module_name: str) -> None:
    """Serialize a module's functions by value into Python tasks.

    Functions run on executors (``mapInPandas``, ``applyInPandas``) are
    pickled with their module's code, so executors need not have this
    package installed.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    For jobs whose tasks import it: modules then load once per Python worker
    and can keep what they have read or computed for its later tasks.
    """
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        package = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="dosewise-code-"), "dosewise")
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _SHIPPED.add(context.applicationId)


_SHIPPED: set[str] = set()


def single_threaded_blas(spark: SparkSession) -> None:
    """Run NumPy linear algebra single-threaded in Python tasks.

    Each task already has its own core; letting every task start one BLAS
    thread per core oversubscribes the machine.
    """
    env = spark.sparkContext.environment
    for name in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
        env[name] = "1"
