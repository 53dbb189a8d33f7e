"""Session defaults and the shared working folder.

Jobs write intermediate and final tables under the folder the cluster names
in ``spark.checkpoint.dir``: that folder is shared by all executors, so a
written table survives the loss of any one of them.  A local session
without that setting (a laptop or a test) gets a fresh private folder; a
cluster session without it is an error, since a folder on one machine would
not be shared.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: wall-clock trip times are handled in UTC,
#: AQE re-plans joins and coalesces small shuffles at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tripworks",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tripworks-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for this application under the shared checkpoint folder.

    The application id keeps concurrent applications apart; ``parts`` name
    the job and the table inside it.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    app = spark.sparkContext.applicationId
    return "/".join([root, "tripworks", app, *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under :func:`shared_dir` that no earlier call has used."""
    return shared_dir(spark, *parts, uuid.uuid4().hex[:12])


def table_database(spark: SparkSession, name: str = "tripworks") -> str:
    """Create (if needed) and return the catalog database for job tables.

    It lies in the shared folder and belongs to no single application, so a
    lasting catalog finds the tables again; tables have folders of their own,
    which leftovers of other applications cannot share.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    location = "/".join([root.rstrip("/"), "tripworks", "warehouse", name])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def data_path(data_dir: str, table: str) -> str:
    """Location of one input table (a Parquet file or folder) in ``data_dir``."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str):
    """Read one input table of ``data_dir`` as a DataFrame."""
    return spark.read.parquet(data_path(data_dir, table))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run Python on executors (``mapInPandas``) need the package
    there.  When it was not installed on the cluster or passed with
    ``--py-files``, it is zipped on the driver and handed to the executors
    with ``addPyFile``, as a submit script would.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="tripworks-package-")), "tripworks")
    spark.sparkContext.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package_dir), os.path.basename(package_dir)))
    _SHIPPED.add(app)
