"""Session-level helpers: shared output folders, table paths and shipping the package to executors."""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_ship_lock = threading.Lock()
_shipped: set[str] = set()


def table_path(root: str, name: str) -> str:
    """Path of the Parquet table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of the input folder."""
    return spark.read.parquet(table_path(root, name))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    Jobs that must write tables (landed periods, scored rows, models, feedback)
    write below this folder, which every executor can reach. It is read from the
    session and never invented here.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # The context's checkpoint folder carries a per-application suffix; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster folder; its own scratch folder is shared by all its tasks.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vigia-shared-"))
        return shared_root(spark)
    raise RuntimeError("spark.checkpoint.dir is not set: name a folder shared by all executors")


def output_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Folder for a job's written tables: one per application, job and input folder.

    Scoping by application means a rerun within the same application replaces
    only what that application wrote, and a new application never removes
    files an earlier run left behind.
    """
    base = f"{shared_root(spark)}/vigia/{spark.sparkContext.applicationId}/{job}"
    if source is None:
        return base
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return f"{base}/{tag}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one call of a job, so that no later call touches the tables its result reads."""
    return f"{shared_root(spark)}/vigia/{spark.sparkContext.applicationId}/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of the session, once per context.

    Pandas UDFs defined in the package are pickled by reference, so executors
    need the package itself; ``addPyFile`` distributes a zip of it. A local
    session zips into its own scratch folder; a cluster session zips into the
    shared folder when that is a file system path, and otherwise relies on the
    package being installed on the executors (``--py-files`` or the image).
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _ship_lock:
        if key in _shipped:
            return
        if sc.master.startswith("local"):
            folder = tempfile.mkdtemp(prefix="vigia-pkg-")
        else:
            root = shared_root(spark)
            if root.startswith("file:"):
                root = root[len("file:"):]
            if "://" in root:
                _shipped.add(key)
                return
            folder = os.path.join(root, "vigia", "_package", key)
            os.makedirs(folder, exist_ok=True)
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        zpath = os.path.join(folder, "vigia.zip")
        with zipfile.ZipFile(zpath, "w") as zf:
            for base, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py"):
                        full = os.path.join(base, f)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        sc.addPyFile(zpath)
        _shipped.add(key)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back.

    Reading the written files cuts the lineage, so later stages and retries start
    from stored data instead of recomputing the whole plan.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` in the session's shared folder, cutting its lineage.

    Used for small intermediate tables that several branches of a plan read,
    so they are computed once and survive the loss of an executor.
    """
    sc = df.sparkSession.sparkContext
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
