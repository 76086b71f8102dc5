"""Shared folders for tables, stream checkpoints and lineage cuts.

Jobs write durable tables and checkpoints under the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent on a local master
(tests, a laptop) is a private temporary folder created and registered.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT_KEY = "spark.checkpoint.dir"
# Version of the durable store layout and of the rules that fill it.  Raising
# it starts new archives and checkpoints instead of resuming ones written by
# jobs with different rules.
STORE_VERSION = 7
_roots: dict[str, str] = {}


def use_root(spark: SparkSession, path: str) -> None:
    """Run this session's jobs under ``path``, a folder every executor can reach."""
    sc = spark.sparkContext
    _roots[sc.applicationId] = path.rstrip("/")
    sc.setCheckpointDir(path)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session, registering it as checkpoint dir."""
    sc = spark.sparkContext
    root = _roots.get(sc.applicationId) or spark.conf.get(_ROOT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="corsia-")
        _roots[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{shared_root(spark)}/corsia/runs/{job}/{uuid.uuid4().hex}"


def store_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for the durable output of ``job`` over ``source``.

    Streams keep their checkpoint and sink here so that a rerun over the same
    source resumes where the last one stopped instead of starting over.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/corsia/stores/v{STORE_VERSION}/{job}/{tag}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(conf).exists(hpath))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Mark a folder as wholly written, as Spark does for its tables."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()


def landed_version(spark: SparkSession, path: str) -> str:
    """What tells a landed table from a later one at the same path.

    A folder only gains files, so it is always the same table; a single file that was replaced
    has another size or time, and has to be read again.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return "folder" if status.isDirectory() else f"{status.getLen()}-{status.getModificationTime()}"


def use_utc(spark: SparkSession) -> None:
    """Calendar fields and ISO text of the traffic tables are evaluated in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
