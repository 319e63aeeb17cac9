"""Where jobs keep the files they write: reports, round trips, iteration state, stream progress.

Everything goes below the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, so that
state survives the loss of any executor. A local session without that setting gets a fresh
temporary folder of its own; a cluster session without it is refused, since machine-local
folders are not visible to the other machines.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    A local session without one gets a fresh temporary folder, used for the rest of the
    application and also made the SparkContext's checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster; jobs keep their state there"
            )
        root = tempfile.mkdtemp(prefix="batchworks-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder path, unique to this call, below the checkpoint root. Nothing is created yet."""
    return f"{checkpoint_root(spark)}/batchworks/{label}-{uuid.uuid4().hex[:12]}"


REPORTS = "spark.batchworks.reports.dir"


def report_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a run's report ``name``: ``<reports folder>/<name>/<UTC time>-<hex>``.

    The reports folder is the session's ``spark.batchworks.reports.dir``, or ``reports`` below
    the checkpoint root. Nothing is overwritten: the last folder by name is the current report.
    """
    root = spark.conf.get(REPORTS, None) or f"{checkpoint_root(spark)}/batchworks/reports"
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{name}/{stamp}-{uuid.uuid4().hex[:6]}"


def current_report(spark: SparkSession, name: str) -> str | None:
    """The folder of the newest complete report ``name``, or None."""
    parent = report_folder(spark, name).rsplit("/", 1)[0]
    found = list_paths(spark, f"{parent}/*/_SUCCESS")
    return max(found).rsplit("/", 1)[0] if found else None


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern (empty when nothing matches)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath)
    return [str(status.getPath().toString()) for status in found] if found else []


def require_committed(spark: SparkSession, path: str) -> None:
    """Fail if the finished write at ``path`` left no ``_SUCCESS`` marker: readers of saved
    state go by the marker and would pass over the write without a word."""
    if not list_paths(spark, f"{path}/_SUCCESS"):
        raise RuntimeError(
            f"no _SUCCESS marker in {path}; set mapreduce.fileoutputcommitter.marksuccessfuljobs to true"
        )


def input_fingerprint(spark: SparkSession, paths: list[str], *params: object) -> str:
    """A short digest of the files under ``paths`` (names, sizes, modification times) and params."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha1(repr(params).encode())
    for path in sorted(paths):
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        digest.update("\n".join(sorted(entries)).encode())
    return digest.hexdigest()[:16]
