"""Session-scoped locations and small filesystem helpers.

Jobs that write intermediate or published data need a folder every executor
can reach. The cluster names one in ``spark.checkpoint.dir``; this module
reads it from the running session; only a local-mode session, whose
executors all share one machine, may fall back to a folder of its own.
Filesystem calls go through Hadoop's ``FileSystem`` so they work the same on
HDFS, object stores and local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Folders that this run has named, the only ones it may remove.
_made: set[str] = set()


class MissingSharedFolder(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Prefers the folder already set on the SparkContext, then the
    ``spark.checkpoint.dir`` setting, which it also applies to the context
    so that ``DataFrame.checkpoint()`` works. Only a local-mode session
    without either gets a folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and sc.master.startswith("local"):
        # In local mode every executor runs in this process, so a folder of
        # this machine is shared by all of them.
        configured = tempfile.mkdtemp(prefix="tablewright-checkpoints-")
    if not configured:
        raise MissingSharedFolder(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared root."""
    folder = f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"
    _made.add(folder)
    return folder


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names an existing file or folder."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the immediate sub-folders of ``path`` (empty if absent)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hpath)
        if status.isDirectory()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Make an empty folder, in one step that other sessions see whole or not at all."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.mkdirs(hpath):
        raise OSError(f"cannot make {path}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that :func:`fresh_folder` named in this run; any other path is refused."""
    if folder not in _made:
        raise ValueError(f"not made by this run: {folder}")
    fs, hpath = _fs_and_path(spark, folder)
    fs.delete(hpath, True)
    _made.discard(folder)


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme included)."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.makeQualified(hpath).toString()
