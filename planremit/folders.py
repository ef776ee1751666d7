"""File and directory helpers for the cluster's shared storage, using the Hadoop FileSystem API."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from planremit.config import MissingSettingError

log = logging.getLogger(__name__)

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def _get_fs_and_path(spark: SparkSession, path: str):
    # Dotted attribute access would trigger a failed Py4J class lookup for each package level.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (scheme added, `..` resolved), suitable for comparison."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file written by `write_text`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_max_file_size(spark: SparkSession, folder: str) -> int:
    """Return the size in bytes of the largest file in a directory (non-recursive)."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return max((status.getLen() for status in fs.listStatus(hadoop_path)), default=0)


def get_total_size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files and directories matching a path or glob."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def _delete_owned_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a randomly named directory created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) and not fs.delete(hadoop_path, True):
        raise OSError(f"could not remove {path}")


def archive_path(spark: SparkSession, path: str, aside: str) -> str | None:
    """Move `path`, if it exists, into `_superseded` under `aside` and return its new location."""
    if not exists(spark, path):
        return None
    backup_path = f"{aside}/_superseded/{path.rpartition('/')[2]}-{uuid.uuid4().hex}"
    _move(spark, path, backup_path)
    return backup_path


def replace_with_staged(
    spark: SparkSession, staged: str, path: str, aside: str
) -> None:
    """Move `staged` to `path`, archiving any existing output and restoring it on failure."""
    backup_path = archive_path(spark, path, aside)
    try:
        _move(spark, staged, path)
    except Exception:
        if backup_path:
            _move(spark, backup_path, path)
        raise


@contextmanager
def staging(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under `parent` and delete anything left there on exit."""
    staged = f"{parent}/_new-{uuid.uuid4().hex}"
    try:
        yield staged
    finally:
        _delete_owned_dir(spark, staged)


@contextmanager
def published(
    spark: SparkSession, path: str, aside: str | None = None
) -> Iterator[str]:
    """Yield a staging directory that replaces `path` only if the block succeeds.

    Existing output is archived to `_superseded`, never deleted. The archive and staging directories
    are under `aside` (default: the parent of `path`), which must be on the same file system.
    """
    path = qualify_path(spark, path)
    aside = aside or path.rpartition("/")[0]
    with staging(spark, aside) as staged:
        yield staged
        replace_with_staged(spark, staged, path, aside)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, which all executors can access and which survives their loss.

    Falls back to a local temporary directory only in local mode.
    """
    sc = spark.sparkContext
    if shared_dir := spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir():
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise MissingSettingError(
            f"set {SHARED_DIR_SETTING} to a folder the cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="planremit-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/planremit/{label}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a directory under the shared directory that Hadoop deletes on application exit."""
    path = make_unique_path(spark, label)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def get_job_output_dir(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return the job's subdirectory of `output_dir`, or a unique path for a trial run."""
    job_dir = f"{output_dir}/{job}" if output_dir else make_unique_path(spark, job)
    log.info("%s writes to %s", job, job_dir)
    return job_dir


class WorkingDirectories:
    """Allocates working directories under `parent` by label and only ever deletes its own."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._parent = parent
        self._made: dict[str, str] = {}

    def folder(self, label: str) -> str:
        """Return this instance's directory path for `label`, allocating it on first use."""
        return self._made.setdefault(
            label, f"{self._parent}/{label}-{uuid.uuid4().hex}"
        )

    def holds(self, label: str) -> bool:
        """Return whether a directory for `label` exists, from this run or any other."""
        return bool(glob_paths(self._spark, f"{self._parent}/{label}-*"))

    def remove_others(self, keep: str) -> list[str]:
        """Delete owned directories except the one for `keep`; return those left by other runs."""
        for label, path in self._made.items():
            if label != keep:
                _delete_owned_dir(self._spark, path)
        matches = glob_paths(self._spark, f"{self._parent}/*")
        remaining_dirs = {
            f"{self._parent}/{path.rpartition('/')[2]}" for path in matches
        }
        return sorted(remaining_dirs - {self.folder(keep)})
