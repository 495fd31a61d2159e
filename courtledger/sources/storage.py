"""Helpers for folders and small files on any Hadoop file system, and for scratch space shared by executors."""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SETUP_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder for checkpoints and scratch tables.

    On a cluster, ``spark.checkpoint.dir`` must be set. In local mode, it defaults to a temporary folder
    that is removed when the process exits.
    """
    spark_context = spark.sparkContext
    configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
    with _SETUP_LOCK:
        if spark_context.getCheckpointDir() is None:
            spark_context.setCheckpointDir(
                configured_folder or _single_machine_folder(spark_context.master)
            )
    return configured_folder or spark_context.getCheckpointDir()


def _single_machine_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="courtledger-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_worker_filesystem(url: str) -> tuple[FileSystem, str]:
    """Resolve a ``Location.url`` to a file system and path in a Python worker.

    Workers have no JVM access, so this uses PyArrow with credentials from the executor's environment.
    """
    return FileSystem.from_uri(quote(url.replace("s3a://", "s3://", 1), safe=":/@"))


class Location:
    """A file or folder on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        input_path = self._hadoop_path(str(path))
        self._system = input_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(input_path)

    @property
    def url(self) -> str:
        """The absolute path, including its scheme."""
        return self._path.toString()

    @property
    def encoded_path(self) -> str:
        """The absolute path without its scheme, URL-encoded as in Spark's ``_metadata.file_path``."""
        return self._path.toUri().getRawPath()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def file_names(self) -> Iterator[str]:
        """Lazily yield the names of the files directly under this folder."""
        statuses = self._system.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            if status.isFile():
                yield status.getPath().getName()

    def files_like(self, pattern: str) -> list[tuple[str, int, int]]:
        """Return the name, size and modification time (ms) of each file in this folder that matches a glob pattern.

        Unlike Spark's file listing and Hadoop's globbing, this supports any file name.
        """
        statuses = self._system.listStatus(
            self._path, self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
        files = (status for status in statuses if status.isFile())
        return [
            (status.getPath().getName(), status.getLen(), status.getModificationTime())
            for status in files
        ]

    def is_empty(self) -> bool:
        """Return whether this folder is empty."""
        return not self._system.listStatusIterator(self._path).hasNext()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder that matches a glob pattern, or ``None``."""
        statuses = self._system.globStatus(
            self._hadoop_path(f"{literal_path(self.url)}/{pattern}")
        )
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, content: bytes) -> None:
        """Create this file atomically. It must not already exist."""
        temp_file = Location(self._spark, f"{self.url}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def remove(self) -> None:
        """Delete this folder recursively. Use only for scratch folders created by this process."""
        self._system.delete(self._path, True)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.url)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.url} to {target.url}")
