"""File utilities for any Hadoop-compatible file system. A run only deletes paths that it created."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class _ScratchScope:
    """Tracks the innermost ``scratch_scope``'s folders. Pickles as empty when a model is serialized to executors."""

    def __init__(self) -> None:
        self.folders: ContextVar[list] = ContextVar("folders")

    def __reduce__(self) -> tuple:
        return type(self), ()


_current_scope = _ScratchScope()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all cluster nodes can read and write.

    It may be unset only in local mode, in which case a temporary directory is created.
    """
    context = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wattloom-"))
    return context.getCheckpointDir()


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for one run's tables."""
    return f"{get_shared_folder(spark)}/wattloom/{prefix}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for an intermediate table, deleted on ``scratch_scope`` exit or else on application exit."""
    folder = Folder(spark, new_run_folder(spark, prefix))
    folder.create(until_exit=True)
    _current_scope.folders.get([]).append(folder)
    return f"{folder.path}/rows"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate tables created in this context on exit. Write results elsewhere before exiting."""
    folders: list[Folder] = []
    token = _current_scope.folders.set(folders)
    try:
        yield
    finally:
        _current_scope.folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write an intermediate result to a new Parquet path and read it back, so that it survives executor loss."""
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Folder:
    """A folder on the cluster's file system, which may not exist yet. ``is_own`` is true if this instance created it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self.is_own = False
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._child().getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._child()).toString()

    def create(self, *, until_exit: bool = False) -> None:
        """Create the folder, which must not exist yet. If ``until_exit`` is set, delete it on application exit."""
        if self.holds():
            raise FileExistsError(f"{self.path} was not made by this run")
        self._files.mkdirs(self._child())
        self.is_own = True
        if until_exit:
            self._files.deleteOnExit(self._child())

    def remove(self) -> None:
        """Recursively delete the folder, which must have been created by this instance."""
        if not self.is_own:
            raise PermissionError(f"{self.path} was not made by this run")
        self._files.delete(self._child(), True)
        self._files.cancelDeleteOnExit(self._child())

    def holds(self, name: str = "") -> bool:
        """Return whether the named file or subfolder exists. If ``name`` is omitted, check the folder itself."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths in the folder that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._child(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in matches
        ]

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file within the folder. The folder must have been created by this instance."""
        if not (
            self.is_own and self._files.rename(self._child(name), self._child(new_name))
        ):
            raise OSError(f"{self.path}/{name} could not be renamed to {new_name}")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, which must not exist yet."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        if not self.holds(name):
            raise FileNotFoundError(f"{self.path} lacks {name}")
        stream = self._files.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()
