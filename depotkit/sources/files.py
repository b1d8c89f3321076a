"""Small-file I/O and scratch folders on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API, used for non-table files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._files.exists(self._child(name))

    def qualified(self) -> str:
        """Return the folder's fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a small file atomically by renaming a temp file. Return False if it already exists."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.has(name) and self._files.rename(temp_path, self._child(name)):
            return True
        self._files.delete(temp_path, False)
        if not self.has(name):
            raise OSError(f"could not create {self.path}/{name}")
        return False

    def make_application_folder(self) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"depotkit-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        name = f"run-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._child(name), True)

    def reserve(self, prefix: str) -> tuple[str, Callable[[], object]]:
        """Return a unique path in this folder and a cleanup callback that deletes only that path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        return f"{self.path}/{name}", lambda: self._files.delete(
            self._child(name), True
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def allocate_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in the shared checkpoint folder.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    return allocate_removable_scratch_folder(spark, prefix)[0]


def allocate_removable_scratch_folder(
    spark: SparkSession, prefix: str
) -> tuple[str, Callable[[], object]]:
    """Like `allocate_scratch_folder`, but also return a callback to delete the folder early."""
    return HadoopFolder(
        spark, _scope_folder.get() or _get_application_folder(spark)
    ).reserve(prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch files created in this context on exit, so they do not accumulate.

    DataFrames built in the context may read those files, so consume or save them before it exits.
    """
    with HadoopFolder(
        spark, _get_application_folder(spark)
    ).temporary_folder() as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _get_application_folder(spark: SparkSession) -> str:
    root = _get_checkpoint_root(spark)
    if root not in _application_folders:
        _application_folders[root] = HadoopFolder(spark, root).make_application_folder()
    return _application_folders[root]


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="depotkit-"))
    return context.getCheckpointDir()
