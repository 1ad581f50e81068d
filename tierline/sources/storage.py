"""Files by name, on whatever file system Spark reads and writes.

All calls go through Hadoop's file system interface with the session's own
settings, so a path works here whenever Spark can read it. A file gets its name
in one step once it is complete: nobody, a file stream least of all, sees half of it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Storage:
    """The file system that holds ``root``; all paths are given in full."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def make_folder(self, path: str) -> None:
        """Create a folder, so that a file stream can start before any file lands."""
        self._files.mkdirs(self._path(path))

    def folder_names(self, folder: str) -> list[str]:
        """Names of the folders in ``folder``; none if it does not exist."""
        if not self._files.exists(self._path(folder)):
            return []
        return [status.getPath().getName() for status in self._files.listStatus(self._path(folder)) if status.isDirectory()]

    def matching(self, pattern: str) -> list[str]:
        """Paths of all files that match a pattern such as ``folder/*/part-*``."""
        return [status.getPath().toString() for status in self._files.globStatus(self._path(pattern)) or []]

    def write_text(self, path: str, text: str) -> None:
        out = self._files.create(self._path(path))
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def put_in_place(self, source: str, target: str, modified_ms: int | None = None) -> None:
        """Give a complete file its final name, replacing what has that name; ``modified_ms`` becomes its modification time.

        The folder of ``target`` must exist.
        """
        old, new = self._path(source), self._path(target)
        if modified_ms is not None:
            self._files.setTimes(old, modified_ms, -1)
        if self._files.rename(old, new):
            return
        # Some file systems only replace a file when told to.
        fs = self._spark._jvm.org.apache.hadoop.fs
        replace = self._spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
        replace[0] = fs.Options.Rename.OVERWRITE
        context = fs.FileContext.getFileContext(self._files.getUri(), self._spark._jsc.hadoopConfiguration())
        context.rename(self._files.makeQualified(old), self._files.makeQualified(new), replace)

    def hidden_folder(self, root: str) -> HiddenFolder:
        return HiddenFolder(self, f"{root}/.writing-{uuid.uuid4().hex[:12]}")

    def remove_hidden(self, folder: HiddenFolder) -> None:
        self._files.delete(self._path(folder.path), True)


class HiddenFolder:
    """A folder with a new name that Spark's readers skip; it is removed with what is left in it on leaving the ``with`` block."""

    def __init__(self, storage: Storage, path: str):
        self._storage, self.path = storage, path

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self._storage.remove_hidden(self)


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write or replace one small text file from the driver, such as a job's audit record."""
    folder, name = path.rsplit("/", 1)
    storage = Storage(spark, folder)
    with storage.hidden_folder(folder) as hidden:
        storage.write_text(f"{hidden}/{name}", text)
        storage.put_in_place(f"{hidden}/{name}", path)
