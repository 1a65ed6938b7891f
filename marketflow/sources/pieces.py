"""A table as a folder of pieces, each written by one append and made visible by one rename.

``<table>/piece=<id>`` holds what one append wrote.  Spark writes it under a hidden
name first, so several runs can append to one table at the same time, and a
reader sees all rows of an append or none.  A merged piece names the pieces that
it replaces in a small hidden file; the rename that makes it visible hides them.
This needs a file system where renaming a folder is atomic, such as HDFS.

Only names of folders reach the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrameWriter, SparkSession

PIECE = "piece="
REPLACES = "_replaces"


class Folders:
    """The few things done with folders themselves, through the file system that Spark uses."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()
        self._strings = spark._jvm.org.apache.commons.io.IOUtils

    def _at(self, folder: str):
        path = self._path(folder)
        return path.getFileSystem(self._conf), path

    def names(self, folder: str) -> list[str]:
        """Names in a folder, sorted; none if it does not exist."""
        files, path = self._at(folder)
        return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []

    def rename(self, old: str, new: str) -> None:
        files, path = self._at(old)
        if not files.rename(path, self._path(new)):
            raise OSError(f"could not rename {old} to {new}")

    def remove(self, folder: str) -> None:
        files, path = self._at(folder)
        files.delete(path, True)

    def write_text(self, file: str, text: str) -> None:
        files, path = self._at(file)
        out = files.create(path)
        out.write(text.encode())
        out.close()

    def read_text(self, file: str) -> str:
        files, path = self._at(file)
        stream = files.open(path)
        try:
            return self._strings.toString(stream, "UTF-8")
        finally:
            stream.close()


class Pieces:
    """The pieces of one table."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.folders = Folders(spark)
        self._made: set[str] = set()

    def _split(self) -> tuple[list[str], set[str]]:
        """Names of all pieces there are, and of those that a merged one replaces."""
        found = [n for n in self.folders.names(self.root) if n.startswith(PIECE)]
        merged = [n for n in found if n.startswith(f"{PIECE}merged-")]
        replaced = {old for n in merged for old in self.folders.read_text(f"{self.root}/{n}/{REPLACES}").split()}
        return found, replaced

    def current(self) -> list[str]:
        """Folders of the pieces that a reader who begins now should read."""
        found, replaced = self._split()
        return [f"{self.root}/{n}" for n in found if n not in replaced]

    def add(self, writer: DataFrameWriter, replaces: list[str] | None = None) -> None:
        """Write one more piece; with ``replaces``, in place of these pieces."""
        name = uuid.uuid4().hex
        hidden = f"{self.root}/_new-{name}"
        writer.parquet(hidden)
        if replaces is not None:
            name = f"merged-{name}"
            # What older merges replaced is named again, as they are replaced themselves now.
            names = {p.rsplit("/", 1)[1] for p in replaces} | self._split()[1]
            self.folders.write_text(f"{hidden}/{REPLACES}", "\n".join(sorted(names)))
        self.folders.rename(hidden, f"{self.root}/{PIECE}{name}")
        self._made.add(f"{PIECE}{name}")

    def remove_replaced(self) -> list[str]:
        """Delete replaced pieces that this object wrote itself, and return the others.

        Call it when nobody reads them any more.  Pieces of earlier processes are left to
        whoever looks after the store.
        """
        found, replaced = self._split()
        for name in [n for n in found if n in replaced and n in self._made]:
            self.folders.remove(f"{self.root}/{name}")
            self._made.remove(name)
        return [f"{self.root}/{n}" for n in self.folders.names(self.root) if n in replaced]
