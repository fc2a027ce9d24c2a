"""Small text files that appear whole and never replace each other, logs, and folder names, in the shared storage."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Write ``text`` to the new file ``path``; False if that file exists already.

    The text is written beside it first and then renamed, which the storage
    does for one writer only, so readers never see half a file.
    """
    jvm = spark._jvm
    hadoop = jvm.org.apache.hadoop.fs
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    target = hadoop.Path(path)
    storage = target.getFileSystem(conf)
    target = storage.makeQualified(target)
    draft = hadoop.Path(target.getParent(), f".{uuid.uuid4().hex}.tmp")
    out = storage.create(draft, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    plain = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, plain)
        return True
    except Py4JJavaError as exc:
        storage.delete(draft, False)
        if "FileAlreadyExists" in exc.java_exception.getClass().getName():
            return False
        raise


def _located(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), target


def exists(spark: SparkSession, path: str) -> bool:
    storage, target = _located(spark, path)
    return storage.exists(target)


def folder_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of ``column`` that a table's folders are named by; none if they are not, or ``path`` is no folder."""
    storage, target = _located(spark, path)
    if not storage.exists(target) or not storage.getFileStatus(target).isDirectory():
        return []
    names = [entry.getPath().getName() for entry in storage.listStatus(target)]
    return [name.split("=", 1)[1] for name in names if name.startswith(f"{column}=")]


class LineLog:
    """Lines added to ``folder`` one at a time; each is in the storage before :meth:`add` returns.

    Where the storage keeps what a writer has flushed, all lines share one
    file, as a file for each would cost far more than the line.  Elsewhere
    every line gets its own.  A file is hidden from readers until it is
    closed.  One left open by a stop is copied when the log is opened again;
    its last line may be cut off.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._folder, self._out = folder.rstrip("/"), None
        self._storage = self._hadoop.FileSystem.newInstance(self._path("").toUri(), self._conf)
        # A local folder would hold lines back until their checksum is due.
        self._storage.setWriteChecksum(False)
        self._recover()

    def _path(self, name: str):
        path = self._hadoop.Path(f"{self._folder}/{name}")
        return path.getFileSystem(self._conf).makeQualified(path)

    def _recover(self) -> None:
        if not self._storage.exists(self._path("")):
            return
        names = {entry.getPath().getName() for entry in self._storage.listStatus(self._path(""))}
        for name in names:
            if name.endswith(".open") and f"{name[1:-5]}.json" not in names:
                copy = self._path(f"{name}.copy")
                self._hadoop.FileUtil.copy(self._storage, self._path(name), self._storage, copy, False, True, self._conf)
                self._storage.rename(copy, self._path(f"{name[1:-5]}.json"))

    def add(self, line: str) -> None:
        if self._out is None:
            self._name = uuid.uuid4().hex
            self._out = self._storage.create(self._path(f"_{self._name}.open"), False)
            self._flushes = self._out.hasCapability("hflush")
        self._out.write(bytearray(f"{line}\n".encode()))
        if self._flushes:
            self._out.hflush()
        else:
            self._finish()

    def _finish(self) -> None:
        if self._out is not None:
            self._out.close()
            self._out = None
            self._storage.rename(self._path(f"_{self._name}.open"), self._path(f"{self._name}.json"))

    def __enter__(self) -> LineLog:
        return self

    def __exit__(self, *stop) -> None:
        self._finish()
        self._storage.close()
