"""Folders that a run makes for itself and removes when it has used them."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from boxroll.session import checkpoint_root


class OwnFolder:
    """A fresh folder under ``parent``, or else under the session's checkpoint root.

    Its name is drawn here and never given, so :meth:`remove` can only delete
    what this run wrote. Used in a ``with`` statement it is removed at the end.
    """

    def __init__(self, spark: SparkSession, label: str, parent: str | None = None) -> None:
        self._spark = spark
        self._name = f"{label}-{uuid.uuid4().hex}"
        self._parent = (parent or checkpoint_root(spark)).rstrip("/")

    @property
    def name(self) -> str:
        return self._name

    @property
    def path(self) -> str:
        return f"{self._parent}/{self._name}"

    def remove(self) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def __enter__(self) -> OwnFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()
