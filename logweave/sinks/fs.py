"""Directory operations on the cluster file system (HDFS, object stores or local), via Hadoop.

Only the driver calls these, and only for metadata: listing, renaming and removing folders that
the same run created. Data itself is always written by executors.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class ClusterFs:
    """Thin access to the Hadoop FileSystem that owns a path."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> None:
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def remove_own_tree(self, path: str) -> None:
        """Remove a folder that this run created (staging output); never used on user paths."""
        self._fs(path).delete(self._path(path), True)

    def list_dirs(self, path: str) -> list[str]:
        """Names of the sub-folders of a folder (none when it does not exist)."""
        p = self._path(path)
        fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def list_files(self, path: str) -> list[str]:
        """Names of the files directly in a folder."""
        p = self._path(path)
        fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
