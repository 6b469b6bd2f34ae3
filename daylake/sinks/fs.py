"""Small Hadoop FileSystem helpers, so sinks work on any Hadoop URI (local, HDFS, object stores).

Only metadata operations live here (listing, renaming a staged directory into place,
removing what a write replaced); data always moves through Spark writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class LakeFS:
    """Metadata operations on the Hadoop file system that holds a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark._jvm
        self._jvm = jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def is_file(self, path: str) -> bool:
        p = self._p(path)
        return bool(self._fs.exists(p) and self._fs.getFileStatus(p).isFile())

    def qualify(self, path: str) -> str:
        return str(self._fs.makeQualified(self._p(path)).toString())

    def list_dirs(self, path: str) -> list[str]:
        """Names of the visible sub-directories (not starting with `_` or `.`)."""
        p = self._p(path)
        if not self._fs.exists(p):
            return []
        out = []
        for status in self._fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and not name.startswith(("_", ".")):
                out.append(name)
        return out

    def data_files(self, path: str) -> dict[str, int]:
        """Size of each data file under a folder, by its path from there; hidden files are left out."""
        root, sizes = self.qualify(path).rstrip("/") + "/", {}
        if self.exists(path):
            found = self._fs.listFiles(self._p(path), True)
            while found.hasNext():
                status = found.next()
                name = status.getPath().toString().removeprefix(root)
                if not any(part.startswith(("_", ".")) for part in name.split("/")):
                    sizes[name] = status.getLen()
        return sizes

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._p(src), self._p(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def delete(self, path: str) -> None:
        self._fs.delete(self._p(path), True)
