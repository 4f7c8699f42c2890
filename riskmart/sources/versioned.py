"""Tables published as whole versions.

Parquet folders cannot be updated in place, and overwriting a folder leaves readers a
window in which it is half written. A ``VersionedTable`` instead writes every new state
to a fresh ``v=NNNNNNNN`` folder; Spark's committer creates ``_SUCCESS`` only when the
write job commits, so a version is visible exactly when it is complete. Readers take the
highest complete version and therefore see the old or the new contents, never a mix.
One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "v="


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._published: list[int] = []

    def _fs_and_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        fs, root = self._fs_and_path(self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                success = self._fs_and_path(f"{self.path}/{name}/_SUCCESS")[1]
                if fs.exists(success):
                    found.append(int(name[len(_PREFIX):]))
        return sorted(found)

    def current_version(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def _next_version(self) -> int:
        """One past every version folder present, committed or not: an attempt that
        died before committing keeps its number, and its files are never touched."""
        fs, root = self._fs_and_path(self.path)
        if not fs.exists(root):
            return 1
        numbers = [
            int(st.getPath().getName()[len(_PREFIX):])
            for st in fs.listStatus(root)
            if st.isDirectory() and st.getPath().getName().startswith(_PREFIX)
        ]
        return max(numbers, default=0) + 1

    def version_path(self, version: int) -> str:
        return f"{self.path}/{_PREFIX}{version:08d}"

    def exists(self) -> bool:
        return self.current_version() is not None

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        version = self._next_version()
        df.write.mode("errorifexists").parquet(self.version_path(version))
        self._published.append(version)
        return version

    def retire(self) -> list[int]:
        """Remove the versions that this object published and a newer one has replaced.

        The newest committed version always stays, and so do versions written by anyone else.
        Call it only when no reader still works on an older version. Returns what was removed.
        """
        old = [v for v in self._published if v < (self.current_version() or 0)]
        for version in old:
            fs, path = self._fs_and_path(self.version_path(version))
            fs.delete(path, True)
            self._published.remove(version)
        return old

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """The newest committed version; an empty frame of ``schema`` when there is none."""
        version = self.current_version()
        if version is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version under {self.path}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.version_path(version))


class VersionedSet:
    """Several tables published together as one version.

    Each part is written under ``v=N/<part>``; the version counts as committed only when
    the small ``v=N/_commit`` dataset has been written after all parts. A job that dies
    half way leaves an uncommitted folder that readers ignore; the next attempt takes the
    next number, so the parts of a committed version always agree with each other.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._index = VersionedTable(spark, path)

    def _committed(self) -> list[int]:
        fs, root = self._index._fs_and_path(self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                marker = self._index._fs_and_path(f"{self.path}/{name}/_commit/_SUCCESS")[1]
                if fs.exists(marker):
                    found.append(int(name[len(_PREFIX):]))
        return sorted(found)

    def current_version(self) -> int | None:
        committed = self._committed()
        return committed[-1] if committed else None

    def part_path(self, version: int, part: str) -> str:
        return f"{self._index.version_path(version)}/{part}"

    def publish(self, parts: dict[str, DataFrame], tag: str = "") -> int:
        version = self._index._next_version()
        for part, df in parts.items():
            df.write.mode("errorifexists").parquet(self.part_path(version, part))
        marker = self.spark.createDataFrame([(version, tag)], "version int, tag string")
        marker.coalesce(1).write.mode("errorifexists").parquet(self.part_path(version, "_commit"))
        return version

    def read(self, part: str, schema: T.StructType | None = None) -> DataFrame:
        version = self.current_version()
        if version is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version under {self.path}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.part_path(version, part))
