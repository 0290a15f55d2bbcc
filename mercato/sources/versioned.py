"""A keyed table kept as immutable Parquet versions, the newest complete one being current.

Parquet has no MERGE and a path that is being read cannot be overwritten, so every
change is written as a complete new version.  A version counts once Spark has marked its
write as successful, so readers always see one whole version, also while the next one is
written or after a writer died.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.session import hadoop_fs, path_exists


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        """Numbers of all versions, complete or not."""
        fs, root = hadoop_fs(self.spark, self.root)
        names = [f.getPath().getName() for f in fs.listStatus(root)] if fs.exists(root) else []
        return sorted(int(name[2:]) for name in names if name.startswith("v-"))

    def _path(self, version: int) -> str:
        return f"{self.root}/v-{version:08d}"

    def current_path(self) -> str | None:
        for version in reversed(self._versions()):
            if path_exists(self.spark, f"{self._path(version)}/_SUCCESS"):
                return self._path(version)
        return None

    def exists(self) -> bool:
        return self.current_path() is not None

    def read(self) -> DataFrame | None:
        path = self.current_path()
        return self.spark.read.parquet(path) if path else None

    def commit(self, df: DataFrame) -> str:
        """Write ``df`` as the next version; it is current from the moment it is complete."""
        path = self._path(max(self._versions(), default=0) + 1)
        df.write.mode("errorifexists").parquet(path)
        return path
